"""Corpus preparation: from raw documents to packed training sequences.

Each stage works on all that the one before it kept and is stored before the
next one starts, so a stopped or failed stage repeats no earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm import packing, secrets, simhash, toxicity
from gapwatch.llm.tables import marked, stored, table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the table ``labels`` doesn't take for toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group.

    Rows with equal ``doc_id`` and text count once. Rows without ``doc_id``
    can't stand for a group and stay, each text once.
    """
    groups = simhash.simhash_groups(docs, shingle=3, radius=2)
    ids = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    doubtful = stored(ids.where("NOT _first OR _rows > 1").select("doc_id", "_first"), "doubtful-documents")
    # Most documents surely stay, so their texts don't move.
    found = marked(docs, doubtful, "doc_id", "_doubtful").withColumn("_doubtful", F.col("_doubtful") | F.col("doc_id").isNull())
    checked = found.where("_doubtful").join(doubtful, "doc_id", "left").where("coalesce(_first, true)")
    return found.where("NOT _doubtful").select(docs.columns).unionByName(
        checked.dropDuplicates(["doc_id", "text"]).select(docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in ``text`` and ``n_chars`` following it."""
    masked = secrets.mask_secrets(docs.withColumn("_text", F.col("text")))
    changed = F.when(F.col("text") != F.col("_text"), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", changed).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
