"""Queries that run the operators over the tables of one folder with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm import (
    byte_pairs, filter_audit, merkle, norm_buckets, packing, repeats, secrets, separators, simhash, token_files, toxicity, vantage,
    vectors, warc,
)
from gapwatch.llm.tables import stored, table
from gapwatch.session import scratch_path


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    packed = packing.pack_documents(table(spark, folder, "documents"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    done = byte_pairs.encode_decode(table(spark, folder, "documents"))
    return done.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def separator_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted in a flat token stream by its end-of-document ids (49407)."""
    docs = table(spark, folder, "documents")
    return separators.document_token_counts(docs, scratch_path(spark, "flat-tokens"), end_id=49407)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from bit-packed token files in ``doc_id`` order, with a checksum of its ids."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, folder, "documents"), shingle=3, radius=2)


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def _answers(found: DataFrame, kind: str) -> DataFrame:
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast(kind).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner product, by vantage-point trees."""
    rows = _embeddings(spark, folder)
    return _answers(vantage.nearest_vectors(rows, rows.where("id % 20 = 0"), k=20), "double")


def largest_integer_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding in whole 64ths, exactly the 20 others with the largest inner product."""
    # floor turns NaN and infinity into ordinary numbers, so they are sorted out before it.
    rows = _embeddings(spark, folder).where(vectors.usable("vector"))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * 64).cast("double")))
    return _answers(norm_buckets.largest_products(rows, rows.where("id % 20 = 0"), k=20), "long")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest is held out."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(~_held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives in which repeated payloads are revisits."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    back = warc.read_archives(spark, path).where("fault IS NULL")

    def page(name: str) -> Column:
        return F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    own = F.when(F.col("record_type") == "revisit", F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256))
    return back.select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), own.alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document by kind and place."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = listed(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select("doc_id", *map(count, secrets.PATTERNS), F.sha2(known, 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


# Documents fail with under 100 words, under 80% different words, over 10% capitals, or a symbol.
FILTERS = {
    "A": "words < 100", "B": "100 * distinct_words < 80 * words", "C": "100 * capitals > 10 * code_points", "D": "symbols > 0",
}


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each filter removes at every step of every order, per language; filter E removes repeated texts."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"), FILTERS, "E")


def merkle_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether the proof holds after every seventh row was tampered with.

    Rows count as tampered with if 7 divides the CRC-32 of their id; ``n_chars`` is one more there.
    """
    docs = table(spark, folder, "documents")
    columns = [F.col(c) for c in merkle.MANIFEST]
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    tampered = [changed if name == "n_chars" else c for name, c in zip(merkle.MANIFEST, columns)]
    leaves = stored(docs.select(
        "doc_id", F.col("lang").alias("part"), merkle.row_digest(*columns).alias("leaf"), merkle.row_digest(*tampered).alias("shown")), "leaves")
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return merkle.manifest(leaves, "shown").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        merkle.fold(F.col("shown"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document before and after passages of 35 words or more that repeat were removed, with a digest of the rest."""
    return repeats.drop_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
