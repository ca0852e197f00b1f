"""Token counts of flat, unindexed token files, found by their end-of-document ids.

A flat file is nothing but ids of two or four bytes; an end-of-document id
closes each document. Files of one folder form a stream in the order of their
names (numbers in them by value), and a document may run on into the next
block or file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.llm.tables import stored
from gapwatch.llm.word_ids import WordIds, text_slices, tokenizer_file

BLOCK_IDS = 1 << 20


def write_flat_tokens(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None, file_documents: int = 4_000) -> None:
    """Write the ids of all texts as flat files of unsigned 16-bit ids, each document closed by ``end_id``.

    Rows keep their order. Strings of special tokens inside a text are ordinary
    text, so ``end_id`` stands at document ends only. The text writer puts its
    line separator after every row; the separator here is the end id's bytes.
    """
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer, specials_as_text=True)
        if words.dtype.itemsize != 2:
            raise ValueError("the vocabulary needs more than 16 bits")
        for batch in batches:
            for some in text_slices(batch):
                ids, ends = words.encode(some.column("text"))
                offsets = pa.py_buffer(np.append([0], 2 * ends).astype("<i4"))
                values = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([values], ["value"])

    (
        docs.select("text").mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
        .write.option("encoding", "ISO-8859-1").option("lineSep", int(end_id).to_bytes(2, "little").decode("latin-1"))
        .option("maxRecordsPerFile", file_documents).text(path)
    )


def document_ends(ids: np.ndarray, end_id: int, block: int = BLOCK_IDS) -> np.ndarray:
    """Positions just after each end-of-document id, searched block by block."""
    found = [at + 1 + np.flatnonzero(ids[at:at + block] == end_id) for at in range(0, len(ids), block)]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _stream_order(file: str) -> Column:
    """Sort key of file names: part by part, shorter parts first, so that part-100000 follows part-99999."""
    return F.transform(F.split(file, "-"), lambda part: F.struct(F.length(part), part))


def count_flat_tokens(spark: SparkSession, path: str, end_id: int, id_type: str = "<u2") -> DataFrame:
    """Documents of a flat token stream: ``file``, ``number``, ``start`` and ``n_tokens`` without the end id.

    ``file`` is the file in which the document ends, ``number`` its place in
    the stream, ``start`` the ids before it in the whole stream.
    Ids after the last end id are an unfinished document and give a row with
    ``number`` NULL. Empty files and an empty folder give no rows.
    """
    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select(
        F.substring_index("path", "/", -1).alias("file"), "content")

    def summary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(data.as_buffer(), id_type)
                ends = document_ends(ids, end_id)
                last = int(ends[-1]) if len(ends) else None
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), *(pa.array([v], pa.int64()) for v in (len(ids), len(ends), last))],
                    ["file", "ids", "documents", "last"])

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                ends = document_ends(np.frombuffer(data.as_buffer(), id_type), end_id)
                begins = pa.array(np.roll(ends, 1), mask=np.arange(len(ends)) == 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(ends), pa.string()), pa.array(np.arange(len(ends))), begins, pa.array(ends - 1)],
                    ["file", "place", "begin", "end"])

    # Prefix scan over one short row per file: ids and documents before it, and
    # where the document that is open at its start began.
    earlier = Window.orderBy(_stream_order("file")).rowsBetween(Window.unboundedPreceding, -1)
    files_seen = files.mapInArrow(summary, "file string, ids long, documents long, last long")
    placed = files_seen.withColumns({
        "base": F.coalesce(F.sum("ids").over(earlier), F.lit(0)),
        "earlier": F.coalesce(F.sum("documents").over(earlier), F.lit(0)),
    }).withColumn("open", F.coalesce(F.max(F.col("base") + F.col("last")).over(earlier), F.lit(0)))
    start = F.coalesce(F.col("base") + F.col("begin"), F.col("open"))
    closed = (
        files.mapInArrow(documents, "file string, place long, begin long, end long").join(placed, "file")
        .select("file", (F.col("earlier") + F.col("place")).alias("number"), start.alias("start"),
                (F.col("base") + F.col("end") - start).alias("n_tokens"))
    )
    rest = placed.agg(
        F.sum("ids").alias("total"), F.coalesce(F.max(F.col("base") + F.col("last")), F.lit(0)).alias("start"), F.max_by("file", _stream_order("file")).alias("file"),
    ).where(F.col("total") > F.col("start"))
    return closed.unionByName(rest.select(
        "file", F.lit(None).cast("long").alias("number"), "start", (F.col("total") - F.col("start")).alias("n_tokens")))


@contextmanager
def _fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Cut tables into the same tasks at every scan, also when the number of executors changes in between."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def row_numbers(df: DataFrame, name: str = "number") -> DataFrame:
    """Number the rows of a stored table from 0 in the order in which a scan returns them."""
    place = F.monotonically_increasing_id()
    rows = df.select("*", F.shiftright(place, 33).alias("_part"), place.bitwiseAND((1 << 33) - 1).alias("_row"))
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_count"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_part", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_base"))
    return rows.join(bases, "_part").withColumn(name, F.col("_base") + F.col("_row")).drop("_part", "_row", "_base")


def document_token_counts(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Write a stored table of documents as a flat token stream at ``path`` and count it back per document.

    Returns ``doc_id``, ``file``, ``number``, ``start`` and ``n_tokens`` (without
    the end id; NULL and empty texts have none). Repeated rows are counted each.
    """
    with _fixed_splits(docs.sparkSession):
        write_flat_tokens(docs, path, end_id, tokenizer)
        numbers = stored(row_numbers(docs.select("doc_id")), "document-numbers")
    counted = count_flat_tokens(docs.sparkSession, path, end_id)
    return numbers.join(counted, "number").select("doc_id", "file", "number", "start", "n_tokens")
