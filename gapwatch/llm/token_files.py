"""Token id files: fixed-width bit packing with block offsets, written and read by Spark.

A file holds segments. A segment holds whole documents in this order, all
numbers little-endian:

* header (40 bytes): magic ``TOKB``, id width in bits and ids per block as
  unsigned 32-bit, then part, segment, number of documents and number of ids
  as signed 64-bit (``HEADER``; the first field pads the magic to 8 bytes);
* document ids (signed 64-bit) and, per document, a null flag (one byte);
* ids of each document (signed 64-bit);
* byte offset of each block in the packed ids (signed 64-bit);
* packed ids: id number i holds bits i * width to (i + 1) * width, lowest bit
  first, every block starting at a byte of its own;
* one line feed.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.llm.tables import stored
from gapwatch.llm.word_ids import WordIds, text_slices, tokenizer_file
from gapwatch.operators.joins import fits_broadcast

MAGIC = b"TOKB"
HEADER = struct.Struct("<4sIIIqqqq")
BLOCK_IDS = 1 << 13


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Ids in ``width`` bits each, lowest bit first; the last byte is filled with zeros."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(groups), width + 8), np.uint8)
    for j in range(8):
        first, shift = divmod(j * width, 8)
        moved = groups[:, j] << np.uint64(shift)
        for k in range((shift + width + 7) // 8):
            out[:, first + k] |= (moved >> np.uint64(8 * k)).astype(np.uint8)
    return out[:, :width].tobytes()[:-(-len(ids) * width // 8)]


def unpack_bits(data: bytes | memoryview, count: int, width: int) -> np.ndarray:
    """The first ``count`` ids of packed data."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count).astype("<u4")
    groups = -(-count // 8)
    raw = np.zeros((groups, width), np.uint8)
    packed = np.frombuffer(data, np.uint8)[:groups * width]
    raw.reshape(-1)[:len(packed)] = packed
    out = np.zeros((groups, 8), np.uint64)
    for j in range(8):
        first, shift = divmod(j * width, 8)
        value = np.zeros(groups, np.uint64)
        for k in range((shift + width + 7) // 8):
            value |= raw[:, first + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, j] = (value >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return out.reshape(-1)[:count].astype("<u4")


def write_segment(part: int, number: int, docs: list[int | None], counts: np.ndarray, ids: np.ndarray, width: int) -> bytes:
    """One segment without its closing line feed."""
    blocks = [pack_bits(ids[at:at + BLOCK_IDS], width) for at in range(0, len(ids), BLOCK_IDS)]
    offsets = np.cumsum([0, *map(len, blocks)], dtype="<i8")
    return b"".join([
        HEADER.pack(MAGIC, 0, width, BLOCK_IDS, part, number, len(docs), len(ids)),
        np.array([d or 0 for d in docs], "<i8").tobytes(),
        np.array([d is None for d in docs], np.uint8).tobytes(),
        counts.astype("<i8").tobytes(), offsets.tobytes(), *blocks,
    ])


class Segment:
    """View of one segment in a file's bytes; ``ids`` reads any stretch without the rest."""

    def __init__(self, data: memoryview, at: int = 0):
        magic, _, self.width, self.block, self.part, self.number, self.docs, self.total = HEADER.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        self.data, self.at = data, at + HEADER.size
        self.blocks = -(-self.total // self.block)
        self.packed = self.at + 17 * self.docs + 8 * (self.blocks + 1)
        self.offsets = np.frombuffer(data, "<i8", self.blocks + 1, self.packed - 8 * (self.blocks + 1))
        self.end = self.packed + int(self.offsets[-1]) + 1

    def doc_ids(self) -> list[int | None]:
        ids = np.frombuffer(self.data, "<i8", self.docs, self.at).tolist()
        missing = np.frombuffer(self.data, np.uint8, self.docs, self.at + 8 * self.docs).tolist()
        return [None if m else i for i, m in zip(ids, missing)]

    def counts(self) -> np.ndarray:
        return np.frombuffer(self.data, "<i8", self.docs, self.at + 9 * self.docs)

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the segment, decoding only the blocks that hold them."""
        stop = self.total if stop is None else min(stop, self.total)
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = start // self.block, (stop - 1) // self.block
        found = [
            unpack_bits(self.data[self.packed + int(self.offsets[b]):self.packed + int(self.offsets[b + 1])],
                        min(self.block, self.total - b * self.block), self.width)
            for b in range(first, last + 1)
        ]
        return np.concatenate(found)[start - first * self.block:stop - first * self.block]


def segments_of(data: bytes) -> Iterator[Segment]:
    """All segments of a file."""
    view, at = memoryview(data), 0
    while at < len(view):
        segment = Segment(view, at)
        yield segment
        at = segment.end


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1, segment_ids: int = 1 << 21,
) -> None:
    """Write the ids of all documents, each closed by ``end_id``, in ascending ``doc_id`` order (NULL first).

    NULL text counts as empty; repeated rows are written each time. A segment
    closes at ``segment_ids`` ids, a file after eight segments.
    """
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        words = WordIds(tokenizer)
        width = max(1, int(words.size - 1).bit_length())
        held: list[tuple] = []
        size = number = 0

        def close() -> pa.RecordBatch:
            docs = [d for h in held for d in h[0]]
            data = write_segment(part, number, docs, np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held]), width)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

        for batch in batches:
            for some in text_slices(batch, most=segment_ids * 2):
                ids, ends = words.encode(some.column("text"), end_id)
                held.append((some.column("doc_id").to_pylist(), np.diff(ends, prepend=0), ids))
                size += len(ids)
                if size >= segment_ids:
                    yield close()
                    held, size, number = [], 0, number + 1
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
        .write.option("maxRecordsPerFile", 8).text(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit. An empty folder gives no rows.
    """
    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select("content")

    def headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                found = [(s.part, s.number, s.total) for s in segments_of(data.as_buffer())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["part", "segment", "total"])

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "segment", "doc_id", "inside", "n_tokens", "ids"]
        for batch in batches:
            for data in batch.column(0):
                for s in segments_of(data.as_buffer()):
                    counts, ids = s.counts(), s.ids()
                    ends = np.cumsum(counts)
                    values = pa.Array.from_buffers(
                        pa.binary(), s.docs, [None, pa.py_buffer(np.append([0], 4 * ends).astype("<i4")), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(s.docs, s.part)), pa.array(np.full(s.docs, s.number)), pa.array(s.doc_ids(), pa.int64()),
                        pa.array(ends - counts), pa.array(counts), values], names)

    # Prefix sums in two steps: over the segments of a part, then over the parts.
    totals = files.mapInArrow(headers, "part long, segment long, total long")
    in_part = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.groupBy("part").agg(F.sum("total").alias("total"))
    before = parts.select("part", F.coalesce(
        F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    starts = totals.select("part", "segment", F.coalesce(F.sum("total").over(in_part), F.lit(0)).alias("_inside")).join(before, "part")
    # One short row per segment; sent to all executors, if not too many, so that the ids need no shuffle.
    starts = stored(starts, "segment-starts")
    starts = F.broadcast(starts) if fits_broadcast(starts) else starts
    rows = files.mapInArrow(documents, "part long, segment long, doc_id long, inside long, n_tokens long, ids binary")
    return rows.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("_before") + F.col("_inside") + F.col("inside")).alias("start"), "n_tokens", "ids")
