"""Passages that repeat anywhere in a table, found by seeds and removed from the texts.

Of every ``window`` consecutive words, the run of SEED words with the least
hash is an anchor, so equal windows have the same anchor at the same place.
Documents meet at anchors, and matches are extended both ways: first by all
words that can share a window with the anchor, and, where that differs between
documents, window by window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.tables import stored
from gapwatch.llm.word_ids import text_slices

SEED = 12


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base % 2**64, np.uint64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Seeds:
    """Anchors of one text: where they start, their hashes, and for each window the anchor that it chose."""

    sums: np.ndarray
    hashes: np.ndarray
    chosen: np.ndarray
    window: int

    def spans(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """A hash of the words from ``first`` to ``stop``."""
        down = _powers(1 << max(15, len(self.sums).bit_length()), pow(0x9E3779B97F4A7C15, -1, 2**64))
        return _mixed((self.sums[stop] - self.sums[first]) * down[first] + (stop - first).astype(np.uint64))

    def anchors(self) -> np.ndarray:
        return np.unique(self.chosen)

    def contexts(self, anchors: np.ndarray) -> np.ndarray:
        """Hashes of the words that can share a window with each anchor, and of its place among them."""
        first = np.maximum(0, anchors - (self.window - SEED))
        stop = np.minimum(len(self.sums) - 1, anchors + self.window)
        return _mixed(self.spans(first, stop) + (anchors - first).astype(np.uint64))


def seeds_of(words: list[bytes], window: int) -> Seeds | None:
    """None for texts shorter than a window."""
    import xxhash

    if len(words) < window:
        return None
    up = _powers(1 << max(15, len(words).bit_length()), 0x9E3779B97F4A7C15)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    seeds = Seeds(np.append(np.uint64(0), np.cumsum(codes * up[:len(codes)])), codes, codes, window)
    at = np.arange(len(words) - SEED + 1)
    seeds.hashes = seeds.spans(at, at + SEED)
    views = np.lib.stride_tricks.sliding_window_view(seeds.hashes, window - SEED + 1)
    seeds.chosen = np.arange(len(views)) + views.argmin(1)
    return seeds


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with two numbers that tell them apart, also without ``doc_id``. Equal rows share them, and their result."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("_id"), F.xxhash64(text, F.lit(7)).alias("_print"),
        "doc_id", text.cast("binary").alias("_text"))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64))


def repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Stretches of words (``start``, ``stop``) of keyed documents in which every window also starts somewhere else."""
    key = ["_id", "_print"]

    def seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "_text"):
                found = [[] for _ in range(5)]
                for one, print_, text in zip(*(some.column(c).to_pylist() for c in (*key, "_text"))):
                    own = seeds_of(text.split(), window)
                    if own is None:
                        continue
                    anchors = own.anchors()
                    row = np.full(len(anchors), one), np.full(len(anchors), print_), anchors.astype(np.int32), \
                        own.hashes[anchors].view(np.int64), own.contexts(anchors).view(np.int64)
                    for column, values in zip(found, row):
                        column.append(values)
                if found[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], [*key, "place", "anchor", "context"])

    met = stored(docs.mapInArrow(seeds, "_id long, _print long, place int, anchor long, context long"), "anchors")
    # Counts are stored before they meet the rows again: a join can split a frequent key, but not while it also adds up.
    shared = stored(met.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("rows"), (F.min("context") != F.max("context")).alias("mixed")).where("rows > 1").select("anchor", "mixed"), "anchor-counts")
    met = stored(met.join(shared, "anchor"), "shared-anchors")
    # Rows with the same anchor and the same words around it are one kind; all of their windows repeat.
    mixed = met.where("mixed")
    kinds = stored(mixed.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct(*key, "place")).alias("first")), "anchor-kinds")
    alike = mixed.join(kinds.where("rows > 1").select("anchor", "context"), ["anchor", "context"], "left_semi")
    # Spans may reach over the ends of a text.
    whole = met.where("NOT mixed").select(*key, "place").unionByName(alike.select(*key, "place")).select(
        *key, (F.col("place") - (window - SEED)).alias("start"), (F.col("place") + window).alias("stop"))
    # Where an anchor stands among different words, one row of each kind is compared window by window.
    open_ = kinds.groupBy("first._id", "first._print").agg(
        F.collect_list(F.struct("first.place", (F.col("rows") == 1).alias("alone"))).alias("places"))

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "_text"):
                for one, print_, text, places in zip(*(some.column(c).to_pylist() for c in (*key, "_text", "places"))):
                    own = seeds_of(text.split(), window)
                    state = np.zeros(len(own.hashes), np.int8)
                    for p in places:
                        state[p["place"]] = 1 + p["alone"]
                    start = np.flatnonzero(state[own.chosen])
                    anchors = own.chosen[start]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(start), one)), pa.array(np.full(len(start), print_)), pa.array(start, pa.int32()),
                        _signed(own.hashes[anchors]), _signed(own.spans(start, start + window)), pa.array(state[anchors] == 2)],
                        [*key, "start", "anchor", "window", "alone"])

    read = docs.select(*key, "_text").join(open_, key)
    compared = stored(read.mapInArrow(
        windows, "_id long, _print long, start int, anchor long, window long, alone boolean"), "open-windows")
    again = stored(compared.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", "window"), "repeated-windows")
    single = compared.where("alone").join(again, ["anchor", "window"], "left_semi").select(*key, "start", (F.col("start") + window).alias("stop"))
    return whole.unionByName(single)


def drop_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word of a run of ``window`` words that also starts elsewhere, in the same document or another.

    Words end at ASCII white space and are compared unchanged. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left over,
    joined by single spaces. NULL counts as an empty text. All runs are judged
    on the texts as they came, so a passage goes everywhere, not all but once;
    rows that repeat another row lose all their runs.
    """
    if window <= SEED:
        raise ValueError(f"a window needs more than {SEED} words")
    own = _keyed(docs)
    spans = repeated_spans(own, window).groupBy("_id", "_print").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "_text"):
                rows = []
                for text, spans in zip(some.column("_text").to_pylist(), some.column("spans").to_pylist()):
                    words, parts, at = text.split(), [], 0
                    for span in spans or ():
                        parts += words[at:max(at, span["start"])]
                        at = max(at, span["stop"])
                    parts += words[at:]
                    rows.append((len(words), len(words) - len(parts), b" ".join(parts)))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary())))],
                    ["doc_id", "n_words", "n_removed", "kept"])

    joined = own.join(spans, ["_id", "_print"], "left").select("doc_id", "_text", "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(kept, f"doc_id {kind}, n_words long, n_removed long, kept binary").withColumn("kept", F.col("kept").cast("string"))
