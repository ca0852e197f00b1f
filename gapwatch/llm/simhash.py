"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.tables import stored
from gapwatch.llm.word_ids import text_slices
from gapwatch.operators.components import connected_components

WORDS_AT_ONCE = 1 << 18


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of a text: bit i is set if it is in over half of the shingle hashes.

    ASCII capitals count as small letters, words end at ASCII white space,
    repeated shingles count each time. Fewer words than a shingle has make one
    shingle; a text without words has fingerprint 0.
    """
    import xxhash

    digest, counts, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64), 0
    rest, words = text.encode("utf-8", "replace").lower(), []
    while rest:
        words += rest.split(None, WORDS_AT_ONCE)
        rest = words.pop() if len(words) > WORDS_AT_ONCE else b""
        runs = zip(*(words[i:] for i in range(shingle)))
        if not rest and not total and 0 < len(words) < shingle:
            runs = [words]
        hashes = np.array([digest(b" ".join(run), 42) for run in runs], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
        words = words[max(0, len(words) - shingle + 1):] if rest else []
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def close_groups(prints: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the position of a representative it is linked to within its bucket.

    ``prints`` holds the buckets one after another. Bit planes stand vertically:
    one long integer per bit holds that bit of all fingerprints. For each
    distance in position, the planes are compared with themselves shifted, a
    carry-save counter adds up all differences at once, and the comparison is
    abandoned when every pair has passed the radius.
    """
    parent = np.arange(len(prints))
    order = np.argsort(-sizes, kind="stable")  # large buckets first: long shifts touch a prefix only
    starts = (np.cumsum(sizes) - sizes)[order]
    sizes = sizes[order]
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(prints))
    values = prints[at]
    left = np.repeat(sizes, sizes) - (np.arange(len(prints)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
    total = np.cumsum(sizes)

    def bits(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")

    planes, width = [], 0
    digits = [(radius + 1) >> d & 1 for d in range((radius + 1).bit_length())]
    for shift in range(1, int(sizes[0]) if len(sizes) else 0):
        n = int(total[np.searchsorted(-sizes, -shift, side="left") - 1])
        if not planes or n <= width // 2:
            width = n
            planes = [bits((values[:n] >> np.uint64(b)) & np.uint64(1)) for b in range(64)]
        alive = bits(left[:n] > shift)
        counter = [0] * len(digits)
        for plane in planes:
            carry = (plane ^ (plane >> shift)) & alive
            for d in range(len(counter)):
                counter[d], carry = counter[d] ^ carry, counter[d] & carry
            past = alive
            for digit, plane_sum in zip(digits, counter):
                past &= plane_sum if digit else ~plane_sum
            alive &= ~past
            if not alive:
                break
        if not alive:
            continue
        raw = np.frombuffer(alive.to_bytes(n // 8 + 1, "little"), np.uint8)
        first = np.flatnonzero(np.unpackbits(raw, bitorder="little"))
        a, b = at[first], at[first + shift]
        apart = parent[a] != parent[b]
        if apart.any():
            for x, y in zip(a[apart].tolist(), b[apart].tolist()):
                while parent[x] != x:
                    x = parent[x]
                while parent[y] != y:
                    y = parent[y]
                parent[max(x, y)] = min(x, y)
            while (parent[parent] != parent).any():
                parent = parent[parent]
    return parent


def _block_keys(value: Column, bits: int, low: int, blocks: int, differing: int) -> Column:
    """Keys under which values that differ in ``differing`` bits or fewer meet at least once.

    Of ``blocks`` equal parts of the value's ``bits`` bits above bit ``low``, all
    but ``differing`` are the same in both values; each key holds one such choice.
    """
    part = bits // blocks
    masks = [
        sum(((1 << part) - 1) << (low + part * b) for b in keep) for keep in combinations(range(blocks), blocks - differing)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(m).cast("long")).alias("key")) for i, m in enumerate(signed)))


def _links(prints: DataFrame, radius: int, crowded: int) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` bits of each other.

    Fingerprints meet in buckets by the bits they share. Buckets of more than
    ``crowded`` members are dealt again by all choices of twice as many blocks,
    whose keys leave so few bits open that their size has a fixed bound.
    """
    def buckets(kept: DataFrame, blocks: int) -> DataFrame:
        return kept.select("rep", "print", F.explode(_block_keys(F.col("print"), 64, 0, blocks, radius)).alias("b")).select(
            "rep", "print", F.lit(blocks).alias("blocks"), F.col("b.choice").alias("choice"), F.col("b.key").alias("key"))

    names = ["blocks", "choice", "key"]
    wide = buckets(prints, radius + 2)
    sizes = stored(wide.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket-sizes")
    shared = wide.join(sizes, names)
    fine = buckets(shared.where(F.col("n") > crowded).select("rep", "print").distinct(), 2 * (radius + 2))
    filled = shared.where(F.col("n") <= crowded).drop("n").unionByName(fine)
    gathered = filled.groupBy(*names).agg(F.collect_list(F.struct("rep", "print")).alias("members")).where(F.size("members") > 1)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            sizes = np.diff(members.offsets.to_numpy())
            flat = members.flatten()
            reps = flat.field("rep").to_numpy()
            parent = close_groups(flat.field("print").to_numpy().view(np.uint64), sizes, radius)
            tied = parent != np.arange(len(parent))
            yield pa.RecordBatch.from_arrays([pa.array(reps[tied]), pa.array(reps[parent[tied]])], ["src", "dst"])

    return gathered.select("members").mapInArrow(link, "src long, dst long")


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 2, crowded: int = 4096) -> DataFrame:
    """Fingerprint every document and group those linked by fingerprints within ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links. NULL text
    counts as empty; empty texts share fingerprint 0 and so one group. Repeated
    rows stay. Rows without ``doc_id`` link nothing: they get the group of an
    equal fingerprint, NULL if no document has it.
    """
    def prints_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch):
                found = np.array([fingerprint(t.as_py() or "", shingle) for t in some.column("text")], np.uint64)
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "print"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = stored(own.mapInArrow(prints_of, "doc_id long, print long"), "fingerprints")
    distinct = prints.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("rep"))
    distinct = stored(distinct, "distinct-fingerprints")
    links = connected_components(_links(distinct, radius, crowded))
    named = distinct.join(links, distinct["rep"] == links["node"], "left").select(
        "print", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(stored(named, "fingerprint-groups"), "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
