"""How document filters interact: what each removes first, after the others, or alone.

Texts are measured by a byte transducer: tables give, for its state (between
words or inside one) and each UTF-8 byte, the next state and what to count.
The word spans it puts out go into a hash table that compares the bytes
themselves, so that different words never count as one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.llm.word_ids import spread, text_slices

SPACES, SYMBOLS = b"\t\n\x0b\x0c\r ", b"#$%&*|"
WORD, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8
MEASURES = ("words", "capitals", "code_points", "symbols", "distinct_words")
PIECE = 1 << 20
SPACE = re.compile(rb"[\t-\r ]")

# The state after a byte depends on the byte alone: 1 inside a word, 0 after a space.
NEXT = np.array([b not in SPACES for b in range(256)])
OUTPUT = np.array([
    CAPITAL * (65 <= b <= 90) + POINT * (b & 0xC0 != 0x80) + SYMBOL * (b in SYMBOLS) + WORD * (not inside and b not in SPACES)
    for inside in (False, True) for b in range(256)], np.uint8)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n, b % 2**64, np.uint64))) for b in (base, pow(base, -1, 2**64)))


def _first_of_kind(data: np.ndarray, first: np.ndarray, length: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words that stand for all equal ones of their text, found by inserting every span into one hash table."""
    up, down = _powers(1 << max(20, len(data).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * up[:len(data)]))
    code = (sums[first + length] - sums[first]) * down[first] + owner.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    code ^= code >> np.uint64(32)
    size = 1 << (2 * len(first)).bit_length()
    slot = ((code * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(20)).astype(np.int64) & (size - 1)
    table, left = np.full(size, -1), np.arange(len(first))
    while len(left):
        free = left[table[slot[left]] < 0]
        table[slot[free]] = free  # of several words, one gets the place
        held = table[slot[left]]
        same = (code[left] == code[held]) & (length[left] == length[held]) & (owner[left] == owner[held])
        at = np.flatnonzero(same & (left != held))
        if len(at):
            a, b = spread(length, first, left[at]), spread(length, first, held[at])
            runs = np.cumsum(length[left[at]]) - length[left[at]]
            same[at] = np.logical_and.reduceat(data[a] == data[b], runs)
        left = left[~same]
        slot[left] = (slot[left] + 1) & (size - 1)
    return table[table >= 0]


def measure(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of texts that stand one after another: a row of MEASURES each, and the spans of their different words."""
    starts = np.append(0, ends[:-1]).astype(np.int64)
    inside = NEXT[data]
    before = np.append(False, inside[:-1])[:len(data)]
    before[starts[starts < len(data)]] = False
    out = OUTPUT[before * np.int16(256) + data]
    found = np.zeros((len(ends), len(MEASURES)), np.int64)
    for i, flag in enumerate((WORD, CAPITAL, POINT, SYMBOL)):
        so_far = np.append(0, np.cumsum(out & flag != 0, dtype=np.int64))
        found[:, i] = so_far[ends] - so_far[starts]
    first = np.flatnonzero(out & WORD)
    last = np.append(~inside[1:] | (out[1:] & WORD != 0), True)[:len(data)]
    length = np.flatnonzero(last & inside) + 1 - first
    owner = np.repeat(np.arange(len(ends)), found[:, 0])
    entries = _first_of_kind(data, first, length, owner)
    found[:, 4] = np.bincount(owner[entries], minlength=len(ends))
    return found, first[entries], length[entries]


def measure_long(text: bytes, piece: int = PIECE) -> np.ndarray:
    """Measures of one text of any length, taken in pieces that end at spaces."""
    total, seen, at = np.zeros(len(MEASURES), np.int64), set(), 0
    while at < len(text):
        cut = SPACE.search(text, at + piece)
        part = text[at:cut.end() if cut else len(text)]
        found, first, length = measure(np.frombuffer(part, np.uint8), np.array([len(part)]))
        total += found[0]
        seen.update(part[a:a + n] for a, n in zip(first.tolist(), length.tolist()))
        at += len(part)
    total[4] = len(seen)
    return total


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document with the MEASURES and the SHA-256 ``digest`` of its text.

    Words end at ASCII white space and differ by case. NULL counts as an empty
    text, for which everything is zero. Repeated rows stay.
    """
    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "_text", PIECE):
                texts = [t.as_py() or b"" for t in some.column("_text")]
                if len(texts) == 1 and len(texts[0]) > PIECE:
                    found = measure_long(texts[0])[None]
                else:
                    found = measure(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]))[0]
                digests = pa.array([hashlib.sha256(t).digest() for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [*(some.column(c) for c in keep), digests, *map(pa.array, found.T.copy())], [*keep, "digest", *MEASURES])

    own = docs.select(*keep, F.col("text").cast("binary").alias("_text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields[:-1])
    return own.mapInArrow(measured, f"{kinds}, digest binary, " + ", ".join(f"{m} long" for m in MEASURES))


def order_effects(names: str) -> list[tuple]:
    """What each order of filters does at each step to a document, by the set of filters that it fails (a bit each).

    Rows: set, order, step, the step's filter, and 0 or 1 for kept after the
    step, removed by it, failing but removed before, failing nothing else.
    """
    rows = []
    for fails in range(1 << len(names)):
        failed = {name for i, name in enumerate(names) if fails >> i & 1}
        for order in map("".join, permutations(names)):
            gone = False
            for step, name in enumerate(order, 1):
                here = name in failed
                rows.append((fails, order, step, name, int(not gone and not here), int(here and not gone), int(here and gone), int(failed == {name})))
                gone = gone or here
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, str], repeats: str, part: str = "lang") -> DataFrame:
    """Effect of every order of filters on every ``part`` of the documents (NULL: the empty string).

    ``filters`` maps one-letter names to SQL conditions on MEASURES under which
    a document fails; the further filter ``repeats`` fails texts that a smaller
    ``doc_id`` also has (a missing id is the smallest). ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; of repeated labels the greatest
    count. One row per part, order and step; an empty table gives none.
    """
    names = "".join([*filters, repeats])
    fails = sum((F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(filters.values())), F.lit(0))
    own = docs.select("doc_id", "text", F.coalesce(F.col(part), F.lit("")).alias("part"))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    judged = text_measures(own, ["doc_id", "part"]).select("doc_id", "part", "digest", fails.alias("fails"))
    kind = ["digest", "part", "fails", "good", "toxic"]
    rows = judged.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"]).groupBy(*kind, "doc_id").agg(F.count(F.lit(1)).alias("n"))
    # A text's rows shrink to one for each part and label, however many copies it has.
    kinds = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    least = F.min(F.struct("first.doc_id")).over(Window.partitionBy("digest"))
    kinds = kinds.withColumn("least", least)
    original = F.when(F.struct("first.doc_id").eqNullSafe(F.col("least")), F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct(F.col("fails"), original.alias("n")),
        F.struct((F.col("fails") + (1 << len(filters))).alias("fails"), (F.col("n") - original).alias("n")))
    counts = kinds.select("part", "good", "toxic", F.explode(split).alias("x")).groupBy("part", "x.fails").agg(
        F.sum("x.n").alias("n"), F.sum(F.col("x.n") * F.col("good").cast("int")).alias("good"),
        F.sum(F.col("x.n") * F.col("toxic").cast("int")).alias("toxic"))
    effects = docs.sparkSession.createDataFrame(
        order_effects(names), "fails int, filter_order string, step int, filter string, kept int, removed int, redundant int, alone int")

    def total(count: str, what: str, name: str):
        return F.sum(F.col(count) * F.col(what)).alias(name)

    # The effects are a fixed table of a few thousand rows.
    return counts.join(F.broadcast(effects), "fails").groupBy("part", "filter_order", "step", "filter").agg(
        total("n", "kept", "kept"), total("n", "removed", "removed"), total("n", "redundant", "redundant"), total("n", "alone", "unique_fails"),
        total("good", "removed", "good_lost"), total("toxic", "removed", "toxic_lost"),
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
