"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.word_ids import WordIds, text_slices, tokenizer_file

SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


def first_fit_decreasing(lengths: np.ndarray, size: int) -> np.ndarray:
    """Bin of every item: longest first, each into the first bin with room.

    A tournament tree holds the free room of all bins, each inner node the
    larger of its two children, so the first fitting bin is found by one walk
    from the root.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [size] * (2 * leaves)
    bins = np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item] = node - leaves
        room[node] -= need
        while node > 1:
            node //= 2
            better = max(room[2 * node], room[2 * node + 1])
            if room[node] == better:
                break
            room[node] = better
    return bins


def _cut(parts: list[tuple], length: int) -> tuple[list[tuple], list[tuple]]:
    """The first ``length`` tokens of some (item, start, length) parts, and the rest."""
    taken = []
    while length:
        item, start, n = parts[0]
        use = min(n, length)
        taken.append((item, start, use))
        parts = parts[1:] if use == n else [(item, start + use, n - use), *parts[1:]]
        length -= use
    return taken, parts


def pack_group(lengths: np.ndarray, size: int, least_gap: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, start, length) parts that hold every token of a group once.

    After first-fit decreasing, the emptiest sequences are cut up to fill gaps
    of ``least_gap`` tokens or more in the others; what is left of the last
    one becomes sequences whose lengths are powers of two, which need no padding.
    """
    sequences: dict[int, list[tuple]] = {}
    for item, b in enumerate(first_fit_decreasing(lengths, size).tolist()):
        sequences.setdefault(b, []).append((item, 0, int(lengths[item])))
    by_fill = sorted(([sum(p[2] for p in parts), parts] for parts in sequences.values()), key=lambda s: s[0])
    gaps = sum(size - fill for fill, _ in by_fill if size - fill >= least_gap)
    out, tail, at = [], [], 0
    while at < len(by_fill) and size - by_fill[at][0] >= least_gap:
        fill, parts = by_fill[at]
        gaps -= size - fill
        at += 1
        for other in by_fill[at:]:
            free = size - other[0]
            if free < least_gap or not parts:
                break
            moved, parts = _cut(parts, min(free, fill))
            n = sum(p[2] for p in moved)
            other[1].extend(moved)
            other[0] += n
            fill -= n
            gaps -= n
        if parts:
            tail = parts
            break
        by_fill[at:] = sorted(by_fill[at:], key=lambda s: s[0])
    out = [parts for _, parts in by_fill[at:]]
    left = sum(p[2] for p in tail)
    while left:
        n = 1 << (left.bit_length() - 1)
        taken, tail = _cut(tail, n)
        out.append(taken)
        left -= n
    return out


def _packer(path: str, end_id: int, size: int, group_documents: int, least_gap: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words = WordIds(path)
        next_id = TaskContext.get().partitionId() << 40
        out: list[tuple] = []
        held = 0
        group: list[tuple] = []  # (doc_id, start, tokens of the document, its last ids)

        def rows() -> pa.RecordBatch:
            nonlocal out, held
            columns = list(zip(*out))
            kinds = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 2
            names = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
            out, held = [], 0
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        def add(doc, start, tokens, ids, sequence, offset) -> None:
            nonlocal held
            out.append((doc, start, len(ids), tokens, ids.astype("<u4").tobytes(), sequence, offset))
            held += 4 * len(ids) + 64

        def close() -> None:
            nonlocal next_id
            lengths = np.array([len(g[3]) for g in group], np.int64)
            for parts in pack_group(lengths, size, least_gap):
                offset = 0
                for item, start, n in parts:
                    doc, first, tokens, ids = group[item]
                    add(doc, first + start, tokens, ids[start:start + n], next_id, offset)
                    offset += n
                next_id += 1
            group.clear()

        for batch in batches:
            for some in text_slices(batch):
                flat, ends = words.encode(some.column("text"), end_id)
                begin = 0
                for doc, end in zip(some.column("doc_id").to_pylist(), ends.tolist()):
                    ids, begin = flat[begin:end], end
                    whole = len(ids) - len(ids) % size
                    for start in range(0, whole, size):
                        add(doc, start, len(ids), ids[start:start + size], next_id, 0)
                        next_id += 1
                    if len(ids) > whole:
                        group.append((doc, whole, len(ids), ids[whole:].copy()))
                    if len(group) == group_documents:
                        close()
                    if held > 16 << 20:
                        yield rows()
        if group:
            close()
        if out:
            yield rows()

    return pack


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, size: int = 4096,
    group_documents: int = 4096, least_gap: int = 64, seed: int = 17,
) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens with little padding.

    Each document (``doc_id``, ``text``; NULL text is empty) becomes its token
    ids and ``end_id``. Documents are dealt at random and packed independently
    in groups of ``group_documents``: stretches of ``size`` tokens fill a
    sequence each, the rest goes by first-fit decreasing. A repeated row is
    packed as often as it occurs; an empty table gives no rows.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned
    32-bit), ``sequence_id`` and ``offset`` in that sequence.
    """
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    dealt = (
        docs.select("doc_id", "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("_deal"))
        .repartition("_deal").sortWithinPartitions("_deal").select("doc_id", "text")
    )
    return dealt.mapInArrow(_packer(path, end_id, size, group_documents, least_gap), SCHEMA)
