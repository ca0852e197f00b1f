"""Byte-pair encoding of whole texts, and decoding, from a public vocabulary file."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gapwatch.llm.word_ids import byte_of_char, spread, text_slices, tokenizer_file

# How the vocabulary's texts are cut into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"


class BytePairs:
    """Encoder and decoder for one byte-level vocabulary; special tokens in a text get their own ids."""

    def __init__(self, path: str, memo_words: int = 400_000):
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        byte = byte_of_char()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelled = {i: bytes(byte[c] for c in t) for t, i in vocabulary.items() if t not in self.special}
        spelled |= {i: t.encode() for t, i in self.special.items()}
        self.strings = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.large_binary())
        self.of_byte = [vocabulary[c] for c, _ in sorted(byte.items(), key=lambda x: x[1])]
        self.pairs = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.pairs[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self.words = regex.compile(WORDS)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # A space before a visible character always starts a word, so texts are
        # cut there unless one of these stands in them.
        self.uncut = r" (\s|[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)"
        self.uncut = "|".join([self.uncut, *(regex.escape(t, special_only=True) for t in self.special)])
        self.memo: dict[str, list[int]] = {}
        self.memo_words = memo_words

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: apply the merge of lowest rank, leftmost first, until none is left.

        Symbols form a doubly linked list; a heap holds candidate merges. An
        entry whose symbols have changed since it was pushed is stale and skipped.
        """
        symbols = [self.of_byte[b] for b in word]
        n, pairs = len(symbols), self.pairs
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*pairs[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in pairs]
        heapq.heapify(heap)
        while heap:
            _, merged, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := pairs.get((merged, symbols[k])):
                    heapq.heappush(heap, (*found, i, merged, symbols[k]))
            h = before[i]
            if h >= 0 and (found := pairs.get((symbols[h], merged))):
                heapq.heappush(heap, (*found, h, symbols[h], merged))
        return [s for s in symbols if s >= 0]

    def _chunk(self, text: str) -> list[int]:
        ids: list[int] = []
        for word in self.words.findall(text):
            known = self.memo.get(word)
            if known is None:
                known = self.merge(word.encode())
                if len(word) <= 64 and len(self.memo) < self.memo_words:
                    self.memo[word] = known
            ids += known
        return ids

    def _whole(self, text: str) -> list[int]:
        parts = self.specials.split(text) if self.specials else [text]
        return [i for part in parts for i in ([self.special[part]] if part in self.special else self._chunk(part))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text ends. NULL counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        whole = np.flatnonzero(pc.match_substring_regex(texts, self.uncut).to_numpy(zero_copy_only=False))
        plain = texts
        if len(whole):
            mask = np.zeros(len(texts), bool)
            mask[whole] = True
            plain = pc.if_else(pa.array(mask), "", texts)
        # Each distinct piece between spaces is encoded once as it stands at the
        # start of a text and once with the space before it, if it occurs so.
        split = pc.split_pattern(plain, " ")
        coded = split.flatten().dictionary_encode()
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        which = 2 * coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
        which[offsets[:-1]] -= 1
        used = np.zeros(2 * len(coded.dictionary), bool)
        used[which] = True
        pieces = coded.dictionary.to_pylist()
        runs = [self._chunk(" " + pieces[u >> 1] if u & 1 else pieces[u >> 1]) for u in np.flatnonzero(used).tolist()]
        runs += [self._whole(texts[i].as_py()) for i in whole.tolist()]
        which = (np.cumsum(used) - 1)[which]
        which[offsets[whole]] = np.arange(len(runs) - len(whole), len(runs))
        counts = np.array([len(r) for r in runs], np.int64)
        flat = np.fromiter((i for r in runs for i in r), np.int32, int(counts.sum()))
        total = np.concatenate([[0], np.cumsum(counts[which])])
        return flat[spread(counts, np.cumsum(counts) - counts, which)], total[offsets[1:]]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts whose ids end at ``ends``: their vocabulary strings joined; broken UTF-8 becomes U+FFFD."""
        strings = self.strings.take(pa.array(ids))
        at = np.frombuffer(strings.buffers()[1], np.int64, len(ids) + 1)
        data = strings.buffers()[2]
        view = memoryview(data) if data is not None else memoryview(b"")
        cuts = at[np.concatenate([[0], ends])].tolist()
        return [bytes(view[a:b]).decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def encode_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit) and
    ``decoded``. NULL and empty texts have no ids and decode to an empty text;
    repeated rows stay; an empty table gives no rows.
    """
    path = vocabulary or tokenizer_file("byte_bpe_50k.json")

    def both(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(path)
        for batch in batches:
            for some in text_slices(batch):
                ids, ends = pairs.encode(some.column("text"))
                offsets = pa.py_buffer(np.append([0], 4 * ends).astype("<i4"))
                packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), packed, pa.array(pairs.decode(ids, ends), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(both, "doc_id long, ids binary, decoded string")
