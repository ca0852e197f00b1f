"""Token ids of whole texts, with every distinct word of a batch encoded once.

Meant for a byte-level BPE file that lower-cases, drops white space and marks
word ends with ``</w>``. White space never enters a token there, so texts may
be split at it, and each distinct word is encoded once and its ids copied to
all places where it stands.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES, WORDS_AT_ONCE = 6 << 20, 1 << 15


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_of_char() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, reversed."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with at most ``most`` bytes of text together (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
        pa.default_memory_pool().release_unused()  # workers stay alive between tasks


def spread(lengths: np.ndarray, starts: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Positions of all elements of the runs ``which``, one run after another."""
    n = lengths[which]
    ends = np.cumsum(n)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if max(total, int(starts.max(initial=0))) < 1 << 31 else np.int64
    at = np.arange(total, dtype=kind)
    at += np.repeat((starts[which] - (ends - n)).astype(kind), n)
    return at


class WordIds:
    """Ids of texts, equal to those of the ``tokenizers`` library.

    With ``specials_as_text`` the strings of special tokens are ordinary text.
    """

    # White space in which a text is split, and characters that need no
    # normalization but lower-casing: Latin letters and common punctuation.
    PLAIN = r"!-~¡-įı-ɏ‐-‧€"

    def __init__(self, path: str, specials_as_text: bool = False):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = specials_as_text
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.size = self.library.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        specials = [] if specials_as_text else [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.odd = regex.compile("|".join([rf"[^{self.PLAIN}]", *specials]))
        # Words are spelled with a space for the word-end mark. Merging by the
        # rank of the joined bytes gives the same ids as merging by pairs.
        byte = byte_of_char()

        def spelled(token: str) -> bytes:
            ended = token.endswith("</w>")
            return bytes(byte[c] for c in (token[:-4] if ended else token)) + b" " * ended

        tokens = [*byte, *(c + "</w>" for c in byte), *("".join(m if isinstance(m, list) else m.split(" ")) for m in merges)]
        ranks: dict[bytes, int] = {}
        ids = []
        for token in tokens:
            if ranks.setdefault(spelled(token), len(ids)) == len(ids):
                ids.append(vocabulary[token])
        self.id_of_rank = np.array(ids, self.dtype)
        self.line = ranks[b"\n"]
        self.merger = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.parts = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\s\p{L}\p{N}]+|\p{N}")

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words one after another, and how many each has."""
        odd = [i for i, w in enumerate(words) if self.odd.search(w)]
        strange = [words[i] for i in odd]
        for i in odd:
            words[i] = ""
        lines = self.parts.sub(r" \g<0> ", "\n".join(words).lower()).replace("\n", " \n") + " \n"
        ranks = np.array(self.merger.encode_ordinary(lines), np.int64)
        breaks = np.flatnonzero(ranks == self.line)
        counts = np.diff(breaks, prepend=-1) - 1
        ids = self.id_of_rank[np.delete(ranks, breaks)]
        if odd:
            found = [e.ids for e in self.library.encode_batch_fast(strange, add_special_tokens=False)]
            at = np.repeat((np.cumsum(counts) - counts)[odd], [len(f) for f in found])
            ids = np.insert(ids, at, np.concatenate([np.array(f, self.dtype) for f in found]))
            counts[odd] = [len(f) for f in found]
        return ids, counts

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each followed by ``end_id`` if given, and where each text ends.

        NULL counts as an empty text.
        """
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        which = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        words = coded.dictionary
        parts = [self._words(words[at:at + WORDS_AT_ONCE].to_pylist()) for at in range(0, len(words), WORDS_AT_ONCE)]
        ids, counts = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, self.dtype), np.zeros(0, np.int64))
        ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        if end_id is not None:
            which = np.insert(which, ends, len(counts))
            ends = ends + np.arange(1, len(ends) + 1)
            ids, counts = np.append(ids, self.dtype.type(end_id)), np.append(counts, 1)
        total = np.concatenate([[0], np.cumsum(counts[which])])
        return ids[spread(counts, np.cumsum(counts) - counts, which)], total[ends]
