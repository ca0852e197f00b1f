"""Packing, token files, separator scans and byte pairs against the tokenizers library, on made-up texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gapwatch.llm import byte_pairs, packing, separators, token_files
from gapwatch.llm.word_ids import tokenizer_file

TEXTS = [
    None, "", " ", "  lead and  double ", "don't 'should \"'s x's", "héllo Wörld, ÉCOLE!", "a<|endoftext|>b <|startoftext|>",
    "日本語 テスト 한국어", "tab\tno-break space \x1cz\u0085y\n new", "emoji 😀😀 123 4.5 ²½ ª", "same text", "same text",
    "one two three " * 3000, "a" * 5000, "İstanbul Σίσυφος é",
]
SCHEMA = "doc_id long, text string, ids string, start int, length int, _deal int"


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with columns whose names clash with those of the operators."""
    rows = [(i, t, "x", 1, 2, 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def word_ids(end: int) -> dict[int, list[int]]:
    known = library("word_bpe_49k.json")
    return {i: [*known.encode(t or "", add_special_tokens=False).ids, end] for i, t in enumerate(TEXTS)}


def test_packed_pieces_hold_every_token_once(docs, empty):
    pieces = packing.pack_documents(docs, size=512, group_documents=8).collect()
    for doc, ids in word_ids(2).items():
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert [t for p in own for t in np.frombuffer(p.ids, "<u4").tolist()] == ids
        assert all(p.doc_tokens == len(ids) and p.length * 4 == len(p.ids) for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 512
    assert packing.pack_documents(empty).count() == 0


def test_first_fit_decreasing_matches_plain_search():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 300):
        lengths = rng.integers(1, 101, n)
        room, expected = [], np.zeros(n, int)
        for item in np.argsort(-lengths, kind="stable"):
            b = next((b for b, r in enumerate(room) if r >= lengths[item]), len(room))
            if b == len(room):
                room.append(100)
            room[b] -= lengths[item]
            expected[item] = b
        assert packing.first_fit_decreasing(lengths, 100).tolist() == expected.tolist()


def test_packing_leaves_little_padding():
    lengths = np.random.default_rng(4).integers(1, 4097, 500)
    fills = [sum(p[2] for p in parts) for parts in packing.pack_group(lengths, 4096, 64)]
    assert sum(fills) == lengths.sum()
    padding = sum(4096 - f for f in fills if f & (f - 1))
    assert padding < 0.02 * lengths.sum()


@pytest.mark.parametrize("width", [1, 3, 8, 13, 16, 17, 32])
def test_bit_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 20_003)
    counts = np.array([0, 3, 20_000])
    segment = token_files.Segment(memoryview(token_files.write_segment(0, 0, [5, None, 7], counts, ids, width) + b"\n"))
    assert segment.ids().tolist() == ids.tolist() and segment.doc_ids() == [5, None, 7]
    assert segment.ids(8190, 16_400).tolist() == ids[8190:16_400].tolist()


def test_token_files_round_trip(spark, docs, empty, scratch):
    token_files.write_token_files(docs, os.path.join(scratch, "some"), segment_ids=4000)
    back = {r.doc_id: r for r in token_files.read_token_files(spark, os.path.join(scratch, "some")).withColumn("crc", F.crc32("ids")).collect()}
    start = 0
    for doc, ids in word_ids(1).items():
        assert (back[doc].start, back[doc].n_tokens, back[doc].crc) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(back) == len(TEXTS)
    token_files.write_token_files(empty, os.path.join(scratch, "none"))
    assert token_files.read_token_files(spark, os.path.join(scratch, "none")).count() == 0


def test_separator_counts_match_the_library(docs, empty, scratch):
    known = library("word_bpe_49k.json")
    known.encode_special_tokens = True
    counted = separators.document_token_counts(docs, os.path.join(scratch, "flat"), 49407).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {
        i: len(known.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert separators.document_token_counts(empty, os.path.join(scratch, "none"), 49407).count() == 0


def test_documents_run_on_across_files(spark, scratch):
    stream = np.array([7, 7, 9, 9, 7, 7, 7, 7, 9, 7], "<u2")  # 9 ends a document
    for i, (a, b) in enumerate([(0, 2), (2, 5), (5, 7), (7, 10)]):
        stream[a:b].tofile(os.path.join(scratch, f"part-{i + 8}"))  # part-10 follows part-9
    found = separators.count_flat_tokens(spark, scratch, 9).orderBy("start", "n_tokens").collect()
    assert [(r.number, r.start, r.n_tokens) for r in found] == [(0, 0, 2), (1, 3, 0), (2, 4, 4), (None, 9, 1)]


def test_byte_pairs_match_the_library(docs, empty):
    known = library("byte_bpe_50k.json")
    for r in byte_pairs.encode_decode(docs).collect():
        ids = known.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == known.decode(ids, skip_special_tokens=False) == (TEXTS[r.doc_id] or "")
    assert byte_pairs.encode_decode(empty).count() == 0
