"""Filter audit, Merkle manifest and removal of repeats against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from gapwatch.llm import filter_audit, queries, repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"


def made_up_documents(seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    passages = [" ".join(rng.choices(vocabulary, k=k)) for k in (34, 35, 36, 60, 200)]
    texts = [None, "", " ", "one", "a " * 90, "b " * 34, "b\t" * 33 + "c", " ".join(vocabulary), " wide space " * 20]
    for i in range(160):
        words = rng.choices(vocabulary, k=rng.choice((5, 40, 130)))
        if i % 3 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passages[i % 5].split(" ")
        if i % 7 == 0:
            words = [w.upper() for w in words]
        if i % 11 == 0:
            words.append("#5&")
        texts.append(" ".join(words))
    near = texts[-1].split(" ")
    texts += [texts[-1], texts[-1], " ".join(near[:20] + ["changed"] + near[20:]), " ".join(near[3:]), None]
    return [(i * 3 - 9, t, ("en", "de", None, "", "é")[i % 7 % 5], None if i % 5 == 0 else "s", None if i % 6 == 0 else i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("audits"))
    rows = made_up_documents()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(os.path.join(path, "documents.parquet"))
    marks = [(r[0], None if i % 9 == 0 else i % 2, i % 4 == 1) for i, r in enumerate(rows) if i % 3]
    spark.createDataFrame([(a, b, int(c)) for a, b, c in marks], "doc_id long, quality int, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    return path, rows, marks


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_filter_interactions(spark, folder):
    path, rows, marks = folder
    good, toxic = {a for a, b, _ in marks if b == 1}, {a for a, _, c in marks if c}
    first, fails = {}, {}
    for i, t, *_ in sorted(rows):
        w = words_of(t)
        own = {"A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * len(re.findall("[A-Z]", t or "")) > 10 * len(t or ""), "D": bool(re.search("[#$%&*|]", t or ""))}
        fails[i] = {k for k, v in own.items() if v} | ({"E"} if (t or "") in first else set())
        first.setdefault(t or "", i)
    want = {}
    for part in {r[2] or "" for r in rows}:
        ids, shapley = [r[0] for r in rows if (r[2] or "") == part], Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                redundant = sum(name in fails[i] for i in ids if i not in left)
                left -= gone
                shapley[name] += len(gone)
                want[part, order, step] = [name, len(left), len(gone), redundant, sum(fails[i] == {name} for i in ids), len(gone & good), len(gone & toxic)]
        for (p, _, _), row in want.items():
            if p == part:
                row.append(shapley[row[0]])
    found = queries.filter_interactions(spark, path)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = found.collect()
    assert len(found) == len(want) and {tuple(r)[:3]: list(r)[3:] for r in found} == {k: v[1:] for k, v in want.items()}


def test_long_and_colliding_texts_are_measured_alike(monkeypatch):
    text = " ".join(t or "" for _, t, *_ in made_up_documents()).encode()
    w = text.split()
    want = [len(w), sum(65 <= b <= 90 for b in text), len(text.decode()), sum(b in b"#$%&*|" for b in text), len(set(w))]
    assert filter_audit.measure_long(text).tolist() == want
    assert filter_audit.measure_long(text, 100).tolist() == want
    # With one hash for all words, only the comparison of their bytes tells them apart.
    monkeypatch.setattr(filter_audit, "_powers", lambda n: (np.zeros(n + 1, np.uint64),) * 2)
    assert filter_audit.measure_long(text[:3000]).tolist()[4] == len(set(text[:3000].split()))


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(places):
            run = nodes[p - p % 2:p - p % 2 + 2]
            paths[i].append(("".join(run[:p % 2]), "".join(run[p % 2 + 1:])))
        nodes, places = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [p // 2 for p in places]
    return nodes[0], paths


def plain_proofs(rows: list[tuple]) -> dict[int, tuple]:
    def leaf(i, text, lang, source, n):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))

    parts = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        parts[r[2]].append(r[:5])
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: plain_tree([leaf(*r) for r in parts[p]]) for p in names}
    root, upper = plain_tree([trees[p][0] for p in names])
    out = {}
    for p, above in zip(names, upper):
        for r, path in zip(parts[p], trees[p][1]):
            path, tampered = path + above, zlib.crc32(str(r[0]).encode()) % 7 == 0 and r[4] is not None
            at = leaf(*r[:4], r[4] + tampered if tampered else r[4])
            for left, right in path:
                at = digest(left, at, right)
            out[r[0]] = (leaf(*r), trees[p][0], root, digest(*itertools.chain(*path)), at, at == root)
    return out


def test_merkle_proofs(spark, folder):
    path, rows, _ = folder
    found = {r[0]: tuple(r)[1:] for r in queries.merkle_proofs(spark, path).collect()}
    assert found == plain_proofs(rows) and {f[-1] for f in found.values()} == {True, False}


def test_merkle_trees_of_many_blocks(spark, scratch):
    rows = [(i, str(i), "en" if i % 300 else "de", None, 1, "x") for i in range(2821)] + [(9000, "", "one", None, 1, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(scratch + "/documents.parquet")
    found = {r[0]: tuple(r)[1:] for r in queries.merkle_proofs(spark, scratch).collect()}
    assert found == plain_proofs(rows)


def plain_removal(rows: list[tuple], window: int = 35) -> dict[int, tuple]:
    seen = Counter(tuple(w[i:i + window]) for _, t, *_ in rows for w in [words_of(t)] for i in range(len(w) - window + 1))
    out = {}
    for i, t, *_ in rows:
        w, gone = words_of(t), set()
        for at in range(len(w) - window + 1):
            if seen[tuple(w[at:at + window])] > 1:
                gone.update(range(at, at + window))
        out[i] = len(w), len(gone), digest(" ".join(x for at, x in enumerate(w) if at not in gone))
    return out


def test_texts_without_repeats(spark, folder):
    path, rows, _ = folder
    found = {r[0]: tuple(r)[1:] for r in queries.texts_without_repeats(spark, path).collect()}
    want = plain_removal(rows)
    assert found == want and 20 < sum(n > 0 for _, n, _ in want.values()) < 120


def test_random_repeats_of_few_words(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("ab", (9, 1), k=rng.randint(0, 150))), None, None, None, None) for i in range(150)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: (r.n_words, r.n_removed, digest(r.kept)) for r in repeats.drop_repeats(docs).collect()}
    assert found == plain_removal(rows)


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(none, marks, queries.FILTERS, "E").count() == 0
    assert repeats.drop_repeats(none).count() == 0
    leaves = none.selectExpr("doc_id", "lang part", "text leaf")
    assert queries.merkle.manifest(leaves).count() == 0
    text = " ".join(f"w{i}" for i in range(50))
    odd = spark.createDataFrame([(None, text, "en", None, None, None), (None, text, "en", None, None, None), (None, text[::-1], None, None, None, None), (4, text, "en", None, None, None)], SCHEMA)
    assert sorted(r.n_removed for r in repeats.drop_repeats(odd).collect()) == [0, 50, 50, 50]
    first = filter_audit.audit_filters(odd, marks, queries.FILTERS, "E").where("part = 'en' AND filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed) == (2, 1)
    assert queries.merkle.manifest(odd.selectExpr("doc_id", "lang part", "sha2(text, 256) leaf")).count() == 4
