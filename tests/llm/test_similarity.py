"""SimHash groups and vector searches against brute force, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from gapwatch.llm import norm_buckets, queries, simhash, vantage


def components(ids, linked) -> dict:
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def plain_fingerprint(text: str) -> int:
    import xxhash

    words = text.encode().lower().split()
    runs = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_long_texts_are_whole(monkeypatch):
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 7)
    for n in (0, 1, 2, 3, 6, 7, 8, 9, 14, 15, 16, 100):
        text = " ".join(f"W{i * i % 13}" for i in range(n))
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("crowded", [4096, 3])
def test_groups_match_brute_force(spark, crowded):
    rng = np.random.default_rng(5)
    words = [f"word{i}" for i in range(50)]
    texts = [None, "", " \t", "one", "two words"]
    for _ in range(6):
        base = rng.choice(words, 400).tolist()
        for _ in range(8):
            copy = list(base)
            copy[int(rng.integers(0, 400))] = "changed"
            texts.append(" ".join(copy))
        texts += [" ".join(base)] * 3
    docs = spark.createDataFrame([(100 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    prints = {100 - i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    expected = components(sorted(prints), lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 2)
    found = simhash.simhash_groups(docs, crowded=crowded).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == expected
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def vectors(spark, whole: bool):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(400, 8)) * rng.uniform(0.1, 3, (400, 1))
    rows = np.floor(rows * 8) if whole else rows
    rows[40:50] = rows[40]  # ties
    data = [(i, [float(x) for x in r], "x") for i, r in enumerate(rows)]
    data += [(900, None, "x"), (901, [], "x"), (902, [None] * 8, "x"), (903, [float("nan")] * 8, "x"), (904, [float("inf")] * 8, "x"), (None, data[0][1], "x")]
    return rows, spark.createDataFrame(data, "id long, vector array<double>, rank string")


def brute(rows: np.ndarray, query: int, k: int) -> list[int]:
    scores = rows @ rows[query]
    return [i for i in np.lexsort((np.arange(len(rows)), -scores)).tolist() if i != query][:k]


def test_norm_buckets_find_exactly_the_largest_products(spark):
    rows, table = vectors(spark, whole=True)
    found = norm_buckets.largest_products(table, table.where("id % 20 = 0"), k=7, bucket=16, steep=0.5).orderBy("query_id", "rank").collect()
    for query in range(0, 400, 20):
        own = [r for r in found if r.query_id == query]
        assert [r.id for r in own] == brute(rows, query, 7)
        assert [r.score for r in own] == (rows[brute(rows, query, 7)] @ rows[query]).tolist()
    assert norm_buckets.largest_products(table.limit(0), table.limit(0)).count() == 0


def test_integer_products_leave_out_vectors_that_are_not_finite(spark, scratch):
    rows = [(i, [-1.0 - i, -1.0]) for i in range(30)]
    odd = [(40, [float("nan"), 0.0]), (41, [float("inf"), 1.0]), (42, [float("-inf"), 1.0]), (43, [None, 1.0])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.largest_integer_products(spark, scratch).orderBy("query_id", "rank").collect()
    whole = 64 * np.array([v for _, v in rows])
    for query in (0, 20):
        best = brute(whole, query, 20)
        assert [(r.vec_id, r.score) for r in found if r.query_id == query] == [(i, whole[i] @ whole[query]) for i in best]
    assert {r.query_id for r in found} == {0, 20}


@pytest.mark.parametrize("factor, least", [(1.0, 1.0), (1.5, 0.9)])
def test_vantage_trees_reach_their_recall(spark, factor, least):
    rows, table = vectors(spark, whole=False)
    found = vantage.nearest_vectors(table, table.where("id % 20 = 0"), k=7, factor=factor, leaf=4).collect()
    hits = sum(len({r.id for r in found if r.query_id == q} & set(brute(rows, q, 7))) for q in range(0, 400, 20))
    assert hits >= least * 20 * 7
    assert all(np.isclose(r.score, rows[r.id] @ rows[r.query_id]) for r in found)
    assert vantage.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_equal_vectors_rank_by_id(spark):
    rng = np.random.default_rng(6)
    kinds = rng.normal(size=(9, 24))
    rows = [kinds[k] for k in rng.integers(0, 9, 300)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id long, vector array<double>")
    found = vantage.nearest_vectors(table, table.where("id % 20 = 0"), k=15, factor=1.0, leaf=7).collect()
    for q in range(0, 300, 20):
        scores = {}
        for i, v in enumerate(rows):
            total = 0.0
            for a, b in zip(rows[q].tolist(), v.tolist()):
                total += a * b
            scores[i] = total
        want = sorted((i for i in scores if i != q), key=lambda i: (-scores[i], i))[:15]
        assert [(r.id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == [(i, scores[i]) for i in want]
