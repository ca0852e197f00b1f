"""The corpus pipeline on a small folder: what each stage decides shows in the next one's rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from gapwatch.llm.tables import marked


def test_stages_take_effect(spark, scratch):
    rows = [(i, " ".join(f"w{(i * 31 + j * j) % 997}" for j in range(80)), "en", "s", 1) for i in range(40)]
    rows += [(100, rows[0][1], "en", "s", 1), (101, "made up token = 'abcdefgh' here", None, None, None), (102, None, "en", "s", 0), (103, "", "en", "s", 0)]
    rows += [rows[7], rows[7], (None, "a text without id", "en", "s", 17), (None, "a text without id", "en", "s", 17)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, scratch)
        assert docs.columns == columns
    found = docs.collect()
    kept = {r.doc_id: r.text for r in found}
    assert len(found) == len(kept) and kept.pop(None) == "a text without id"
    assert sorted(kept) == [*range(40), 101, 102]
    assert kept[101] == "made up token = '[SECRET]' here" and kept[5] == rows[5][1]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {*kept, None}


def test_marked_rows_hold_all_ids(spark):
    rows = spark.range(50_000).withColumnRenamed("id", "doc_id")
    ids = rows.where("doc_id % 7 = 3")
    found = {r.doc_id for r in marked(rows, ids, "doc_id", "maybe").where("maybe").collect()}
    assert {r.doc_id for r in ids.collect()} <= found and len(found) < 7_500
    assert marked(rows, ids.limit(0), "doc_id", "maybe").where(F.col("maybe")).count() == 0
