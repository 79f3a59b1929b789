"""The corpus pipeline: each stage's decisions take effect on the next."""

import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline


def test_stages_filter_and_keep_columns(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-2]:
        docs = stage(spark, docs, source).checkpoint()
        assert docs.columns == columns, name
        kept.append(docs.count())
    lettered = spark.read.parquet(f"{source}/documents.parquet").where(F.col("text").rlike(r"\p{L}")).count()
    assert kept[1] >= 0.99 * lettered and kept[1] <= lettered
    assert kept[1] > kept[2] > kept[3] > 0.4 * kept[0]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    copied, other, third = (" ".join(f"{kind}{i}" for i in range(60)) for kind in "abc")
    rows = [(4, copied), (4, copied), (2, copied + " end"), (2, other), (7, third), (7, third), (None, third), (None, "a text without id"), (9, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(2, copied + " end"), (2, other), (7, third), (None, "a text without id"), (9, "")]
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_run_returns_token_places(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = sorted(corpus_pipeline.run(spark, source).collect(), key=lambda r: r["start"])
    assert rows and rows[0]["start"] == 0
    assert all(a["start"] + a["n_tokens"] == b["start"] and a["doc_id"] <= b["doc_id"] for a, b in zip(rows, rows[1:]))


def test_every_stage_takes_an_empty_table(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, source).count() == 0, name
