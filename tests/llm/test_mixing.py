"""Mixing sources: targets against step-by-step resharing, and how near the mix comes to them."""

import os
import re
from collections import defaultdict

from pyspark.sql import functions as F

from landfall.llm.mixing import mixture, source_mixture, take_mixture


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Give by weight, stop full sources, and reshare their excess until none is above its limit."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        left, by = total - sum(full.values()), sum(weight[s] for s in open_)
        given = {s: left * weight[s] / by for s in open_}
        over = [s for s in open_ if given[s] > most * sizes[s]]
        if not over:
            return full | given
        full |= {s: most * sizes[s] for s in over}


def check(rows, docs):
    """``rows`` of the mix against ``docs``: id to (source, words)."""
    assert {r["doc_id"] for r in rows} == set(docs) and len(rows) == len(docs)
    sizes, taken, largest, found = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in rows:
        source, size = docs[r["doc_id"]]
        assert r["size"] == size and r["taken"] <= 2 * size
        sizes[source] += size
        taken[source] += r["taken"]
        largest[source] = max(largest[source], size)
        found[source] = r["target"], r["source_size"]
    for source, target in targets(sizes).items():
        assert found[source][1] == sizes[source]
        assert abs(found[source][0] - target) < 1e-6 * (1 + target)
        assert abs(taken[source] - target) <= largest[source]


def test_mix_of_stored_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    stored = spark.read.parquet(f"{source}/documents.parquet").collect()
    docs = {r["doc_id"]: (r["source"], len(re.findall(r"[^\x20\x09-\x0d]+", r["text"] or ""))) for r in stored}
    rows = source_mixture(spark, source).collect()
    check(rows, docs)
    assert sorted(rows) == sorted(source_mixture(spark, source).collect())


def test_hot_null_and_empty_sources(spark):
    docs = {i: (["big", "a", None, "", "none"][min(i % 40, 4) if i % 40 < 4 else 0], i % 9 + 1) for i in range(2000)}
    docs |= {5000: ("none", 0), 5001: ("one", 1000)}
    rows = [(i, None if n == 0 else "w " * n, s, "x") for i, (s, n) in docs.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, number string")
    mixed = mixture(table).collect()
    check(mixed, docs)
    taken = take_mixture(table)
    assert taken.columns == table.columns
    copies = {r["doc_id"]: r["n"] for r in taken.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert all(copies.get(r["doc_id"], 0) * r["size"] == r["taken"] for r in mixed)
    assert mixture(table.limit(0)).count() == 0 == take_mixture(table.limit(0)).count()
