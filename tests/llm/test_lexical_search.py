"""Lexical search against scores worked out one by one."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from landfall.llm import lexical_search
from landfall.llm.lexical_search import Best, Block, benchmark_matches, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, query):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    number, length = len(counted), sum(n for _, _, n in counted)
    found = []
    weight = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * sum(t in c for _, c, _ in counted) + 1))) for t in set(terms(query))}
    for i, c, n in counted:
        m = 100 - 50 + (50 * n * number) // length
        score = sum(w * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m)) for t, w in weight.items() if t in c)
        if score > 0:
            found.append((-score, i is None, i or 0, i))
    return [(rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(found)[:50], 1)]


def check(rows, docs, queries):
    found = {}
    for r in rows:
        found.setdefault(r[0], []).append((r[1], r[2], r[3]))
    for item, text in queries:
        assert sorted(found.get(item, [])) == ranked(docs, text), item


@pytest.mark.parametrize("leaf", [1, 64])
def test_intervals_find_the_same_as_full_scoring(monkeypatch, leaf):
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", leaf)
    rng = np.random.default_rng(leaf)
    for docs in (1, 2, 3, 700):
        impact = rng.integers(0, 50, (docs, 9)) * (rng.random((docs, 9)) < 0.4)
        doc, term = np.nonzero(impact)
        block = Block(rng.integers(0, docs, docs), rng.random(docs) < 0.1, doc, term, impact[doc, term])
        for terms in ([0], [1, 2, 3], list(range(9))):
            best, every, total = Best(20), Best(20), impact[:, terms].sum(axis=1)
            block.search(np.array(terms), best)
            every.offer(total[total > 0], block.ids[total > 0], block.missing[total > 0])
            assert all((getattr(best, f) == getattr(every, f)).all() for f in ("score", "ids", "missing"))


def test_stored_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{source}/documents.parquet").collect()]
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{source}/benchmark.parquet").distinct().collect()]
    check(benchmark_matches(spark, source).collect(), docs, items)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 3)
    docs = [(k, "same copy of words") for k in range(300)] + [
        (5, "rare Word"), (5, "rare Word"), (None, "rare ÉTÉ"), (901, None), (902, ""), (903, "?! \x7f"), (904, "rare " * 50_000), (905, "İi été 7"),
    ]
    queries = [(1, "Same COPY"), (2, "RARE été"), (3, None), (4, "absent"), (None, "7 word"), (2, "RARE été")]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, item_id string")
    asked = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, doc_id int")
    check(best_documents(table, asked).collect(), docs, queries)
    assert best_documents(table.limit(0), asked).collect() == [] == best_documents(table, asked.limit(0)).collect()
