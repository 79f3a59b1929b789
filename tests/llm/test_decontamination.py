"""Contained benchmark items against a comparison of every item with every document."""

import os
import re

from landfall.llm.decontamination import benchmark_leaks, contained_items, drop_contaminated


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(docs, items):
    held = {}
    for doc_id, text in docs:
        held.setdefault(doc_id, set()).update(shingles(text))
    wanted = {i: shingles(t) for i, t in items}
    return {(d, i) for d, a in held.items() for i, b in wanted.items() if b and len(a & b) >= 0.8 * len(b)}


def test_leaks_of_stored_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = [tuple(r) for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{source}/benchmark.parquet").select("item_id", "text").collect()]
    found = benchmark_leaks(spark, source).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected(docs, items) != set()


def test_changed_partial_and_odd_texts(spark):
    words = [f"item{i}" for i in range(60)]
    rows = [
        (1, "x y z " * 5000 + " ".join(words).upper() + ", and so on " * 9000),
        (2, " ".join(words[:52])),  # 48 of 56 shingles
        (3, " ".join(words[:40])),
        (4, None),
        (5, ""),
        (6, "! ! !"),
        (None, " ".join(words)),
    ]
    items = [(7, " ".join(words)), (8, None), (9, "too short"), (7, " ".join(words)), (10, "")]
    docs = spark.createDataFrame([r + (1,) for r in rows], "doc_id long, text string, item long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["found_shingles"]) for r in contained_items(docs, bench).collect()}
    assert found == {(1, 7, 56), (2, 7, 48), (None, 7, 56)}
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 4, 5, 6}
    assert contained_items(docs, bench.limit(0)).count() == 0 == contained_items(docs.limit(0), bench).count()


def test_items_with_repeated_or_no_id(spark):
    texts = [" ".join(f"{kind}{i}" for i in range(20)) for kind in "abc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (None, texts[2])], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["item_shingles"]) for r in contained_items(docs, bench).collect()}
    assert found == {(0, 1, 16), (1, 1, 16), (2, None, 16)}
    assert drop_contaminated(docs, bench).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    docs = [(1, "So, who wrote FAUST? They asked."), (2, "Faust, who wrote?"), (3, "他们问:中国的首都是哪里?没有人知道。"), (4, "中国的首都"), (5, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "中国的首都是哪里?"), (3, "首都"), (4, "?")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["item_shingles"]) for r in contained_items(docs, bench).collect()}
    assert found == {(1, 1, 1), (3, 2, 4), (3, 3, 1), (4, 3, 1)}


def test_only_rows_with_an_item_are_dropped(spark):
    item = " ".join(f"w{i}" for i in range(12))
    docs = [(1, f"before {item} after"), (1, "a clean text"), (None, item), (None, "clean without an id"), (2, "Paris is a city"), (3, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, "Paris"), (3, None)], "item_id long, text string")
    assert {r["text"] for r in drop_contaminated(docs, bench).collect()} == {"a clean text", "clean without an id", "Paris is a city", None}
