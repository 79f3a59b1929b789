"""Toxicity: labels of unseen texts, the offending sentence's place, and odd rows."""

import os
import random

from landfall.llm.toxicity import document_toxicity, judged, learn, sentences

PLAIN = ["river", "stone", "garden", "window", "letter", "summer", "bread", "music", "winter", "market"]
RUDE = ["grubnix", "flembol"]  # made-up insults for the test


def made_texts(n, seed):
    """Texts of plain sentences; every third one holds one made-up insult, whose sentence is given with it."""
    rng, rows = random.Random(seed), []
    for k in range(n):
        parts = [" ".join(rng.choices(PLAIN, k=rng.randint(3, 9))) for _ in range(rng.randint(1, 12))]
        bad = None
        if k % 3 == 0:
            at = rng.randrange(len(parts))
            parts[at] += " " + rng.choice(RUDE) + rng.choice(["", "s", "heit"])
            bad = parts[at]
        rows.append((k, ". ".join(parts) + ".", int(k % 3 == 0), bad))
    return rows


def test_unseen_texts_and_places(spark):
    names = "id long, text string, toxic int, bad string"
    model = learn(spark.createDataFrame(made_texts(400, 1), names))
    rows = spark.createDataFrame(made_texts(150, 2), names).select("*", judged(model, spark).alias("found")).collect()
    assert sum((r["found"]["score"] >= 0.3) == r["toxic"] for r in rows) >= 0.97 * len(rows)
    toxic = [r for r in rows if r["toxic"]]
    worst = [max(r["found"]["offending"], key=lambda s: s["score"], default=None) for r in toxic]
    placed = [w is not None and r["text"][w["start"] : w["end"]].strip() == r["bad"] for r, w in zip(toxic, worst)]
    assert sum(placed) >= 0.95 * len(placed)


def test_odd_texts(spark):
    names = "id long, text string, toxic int, score double"
    learned = learn(spark.createDataFrame([(i, t, x, 0.0) for i, t, x, _ in made_texts(90, 3)] + [(None, None, 1, None), (1, "", None, None)], names))
    odd = [(1, None), (1, ""), (None, " .!?\n"), (2, "İ grubnix. 123"), (3, "grubnix " * 50_000), (3, "😀 river")]
    table = spark.createDataFrame([(i, t, 9, 9.0) for i, t in odd], names)
    rows = table.select("text", judged(learned, spark).alias("found")).collect()
    assert len(rows) == len(odd) and all(0 <= r["found"]["score"] <= 1 for r in rows)
    assert all(r["found"]["score"] == 0 and r["found"]["offending"] == [] for r in rows if not r["text"] or not any(map(str.isalpha, r["text"])))
    assert table.limit(0).select(judged(learned, spark)).collect() == []
    one_label = learn(table.selectExpr("text", "1 AS toxic"))
    assert {r[0]["score"] for r in table.select(judged(one_label, spark)).collect()} == {0.0}
    nothing = learn(table.limit(0))
    assert {r[0]["score"] for r in table.select(judged(nothing, spark)).collect()} == {0.0}


def test_sentences_cover_every_word():
    text = "One two. Three\nfour! " + "word " * 120
    found = list(sentences(text))
    assert [text[a:b].split() for a, b, _ in found[:3]] == [["One", "two"], ["Three"], ["four"]]
    assert sum(len(text[a:b].split()) for a, b, _ in found) == 124


def test_stored_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = document_toxicity(spark, source).collect()
    assert len(rows) == spark.read.parquet(f"{source}/documents.parquet").count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
