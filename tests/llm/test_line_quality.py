"""Line quality rules against plain Python over made-up and stored texts."""

import os
import re
from collections import Counter


from landfall.llm.line_quality import document_quality, judge_lines


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), failed


def test_counts_of_stored_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    rows = document_quality(spark, source).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:7] == counts(texts[r["doc_id"]]), r["doc_id"]
        assert not (r["base_failed"] and r["kept"])


def test_odd_texts_and_line_rules(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [
        (1, None, False, ""),
        (2, "", False, ""),
        (3, " \n\t\n", False, " \n\t\n"),
        (4, prose, True, prose),
        (5, prose + "\nHome | News | Sport | Contact\nAll rights reserved.", True, prose),
        (9, prose + "\nDialog invites design updates and cookie recipes from the catalog in print.", True, None),
        (10, prose + "\n本当ですか??はい、そうです。", True, None),
        (6, " ".join(f"word{i}!!" for i in range(80)), False, ""),
        (7, "a b c\x0bd a b c", False, "a b c\x0bd a b c"),
        (8, "x " * 200_000, False, "x " * 200_000),
    ]
    docs = spark.createDataFrame([r[:2] + ("kept",) for r in rows], "doc_id long, text string, n_words string")
    found = {r["doc_id"]: r for r in judge_lines(docs).select("doc_id", "n_words", "line_quality").collect()}
    for doc_id, text, kept, clean in rows:
        quality = found[doc_id]["line_quality"]
        assert found[doc_id]["n_words"] == "kept"
        assert (quality["kept"], quality["clean_text"]) == (kept, text if clean is None else clean)
        assert tuple(quality)[:6] == counts(text)
