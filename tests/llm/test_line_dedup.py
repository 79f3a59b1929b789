"""Line dedup against a comparison of every line with every earlier one."""

import random
import re

from landfall.llm.line_dedup import drop_repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def distance_at_most_one(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < 4 or max(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(rows):
    seen, out = [], []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        kept = []
        for line in (text or "").split("\n"):
            words = re.findall(r"[^\x20\x09-\x0d]+", line.translate(LOWER))
            if not words or not any(distance_at_most_one(words, s) for s in seen):
                kept.append(line)
            seen.append(words)
        out.append((doc_id, text and "\n".join(kept)))
    return sorted(out, key=str)


def test_lines_equal_those_of_a_full_comparison(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(60)}" for _ in range(n)] for n in (1, 2, 4, 5, 6, 8, 9, 10, 16, 17, 18, 33, 34, 60) for _ in range(3)]
    rows = [(None, "no id at all here now"), (500, None), (501, ""), (502, "\n\n \n"), (503, "No  ID at all\x0bhere now\n\nw"), (504, "x " * 30_000)]
    for doc_id in range(60):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randint(0, 1)] = [f"x{rng.randrange(99)}"] * rng.randint(0, 1)
                line = line or ["w"]
            lines.append(" ".join(line))
        rows.append((doc_id, "\n".join(lines)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, line int")
    found = drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "line", "lines_dropped"]
    assert sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str) == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c\nd"), (1, "a b c\nd"), (1, "A b c")], "doc_id long, text string")
    assert sorted(r["text"] for r in drop_repeated_lines(docs).collect()) in (["", "a b c\nd", "a b c\nd"], ["A b c", "d", "d"])
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_neighbourhoods_are_shuffled_once(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h"), (2, "a b c d e f g x"), (3, "a b c d e f g x\ni")], "doc_id long, text string")
    found = drop_repeated_lines(docs)
    assert sorted(r["text"] for r in found.collect()) == ["", "a b c d e f g h", "i"]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("MapInArrow") == 1 and plan.count("ReusedExchange") == 1, plan
