"""The n-gram join against a comparison of all pairs."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import ngram_join, shingles as word_shingles
from landfall.llm.ngram_join import keys_needed, set_keys, similar_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def expected(rows, percent=90, width=3):
    sets = [shingles(text, width) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in set(group)}
    return sorted((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))


def made_up_documents(seed):
    """Texts made up for the test: families of copies with a few words changed."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "ONE"), (905, "one two"), (906, "\xa0"), (907, "One  two\x0b")]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([3, 5, 12, 40, 90, 250]))
        for _ in range(rng.randint(1, 12)):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), " ".join(text)))
    return rows


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(1, 60), 100, 300, 1500]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**64, n, np.uint64))
            gone = rng.integers(0, max(1, n * (100 - percent) // 100) + 1)
            b = np.unique(np.concatenate([a[rng.permutation(len(a))[gone:]], rng.integers(0, 2**64, rng.integers(0, gone + 1), np.uint64)]))
            both = len(np.intersect1d(a, b))
            if 0 < len(b) and 100 * both >= percent * (len(a) + len(b) - both) and both < max(len(a), len(b)):
                assert len(np.intersect1d(set_keys(a, percent), set_keys(b, percent)))


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_the_keys_they_need(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(2, 60), 100, 300, 1500]:
        for _ in range(10):
            a = np.unique(rng.integers(0, 2**64, n, np.uint64))
            b = a[rng.permutation(n)[n * (100 - percent) // 100 :]]
            b.sort()
            if len(b) < n:
                both = len(np.intersect1d(set_keys(a, percent), set_keys(b, percent)))
                assert both >= max(keys_needed(a, percent), keys_needed(b, percent))


def test_half_equal_texts_are_not_compared(spark, monkeypatch):
    rng, compared, sets = random.Random(1), [], ngram_join._sets
    monkeypatch.setattr(ngram_join, "_sets", lambda texts, width, ids: compared.append(ids.count()) or sets(texts, width, ids))
    # Ten pairs of texts made up for the test, each with 280 words in common.
    common = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(280)) for _ in range(10)]
    rows = [(i, common[i // 2] + " " + " ".join(f"w{rng.randrange(10**9)}" for _ in range(280))) for i in range(20)]
    found = similar_components(spark.createDataFrame(rows, "doc_id long, text string"), width=5, percent=80).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(i, i) for i in range(20)}
    assert compared == [0]


def test_unrelated_sets_do_not_meet():
    rng = np.random.default_rng(0)
    keys = [set_keys(np.unique(rng.integers(0, 2**64, n, np.uint64)), 80) for n in rng.integers(5, 200, 4000)]
    assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys))


@pytest.mark.parametrize("cell,width,percent", [(1 << 18, 3, 90), (300, 3, 90), (300, 5, 80)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, cell, width, percent):
    monkeypatch.setattr(ngram_join, "CELL_SHINGLES", cell)  # small cells make every family span several
    rows = made_up_documents(cell)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, vertex string, key int")
    found = similar_components(docs, width=width, percent=percent).collect()
    assert sorted(map(tuple, found)) == expected(rows, percent, width)


def test_texts_without_id_link(spark):
    words = [f"w{i}" for i in range(80)]
    rows = [(5, " ".join(words[:76])), (None, " ".join(words[:79])), (3, " ".join(words[3:])), (None, "another text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in similar_components(docs, percent=94).collect()}
    assert found == {(5, 74, 3), (None, 77, 3), (3, 75, 3), (None, 3, None)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_components(docs).collect() == []


def test_shingles_take_little_memory_beside_the_texts():
    texts = pa.array([" ".join(map(str, range(i, i + 100))) for i in range(16_000)])
    word_shingles.powers.cache_clear()
    tracemalloc.start()
    assert sum(map(len, word_shingles.shingle_sets(texts, 3))) == 16_000 * 98
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000


def test_unused_memory_is_given_back_behind_each_group_of_texts(monkeypatch):
    given_back = []

    class Pool:
        def release_unused(self):
            given_back.append(True)

    monkeypatch.setattr(word_shingles.pa, "default_memory_pool", Pool)
    groups = list(word_shingles.text_groups(pa.array(["one two", "three", "four five six"]), 8))
    assert len(groups) > 1 and len(given_back) == len(groups)
