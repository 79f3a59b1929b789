"""Language identification: word scores against all segmentations, and accuracy on held-out documents."""

import math
import os

import numpy as np

from landfall.llm.language import LanguageModel, document_languages, keep_known_languages, learn, words_of


def every_cut(data, chance):
    """Summed probability of all ways to cut ``data``, by recursion."""
    if not data:
        return 1.0
    return sum(chance[data[:k]] * every_cut(data[k:], chance) for k in range(1, len(data) + 1) if data[:k] in chance)


def test_scores_sum_over_all_segmentations():
    pieces = {p: i for i, p in enumerate([b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" abab", b"abababababa"])}
    rng = np.random.default_rng(1)
    model = LanguageModel(["x", "y"], pieces, rng.dirichlet(np.ones(len(pieces)), 2).T)
    for word in ["a", "b", "ab", "abab", "babba", "aabbabab", "abababababababab"]:
        for k in range(2):
            expected = every_cut(b" " + word.encode(), {p: model.probability[i, k] for p, i in pieces.items()})
            assert math.isclose(model.word_scores([word, "a"])[0, k], math.log(expected), rel_tol=1e-9)


def test_words():
    assert words_of(None) == words_of("12 _ ½ ²!") == {}
    assert words_of("Ab ab, é½x 3d") == {"ab": 2, "éx": 1, "d": 1}
    assert sum(words_of("q" * 100).values()) == 3


def test_copies_count_once_in_learning(spark):
    texts = {"x": ["aab aa", "aba aaa", "aa ba"], "y": ["bba bb", "bab bbb", "bb ab"]}
    rows = [(t, lang) for lang, own in texts.items() for k, t in enumerate(own) for _ in range(3000 if k == 0 else 1)]
    pieces = {b" ": 0, b"a": 1, b"b": 2}
    model = learn(spark.createDataFrame(rows, "text string, lang string"), pieces, texts_per_language=3)
    once = learn(spark.createDataFrame([(t, lang) for lang, own in texts.items() for t in own], "text string, lang string"), pieces)
    assert np.allclose(model.probability, once.probability)
    assert [lang for lang, _ in model.predict(["aaaa", "bbbb"])] == ["x", "y"]


def test_held_out_accuracy_and_odd_texts(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    labels = {r["doc_id"]: (r["lang"], r["text"]) for r in docs.collect()}
    rows = document_languages(spark, source).collect()
    assert len(rows) == len(labels)
    held = [(r["lang_pred"], labels[r["doc_id"]][0]) for r in rows if r["held_out"] and labels[r["doc_id"]][0] and words_of(labels[r["doc_id"]][1])]
    assert len(held) > 100 and sum(a == b for a, b in held) >= 0.97 * len(held)
    assert all((r["lang_pred"] == "und") == (not words_of(labels[r["doc_id"]][1])) and 0 <= r["score"] <= 1 for r in rows)

    odd = spark.createDataFrame([(1, None, "s"), (2, "", "s"), (3, "42 !", "s"), (4, "the and of that " * 20_000, "s")], "doc_id long, text string, score string")
    kept = keep_known_languages(odd, docs)
    assert kept.columns == odd.columns and [r["doc_id"] for r in kept.collect()] == [4]
    assert keep_known_languages(odd, docs.limit(0)).count() == 0
