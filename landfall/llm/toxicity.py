"""Toxicity of texts from scored sentences, learned from labels of whole texts.

A text is a bag of sentences, and only the bag has a label. Each sentence gets a
chance of being toxic from its words; the text is toxic unless every sentence is
clean (noisy-or). Gradient steps on the labels of texts therefore teach the
scores of sentences, which then show where a text offends.

A word counts through itself and its beginnings, so that inflected and joined
forms of a word share what was learned.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import bounded_broadcast
from landfall.plans.common import table_path
from landfall.session import ship_package

# Labelled texts to learn from, about.
LABELLED_TEXTS = 6000
# Tasks that share the learning sample, which has the bounded size above.
LEARNING_TASKS = 8
FEATURES = 1 << 17
BEGINNINGS = (3, 4, 5, 7)
# A feature that fewer learning texts hold keeps no weight.
LEAST_TEXTS = 5
STEPS, RATE, SHRINK = 60, 0.1, 0.3
# Chance that a text was labelled toxic though none of its sentences is.
LABEL_NOISE = 0.05
TOXIC = 0.3
SENTENCE = re.compile(r"[^.!?。！？\n]+")
WORD = re.compile(r"[^\W\d_]+")
# A longer run without an end mark counts as several sentences.
SENTENCE_WORDS = 50
# Words whose weights each Python worker remembers.
CACHED_WORDS = 200_000


def sentences(text: str | None) -> Iterator[tuple[int, int, set[str]]]:
    """Start, end and distinct lower-case words of each sentence with a word; whole texts of any length."""
    for found in SENTENCE.finditer(text or ""):
        words = WORD.findall(found[0].lower())
        if len(words) > SENTENCE_WORDS:
            placed = list(WORD.finditer(text, found.start(), found.end()))
            for k in range(0, len(placed), SENTENCE_WORDS):
                part = placed[k : k + SENTENCE_WORDS]
                yield part[0].start(), part[-1].end(), {w[0].lower() for w in part}
        elif words:
            yield found.start(), found.end(), set(words)


@lru_cache(maxsize=CACHED_WORDS)
def word_features(word: str) -> tuple[int, ...]:
    """Numbers of the word's features: itself, then its beginnings; ``FEATURES`` stands for a missing one."""
    parts = [word + "$", *(word[:k] if len(word) >= k else None for k in BEGINNINGS)]
    return tuple(FEATURES if p is None else crc32(p.encode("utf-8", "surrogatepass")) % FEATURES for p in parts)


class _WordWeights(dict):
    """Weights by word, worked out when a word is first asked for."""

    def __init__(self, weights: np.ndarray) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        total = self[word] = float(self.weights[list(word_features(word))].sum())
        return total


class ToxicityModel:
    """Weights of word features; the last two are 0, for missing features, and the constant of every sentence."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        self._words = _WordWeights(weights)

    def __reduce__(self):
        return ToxicityModel, (self.weights,)

    def judge(self, text: str | None) -> tuple[float, list[dict]]:
        """Chance that a text is toxic, and its offending sentences with their places and chances."""
        clean, offending = 0.0, []
        for start, end, words in sentences(text):
            z = sum(map(self._words.__getitem__, words), self.weights[-1])
            if z > -12:
                clean -= max(z, 0.0) + math.log1p(math.exp(-abs(z)))
                chance = 1 / (1 + math.exp(-max(z, -500.0)))
                if chance >= TOXIC / 2:
                    offending.append({"start": start, "end": end, "score": chance})
        return -math.expm1(clean), offending


def _packed(rows: DataFrame) -> DataFrame:
    """Columns ``toxic, text`` as one row of arrays for each task: sentences of texts, words of sentences, features of words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number: dict[str, int] = {}
        toxic, owner, sizes, words = [], [], [], []
        for batch in batches:
            for label, text in zip(batch["toxic"], batch["text"]):
                for _, _, found in sentences(text):
                    owner.append(len(toxic))
                    sizes.append(len(found))
                    words.extend(number.setdefault(w, len(number)) for w in sorted(found))
                toxic.append(label)
        parts = [np.array(x, np.int32) for x in (toxic, owner, sizes, words, [word_features(w) for w in number])]
        if toxic:
            yield pd.DataFrame([[p.tobytes() for p in parts]], columns=["toxic", "owner", "sizes", "words", "features"])

    return rows.mapInPandas(run, "toxic binary, owner binary, sizes binary, words binary, features binary")


def _summed(packs: DataFrame, measure, parts: int = 1) -> np.ndarray:
    """The sum over all packs of ``measure(toxic, owner, sizes, words, features)``: ``parts`` rows of ``FEATURES + 2`` values."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                toxic, owner, sizes, words, features = (np.frombuffer(p, np.int32) for p in row)
                found = measure(toxic, owner, sizes, words, features.reshape(-1, 1 + len(BEGINNINGS)))
                yield pd.DataFrame({"part": [found.astype(np.float32).tobytes()]})

    # LEARNING_TASKS rows of fixed size.
    total = np.zeros(parts * (FEATURES + 2))
    for row in packs.mapInPandas(run, "part binary").collect():
        total += np.frombuffer(row["part"], np.float32)
    return total.reshape(parts, -1)


def _texts_with_features(toxic, owner, sizes, words, features):
    """How many toxic and clean texts hold each feature; the last place counts the texts."""
    text = np.repeat(owner, sizes).astype(np.int64)
    held = np.unique(np.unique(text * len(features) + words))
    text, words = held // len(features), held % len(features)
    pairs = np.unique(text[:, None] * (FEATURES + 1) + features[words])
    text, feature = pairs // (FEATURES + 1), pairs % (FEATURES + 1)
    counts = [np.bincount(feature, toxic[text] == k, FEATURES + 2) for k in (1, 0)]
    for k, total in enumerate(counts):
        total[-2], total[-1] = 0, (toxic == 1 - k).sum()
    return np.stack(counts)


def _slope(weights: np.ndarray):
    """The gradient of the labels' log likelihood at ``weights``."""

    def measure(toxic, owner, sizes, words, features):
        sentence = np.repeat(np.arange(len(sizes)), sizes)
        z = np.bincount(sentence, weights[features].sum(axis=1)[words], len(sizes)) + weights[-1]
        unclean = np.bincount(owner, np.logaddexp(0, z), len(toxic))
        clean = np.exp(-unclean)
        pull = np.where(toxic == 1, (1 - LABEL_NOISE) * clean / (1 - (1 - LABEL_NOISE) * clean), -1.0)
        slope = pull[owner] / (1 + np.exp(-np.clip(z, -500, 500)))
        by_word = np.bincount(words, slope[sentence], len(features))
        total = np.bincount(features.ravel(), np.repeat(by_word, features.shape[1]), FEATURES + 2)
        total[-2], total[-1] = 0, slope.sum()
        return total

    return measure


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", labelled_texts: int = LABELLED_TEXTS) -> ToxicityModel:
    """Learn from rows with a text and a label, 1 for toxic and 0 for clean.

    About ``labelled_texts`` rows are taken, by a hash of the text, and used
    whole. Rows whose text or label is null are left out. Unless both labels
    occur the model finds every text clean, with a score of 0.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(label_col).cast("int").alias("toxic"), F.col(text_col).alias("text")).where("toxic IN (0, 1) AND text IS NOT NULL")
    share = min(1.0, labelled_texts / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).repartition(LEARNING_TASKS)
    packs = _packed(drawn).persist()
    weights = np.zeros(FEATURES + 2)
    weights[-1] = -math.inf
    toxic, clean = _summed(packs, _texts_with_features, 2)
    if toxic[-1] and clean[-1]:
        seen = toxic + clean
        kept = seen >= LEAST_TEXTS
        # Start from how much likelier toxic texts hold a feature, trusted more the more texts do.
        odds = np.log((toxic + 0.5) / (toxic[-1] + 1)) - np.log((clean + 0.5) / (clean[-1] + 1))
        weights = np.where(kept, 0.3 * odds * seen / (seen + 10), 0.0)
        kept[-2], weights[-2], weights[-1] = False, 0.0, -6.0
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, STEPS + 1):
            slope = _summed(packs, _slope(weights.astype(np.float32)))[0]
            slope[:-1] -= SHRINK * weights[:-1]
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            change = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
            weights = weights + RATE * change * kept
    packs.unpersist()
    return ToxicityModel(weights.astype(np.float32))


def judged(model: ToxicityModel, spark: SparkSession, text_col: str = "text") -> Column:
    """A struct ``score, offending`` for each text: its chance of being toxic, and the sentences behind it.

    ``offending`` lists ``start, end, score`` in code points, end excluded. A
    text that is null or has no words scores 0 and lists none.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, offending array<struct<start:int,end:int,score:double>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            yield pd.DataFrame(map(known.judge, texts), columns=["score", "offending"])

    return run(F.col(text_col))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted, offending`` for every document, learned from labels of those not held out.

    A quarter of the documents, by a checksum of their ids, is held out of the
    learning, so that comparing their labels with ``predicted`` measures accuracy.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(source_dir, "labels")).select("doc_id", "toxic").where(~held_out & F.col("toxic").isNotNull())
    share = min(1.0, LABELLED_TEXTS / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    model = learn(docs.join(bounded_broadcast(drawn), "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), judged(model, spark).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC).cast("int").alias("predicted"), "found.offending"
    )
