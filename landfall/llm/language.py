"""Language identification with unigram piece models summed over all segmentations.

The pieces are those of a fixed public vocabulary. Each language has its own
piece probabilities, and a word's probability in a language is the sum over
every way to cut it into pieces, found with the forward algorithm. Probabilities
are learned with expectation maximisation from a bounded sample of labelled
texts; texts of any length are scored whole.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.common import table_path
from landfall.session import ship_package

UNKNOWN = "und"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Labelled texts to learn from, for each language, about.
TEXTS_PER_LANGUAGE = 500
ROUNDS = 2
# Added to each piece's expected count, so that an unseen piece keeps some probability.
SMOOTHING = 0.01
# A text's score is the certainty that this many of its average words would give.
SCORED_WORDS = 10
# A longer run of letters counts as several words.
WORD_LETTERS = 40
LETTERS = re.compile(rf"[^\W\d_]{{1,{WORD_LETTERS}}}")
# Words whose scores each Python worker remembers.
CACHED_WORDS = 100_000


def load_vocabulary(path: str) -> dict[bytes, int]:
    """The pieces of a rank file (one base64 piece and its number a line), with their numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def words_of(text: str | None) -> Counter:
    """How often each lower-case run of letters occurs in the text."""
    words = Counter(LETTERS.findall(text.lower())) if text else Counter()
    for mixed in [w for w in words if not w.isalpha()]:  # numerals such as fractions count as word characters too
        n = words.pop(mixed)
        letters = "".join(filter(str.isalpha, mixed))
        if letters:
            words[letters] += n
    return words


class PieceNumbers:
    """Piece numbers looked up for whole arrays, by a 64-bit hash of the piece that grows from its last byte to its first.

    Pieces sit in a table by that hash; the few that collide there go to the next.
    """

    BITS = 20
    BASE = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: dict[bytes, int]) -> None:
        self.lengths = frozenset(map(len, pieces))
        packed = np.zeros(len(pieces), np.uint64)
        for k in range(1, max(self.lengths) + 1):
            long = [i for i, p in enumerate(pieces) if len(p) >= k]
            packed[long] = self.longer(packed[long], np.array([p[-k] for p in pieces if len(p) >= k], np.uint64))
        numbers = np.array(list(pieces.values()), np.int32)
        self.tables = []
        while len(packed):
            slots, first = np.unique(self._slots(packed, len(self.tables)), return_index=True)
            keys, values = np.zeros(1 << self.BITS, np.uint64), np.full(1 << self.BITS, -1, np.int32)
            keys[slots], values[slots] = packed[first], numbers[first]
            self.tables.append((keys, values))
            packed, numbers = np.delete(packed, first), np.delete(numbers, first)

    def longer(self, packed: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The hashes of pieces with one more ``byte`` in front."""
        return packed * self.BASE + byte + np.uint64(1)

    def _slots(self, packed: np.ndarray, table: int) -> np.ndarray:
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * table)
        return (packed * factor >> np.uint64(64 - self.BITS)).astype(np.int64)

    def __call__(self, packed: np.ndarray) -> np.ndarray:
        """The number of each piece, or -1."""
        found = np.full(len(packed), -1, np.int32)
        for at, (keys, values) in enumerate(self.tables):
            slots = self._slots(packed, at)
            hit = keys[slots] == packed
            found[hit] = values[slots[hit]]
        return found


class LanguageModel:
    """Piece probabilities by language: ``probability[piece number, language]``."""

    def __init__(self, languages: list[str], pieces: dict[bytes, int], probability: np.ndarray) -> None:
        self.languages, self.pieces, self.probability = languages, pieces, probability
        self._numbers = PieceNumbers(pieces)
        self._longest = max(self._numbers.lengths)
        # One more row, of zeros, for bytes that are no piece: number -1 finds it.
        self._chances = np.vstack([probability, np.zeros(len(languages))]).T.copy()
        self._place: dict[str, int] = {}
        self._scores = np.empty((0, len(languages)))

    def __reduce__(self):  # the lookup tables are built again where the model arrives
        return LanguageModel, (self.languages, self.pieces, self.probability.astype(np.float32))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probabilities of words, a row each, in every language and over all segmentations."""
        coded = [b" " + w.encode("utf-8", "surrogatepass") for w in words]
        size = np.array([len(c) for c in coded])
        result = np.empty((len(words), len(self.languages)))
        for n in np.unique(size).tolist():  # words of equal length go through the forward algorithm together
            these = np.flatnonzero(size == n)
            letters = np.frombuffer(b"".join(coded[i] for i in these), np.uint8).reshape(-1, n).T.astype(np.uint64)
            forward, scale = [np.ones((len(self.languages), len(these)))], 0.0
            for end in range(1, n + 1):
                packed, total = np.zeros(len(these), np.uint64), 0.0
                for k in range(1, min(end, self._longest) + 1):
                    packed = self._numbers.longer(packed, letters[end - k])
                    if k in self._numbers.lengths:
                        total = total + forward[-k] * self._chances[:, self._numbers(packed)]
                forward = [*forward[-self._longest :], total]
                if end % 8 == 0:  # keep long words from underflow
                    most = np.maximum.reduce(forward[-8:])
                    forward, scale = [f / most for f in forward], scale + np.log(most)
            result[these] = (np.log(np.maximum(forward[-1], 1e-300)) + scale).T
        return result

    def expected_pieces(self, words: list[str], counts: list[float], language: int) -> np.ndarray:
        """How often each piece is expected in ``words``, over all segmentations under one language."""
        total = np.zeros(len(self.probability))
        chance = self.probability[:, language].tolist()
        for word, n in zip(words, counts):
            data = b" " + word.encode("utf-8", "surrogatepass")
            cuts = [
                [(at, self.pieces[data[at:end]]) for at in range(max(0, end - self._longest), end) if data[at:end] in self.pieces]
                for end in range(1, len(data) + 1)
            ]
            forward, backward = [1.0] + [0.0] * len(data), [0.0] * len(data) + [1.0]
            for end, found in enumerate(cuts, 1):
                forward[end] = sum(forward[start] * chance[piece] for start, piece in found)
            if forward[-1] <= 1e-290:  # a word far longer than any real one tells nothing
                continue
            for end in range(len(data), 0, -1):
                for start, piece in cuts[end - 1]:
                    onward = chance[piece] * backward[end]
                    backward[start] += onward
                    total[piece] += n * forward[start] * onward / forward[-1]
        return total

    def _remember(self, words: list[str]) -> None:
        """Score the words that are not remembered yet."""
        new = [w for w in dict.fromkeys(words) if w not in self._place]
        if len(self._place) + len(new) > CACHED_WORDS:
            self._place, self._scores, new = {}, self._scores[:0], list(dict.fromkeys(words))
        if new:
            at = len(self._place)
            if at + len(new) > len(self._scores):
                room = np.empty((at + len(new) + CACHED_WORDS // 8, len(self.languages)))
                room[:at] = self._scores[:at]
                self._scores = room
            self._scores[at : at + len(new)] = self.word_scores(new)
            self._place.update(zip(new, range(at, at + len(new))))

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each whole text and a score from 0 to 1."""
        texts = iter(texts)
        while counted := [words_of(t) for t in islice(texts, 500)]:
            if self.languages:
                self._remember([w for words in counted for w in words])
            for words in counted:
                if not words or not self.languages:
                    yield UNKNOWN, 0.0
                    continue
                rows = np.fromiter((self._place[w] for w in words), np.int64, len(words))
                times = np.fromiter(words.values(), float, len(words))
                total = times @ self._scores[rows] * min(1.0, SCORED_WORDS / times.sum())
                likelihood = np.exp(total - total.max())
                best = int(total.argmax())
                yield self.languages[best], float(likelihood[best] / likelihood.sum())


def learn(labelled: DataFrame, pieces: dict[bytes, int], text_col: str = "text", lang_col: str = "lang",
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn piece probabilities from rows with a text and a language.

    About ``texts_per_language`` different texts are taken of each language, by a
    hash of the text, and used whole; a language with fewer gives all it has. Rows whose
    text or language is null are left out. Without usable rows the model knows
    no language and answers ``und``.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    usable = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    usable = usable.withColumn("hash", F.xxhash64("text"))
    languages = {r["lang"]: r["n"] for r in usable.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(languages)
    empty = np.full((max(pieces.values()) + 1, len(names)), 1.0 / len(pieces))
    model = LanguageModel(names, pieces, empty)
    if not names:
        return model
    share = F.create_map([x for k, n in languages.items() for x in (F.lit(k), F.lit(texts_per_language / n))])
    draw = F.pmod("hash", F.lit(1 << 30)) / float(1 << 30)

    @F.pandas_udf("array<struct<word:string,n:long>>")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"word": w, "n": n} for w, n in words_of(t).items()])

    drawn = usable.where(draw < share[F.col("lang")]).dropDuplicates(["lang", "hash"])
    sample = drawn.select("lang", F.inline(counted("text")))
    words = sample.groupBy("lang", "word").agg(F.sum("n").alias("n")).persist()
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, sums = shared.value, {}
            for batch in batches:
                for lang, rows in batch.groupby("lang"):
                    found = known.expected_pieces(rows["word"].tolist(), rows["n"].tolist(), known.languages.index(lang))
                    sums[lang] = sums.get(lang, 0) + found
            for lang, found in sums.items():
                used = np.flatnonzero(found)
                yield pd.DataFrame({"lang": lang, "piece": used, "n": found[used]})

        expected = words.mapInPandas(expect, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
        probability = np.full_like(empty, SMOOTHING)
        for row in expected.toLocalIterator():  # at most one row for each piece and language
            probability[row["piece"], names.index(row["lang"])] += row["n"]
        model = LanguageModel(names, pieces, probability / probability.sum(axis=0))
    words.unpersist()
    return model


def predicted(model: LanguageModel, spark: SparkSession, text_col: str = "text") -> Column:
    """A struct ``lang_pred, score`` for each text; ``und`` and 0 where the text is null or has no letter."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            yield pd.DataFrame(known.predict(texts), columns=["lang_pred", "score"])
            pa.default_memory_pool().release_unused()  # the worker lives on beside others

    return run(F.col(text_col))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _learned_from(docs: DataFrame, vocabulary: str | None) -> LanguageModel:
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return learn(docs.where(~F.coalesce(_held_out(), F.lit(False))), load_vocabulary(path))


def document_languages(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document, learned from those not held out.

    A quarter of the documents, by a checksum of their ids, is held out of the
    learning, so that comparing their labels with ``lang_pred`` measures accuracy.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    found = predicted(_learned_from(docs, vocabulary), spark)
    return docs.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def keep_known_languages(docs: DataFrame, labelled: DataFrame, vocabulary: str | None = None, least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text is in a language of ``labelled``, with at least ``least_score``.

    Rows keep their columns. A text that is null, has no letter or fits no
    language clearly better than the others is dropped.
    """
    found = predicted(_learned_from(labelled, vocabulary), docs.sparkSession)
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= least_score))
