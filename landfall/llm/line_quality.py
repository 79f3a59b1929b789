"""Line-first quality rules: bad lines go, and texts that lose too much go with them.

Everything is a column expression inside one pass over the documents, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.words import SPACES, let, windows, words
from landfall.plans.common import table_path

SYMBOLS = "#*$%&|<>"
# Characters that part the entries of a menu or a breadcrumb trail.
SEPARATORS = "|»›•·"
# Phrases of notices and page furniture, looked for in short lines only.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie policy", "uses cookies", "use cookies", "accept cookies",
    "all cookies", "copyright",
    "licensed under", "released under", "subscribe", "sign up", "log in", "read more", "click here", "share this",
)
WHOLE_PHRASES = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"
# Letters of scripts that put no spaces between words, which are about two letters long there.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
SHORT_LINE = 200
FEWEST_WORDS = 50


def repeated_window_words(items: Column, width: int = 3) -> Column:
    """How many words lie in a ``width``-word window that occurs more than once in the text, its first place included."""

    def neighbours(values: Column, then) -> Column:
        n = F.greatest(F.size(values) - 1, F.lit(0))
        return F.zip_with(F.slice(values, 1, n), F.slice(values, 2, n), then)

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.arrays_zip(hashes.alias("h"), F.sequence(F.lit(1), F.size(hashes)).alias("at")))
        twice = let(placed, lambda p: neighbours(p, lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"]))))
        places = F.sort_array(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))
        steps = let(places, lambda p: neighbours(p, lambda a, b: F.least(b - a, F.lit(width))))
        return F.aggregate(steps, F.lit(width), lambda total, step: total + step)

    hashes = F.transform(windows(items, width), lambda w: F.xxhash64(w))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)).cast("long")


def bad_line(line: Column) -> Column:
    """Whether a line breaks the punctuation, the navigation or the boilerplate rule.

    * punctuation: over a third of its words carry a run of two or more marks such as ``!!`` or ``***``;
    * navigation: it holds three or more separators of menu entries;
    * boilerplate: it is short and holds a phrase of notices or page furniture, as whole words.
    """
    marks = F.regexp_count(line, F.lit(r"[!?#*$%&|<>=+~^_]{2,}"))
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    separators = F.length(line) - F.length(F.translate(line, SEPARATORS, ""))
    phrase = F.lit(False)
    for text in BOILERPLATE:
        phrase = phrase | F.contains(F.lower(line), F.lit(text))
    phrase = phrase & F.regexp_like(F.lower(line), F.lit(WHOLE_PHRASES))
    marked = (marks * 3 > spaces + 1) & (marks * 3 > spaces + 1 + F.regexp_count(line, F.lit(UNSPACED)) / 2)
    return (separators >= 3) | ((F.length(line) <= SHORT_LINE) & phrase) | marked


def judge_lines(docs: DataFrame, text_col: str = "text", least_left: float = 0.5) -> DataFrame:
    """``docs`` with the struct ``line_quality``: counts, the verdict ``kept`` and the text without its bad lines.

    A text fails outright when it has fewer than ``FEWEST_WORDS`` words or when
    over half of them lie in repeated three-word windows. Otherwise it is kept if
    its good lines hold at least ``least_left`` of its characters. A null text
    counts as empty. Every other column stays as it is.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    good = F.filter(F.split(text, "\n"), lambda line: ~bad_line(line))
    bare = F.length(F.translate(text, SPACES, ""))
    counted = let(
        words(F.col(text_col)),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words")),
    )
    facts = let(
        F.struct(
            counted.alias("w"),
            bare.cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.array_join(good, "\n").alias("clean_text"),
        ),
        lambda f: F.struct(
            f["w"]["n_words"].alias("n_words"), f["word_chars"].alias("word_chars"), f["n_symbols"].alias("n_symbols"),
            f["n_dup_lines"].alias("n_dup_lines"), f["w"]["n_repeat_words"].alias("n_repeat_words"),
            ((f["w"]["n_words"] < FEWEST_WORDS) | (100 * f["w"]["n_repeat_words"] > 50 * f["w"]["n_words"])).alias("base_failed"),
            (F.length(F.translate(f["clean_text"], SPACES, "")) >= least_left * f["word_chars"]).alias("enough_left"),
            f["clean_text"].alias("clean_text"),
        ),
    )
    judged = let(facts, lambda f: f.withField("kept", ~f["base_failed"] & f["enough_left"]))
    return docs.withColumn("line_quality", judged)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line quality of every document: word, symbol and repetition counts, and whether the document is kept."""
    judged = judge_lines(spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *(F.col("line_quality")[name].alias(name) for name in names))
