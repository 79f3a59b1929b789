"""Allow or block URLs: listed rules first, then logistic regression on character n-grams.

The regression sees hashed three-character windows of host and path. It learns
from a small table of labelled URLs by gradient descent; each step sums the
gradient with one aggregate, and only the weights, of fixed number, reach the driver.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.words import CAPITALS, SMALL, let, windows
from landfall.plans.common import table_path
from landfall.session import ensure_checkpoint_dir

# Verdicts by host and path; a rule holds for subdomains and for paths that begin with its own.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
BUCKETS = 4096
STEPS, RATE = 25, 4.0
# URLs that a model learns from, about.
LABELLED_URLS = 2000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    found = [F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2)]
    return F.translate(found[0], CAPITALS, SMALL), found[1]


def deciding_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest of ``rules`` that fits, as the struct ``verdict, rule``; null if none does."""
    decided = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + prefix))
        decided = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(decided)
    return decided


def features(host: Column, path: Column) -> Column:
    """Numbers of the buckets that the URL's character windows fall in, each once."""

    def hashed(text: Column, part: str) -> Column:
        characters = F.split(F.concat(F.lit("^"), F.lower(text), F.lit("$")), "")
        return F.transform(windows(characters, 3), lambda w: F.pmod(F.xxhash64(w, F.lit(part)), F.lit(BUCKETS)).cast("int"))

    return F.array_distinct(F.concat(hashed(host, "host"), hashed(path, "path")))


def _chance(found: Column, weights: list[float]) -> Column:
    """Probability of ``block`` under ``weights``, whose last one is the constant."""
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    total = F.aggregate(found, F.lit(0.0), lambda sum_, bucket: sum_ + F.get(table, bucket))
    return 1 / (1 + F.exp(-(total / F.sqrt(F.greatest(F.size(found), F.lit(1))) + F.lit(weights[-1]))))


def learn_weights(labelled: DataFrame) -> list[float]:
    """Weights for ``_chance`` from rows ``url, verdict``; rows with a null are left out.

    Without rows every weight is 0, and every URL is as likely blocked as not.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = labelled.where("url IS NOT NULL AND verdict IS NOT NULL").select(
        features(*host_and_path(F.col("url"))).alias("found"), (F.col("verdict") == "block").cast("double").alias("blocked")
    ).checkpoint()
    n, weights = rows.count(), [0.0] * (BUCKETS + 1)
    for _ in range(STEPS if n else 0):
        error = rows.select("found", (F.col("blocked") - _chance(F.col("found"), weights)).alias("error"))
        each = F.explode(F.concat("found", F.array(F.lit(BUCKETS)))).alias("bucket")
        share = F.when(F.col("bucket") < BUCKETS, F.col("error") / F.sqrt("size")).otherwise(F.col("error"))
        slope = error.select("error", F.greatest(F.size("found"), F.lit(1)).alias("size"), each).groupBy("bucket").agg(F.sum(share).alias("slope"))
        for bucket, total in slope.collect():  # BUCKETS + 1 rows at most
            weights[bucket] += RATE * total / n
    return [w if math.isfinite(w) else 0.0 for w in weights]


def judge_urls(pages: DataFrame, weights: list[float], url_col: str = "url", rules=RULES) -> DataFrame:
    """``pages`` with the struct ``judged``: ``host, path, rule, verdict`` and ``score``, the model's chance of ``block``.

    The verdict is that of the longest fitting rule, else the model's: ``block``
    above a half. A null URL has an empty host and path and gets a verdict too.
    """
    host, path = host_and_path(F.col(url_col))
    parts = F.struct(host.alias("host"), path.alias("path"))

    def judge(p: Column) -> Column:
        return let(
            F.struct(deciding_rule(p["host"], p["path"], rules).alias("by"), _chance(features(p["host"], p["path"]), weights).alias("score")),
            lambda j: F.struct(
                p["host"].alias("host"), p["path"].alias("path"), j["by"]["rule"].alias("rule"),
                F.coalesce(j["by"]["verdict"], F.when(j["score"] > 0.5, "block").otherwise("allow")).alias("verdict"),
                j["score"].alias("score"),
            ),
        )

    return pages.withColumn("judged", let(parts, judge))


def page_verdicts(spark: SparkSession, source_dir: str, labelled_urls: int = LABELLED_URLS) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every page.

    The labelled table is drawn from the URLs that the rules decide, about
    ``labelled_urls`` of them by a hash of the URL, so the model carries the
    rules' leaning over to hosts and paths they don't name.
    """
    pages = spark.read.parquet(table_path(source_dir, "pages")).select("page_id", "url")
    ruled = pages.select("url", deciding_rule(*host_and_path(F.col("url")))["verdict"].alias("verdict")).where("verdict IS NOT NULL")
    share = min(1.0, labelled_urls / max(1, ruled.count()))
    drawn = F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < share * (1 << 30)
    weights = learn_weights(ruled.where(drawn))
    return judge_urls(pages, weights).select("page_id", "judged.*")
