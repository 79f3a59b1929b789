"""Prepare a training corpus from a folder's documents, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns a table that is
written as Parquet and read again for the next one. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import decontamination, language, mixing, ngram_join, token_files
from landfall.operators.joins import bounded_broadcast
from landfall.plans.common import table_path
from landfall.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labelled documents show."""
    return language.keep_known_languages(docs, spark.read.parquet(table_path(source_dir, "documents")))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group that shares at least 80 % of five-word shingles: one with the least id.

    Rows are told apart by id and text, so an id may repeat or be null. Texts without words are in no group.
    """
    row = F.xxhash64("doc_id", "text")
    groups = ngram_join.similar_components(docs.select(row.alias("row"), "text"), "row", width=5, percent=80)
    groups = groups.where("n_shingles > 0").groupBy("row").agg(F.first("component_id").alias("component"), F.count("*").alias("n")).checkpoint()
    others = groups.where("row <> component").select("row", "component")
    members = bounded_broadcast(others.unionByName(others.select(F.col("component").alias("row"), "component").distinct()))
    by_id = F.struct(F.isnull("doc_id"), "doc_id", "row")
    kept = docs.select("doc_id", row.alias("row")).join(members, "row").groupBy("component").agg(F.min_by("row", by_id).alias("kept"))
    spare = bounded_broadcast(members.join(kept, "component").where("row <> kept").select(F.col("row").alias("spare")))
    single = docs.join(spare, row == spare["spare"], "left_anti")

    repeated = bounded_broadcast(groups.where("n > 1").select(F.col("row").alias("repeated")))
    if repeated.isEmpty():
        return single
    once = single.withColumn("repeated_row", row).join(repeated, F.col("repeated_row") == F.col("repeated"), "left_semi")
    once = once.dropDuplicates(["repeated_row"]).drop("repeated_row")
    return single.join(repeated, row == repeated["repeated"], "left_anti").unionByName(once)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(source_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source up to its target weight; a document taken twice is there twice."""
    return mixing.take_mixture(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's place in them."""
    return token_files.stored_tokens(docs)


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed_sources),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table stays in the session's working folder."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
