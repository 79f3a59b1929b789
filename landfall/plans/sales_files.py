"""Sales files of a bucket, loaded into one typed table.

A sales file is UTF-8 text whose first line names the columns ``sale_id``,
``store``, ``sold_at`` and ``amount`` in any order. Everything else found under
the prefix is reported, and so is each line that does not convert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.object_loads import PREFIX, T2, bucket_events
from landfall.session import work_dir
from landfall.sources import objects

COLUMNS = ["amount", "sale_id", "sold_at", "store"]
WHOLE = r"^-?[0-9]+\z"
MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# The parts of the destination, each with the same columns.
SALES, BAD_LINES, BAD_FILES = "sales", "rejected_lines", "unreadable_files"


def _converted(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def load_sales(files: DataFrame, dest: str) -> DataFrame:
    """Write the sales in ``files`` (``object_key, body``) to ``dest``; returns the sales table.

    The folder has three parts, told apart by the column ``part``: ``sales``,
    ``rejected_lines`` (with the ``line``) and ``unreadable_files``. The files are
    read once for all three. Lines of white space alone are skipped.
    """
    spark = files.sparkSession
    text = F.when(F.is_valid_utf8(F.col("body").cast("string")), F.ltrim(F.col("body").cast("string"), F.lit("\ufeff")))
    cut = files.select("object_key", F.split(text, "\r?\n").alias("lines"))
    cut = cut.withColumn("header", F.split(F.get("lines", F.lit(0)), ","))
    readable = F.coalesce(F.sort_array("header") == F.array(*map(F.lit, COLUMNS)), F.lit(False))
    later = F.filter(F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1))), lambda line: line.rlike(r"\S"))
    lines = cut.select("object_key", "header", F.explode(F.when(readable, later).otherwise(F.array(F.lit(None)))).alias("line"))
    fields = F.from_csv("line", F.lit("a string, b string, c string, d string"), {"quote": '"', "escape": '"'})
    lines = lines.withColumn("fields", fields).withColumn("fields", F.array(*(f"fields.{c}" for c in "abcd")))

    def field(name: str) -> Column:
        return F.get("fields", (F.array_position("header", name) - 1).cast("int"))

    typed = lines.select(
        "object_key",
        _converted(field("sale_id"), WHOLE, "bigint").alias("sale_id"),
        field("store").alias("store"),
        _converted(field("sold_at"), MOMENT, "timestamp_ntz").alias("sold_at"),
        _converted(field("amount"), MONEY, "decimal(12,2)").alias("amount"),
        "line",
    )
    whole = F.col("sale_id").isNotNull() & F.col("store").isNotNull() & F.col("sold_at").isNotNull() & F.col("amount").isNotNull()
    part = F.when(F.col("line").isNull(), BAD_FILES).when(whole, SALES).otherwise(BAD_LINES)
    typed = typed.withColumn("part", part)
    typed.write.mode("overwrite").partitionBy("part").parquet(dest)
    return spark.read.schema(typed.schema).parquet(dest).where(F.col("part") == SALES).drop("line", "part")


def load_sales_prefix(spark: SparkSession, prefix: str, dest: str) -> DataFrame:
    """Load the sales files under a real ``prefix`` (such as ``s3a://bucket/sales``) into ``dest``."""
    files = objects.read_objects(objects.list_objects(spark, prefix))
    return load_sales(files.select(F.col("rel_path").alias("object_key"), F.col("content").alias("body")), dest)


def sales_files_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale in the files that the bucket holds on 2024-12-01."""
    events = bucket_events(spark, source_dir)
    bodies = objects.bucket_bodies(events, objects.bucket_state(events, T2, PREFIX), PREFIX)
    return load_sales(bodies, work_dir(spark, "sales_files_load"))
