import os

from pyspark.sql import functions as F

from landfall.functions.paths import last_versions, partition_path, partition_value, render_template, version_range
from landfall.operators.joins import bounded_broadcast


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_bounded_broadcast_marks_only_small_frames(spark):
    big = spark.range(0, 2000).withColumnRenamed("id", "k")
    small = bounded_broadcast(spark.range(0, 10).withColumnRenamed("id", "k"), max_rows=10)
    large = bounded_broadcast(spark.range(0, 11).withColumnRenamed("id", "k"), max_rows=10)
    assert "BroadcastHashJoin" in _plan(big.join(small, "k"))
    assert big.join(large, "k").count() == 11


def test_templates_ranges_and_paths(spark):
    df = spark.createDataFrame([("f-1", 999)], "feed_code string, version bigint")
    row = df.select(
        render_template("https://h/{feed_code}/static/{version}/x.zip", feed_code="feed_code", version="version").alias("u"),
        version_range(998, 1001).alias("r"),
        last_versions(F.col("version"), 3).alias("w"),
        partition_path("s3://b/root/", F.col("feed_code"), F.col("version")).alias("p"),
    ).first()
    assert row.u == "https://h/f-1/static/999/x.zip"
    assert row.r == [998, 999, 1000, 1001]
    assert row.w == [997, 998, 999]
    assert row.p == "s3://b/root/f-1/999"
    assert df.select(partition_value(F.lit("a/b/2024-06-01/x.csv"), 2)).first()[0] == "2024-06-01"


def test_file_uris_in_every_spelling(scratch):
    from landfall import fs

    fs.write_bytes(f"file:{scratch}/a/x.txt", b"1")
    assert fs.read_bytes(f"file://{scratch}/a/x.txt") == b"1"
    assert fs.list_files(scratch) == [("a/x.txt", 1, fs.list_files(scratch)[0][2])]


def test_bounded_broadcast_also_bounds_bytes(spark):
    wide = spark.range(0, 50).selectExpr("id AS k", "repeat('x', 10) AS pad")
    from landfall.operators.joins import row_size_estimate

    per_row = row_size_estimate(wide)
    big = spark.range(0, 2000).withColumnRenamed("id", "k")
    def hinted(df) -> bool:
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert not hinted(bounded_broadcast(wide, max_rows=1000, max_bytes=per_row * 10))
    small = bounded_broadcast(wide, max_rows=1000, max_bytes=per_row * 100)
    assert hinted(small)
    assert "BroadcastHashJoin" in _plan(big.join(small, "k"))


def test_the_library_stands_alone():
    import subprocess
    import sys

    code = """
import importlib, pkgutil, sys
import landfall
for module in pkgutil.walk_packages(landfall.__path__, "landfall."):
    importlib.import_module(module.name)
assert not any(name == "__spark_entry__" or name.startswith("_checks") for name in sys.modules)
"""
    subprocess.run([sys.executable, "-c", code], check=True, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
