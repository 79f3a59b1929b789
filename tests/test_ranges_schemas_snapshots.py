"""Range-split reads, databases with schemas, several sources in one run, listings and published snapshots."""

import os

import pytest
from oracle import assert_matches_sql, data_dir

from landfall import fs
from landfall.plans import exports, object_loads, schema_loads
from landfall.sinks import snapshots
from landfall.sources.database import SourceDatabase, plan_ranges, range_report, read_query, read_ranges, read_table
from landfall.sources.objects import list_objects


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["exports.jdbc_range_split_report", "object_loads.snapshot_version_publish"])
def test_matches_reference_sql(spark, job, scale):
    module, name = job.split(".")
    module = {"exports": exports, "object_loads": object_loads}[module]
    assert_matches_sql(getattr(module, name)(spark, data_dir(scale)), getattr(module, name.upper() + "_SQL"), data_dir(scale))


def test_ranges_keep_every_row(spark):
    table = spark.createDataFrame([(v, i) for i, v in enumerate([None, -3, -3, 0, 4, 12, 12, 12, None])], "k long, n int")
    ranges = plan_ranges(table, "k", 4)
    assert [(r.low, r.high) for r in ranges] == [(-3, 1), (1, 5), (5, 9), (9, 13)]
    read = sorted((r["range_no"], r["n"]) for r in read_ranges(table, "k", ranges).collect())
    assert read == [(1, 0), (1, 1), (1, 2), (1, 3), (1, 8), (2, 4), (4, 5), (4, 6), (4, 7)]
    assert sorted(map(tuple, range_report(table, "k", 4).collect())) == [(1, -3, 1, 5, 5), (2, 1, 5, 1, 1), (3, 5, 9, 0, 0), (4, 9, 13, 3, 3)]
    assert range_report(table.limit(0), "k", 4).collect() == []
    assert [r["rows_read"] for r in range_report(table.where("k IS NULL"), "k", 4).collect()] == [2]


def test_schemas_and_sources_stay_apart(spark, scratch):
    for path, n in {"a/sales": 3, "b/sales": 5, "b/stores": 0}.items():
        spark.range(n).write.parquet(f"{scratch}/db/{path}.parquet")
    db = SourceDatabase("parquet", f"{scratch}/db")
    for _ in range(2):
        rows = schema_loads.load_schemas(spark, db, f"{scratch}/lake").collect()
        assert sorted(map(tuple, rows)) == [("a", "sales", "a_sales", 3, 1), ("b", "sales", "b_sales", 5, 1), ("b", "stores", "b_stores", 0, 1)]
        assert spark.read.parquet(f"{scratch}/lake/b_sales").count() == 5

    spark.range(2).write.parquet(f"{scratch}/db/a_b/c.parquet")
    spark.range(2).write.parquet(f"{scratch}/db/a/b_c.parquet")
    with pytest.raises(ValueError, match="a_b_c"):
        schema_loads.load_schemas(spark, db, f"{scratch}/other")

    fs.write_bytes(f"{scratch}/db/b/broken.parquet", b"not a table")
    sources = {("x", "one"): SourceDatabase("parquet", f"{scratch}/db/a"), ("y", "two"): SourceDatabase("parquet", f"{scratch}/db/b")}
    configs = spark.createDataFrame(
        [("c1", "x", "one", ["SALES ", "gone", "sales"]), ("c2", "y", "two", ["sales", "broken"]), ("c3", "x", "two", ["sales"]), ("c4", "x", "one", [])],
        exports.CONFIG_SCHEMA,
    )
    rows = exports.export_from_sources(configs, sources, f"{scratch}/out", "2024-06-30").collect()
    assert sorted(map(tuple, rows)) == [
        ("c1", "gone", "unknown_table", None), ("c1", "sales", "exported", 3),
        ("c2", "broken", "failed", None), ("c2", "sales", "exported", 5), ("c3", "sales", "unknown_source", None),
    ]
    assert spark.read.csv(f"{scratch}/out/config_driven/x__one/2024-06-30__sales.csv", header=True).count() == 3


def test_queries_leave_the_callers_views(spark, scratch):
    spark.range(7).write.parquet(f"{scratch}/t.parquet")
    spark.range(1).createOrReplaceTempView("t")
    db = SourceDatabase("parquet", scratch)
    assert read_query(spark, db, "SELECT * FROM t").count() == 7 == read_table(spark, db, "t").count()
    assert spark.table("t").count() == 1


def test_listing_and_prefix_snapshots(spark, scratch):
    source, root = f"{scratch}/in", f"{scratch}/out"
    files = {"a.txt": b"1", "_x/.hidden": b"", "d/e/f/g h.bin": b"\xff\x00"}
    for name, data in files.items():
        fs.write_bytes(f"{source}/{name}", data)
    fs.make_dirs(f"{source}/empty")
    assert {r["rel_path"]: r["length"] for r in list_objects(spark, source).collect()} == {k: len(v) for k, v in files.items()}
    assert list_objects(spark, f"{scratch}/none").collect() == []

    assert object_loads.publish_prefix(spark, source, root, "2024-01")
    fs.write_bytes(f"{source}/a.txt", b"22")
    os.remove(f"{source}/_x/.hidden")
    # A stopped run leaves files and a manifest without a pointer.
    fs.write_bytes(f"{root}/files/2024-02-stopped/a.txt", b"half")
    assert snapshots.published(root) == ["2024-01"]
    assert object_loads.publish_prefix(spark, source, root, "2024-02")
    assert not object_loads.publish_prefix(spark, source, root, "2024-02")
    found = {(r["label"], r["rel_path"]): (r["length"], r["copied"]) for r in snapshots.read_snapshots(spark, root).collect()}
    assert found == {
        ("2024-01", "a.txt"): (1, True), ("2024-01", "_x/.hidden"): (0, True), ("2024-01", "d/e/f/g h.bin"): (2, True),
        ("2024-02", "a.txt"): (2, True), ("2024-02", "d/e/f/g h.bin"): (2, False),
    }
