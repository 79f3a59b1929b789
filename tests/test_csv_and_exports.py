import datetime as dt

import pytest

from landfall import fs
from landfall.plans import exports
from landfall.sinks import csv
from landfall.sources.database import SourceDatabase, read_table


def _odd_rows(spark):
    # Values made up for the test, chosen to break a careless CSV dialect.
    rows = [
        (1, "", None, dt.datetime(2024, 1, 1, 1, 2, 3, 456789), 0.1 + 0.2),
        (2, '  a "quoted" ,comma\nnew line ', "\\N", None, 1e-300),
        (3, None, "n/a", dt.datetime(2024, 1, 1), float("-0.0")),
        (4, "é ü ñ 漢字 🚀", "NULL", dt.datetime(1999, 12, 31, 23, 59, 59, 999999), 123456789.123456789),
        (5, "x" * 20000, "   ", dt.datetime(2024, 2, 29, 0, 0, 0, 1), -1.5e308),
    ]
    return spark.createDataFrame(rows, "id bigint, s string, t string, ts timestamp_ntz, d double")


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = _odd_rows(spark)
    path = fs.join(scratch, "out.csv")
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_writes_a_header_and_empty_strings_apart_from_nulls(spark, scratch):
    df = spark.createDataFrame([("", None)], "a string, b string")
    path = fs.join(scratch, "h.csv")
    csv.write_csv(df.coalesce(1), path)
    part = [p for p, _, _ in fs.list_files(path) if p.startswith("part-")][0]
    text = fs.read_bytes(fs.join(path, part)).decode()
    assert text.splitlines() == ["a,b", '"",']


def test_csv_parts_hold_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "PART_ROWS", 10)
    df = spark.range(95).selectExpr("id", "'line\\nbreak' AS s").coalesce(1)
    path = fs.join(scratch, "parts.csv")
    csv.write_csv(df, path)
    assert len([p for p, _, _ in fs.list_files(path) if p.startswith("part-")]) == 10
    assert sorted(csv.read_csv(spark, path, df.schema).collect()) == sorted(df.collect())
    single, rows = csv.write_dated_csv(df, fs.join(scratch, "single"), "t", "2024-06-01", single_file=True)
    assert rows == 95 and csv.read_csv(spark, single, df.schema).count() == 95


def test_csv_rejects_nested_columns(spark, scratch):
    df = spark.createDataFrame([(1, (2, 3))], "a int, b struct<x:int,y:int>")
    with pytest.raises(ValueError):
        csv.write_csv(df, fs.join(scratch, "n.csv"))


def test_dated_export_replaces_the_file_of_the_same_date(spark, scratch):
    df = _odd_rows(spark)
    folder = fs.join(scratch, "new", "area")
    for _ in range(2):
        path, rows = csv.write_dated_csv(df, folder, "t", "2024-06-30")
    assert rows == 5
    assert [n for n, _ in fs.list_children(folder)] == ["2024-06-30__t.csv"]
    assert csv.read_csv(spark, path, df.schema).count() == 5


def test_single_file_export(spark, scratch):
    df = _odd_rows(spark)
    path, rows = csv.write_dated_csv(df, scratch, "t", "2024-06-30", single_file=True)
    assert not fs.is_dir(path) and fs.exists(path)
    assert sorted(csv.read_csv(spark, path, df.schema).collect()) == sorted(df.collect())


def _source(spark, scratch):
    folder = fs.join(scratch, "src")
    spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k bigint, v string").write.parquet(fs.join(folder, "alpha.parquet"))
    spark.createDataFrame([(10,)], "x int").write.parquet(fs.join(folder, "Beta.parquet"))
    spark.createDataFrame([], "x int").write.parquet(fs.join(folder, "empty_one.parquet"))
    return SourceDatabase("parquet", folder)


def test_config_validation_lists_every_problem(spark, scratch):
    # Configs made up for the test: empty list, repeats, case, spaces and unknown names.
    configs = spark.createDataFrame(
        [
            ("empty", "sqlite", "h", []),
            ("repeats", "sqlite", "h", ["alpha", " ALPHA ", "beta", "nope", "nope"]),
            ("fine", "postgresql", "h", ["Beta", "empty_one"]),
        ],
        exports.CONFIG_SCHEMA,
    )
    got = {tuple(r) for r in exports.validate_configs(configs, ["alpha", "Beta", "empty_one"]).collect()}
    assert got == {
        ("empty", "empty_list", None),
        ("repeats", "repeated_name", "alpha"),
        ("repeats", "repeated_name", "nope"),
        ("repeats", "unknown_table", "nope"),
    }


def test_configured_export_writes_each_table_once(spark, scratch):
    db = _source(spark, scratch)
    configs = spark.createDataFrame(
        [("a", "sqlite", "h", ["alpha", "ALPHA", "missing"]), ("b", "sqlite", "h", ["beta", "empty_one", "alpha"])],
        exports.CONFIG_SCHEMA,
    )
    dest = fs.join(scratch, "dest")
    report = {(r.config_name, r.table_name): r for r in exports.export_configured(spark, configs, db, dest, "2024-06-30").collect()}
    assert report[("a", "alpha")].row_count == 3 and report[("a", "alpha")].status == "exported"
    assert report[("a", "missing")].status == "unknown_table" and report[("a", "missing")].file_name is None
    assert report[("b", "empty_one")].row_count == 0
    files = sorted(n for n, _ in fs.list_children(fs.join(dest, "config_driven")))
    assert files == ["2024-06-30__alpha.csv", "2024-06-30__beta.csv", "2024-06-30__empty_one.csv"]
    back = csv.read_csv(spark, fs.join(dest, "config_driven", "2024-06-30__alpha.csv"), read_table(spark, db, "alpha").schema)
    assert sorted(back.collect(), key=str) == sorted(read_table(spark, db, "alpha").collect(), key=str)


def test_projection_reads_only_the_named_columns(spark):
    from oracle import data_dir

    df = exports.customer_contact_projection(spark, data_dir())
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<customer_id:bigint,first_name:string,last_name:string,phone:string" in scan
    for unread in ("company", "address", "city", "state", "country", "postal_code"):
        assert unread not in scan


def test_yaml_configs(spark, scratch):
    # An ingestion config made up for the test.
    text = "source:\n  database:\n    host: music\n    db_type: sqlite\n  table:\n    - alpha\n    - Beta\n"
    fs.write_bytes(fs.join(scratch, "daily.yml"), text.encode())
    row = exports.read_config_files(spark, [fs.join(scratch, "daily.yml")]).first()
    assert tuple(row) == ("daily", "sqlite", "music", ["alpha", "Beta"])


def test_csv_round_trip_on_generated_text(spark, scratch):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Text generated for the test; NUL is left out because it marks nulls in the file.
    text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_characters="\x00"), max_size=12))
    counter = iter(range(10_000))

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(text, text), min_size=1, max_size=20))
    def check(values):
        rows = [(i, a, b) for i, (a, b) in enumerate(values)]
        df = spark.createDataFrame(rows, "id bigint, a string, b string")
        path = fs.join(scratch, f"g{next(counter)}.csv")
        csv.write_csv(df, path)
        assert sorted(csv.read_csv(spark, path, df.schema).collect()) == sorted(df.collect())

    check()
