import datetime as dt

from pyspark.sql import functions as F

from landfall import fs
from landfall.plans import table_loads
from landfall.sinks import loads

SCHEMA = "order_id bigint, updated_at timestamp_ntz, synced_at timestamp_ntz, note string"


def _rows():
    # Orders made up for the test: ties at the mark, a repeat, a null cursor and late rows.
    d = dt.datetime
    return [
        (1, d(2024, 1, 1), d(2024, 1, 1), "a"),
        (2, d(2024, 1, 2), d(2024, 1, 2), None),
        (3, d(2024, 1, 2), d(2024, 1, 2), ""),
        (3, d(2024, 1, 2), d(2024, 1, 2), ""),  # exact repeat
        (4, None, d(2024, 1, 2), "null cursor"),
        (5, d(2024, 1, 2), d(2024, 1, 5), "tie synced late"),
        (6, d(2024, 1, 1, 12), d(2024, 1, 6), "late row"),
        (7, d(2024, 1, 3, 0, 0, 0, 1), d(2024, 1, 6), "new"),
    ]


def _collect(spark, dest, schema):
    return sorted((tuple(r) for r in loads.read_loaded(spark, dest, schema).collect()), key=str)


def test_missing_destination_gets_a_full_load_with_null_cursors(spark, scratch):
    src = spark.createDataFrame(_rows(), SCHEMA)
    dest = fs.join(scratch, "d")
    entry = loads.load_incremental(spark, src, dest, "updated_at", load_id=1)
    assert entry["action"] == "full" and entry["rows"] == 8


def test_strict_load_loses_ties_and_keyed_load_keeps_them(spark, scratch):
    src = spark.createDataFrame(_rows(), SCHEMA)
    first = src.where(F.col("synced_at") < F.lit("2024-01-03").cast("timestamp_ntz"))
    for keys, expected_new in ((None, {7}), (["order_id"], {5, 7})):
        dest = fs.join(scratch, f"d{bool(keys)}")
        loads.load_full(first, dest, "updated_at")
        loads.load_incremental(spark, src, dest, "updated_at", load_id=2, keys=keys)
        rows = loads.read_loaded(spark, dest, src.schema).where("load_id = 2").collect()
        assert {r.order_id for r in rows} == expected_new
        # A rerun appends nothing.
        entry = loads.load_incremental(spark, src, dest, "updated_at", load_id=3, keys=keys)
        assert entry["rows"] == 0
        assert loads.read_loaded(spark, dest, src.schema).where("load_id = 3").count() == 0


def test_uncommitted_leftovers_are_invisible_and_replaced(spark, scratch):
    src = spark.createDataFrame(_rows(), SCHEMA)
    dest = fs.join(scratch, "d")
    loads.load_full(src.where("order_id <= 3"), dest, "updated_at")
    # Made-up leftover of a stopped load 2: rows in its partition, no commit entry.
    src.withColumn("load_id", F.lit(2)).write.mode("append").partitionBy("load_id").parquet(dest)
    assert loads.read_loaded(spark, dest, src.schema).count() == 4
    loads.load_incremental(spark, src, dest, "updated_at", load_id=2, keys=["order_id"])
    got = loads.read_loaded(spark, dest, src.schema).where("load_id = 2").collect()
    assert sorted(r.order_id for r in got) == [5, 7]


def test_initial_plus_incremental_equals_full_when_nothing_is_late(spark, scratch):
    d = dt.datetime
    rows = [(i, d(2024, 1, 1 + i), d(2024, 1, 1 + i), str(i)) for i in range(10)]
    src = spark.createDataFrame(rows, SCHEMA)
    dest = fs.join(scratch, "d")
    loads.load_full(src.where("order_id < 4"), dest, "updated_at")
    loads.load_incremental(spark, src, dest, "updated_at", load_id=2)
    assert sorted(r.order_id for r in loads.read_loaded(spark, dest, src.schema).collect()) == list(range(10))


def test_daily_replay_appends_what_each_day_had_to_offer(spark, scratch):
    day = lambda n, hour=1: dt.datetime(2024, 1, n, hour)
    rows = [
        (1, day(2), day(2), "first run loads all it sees"),
        (2, None, day(2), "also without a cursor"),
        (3, day(3), day(3), "new on the second run"),
        (4, day(2, 5), day(4), "late: behind the mark when it arrives"),
        (5, day(5), day(5), "new again"),
        (5, day(5), day(5), "new again"),
    ]
    dest = fs.join(scratch, "replay")
    src = spark.createDataFrame(rows, SCHEMA)
    report = table_loads.replay_daily(spark, src, "updated_at", dt.date(2024, 1, 2), dt.date(2024, 1, 7), dest)
    assert [r.rows_appended for r in report.orderBy("run_at").collect()] == [0, 2, 1, 0, 2, 0]
    assert sorted(r.order_id for r in loads.read_loaded(spark, dest, src.schema).collect()) == [1, 2, 3, 5, 5]


def test_daily_replay_reads_the_source_once(spark, scratch):
    day = lambda n: dt.datetime(2024, 1, n, 1)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(n, day(n), day(n), "") for n in range(1, 7)] + [(7, day(3), None, "never synced")]
    src = spark.createDataFrame(rows, SCHEMA).mapInArrow(counted, SCHEMA)
    report = table_loads.replay_daily(spark, src, "updated_at", dt.date(2024, 1, 2), dt.date(2024, 1, 6), fs.join(scratch, "once"))
    assert [r.rows_appended for r in report.orderBy("run_at").collect()] == [1, 1, 1, 1, 1]
    assert read.value == len(rows)


def test_gap_report_compares_values_only_where_counts_differ(spark, monkeypatch):
    day = dt.datetime(2024, 1, 2)
    rows = [(n, day, day, "same on both sides") for n in range(50)]
    source = spark.createDataFrame(rows + [(50, None, day, "a")] * 3 + [(51, None, day, None), (52, day, None, "b")], SCHEMA)
    stored = spark.createDataFrame(rows + [(50, None, day, "a"), (51, day, None, None), (52, day, None, "b")], SCHEMA)
    compared, difference = [], type(source).exceptAll
    monkeypatch.setattr(type(source), "exceptAll", lambda a, b: compared.append(a.count()) or difference(a, b))
    found = table_loads.gap_report(source, stored, "updated_at", "2024-01-02 00:00:00").collect()
    assert sorted((r.order_id, r.reason) for r in found) == [(50, "null_cursor"), (50, "null_cursor"), (51, "null_cursor")]
    assert compared == [4]


def test_append_by_name_matches_columns_by_name(spark, scratch):
    from landfall.sinks.tables import append_by_name, write_table

    dest = fs.join(scratch, "t")
    write_table(spark.createDataFrame([(1, "a")], "id bigint, v string"), dest)
    append_by_name(spark, spark.createDataFrame([("b", 2)], "V string, id int"), dest)
    assert sorted(tuple(r) for r in spark.read.parquet(dest).collect()) == [(1, "a"), (2, "b")]


def test_incremental_rows_with_reordered_columns_go_in_by_name(spark, scratch):
    src = spark.createDataFrame(_rows(), SCHEMA)
    dest = fs.join(scratch, "d")
    loads.load_full(src.where("order_id <= 3"), dest, "updated_at")
    reordered = src.select(*reversed(src.columns))
    loads.load_incremental(spark, reordered, dest, "updated_at", load_id=2)
    got = loads.read_loaded(spark, dest, src.schema).where("load_id = 2").collect()
    assert [(r.order_id, r.note) for r in got] == [(7, "new")]
