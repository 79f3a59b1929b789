"""Damaged inputs are reported or left out at any size, and the others still load. All inputs are made up."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from landfall import fs
from landfall.functions.dates import sheet_date
from landfall.sinks import loads
from landfall.sinks.objects import aside, finish_swap, staging_folder, swap_in
from landfall.sources.archives import explode_archives, read_member_csv
from landfall.sources.json_docs import exactly_one_value
from landfall.streaming.object_events import land_events, landed_files
from landfall.streaming.sources import table_stream


def zipped(**members) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(f"{name}.txt", text)
    return out.getvalue()


def test_a_damaged_member_does_not_stop_the_others(spark):
    good = zipped(stops="stop_id,stop_name\n1," + "x" * 200_000 + "\n")
    broken = bytearray(zipped(stops="stop_id,stop_name\n" + "".join(f"{i},{i * i}\n" for i in range(5000))))
    broken[60:400] = b"\xff" * 340
    df = spark.createDataFrame([("a", good), ("b", bytes(broken))], "feed string, content binary")
    rows = {r["feed"]: r for r in explode_archives(df, keep=["feed"]).collect()}
    assert rows["a"]["error"] is None and rows["b"]["error"] == "bad_member"
    stops = read_member_csv(df, "stops.txt", ["stop_id", "stop_name"], ["feed"]).collect()
    assert [(r["feed"], r["stop_id"], len(r["stop_name"])) for r in stops] == [("a", "1", 200_000)]


@pytest.mark.parametrize("zone", ["UTC", "Africa/Cairo"])
def test_dates_hold_in_every_session_zone(spark, zone):
    cells = {"25/4/2014": 1, "2014-04-25": 1, "2014-04-25 00:00:00": 1, "41754": 1, "000041754": 1, "25/4/2014\n": 0, "41754\n": 0, "9" * 30: 0}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = spark.createDataFrame([(c,) for c in cells], "c string").select("c", sheet_date(F.col("c")).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r["c"]: r["d"] for r in found} == {c: dt.datetime(2014, 4, 25) if ok else None for c, ok in cells.items()}


def test_exactly_one_json_value(spark):
    bodies = {'{"a":1}': True, " [1] ": True, '{"a":1}]': False, '{"a":1}] x': False, '{"a":1}}': False, "1,2": False, '1,"b":2': False, "": False}
    found = spark.createDataFrame([(b,) for b in bodies], "b string").select("b", exactly_one_value(F.col("b")).alias("ok")).collect()
    assert {r["b"]: r["ok"] for r in found} == bodies


def test_marks_keep_zone_and_whole_integers_and_null_keys_load_once(spark, scratch):
    big = 2**53
    rows = [(None, big), (1, big + 1)]
    source = spark.createDataFrame(rows, "k long, at long")
    loads.load_full(source, scratch + "/n", "at")
    more = spark.createDataFrame([*rows, (None, big + 1)], "k long, at long")
    assert loads.load_incremental(spark, more, scratch + "/n", "at", 2, keys=["k"])["rows"] == 1
    assert loads.load_incremental(spark, more, scratch + "/n", "at", 3, keys=["k"])["rows"] == 0
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        first = spark.sql("SELECT 1 AS k, timestamp'2024-05-01 10:00:00' AS at")
        loads.load_full(first, scratch + "/t", "at")
        later = first.unionAll(spark.sql("SELECT 2, timestamp'2024-05-01 10:00:01'"))
        assert [loads.load_incremental(spark, later, scratch + "/t", "at", i)["rows"] for i in (2, 3)] == [1, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_stopped_swap_leaves_the_old_folder(scratch):
    folder = scratch + "/area/snapshot"
    fs.write_bytes(folder + "/old", b"old")
    fs.move(folder, aside(folder))  # stopped before the new folder came in
    finish_swap(folder)
    assert fs.read_bytes(folder + "/old") == b"old"
    fs.write_bytes(staging_folder(folder) + "/new", b"new")
    swap_in(staging_folder(folder), folder)
    assert [name for name, _ in fs.list_children(folder)] == ["new"] and not fs.exists(aside(folder))


def test_replayed_event_batches_and_tables_of_many_files(spark, scratch):
    def event(second, op, body):
        return ("b", "p/a.txt", dt.datetime(2024, 1, 1, 0, 0, second), op, body)

    schema = "bucket string, object_key string, event_time timestamp_ntz, op string, body binary"
    source = scratch + "/events.parquet"
    spark.createDataFrame([event(0, "delete", None)], schema).coalesce(1).write.parquet(source)

    def land(checkpoint):
        land_events(table_stream(spark, scratch, "events"), scratch + "/out", scratch + checkpoint, "p/")

    land("/c")  # a first batch without puts
    spark.createDataFrame([event(5, "put", b"v2")], schema).coalesce(1).write.mode("append").parquet(source)
    land("/c")
    fs.delete_file(scratch + "/c/commits/1")  # as after a stop between the batch's state and its commit
    fs.delete_file(scratch + "/c/commits/.1.crc")
    land("/c")
    spark.createDataFrame([event(3, "put", b"v1")], schema).coalesce(1).write.mode("append").parquet(source)
    land("/c")
    assert [(r["rel_path"], r["length"]) for r in landed_files(spark, scratch + "/out").collect()] == [("a.txt", 2)]
    assert fs.read_bytes(scratch + "/out/2024-01-01/a.txt") == b"v2"
