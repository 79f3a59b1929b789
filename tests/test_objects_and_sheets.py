import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from landfall import fs
from landfall.functions.dates import sheet_date
from landfall.plans import object_loads, sheet_loads
from landfall.sinks.objects import load_folder
from landfall.sources import objects


def test_listing_keeps_empty_files_and_hidden_names(spark, scratch):
    src = os.path.join(scratch, "src")
    # Files made up for the test.
    files = {"a/_SUCCESS": b"", "a/.hidden": b"h", "b/c/report 1.csv": b"x,y\n", "top.bin": bytes(range(256))}
    for rel, data in files.items():
        fs.write_bytes(os.path.join(src, rel), data)
    got = {r.rel_path: r.length for r in objects.list_objects(spark, src).collect()}
    assert got == {k: len(v) for k, v in files.items()}
    copied = {r.rel_path: r for r in objects.file_digests(spark, src).collect()}
    assert copied["top.bin"].md5 == hashlib.md5(bytes(range(256))).hexdigest()


def _events(spark):
    # A bucket event log made up for the test.
    t = dt.datetime
    rows = [
        ("b", "p/x.csv", t(2024, 1, 1), "put", 1, "e1", b"1"),
        ("b", "p/x.csv", t(2024, 3, 1), "put", 2, "e2", b"22"),
        ("b", "p/gone.csv", t(2024, 1, 1), "put", 0, "e0", b""),
        ("b", "p/gone.csv", t(2024, 2, 1), "delete", None, None, None),
        ("b", "p/_hidden", t(2024, 1, 5), "put", 1, "eh", b"\xff"),
        ("b", "other/y.csv", t(2024, 1, 1), "put", 1, "ey", b"y"),
    ]
    return spark.createDataFrame(rows, "bucket string, object_key string, event_time timestamp_ntz, op string, size bigint, etag string, body binary")


def test_bucket_state_and_changes(spark):
    ev = _events(spark)
    at_jan = {r.object_key for r in objects.bucket_state(ev, "2024-01-31 00:00:00", "p/").collect()}
    assert at_jan == {"p/x.csv", "p/gone.csv", "p/_hidden"}
    changes = {(r.object_key, r.change) for r in objects.bucket_changes(ev, "2024-01-31 00:00:00", "2024-12-01 00:00:00", "p/").collect()}
    assert changes == {("p/x.csv", "changed"), ("p/gone.csv", "removed")}


def test_snapshot_replaces_the_previous_one_whole(spark, scratch):
    ev = _events(spark)
    object_loads.load_snapshot(ev, scratch, "2024-01-31 00:00:00", prefix="p/")
    object_loads.load_snapshot(ev, scratch, "2024-12-01 00:00:00", prefix="p/")
    got = {r.rel_path: r.length for r in objects.file_digests(spark, os.path.join(scratch, "sales", "snapshot")).collect()}
    assert got == {"x.csv": 2, "_hidden": 1}
    assert not fs.exists(os.path.join(scratch, "sales", "_staging", "snapshot"))


def test_dated_load_rerun_touches_only_its_date(spark, scratch):
    ev = _events(spark)
    object_loads.load_dated(ev, scratch, "2024-01-01", prefix="p/")
    object_loads.load_dated(ev, scratch, "2024-03-01", prefix="p/")
    before = {r.rel_path for r in objects.file_digests(spark, os.path.join(scratch, "sales", "2024-03-01")).collect()}
    object_loads.load_dated(ev, scratch, "2024-01-01", prefix="p/")
    after = {r.rel_path for r in objects.file_digests(spark, os.path.join(scratch, "sales", "2024-03-01")).collect()}
    assert before == after == {"x.csv", "_hidden"}


def test_empty_state_gives_an_empty_folder(spark, scratch):
    folder = os.path.join(scratch, "empty")
    load_folder(spark.createDataFrame([], "rel_path string, body binary"), folder)
    assert fs.is_dir(folder) and fs.list_files(folder) == []


def test_sheet_dates(spark):
    # Cell texts made up for the test.
    cells = ["2019-03-01", "2019-03-01 00:00:00", "1/3/2019", "01/03/2019", "43525", "31/02/2019", "TBA",
             "12.03.2019", "  ", None, "2019-02-29", "2020-02-29", "2019-03-01 10:00:00", "0"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(sheet_date(F.col("c"))).collect()]
    m = dt.datetime(2019, 3, 1)
    assert got == [m, m, m, m, m, None, None, None, None, None, None, dt.datetime(2020, 2, 29), None, dt.datetime(1899, 12, 30)]


def test_sheet_columns_matched_by_header_name(spark):
    cells = spark.createDataFrame([("w", "s", 2, "0123.0", "1/1/2020", "x")], "workbook string, sheet_name string, row_no bigint, LIQ_NUM string, Liq_Start_Dt string, extra string")
    out = sheet_loads.apply_schema(cells, [("liq_num", "string"), ("liq_start_dt", "timestamp_ntz"), ("liq_firm", "string")], ["liq_num"])
    assert tuple(out.first()) == ("w", "s", 2, "0123", dt.datetime(2020, 1, 1), None)


def test_inference_keeps_text_columns_as_text(spark):
    cells = spark.createDataFrame([("w", "s", 2, "10", "1.5", "2020-01-01", "A1"), ("w", "s", 3, " ", "2", "5/6/2020", "007")],
                                  "workbook string, sheet_name string, row_no bigint, a string, b string, c string, d string")
    assert sheet_loads.infer_types(cells, ["a", "b", "c", "d"]) == {"a": "bigint", "b": "double", "c": "timestamp_ntz", "d": "string"}


def test_prefix_snapshot_mirrors_a_real_folder(spark, scratch):
    src, snap = os.path.join(scratch, "bucket"), os.path.join(scratch, "dest", "snapshot")
    first = {"a/1.csv": b"one", "_meta": b"", ".dot/x": b"\x00\xff"}
    for rel, data in first.items():
        fs.write_bytes(os.path.join(src, rel), data)
    object_loads.snapshot_prefix(spark, src, snap)
    assert {r.rel_path for r in objects.file_digests(spark, snap).collect()} == set(first)
    # The source loses a file and gains one: the snapshot follows it whole.
    second = os.path.join(scratch, "bucket2")
    for rel, data in {"a/1.csv": b"one", "b/2.csv": b"two"}.items():
        fs.write_bytes(os.path.join(second, rel), data)
    object_loads.snapshot_prefix(spark, second, snap)
    got = {r.rel_path: r.md5 for r in objects.file_digests(spark, snap).collect()}
    assert got == {"a/1.csv": hashlib.md5(b"one").hexdigest(), "b/2.csv": hashlib.md5(b"two").hexdigest()}


def test_listing_reaches_every_depth(spark, scratch):
    # Files made up for the test, at several depths.
    for rel in ["top.txt", "a/x.txt", "a/b/y.txt", "a/b/c/z.txt", "a/b/c/d/_w", "e/.h"]:
        fs.write_bytes(os.path.join(scratch, rel), b"1")
    got = sorted(r.rel_path for r in objects.list_objects(spark, scratch).collect())
    assert got == ["a/b/c/d/_w", "a/b/c/z.txt", "a/b/y.txt", "a/x.txt", "e/.h", "top.txt"]


def test_sheet_dates_on_generated_cells(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    def expected(y, m, d):
        try:
            return dt.datetime(y, m, d)
        except ValueError:
            return None

    cell = st.tuples(
        st.integers(1900, 2100), st.integers(1, 12), st.integers(1, 31), st.sampled_from(["iso", "midnight", "dmy", "serial"])
    )

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(cell, min_size=1, max_size=30))
    def check(cells):
        # Cell texts generated for the test, some of them not real calendar dates.
        texts, wants = [], []
        for y, m, d, form in cells:
            want = expected(y, m, d)
            if form == "iso":
                texts.append(f"{y:04d}-{m:02d}-{d:02d}")
            elif form == "midnight":
                texts.append(f"{y:04d}-{m:02d}-{d:02d} 00:00:00")
            elif form == "dmy":
                texts.append(f"{d}/{m}/{y}")
            else:
                if want is None:
                    continue
                texts.append(str((want - dt.datetime(1899, 12, 30)).days))
            wants.append(want)
        df = spark.createDataFrame([(t,) for t in texts], "c string")
        assert [r[0] for r in df.select(sheet_date(F.col("c"))).collect()] == wants

    check()
