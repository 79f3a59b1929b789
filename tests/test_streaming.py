import datetime as dt
import hashlib
import io
import os
import zipfile

from landfall import fs
from landfall.plans import json_loads
from landfall.sources import json_docs
from landfall.streaming import feed_pointers, object_events, order_changes, school_json
from landfall.streaming.sources import table_stream


def _drop(spark, rows, schema, folder, name):
    """Add one Parquet file named ``name`` to ``folder``, as an arriving file."""
    tmp = os.path.join(folder + "_tmp", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [p for p, _, _ in fs.list_files(tmp) if p.endswith(".parquet")][0]
    fs.move(os.path.join(tmp, part), os.path.join(folder, name + ".parquet"))


def _stream_folder(spark, folder):
    return table_stream(spark, folder, max_files_per_trigger=1)


def test_append_stream_lands_each_row_once_across_restarts(spark, scratch):
    src, dest, ck = (os.path.join(scratch, n) for n in ("src", "dest", "ck"))
    # Order rows made up for the test, arriving as three files.
    schema = "order_id bigint, updated_at timestamp_ntz, note string"
    _drop(spark, [(1, dt.datetime(2024, 1, 1), "a"), (1, dt.datetime(2024, 1, 1), "a")], schema, src, "f1")
    _drop(spark, [(2, None, "")], schema, src, "f2")
    order_changes.append_stream(_stream_folder(spark, src), dest, ck)
    _drop(spark, [(3, dt.datetime(2024, 1, 3), None)], schema, src, "f3")
    order_changes.append_stream(_stream_folder(spark, src), dest, ck)
    order_changes.append_stream(_stream_folder(spark, src), dest, ck)
    got = sorted((r.order_id, r.note) for r in spark.read.parquet(dest).collect())
    assert got == [(1, "a"), (1, "a"), (2, ""), (3, None)]


# Made-up class documents, one of them cut off.
def _doc(n):
    return ("f%d.json" % n, n, '{"school_name": "S", "class": {"level": %d}, "students": [{"id": "x%d"}]}' % (n, n))


def test_json_stream_equals_batch_flattening_across_restarts(spark, scratch):
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    schema = "file_name string, doc_no bigint, body string"
    _drop(spark, [_doc(1), _doc(2)], schema, src, "a")
    school_json.flatten_stream(_stream_folder(spark, src), out, ck)
    _drop(spark, [_doc(3), ("bad.json", 4, '{"school_name": "S", "cla')], schema, src, "b")
    school_json.flatten_stream(_stream_folder(spark, src), out, ck)
    school_json.flatten_stream(_stream_folder(spark, src), out, ck)
    got = sorted(tuple(r) for r in school_json.flattened(spark, out).collect())
    all_docs = json_docs.parse(spark.read.parquet(src))
    assert got == sorted(tuple(r) for r in json_loads.flatten_nested(all_docs).collect())
    quarantined = [r.file_name for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()]
    assert quarantined == ["bad.json"]


def test_object_event_landing_keeps_the_last_put_of_each_day(spark, scratch):
    src, dest, ck = (os.path.join(scratch, n) for n in ("src", "dest", "ck"))
    # Bucket events made up for the test.
    schema = "bucket string, object_key string, event_time timestamp_ntz, op string, size bigint, etag string, body binary"
    t = dt.datetime
    _drop(spark, [("b", "p/a.csv", t(2024, 1, 1, 10), "put", 2, "x", b"v2")], schema, src, "1")
    object_events.land_events(_stream_folder(spark, src), dest, ck, "p/")
    # The earlier put of the same day arrives after the later one; then a delete.
    _drop(spark, [("b", "p/a.csv", t(2024, 1, 1, 9), "put", 2, "y", b"v1"),
                  ("b", "p/a.csv", t(2024, 1, 1, 11), "delete", None, None, None),
                  ("b", "p/a.csv", t(2024, 1, 2, 0), "put", 2, "z", b"v3")], schema, src, "2")
    object_events.land_events(_stream_folder(spark, src), dest, ck, "p/")
    got = {(str(r.event_date), r.rel_path): r.md5 for r in object_events.landed_files(spark, dest).collect()}
    assert got == {("2024-01-01", "a.csv"): hashlib.md5(b"v2").hexdigest(), ("2024-01-02", "a.csv"): hashlib.md5(b"v3").hexdigest()}


def _zip():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("stops.txt", "stop_id\n1\n")
    return buf.getvalue()


def test_pointer_stream_lands_each_version_once(spark, scratch):
    src, root, ck = (os.path.join(scratch, n) for n in ("src", "root", "ck"))
    t = dt.datetime
    # Feed responses and pointer checks made up for the test.
    attempts = spark.createDataFrame(
        [("f", 5, t(2024, 1, 1), 200, "u", _zip()), ("f", 6, t(2024, 1, 2), 200, "u", b"not a zip"),
         ("f", 7, t(2024, 1, 3), 200, "u", _zip())],
        "feed_code string, version bigint, fetched_at timestamp_ntz, http_status int, url string, content binary")
    schema = "feed_code string, checked_at timestamp_ntz, http_status int, body string"
    _drop(spark, [("f", t(2024, 1, 5), 200, "5\n"), ("f", t(2024, 1, 6), 503, None)], schema, src, "1")
    feed_pointers.sync_stream(_stream_folder(spark, src), lambda: attempts, root, ck)
    _drop(spark, [("f", t(2024, 1, 4), 200, "5"), ("f", t(2024, 1, 7), 200, "6"), ("f", t(2024, 1, 8), 200, "7")], schema, src, "2")
    feed_pointers.sync_stream(_stream_folder(spark, src), lambda: attempts, root, ck)
    got = sorted(tuple(r) for r in feed_pointers.landed_with_first_check(spark, root).collect())
    assert got == [("f", 5, t(2024, 1, 4)), ("f", 7, t(2024, 1, 8))]


def test_append_stream_runs_continuously(spark, scratch):
    src, dest, ck = (os.path.join(scratch, n) for n in ("src", "dest", "ck"))
    # Order rows made up for the test.
    schema = "order_id bigint, note string"
    _drop(spark, [(1, "a")], schema, src, "f1")
    query = order_changes.append_stream(_stream_folder(spark, src), dest, ck, every="1 second")
    try:
        query.processAllAvailable()
        _drop(spark, [(2, "b")], schema, src, "f2")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.order_id for r in spark.read.parquet(dest).collect()) == [1, 2]
