"""Feed jobs against plain-Python versions of the same rules, and ZIP edge cases."""

import hashlib
import io
import os
import re
import zipfile

import pandas as pd
import pytest

from oracle import data_dir
from landfall import fs
from landfall.plans import feed_loads
from landfall.sinks import landing
from landfall.sources import archives

SCALES = ["sf0.1", "odd"]


def _dir(scale):
    return data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _tables(scale):
    d = _dir(scale)
    return pd.read_parquet(f"{d}/feed_pointers.parquet"), pd.read_parquet(f"{d}/feed_archives.parquet")


def _valid(body, status):
    return status == 200 and body is not None and re.fullmatch(r"[ \t\r\n]*[0-9]+[ \t\r\n]*", body) is not None


def _latest(pointers, before=None):
    out = {}
    for r in pointers.sort_values("checked_at").itertuples():
        if before is not None and r.checked_at >= before:
            continue
        if _valid(r.body, r.http_status):
            out[r.feed_code] = int(r.body.strip(" \t\r\n"))
    return out


def _response(archive_rows, feed, version):
    rows = archive_rows[(archive_rows.feed_code == feed) & (archive_rows.version == version)]
    ok = rows[rows.http_status == 200].sort_values("fetched_at")
    if len(ok):
        r = ok.iloc[0]
    elif len(rows):
        r = rows.sort_values("fetched_at").iloc[-1]
    else:
        return 404, None
    return int(r.http_status), r.content


def _usable(status, content):
    if status != 200 or content is None or len(content) == 0:
        return False
    try:
        zipfile.ZipFile(io.BytesIO(content))
        return True
    except zipfile.BadZipFile:
        return False


@pytest.mark.parametrize("scale", SCALES)
def test_backfill_matches_plain_python(spark, scale):
    pointers, arch = _tables(scale)
    expected = set()
    for feed, latest in _latest(pointers).items():
        for v in range(latest - 9, latest + 1):
            status, content = _response(arch, feed, v)
            if status != 200:
                expected.add((feed, v, "http_error", status, None, None))
            elif not _usable(status, content):
                expected.add((feed, v, "bad_archive", status, None, None))
            else:
                expected.add((feed, v, "landed", status, len(content), hashlib.md5(content).hexdigest()))
    got = {tuple(r) for r in feed_loads.feed_backfill(spark, _dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_feed_load_matches_sequential_syncs(spark, scale):
    pointers, arch = _tables(scale)
    start = pd.Timestamp(feed_loads.SYNC_START)
    zone = set()
    for feed, l0 in _latest(pointers, before=start).items():
        for v in range(l0 - 9, l0 + 1):
            if _usable(*_response(arch, feed, v)):
                zone.add((feed, v))
    expected = set()
    checks = pointers.drop_duplicates(["feed_code", "checked_at"]).sort_values("checked_at")
    for r in checks.itertuples():
        if r.checked_at < start or not _valid(r.body, r.http_status):
            continue
        v = int(r.body.strip(" \t\r\n"))
        already = (r.feed_code, v) in zone
        landed = False
        if not already and _usable(*_response(arch, r.feed_code, v)):
            zone.add((r.feed_code, v))
            landed = True
        expected.add((r.feed_code, r.checked_at.to_pydatetime(), v, already, landed))
    got = {tuple(x) for x in feed_loads.feed_incremental_load(spark, _dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_archive_explode_matches_zipfile(spark, scale):
    _, arch = _tables(scale)
    expected = set()
    for r in arch[arch.http_status == 200].itertuples():
        key = (r.feed_code, r.version, r.fetched_at.to_pydatetime())
        if not _usable(200, r.content):
            expected.add(key + (None, None, None, None, "bad_archive"))
            continue
        z = zipfile.ZipFile(io.BytesIO(r.content))
        for info in z.infolist():
            if info.filename.endswith("/"):
                continue
            data = z.read(info)
            unsafe = info.filename.startswith("/") or ".." in info.filename.split("/")
            expected.add(key + (info.filename, len(data), hashlib.md5(data).hexdigest(), not unsafe, None))
    got = {tuple(x) for x in feed_loads.archive_explode(spark, _dir(scale)).collect()}
    assert got == expected


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_archive_operators_on_edge_cases(spark, scratch):
    # Archives made up for the test: unsafe paths, a folder entry, empty and broken content.
    good = _zip([("stops.txt", 'stop_id,stop_name,stop_lat,stop_lon\n1,"Main St, North",-34.9,138.6\n2,,x,1\n'),
                 ("dir/", ""), ("sub/trips.txt", "trip_id\nT1\n"), ("../outside.txt", "escape"), ("/abs.txt", "abs")])
    rows = [("f", 1, good), ("f", 2, b""), ("f", 3, b"random bytes"), ("f", 4, _zip([])), ("f", 5, None)]
    df = spark.createDataFrame(rows, "feed_code string, version bigint, content binary")
    exploded = {(r.version, r.member, r.safe, r.error) for r in archives.explode_archives(df, ["feed_code", "version"]).collect()}
    assert exploded == {
        (1, "stops.txt", True, None), (1, "sub/trips.txt", True, None), (1, "../outside.txt", False, None),
        (1, "/abs.txt", False, None), (2, None, None, "bad_archive"), (3, None, None, "bad_archive"),
        (5, None, None, "bad_archive"),
    }
    from pyspark.sql import functions as F

    extracted = archives.extract_archives(
        df.withColumn("folder", F.concat_ws("/", F.lit(scratch), "feed_code", "version")), "folder", ["version"]
    ).collect()
    assert sorted(r.rel_path for r in extracted) == ["stops.txt", "sub/trips.txt"]
    assert not fs.exists(os.path.join(scratch, "f", "outside.txt"))
    assert not fs.exists(os.path.join(scratch, "outside.txt"))
    stops = archives.read_member_csv(df, "stops.txt", ["stop_id", "stop_name", "stop_lat", "missing"], ["version"]).collect()
    assert [tuple(r) for r in stops] == [(1, "1", "Main St, North", "-34.9", None), (1, "2", None, "x", None)]


def test_landing_counts_only_versions_with_a_marker(spark, scratch):
    # Responses made up for the test.
    good = _zip([("a.txt", "x")])
    df = spark.createDataFrame([("f", 7, 200, good), ("f", 8, 404, None), ("f", 9, 200, b"nope")],
                               "feed_code string, version bigint, http_status int, content binary")
    report = {r.version: r.status for r in landing.land_archives(df, scratch).collect()}
    assert report == {7: "landed", 8: "http_error", 9: "bad_archive"}
    # A made-up half-written version: archive bytes but no marker.
    fs.write_bytes(os.path.join(scratch, "f", "10", landing.ARCHIVE_NAME), b"PK")
    assert [(r.feed_code, r.version) for r in landing.landed(spark, scratch).collect()] == [("f", 7)]


def _usable_archives(scale):
    pointers, arch = _tables(scale)
    out = {}
    for feed, version in arch[["feed_code", "version"]].drop_duplicates().itertuples(index=False):
        status, content = _response(arch, feed, int(version))
        if _usable(status, content):
            out[(feed, int(version))] = content
    return out


def _member_rows(content, member, columns):
    import csv as pycsv

    z = zipfile.ZipFile(io.BytesIO(content))
    rows = []
    for info in z.infolist():
        if info.filename.endswith("/") or info.filename.replace("\\", "/").split("/")[-1] != member:
            continue
        reader = pycsv.DictReader(io.StringIO(z.read(info).decode("utf-8-sig"), newline=""))
        for rec in reader:
            rows.append(tuple((rec.get(c) or None) for c in columns))
    return rows


@pytest.mark.parametrize("scale", SCALES)
def test_member_reads_match_python_csv(spark, scale):
    usable = _usable_archives(scale)
    stops, trips = set(), set()
    for (feed, version), content in usable.items():
        for sid, name, lat, lon in _member_rows(content, "stops.txt", ["stop_id", "stop_name", "stop_lat", "stop_lon"]):
            stops.add((feed, version, sid, name, float(lat) if lat else None, float(lon) if lon else None))
        for row in _member_rows(content, "trips.txt", ["trip_id", "route_id", "service_id", "trip_headsign"]):
            trips.add((feed, version) + row)
    assert {tuple(r) for r in feed_loads.feed_stops_read(spark, _dir(scale)).collect()} == stops
    assert {tuple(r) for r in feed_loads.feed_trips_read(spark, _dir(scale)).collect()} == trips


@pytest.mark.parametrize("scale", SCALES)
def test_extract_writes_the_safe_members_of_usable_archives(spark, scale):
    expected = set()
    for (feed, version), content in _usable_archives(scale).items():
        z = zipfile.ZipFile(io.BytesIO(content))
        for info in z.infolist():
            if info.filename.endswith("/") or info.filename.startswith("/") or ".." in info.filename.split("/"):
                continue
            data = z.read(info)
            expected.add((feed, version, info.filename, len(data), hashlib.md5(data).hexdigest()))
    assert {tuple(r) for r in feed_loads.archive_extract(spark, _dir(scale)).collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_landing_zone_reports_after_backfill(spark, scale):
    pointers, arch = _tables(scale)
    latest = _latest(pointers)
    landed = {(f, v) for f, l in latest.items() for v in range(l - 9, l + 1) if _usable(*_response(arch, f, v))}
    window = {(f, v) for f, l in latest.items() for v in range(l - 9, l + 1)}
    assert {tuple(r) for r in feed_loads.missing_versions(spark, _dir(scale)).collect()} == window - landed
    summary = {}
    for f, v in landed:
        n, top = summary.get(f, (0, v))
        summary[f] = (n + 1, max(top, v))
    assert {tuple(r) for r in feed_loads.landed_versions(spark, _dir(scale)).collect()} == {(f, n, t) for f, (n, t) in summary.items()}
    status = {tuple(r) for r in feed_loads.ingestion_status(spark, _dir(scale)).collect()}
    assert status == {(f, l, (f, l) in landed) for f, l in latest.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_pointer_stream_lands_every_usable_announced_version(spark, scale):
    from landfall.streaming import feed_pointers

    pointers, arch = _tables(scale)
    first = {}
    for r in pointers.itertuples():
        if _valid(r.body, r.http_status):
            key = (r.feed_code, int(r.body.strip(" \t\r\n")))
            first[key] = min(first.get(key, r.checked_at), r.checked_at)
    expected = {(f, v, t.to_pydatetime()) for (f, v), t in first.items() if _usable(*_response(arch, f, v))}
    got = {tuple(r) for r in feed_pointers.feed_pointer_stream_sync(spark, _dir(scale)).collect()}
    assert got == expected


def test_live_sync_over_file_urls(spark, scratch):
    # A feed tree made up for the test: a pointer file and one archive per version.
    base = os.path.join(scratch, "feeds", "f1")
    fs.write_bytes(os.path.join(base, "latest.txt"), b"1000\n")
    for v in (998, 999, 1000):
        fs.write_bytes(os.path.join(base, "static", str(v), "transit.zip"), _zip([("stops.txt", f"stop_id\n{v}\n")]))
    fs.write_bytes(os.path.join(base, "static", "997", "transit.zip"), b"not a zip")
    fs.write_bytes(os.path.join(scratch, "feeds", "f2", "latest.txt"), b"<html>down</html>")
    feeds_df = spark.createDataFrame(
        [("f1", f"file://{base}/latest.txt"), ("f2", f"file://{scratch}/feeds/f2/latest.txt")],
        "feed_code string, pointer_url string",
    )
    template = f"file://{scratch}/feeds/{{feed_code}}/static/{{version}}/transit.zip"
    root = os.path.join(scratch, "landing")
    first = {(r.version, r.already_ingested, r.status) for r in feed_loads.sync_live(spark, feeds_df, template, root, backfill_versions=5).collect()}
    assert first == {(996, False, "http_error"), (997, False, "bad_archive"), (998, False, "landed"),
                     (999, False, "landed"), (1000, False, "landed")}
    again = {(r.version, r.already_ingested, r.status) for r in feed_loads.sync_live(spark, feeds_df, template, root).collect()}
    assert again == {(1000, True, None)}
