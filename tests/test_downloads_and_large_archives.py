"""Downloads streamed into files and taken up where they broke off, and archives read in place in chunks."""

import hashlib
import http.client
import io
import random
import urllib.error
import zipfile

from landfall import fs
from landfall.sources import archives

DATA = random.Random(1).randbytes(3_000_000)


class Server:
    """Stands in for a web server that breaks off after some bytes of an answer."""

    def __init__(self, cuts, ranges=True, tag="v1"):
        self.cuts, self.ranges, self.tag, self.asked = list(cuts), ranges, tag, []

    def __call__(self, request, timeout):
        start = int(request.get_header("Range", "bytes=0-")[6:-1])
        self.asked.append(start)
        start = start if self.ranges and request.get_header("If-range") in (None, self.tag) else 0
        cut = self.cuts.pop(0) if self.cuts else None
        body = io.BytesIO(DATA[start:] if cut is None else DATA[start : start + cut])
        body.status, body.headers = (206 if start else 200), {"ETag": self.tag, "Content-Length": str(len(DATA) - start)}
        return body


def test_archives_are_read_in_place(spark, scratch):
    lines = [f'{i},"stop {i}, ""x"""' for i in range(60_000)]
    with zipfile.ZipFile(f"{scratch}/a.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("in/stops.txt", "﻿stop_id,stop_name\r\n" + "\r\n".join(lines))
        z.writestr("../bad.txt", "x")
    raw = bytearray(fs.read_bytes(f"{scratch}/a.zip"))
    raw[len(raw) // 3] ^= 255  # a byte inside the first member
    fs.write_bytes(f"{scratch}/damaged.zip", bytes(raw))
    table = spark.createDataFrame([(n, f"{scratch}/{n}.zip", f"{scratch}/out/{n}") for n in ("a", "damaged", "none")], "n string, content string, folder string")
    rows = archives.read_member_csv(table, "stops.txt", ["stop_id", "stop_name", "zone"], ["n"]).collect()
    assert {r["n"] for r in rows} == {"a"} and len(rows) == 60_000
    assert {r["stop_id"]: (r["stop_name"], r["zone"]) for r in rows}["7"] == ('stop 7, "x"', None)
    assert [(r["n"], r["rel_path"]) for r in archives.extract_archives(table, "folder", ["n"]).collect()] == [("a", "in/stops.txt")]
    found = sorted((r["n"], r["member"] or "", r["error"] or "") for r in archives.explode_archives(table, ["n"]).collect())
    assert found == [("a", "../bad.txt", ""), ("a", "in/stops.txt", ""), ("damaged", "../bad.txt", ""), ("damaged", "in/stops.txt", "bad_member"), ("none", "", "bad_archive")]
