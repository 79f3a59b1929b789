"""Merged orders, release changes, sales files and subject grades, with expected rows written by hand."""

import datetime as dt
import io
import os
import zipfile

from landfall.plans import feed_loads, json_loads, sales_files, sheet_loads
from landfall.plans.customer_sales import sales_by_customer
from landfall.plans.order_loads import daily_sales
from landfall.sinks import csv, merge
from landfall.sources import json_docs

ORDERS = "order_id bigint, updated_at timestamp_ntz, synced_at timestamp_ntz, note string"


def _day(n):
    return dt.datetime(2024, 1, n)


def test_merge_takes_only_later_versions_and_a_rerun_changes_nothing(spark, scratch):
    dest, order = os.path.join(scratch, "orders"), ["updated_at", "synced_at"]
    first = spark.createDataFrame(
        [(1, _day(2), _day(2), "old"), (2, _day(5), _day(5), "stays"), (3, None, _day(2), "no time")], ORDERS
    )
    later = spark.createDataFrame(
        [(1, _day(3), _day(3), "new"), (1, _day(3), _day(3), None), (2, _day(4), _day(9), "late"), (3, None, _day(2), "no time"),
         (14, _day(1), _day(9), "added")], ORDERS
    )
    assert merge.merge_latest(first, dest, "order_id", order, block_keys=10) == 3
    assert merge.merge_latest(later, dest, "order_id", order, block_keys=10) == 2
    assert merge.merge_latest(later, dest, "order_id", order, block_keys=10) == 0
    got = {r.order_id: r.note for r in merge.read_merged(spark, dest, first.schema).collect()}
    assert got == {1: "new", 2: "stays", 3: "no time", 14: "added"}


def _feed(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return out.getvalue()


def test_release_changes_bridge_gaps_and_ignore_order(spark):
    # Feeds made up for the test.
    archives = [
        ("f", 1, _feed({"stops.txt": 'stop_id,stop_name\n1,"A"\n2,B\n3,C\n'})),
        ("f", 2, _feed({"agency.txt": "agency_id\nx\n"})),
        ("f", 4, _feed({"in/stops.txt": "stop_name,stop_id,zone\nX,2\nC,3,\nA,1,\nD,4,\nB2,2,\n"})),
        ("f", 5, _feed({"stops.txt": "stop_id\n"})),
        ("f", 6, b"not a zip"),
    ]
    usable = spark.createDataFrame(archives, "feed_code string, version bigint, content binary")
    got = sorted(tuple(r)[1:] for r in feed_loads.release_changes(usable, feed_loads.ITEM_KEYS).collect())
    assert got == [(4, 1, "stops", "2", "changed"), (4, 1, "stops", "4", "added")] + [
        (5, 4, "stops", stop, "removed") for stop in "1234"
    ]


def test_sales_files_set_aside_what_does_not_convert(spark, scratch):
    # Files made up for the test, some of them damaged on purpose.
    files = [
        ("a", b"store,amount,sale_id,sold_at\r\nkv,1.50,7,2024-01-02T10:00:00\r\n\r\nkv,1.505,8,2024-01-02T10:00:00\r\n"),
        ("b", b"sale_id,store,sold_at,amount\n9,\"x, y\",2024-02-30T10:00:00,1\n9,\"x, y\",2024-02-03T10:00:00,1\n9,,2024-02-03T10:00:00,1"),
        ("c", b""), ("d", b"\xff\xfe"), ("e", b"sale_id,store\n1,a\n"), ("f", b"sale_id,store,sold_at,amount"),
    ]
    dest = os.path.join(scratch, "sales")
    got = sales_files.load_sales(spark.createDataFrame(files, "object_key string, body binary"), dest)
    assert sorted((r.object_key, r.sale_id, r.store, str(r.amount)) for r in got.collect()) == [
        ("a", 7, "kv", "1.50"), ("b", 9, "x, y", "1.00")
    ]
    aside = spark.read.parquet(dest).where("part <> 'sales'").groupBy("part", "object_key").count().collect()
    assert sorted((r["part"], r["object_key"], r["count"]) for r in aside) == [
        ("rejected_lines", "a", 1), ("rejected_lines", "b", 2),
        ("unreadable_files", "c", 1), ("unreadable_files", "d", 1), ("unreadable_files", "e", 1),
    ]


def test_subject_grades_count_repeated_records_once_and_only_numbers(spark):
    # Class documents made up for the test.
    bodies = [
        '{"school_name":"S","students":[{"id":1,"math":4},{"math":4,"id":1},{"id":2,"grade":{"math":2,"physics":"3"}},7]}',
        '{"school_name":"S","school_name":"S","students":[{"id":1,"math":4}]}',
        '[{"math":true}]', '{"school_name":"T","students":[]}', '{"school_name":"U"',
    ]
    docs = json_docs.parse(spark.createDataFrame([(b,) for b in bodies], "body string"))
    got = {(r.school_name, r.subject): tuple(r)[2:] for r in json_loads.subject_grades(docs).collect()}
    assert len(got) == 6
    assert got["S", "math"] == (4, 3, 10 / 3) and got["S", "physics"] == (4, 0, None) and got[None, "math"] == (1, 0, None)


def test_leading_zeros_keep_a_column_text(spark):
    cells = spark.createDataFrame([("7", "0800", "1.5"), ("0", "800", "-2")], "a string, b string, c string")
    assert sheet_loads.infer_types(cells, ["a", "b", "c"]) == {"a": "bigint", "b": "string", "c": "double"}


def test_a_single_column_keeps_its_nulls(spark, scratch):
    rows = spark.createDataFrame([("a",), (None,), ("",)], "v string")
    csv.write_csv(rows, os.path.join(scratch, "one.csv"))
    got = [r.v for r in csv.read_csv(spark, os.path.join(scratch, "one.csv"), rows.schema).collect()]
    assert sorted(got, key=str) == ["", None, "a"]


def test_merge_compares_whole_rows_only_for_ties(spark, scratch, monkeypatch):
    names, compared, latest = "k long, at int, note string, mark string", [], merge.latest_rows
    rows = [(n, 1, "a", None) for n in range(40)] + [(40, 1, "b", None), (40, 1, None, "b")]
    table = spark.createDataFrame(rows, names)
    assert merge.merge_latest(table, f"{scratch}/t", "k", ["at"]) == 41
    monkeypatch.setattr(merge, "latest_rows", lambda rows, *a, **k: compared.append(rows.count()) or latest(rows, *a, **k))
    assert merge.merge_latest(table, f"{scratch}/t", "k", ["at"]) == 0
    assert compared == [3]
    assert merge.merge_latest(spark.createDataFrame([(40, 1, "c", None)], names), f"{scratch}/t", "k", ["at"]) == 1
    stored = merge.read_merged(spark, f"{scratch}/t", table.schema).collect()
    assert len(stored) == 41 and (40, 1, "c", None) in map(tuple, stored)


def test_row_without_key_is_merged_too(spark, scratch):
    names = "k long, at int, v string"
    merge.merge_latest(spark.createDataFrame([(None, 1, "old"), (1, 1, "a")], names), f"{scratch}/t", "k", ["at"])
    merge.merge_latest(spark.createDataFrame([(None, 2, "new"), (2, 1, "b")], names), f"{scratch}/t", "k", ["at"])
    rows = merge.read_merged(spark, f"{scratch}/t", spark.createDataFrame([], names).schema).collect()
    assert {(r["k"], r["v"]) for r in rows} == {(None, "new"), (1, "a"), (2, "b")} and len(rows) == 3


def test_customer_sales_by_hand(spark):
    customers = spark.createDataFrame([(1, "A", "B", "X"), (2, "C", "D", "Y")], "customer_id long, first_name string, last_name string, country string")
    invoices = spark.createDataFrame([(1, 5, 2.5), (1, 3, None), (9, 4, 1.0)], "customer_id long, invoice_date int, total double")
    assert sorted(map(tuple, sales_by_customer(customers, invoices).collect())) == [
        (1, True, "A", "B", "X", 2, 2.5, 3, 5), (2, True, "C", "D", "Y", 0, 0.0, None, None), (9, False, None, None, None, 1, 1.0, 4, 4),
    ]


def test_repeated_store_counts_sales_once(spark):
    orders = spark.sql(
        "SELECT 1L AS order_id, TIMESTAMP_NTZ '2024-01-05 10:00:00' AS created_at, TIMESTAMP_NTZ '2024-01-05 10:00:00' AS updated_at, "
        "TIMESTAMP_NTZ '2024-01-05 10:00:00' AS synced_at, ' KV-1' AS store_code, 'paid' AS order_status, 2 AS quantity, 1.5D AS unit_price, "
        "'tea' AS product, 'S' AS cup_size, 'cash' AS payment_method, '' AS loyalty_ref, '' AS note"
    )
    stores = spark.createDataFrame([("kv-1", "One", "Riga")] * 2, "store_code string, store_name string, city string")
    assert [(r["store_name"], r["orders"], r["revenue"]) for r in daily_sales(orders, stores).collect()] == [("One", 1, 3.0)]
