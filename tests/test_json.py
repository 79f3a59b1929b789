import json
import os
from collections import Counter

import pandas as pd
import pytest

from oracle import data_dir
from landfall.operators import flatten
from landfall.plans import json_loads
from landfall.sources import json_docs

# Class documents made up for the test, one per shape, with odd cases.
DOCS = [
    ("a.json", 1, json.dumps([{"id": "S1", "name": "Zoë", "math": 1, "physics": None, "chemistry": 3},
                              {"id": "S1", "name": "Zoë", "math": 1, "physics": None, "chemistry": 3}])),
    ("b.json", 2, json.dumps({"school_name": "North", "class": "3A",
                              "students": [{"id": "S2", "name": "Åsa", "math": 5}]})),
    ("c.json", 3, json.dumps({"school_name": "East", "class": {"level": 7, "room": "R1", "teacher": "T"},
                              "students": [{"id": "S3", "name": "N", "grade": {"math": 9, "physics": 8, "chemistry": 7}},
                                           {"id": "S4", "name": "M", "grade": None}]}, indent=2)),
    ("d.json", 4, json.dumps({"school_name": "West", "school.code": "W-1",
                              "class": {"level": 8, "room": "R2", "teacher": "U",
                                        "facility": {"monitor": True, "projector": False}},
                              "students": [{"id": "S5", "name": "O", "grade": {"math": 1, "physics": 2, "chemistry": 3}}]})),
    ("e.json", 5, json.dumps({"school_name": "Null class", "class": None, "students": [{"id": "S6", "name": "P"}]})),
    ("f.json", 6, json.dumps({"school_name": "Empty", "class": {"level": 1}, "students": []})),
    ("g.json", 7, json.dumps({"school_name": "Missing", "class": {"level": 2}})),
    ("h.json", 8, '{"school_name": "cut off", "class": {"lev'),
    ("i.json", 9, "[]"),
]


@pytest.fixture()
def docs(spark):
    return json_docs.parse(spark.createDataFrame(DOCS, "file_name string, doc_no bigint, body string"))


def _normalize_with_pandas(shape_filter, record_path, meta):
    rows = []
    for name, _, body in DOCS:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not shape_filter(doc):
            continue
        if isinstance(doc, list):
            frame = pd.json_normalize(doc, sep="_")
        else:
            if not doc.get("students"):
                continue
            frame = pd.json_normalize(doc, record_path=record_path, meta=meta, sep="_", errors="ignore")
        frame["file_name"] = name
        rows.append(frame)
    return pd.concat(rows, ignore_index=True)


def _as_set(frame, columns):
    out = set()
    for rec in frame.reindex(columns=columns).itertuples(index=False):
        out.add(tuple(None if (isinstance(v, float) and pd.isna(v)) or v is None else (int(v) if isinstance(v, float) else v) for v in rec))
    return out


def test_nested_flattening_matches_json_normalize(docs):
    got = json_loads.flatten_nested(docs)
    expected = _normalize_with_pandas(
        lambda d: isinstance(d, dict) and "class" in d and (d["class"] is None or isinstance(d["class"], dict)),
        ["students"], ["school_name", ["class", "level"], ["class", "room"], ["class", "teacher"]],
    )
    cols = got.columns
    assert cols == ["id", "name", "grade_math", "grade_physics", "grade_chemistry", "school_name",
                    "class_level", "class_room", "class_teacher", "file_name"]
    assert {tuple(r) for r in got.collect()} == _as_set(expected, cols)
    assert got.count() == 4


def test_simple_flattening_keeps_repeated_records(docs):
    got = json_loads.flatten_simple(docs).collect()
    assert [tuple(r) for r in got] == [("S1", "Zoë", 1, None, 3, "a.json")] * 2


def test_cross_join_flattening_equals_meta_flattening(docs):
    a = sorted(tuple(r) for r in json_loads.flatten_nested(docs).collect())
    b = sorted(tuple(r) for r in json_loads.flatten_nested_by_join(docs).collect())
    assert a == b


def test_header_flattening_reads_dotted_keys_whole(docs):
    rows = {r.file_name: r for r in json_loads.flatten.header(json_loads.nested_documents(docs), json_loads.HEADER, keep=["file_name"]).collect()}
    assert rows["d.json"].school_code == "W-1" and rows["d.json"].class_facility_projector is False
    assert rows["e.json"].class_level is None


def test_validation(docs):
    got = {r.file_name: r.status for r in json_docs.validate(docs).collect()}
    assert got == {"a.json": "ok", "b.json": "ok", "c.json": "ok", "d.json": "ok", "e.json": "ok",
                   "f.json": "no_records", "g.json": "no_records", "h.json": "malformed", "i.json": "no_records"}


def test_flatten_struct_columns(spark):
    df = spark.createDataFrame([(1, ((2, "x"), True))], "id int, a struct<b:struct<c:int,d:string>,e:boolean>")
    assert flatten.flatten(df).columns == ["id", "a_b_c", "a_b_d", "a_e"]


def _brute_force_drift(bodies):
    counts = Counter()
    for body in bodies:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        seen = set()

        def walk(v, path, top):
            if not top:
                kind = ("null" if v is None else "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float))
                        else "string" if isinstance(v, str) else "array" if isinstance(v, list) else "object")
                seen.add((path, kind))
            if isinstance(v, dict):
                for k, x in v.items():
                    walk(x, f"{path}.{k}" if path else k, False)
            elif isinstance(v, list):
                for x in v:
                    walk(x, path + "[]", False)

        walk(doc, "", True)
        counts.update(seen)
    return {(p, k, n) for (p, k), n in counts.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_drift_report_matches_a_brute_force_walk(spark, scale):
    source = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    bodies = pd.read_parquet(f"{source}/school_json.parquet")["body"]
    got = {tuple(r) for r in json_loads.json_schema_drift_report(spark, source).collect()}
    assert got == _brute_force_drift(bodies)


def test_documents_read_from_files_keep_their_relative_path(spark, scratch):
    from landfall import fs

    for name, _, body in DOCS:
        fs.write_bytes(os.path.join(scratch, "exports", "2024-01", name), body.encode("utf-8"))
    fs.write_bytes(os.path.join(scratch, "notes.txt"), b"not a document")
    docs = json_docs.read_json_files(spark, scratch)
    got = {r.file_name: r.body for r in docs.collect()}
    assert got == {f"exports/2024-01/{name}": body for name, _, body in DOCS}


def test_meta_names_clashing_with_record_names_need_a_prefix(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    # A document made up for the test whose header and records share the key "id".
    body = json.dumps({"id": "H1", "students": [{"id": "S1"}, {"id": "S2"}]})
    docs = json_docs.parse(spark.createDataFrame([("x.json", 1, body)], "file_name string, doc_no bigint, body string"))
    record = StructType([StructField("id", StringType())])
    meta = StructType([StructField("id", StringType())])
    with pytest.raises(ValueError):
        flatten.normalize(docs, ("students",), record, meta)
    got = flatten.normalize(docs, ("students",), record, meta, meta_prefix="doc_")
    assert got.columns == ["id", "doc_id"]
    assert sorted(tuple(r) for r in got.collect()) == [("S1", "H1"), ("S2", "H1")]


def _documents_strategy():
    from hypothesis import strategies as st

    text = st.one_of(st.none(), st.text(max_size=6))
    mark = st.one_of(st.none(), st.integers(min_value=-5, max_value=200))
    grade = st.one_of(st.none(), st.fixed_dictionaries({}, optional={"math": mark, "physics": mark, "chemistry": mark}))
    student = st.fixed_dictionaries({}, optional={"id": text, "name": text, "grade": grade})
    klass = st.one_of(st.none(), st.fixed_dictionaries({}, optional={"level": mark, "room": text, "teacher": text}))
    doc = st.fixed_dictionaries(
        {"class": klass}, optional={"school_name": text, "students": st.one_of(st.none(), st.lists(student, max_size=4))}
    )
    return st.lists(doc, min_size=1, max_size=8)


def test_nested_flattening_agrees_with_plain_python_on_generated_documents(spark):
    from hypothesis import HealthCheck, given, settings

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(_documents_strategy())
    def check(generated):
        # Documents generated for the test.
        rows = [(f"g{i}.json", i, json.dumps(d)) for i, d in enumerate(generated)]
        docs = json_docs.parse(spark.createDataFrame(rows, "file_name string, doc_no bigint, body string"))
        got = sorted((tuple(r) for r in json_loads.flatten_nested(docs).collect()), key=repr)
        expected = []
        for name, _, body in rows:
            d = json.loads(body)
            for s in d.get("students") or []:
                g = s.get("grade") or {}
                c = d.get("class") or {}
                expected.append((s.get("id"), s.get("name"), g.get("math"), g.get("physics"), g.get("chemistry"),
                                 d.get("school_name"), c.get("level"), c.get("room"), c.get("teacher"), name))
            if d.get("students"):
                frame = pd.json_normalize(d, record_path=["students"], meta=["school_name"], errors="ignore")
                assert len(frame) == len(d["students"])
        assert got == sorted(expected, key=repr)

    check()


def test_record_files_read_with_the_json_reader(spark, scratch):
    from landfall import fs

    # Record files made up for the test: pretty-printed, compact, and one cut off.
    fs.write_bytes(os.path.join(scratch, "a.json"), json.dumps([{"id": "S1", "math": 1}, {"id": "S2"}], indent=2).encode())
    fs.write_bytes(os.path.join(scratch, "b.json"), b'[{"id": "S3", "math": 7}]')
    fs.write_bytes(os.path.join(scratch, "c.json"), b'[{"id": "S4", "ma')
    schema = "id string, math bigint, _corrupt_record string"
    rows = json_docs.read_json_records(spark, scratch, schema).collect()
    good = sorted((r.id, r.math) for r in rows if r._corrupt_record is None)
    assert good == [("S1", 1), ("S2", None), ("S3", 7)]
    assert [r.file_name.endswith("c.json") for r in rows if r._corrupt_record is not None] == [True]


def test_trailing_text_makes_a_document_malformed(spark):
    # Bodies made up for the test.
    rows = [("a", 1, '{"students": [1]}'), ("b", 2, '{"students": [1]} x'), ("c", 3, '{"a": 1} {"b": 2}'),
            ("d", 4, '{"a": 1}, {"b": 2}'), ("e", 5, '  [1]\n'), ("f", 6, "")]
    docs = json_docs.parse(spark.createDataFrame(rows, "file_name string, doc_no bigint, body string"))
    got = {r.file_name: r.status for r in json_docs.validate(docs).collect()}
    assert got == {"a": "ok", "b": "malformed", "c": "malformed", "d": "malformed", "e": "ok", "f": "malformed"}
