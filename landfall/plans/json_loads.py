"""JSON class exports to flat CSV, validation, schema drift and typed scans.

The documents come as ``file_name, doc_no, body`` rows (``school_json``), or
straight from files with :func:`landfall.sources.json_docs.read_json_files`.
A document takes one of four shapes:

* an array of student records ``{id, name, math, physics, chemistry}``;
* an object ``{school_name, class, students}`` whose ``class`` is text;
* an object whose ``class`` is ``{level, room, teacher}`` and whose students
  hold ``grade: {math, physics, chemistry}``;
* the same with ``class.facility: {monitor, projector}``.

Each job parses the body once, keeps the documents of its shape, flattens
them, writes CSV under ``json/`` and returns that CSV read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from landfall import fs
from landfall.operators import flatten
from landfall.plans.common import table_path
from landfall.session import work_dir
from landfall.sinks import csv
from landfall.sinks.tables import write_table
from landfall.sources import json_docs as jd

RECORDS = ("students",)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


FLAT_STUDENT = _struct(
    ("id", StringType()), ("name", StringType()), ("math", LongType()), ("physics", LongType()), ("chemistry", LongType())
)
GRADE = _struct(("math", LongType()), ("physics", LongType()), ("chemistry", LongType()))
NESTED_STUDENT = _struct(("id", StringType()), ("name", StringType()), ("grade", GRADE))
CLASS = _struct(("level", LongType()), ("room", StringType()), ("teacher", StringType()))
FACILITY = _struct(("monitor", BooleanType()), ("projector", BooleanType()))
DEEPER_CLASS = StructType(CLASS.fields + [StructField("facility", FACILITY)])
TEXT_CLASS_META = _struct(("school_name", StringType()), ("class", StringType()))
NESTED_META = _struct(("school_name", StringType()), ("class", CLASS))
DEEPER_META = _struct(("school_name", StringType()), ("class", DEEPER_CLASS))
HEADER = _struct(("school_name", StringType()), ("class", DEEPER_CLASS), ("school.code", StringType()))


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class documents, parsed: ``file_name, doc_no, body, doc``."""
    return jd.parse(spark.read.parquet(table_path(source_dir, "school_json")))


def array_shape(d: Column) -> Column:
    """The document is a top-level array of records."""
    return jd.is_array(d)


def text_class_shape(d: Column) -> Column:
    """An object whose ``class`` is text."""
    return jd.is_object(d) & (jd.field_kind(d, ("class",)) == "string")


def nested_shape(d: Column) -> Column:
    """An object whose ``class`` is an object or null."""
    return jd.is_object(d) & jd.field_kind(d, ("class",)).isin("object", "null")


def deeper_shape(d: Column) -> Column:
    """An object whose ``class`` is an object holding the key ``facility``."""
    has_facility = F.try_variant_get(d, jd.at(("class", "facility")), "variant").isNotNull()
    return jd.is_object(d) & (jd.field_kind(d, ("class",)) == "object") & has_facility


def nested_documents(docs: DataFrame) -> DataFrame:
    return docs.where(nested_shape(F.col(jd.DOC)))


def _doc() -> Column:
    return F.col(jd.DOC)


def flatten_simple(docs: DataFrame) -> DataFrame:
    return flatten.normalize(docs, (), FLAT_STUDENT, keep=["file_name"], where=array_shape(_doc()))


def flatten_multilevel(docs: DataFrame) -> DataFrame:
    return flatten.normalize(
        docs, RECORDS, FLAT_STUDENT, TEXT_CLASS_META, keep=["file_name"], where=text_class_shape(_doc())
    )


def flatten_nested(docs: DataFrame) -> DataFrame:
    return flatten.normalize(docs, RECORDS, NESTED_STUDENT, NESTED_META, keep=["file_name"], where=nested_shape(_doc()))


def flatten_deeper(docs: DataFrame) -> DataFrame:
    return flatten.normalize(docs, RECORDS, NESTED_STUDENT, DEEPER_META, keep=["file_name"], where=deeper_shape(_doc()))


def flatten_nested_by_join(docs: DataFrame) -> DataFrame:
    """The nested flattening, built from headers and records read apart.

    Headers and records are paired on the document's ``file_name``. Only the
    extracted fields are shuffled, never the documents.
    """
    nested = docs
    headers = flatten.header(nested, NESTED_META, keep=["file_name"], where=nested_shape(_doc()))
    items = F.when(nested_shape(_doc()), jd.records(_doc(), RECORDS))
    recs = nested.select("file_name", F.explode(items).alias("_record")).select(
        "file_name", *flatten.extract(F.col("_record"), NESTED_STUDENT)
    )
    record_cols = [c for c in recs.columns if c != "file_name"]
    header_cols = [c for c in headers.columns if c != "file_name"]
    return recs.join(headers, "file_name").select(*record_cols, *header_cols, "file_name")


def _to_csv(spark: SparkSession, rows: DataFrame, name: str, dest: str | None = None) -> DataFrame:
    dest = dest or work_dir(spark, name)
    path = fs.join(dest, "json", f"{name}.csv")
    csv.write_csv(rows, path)
    return csv.read_csv(spark, path, rows.schema)


def malformed(docs: DataFrame) -> DataFrame:
    return docs.where(F.col(jd.DOC).isNull()).select("file_name", "doc_no")


def json_simple_to_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Array documents to CSV, one row per student; malformed ones listed apart."""
    docs = documents(spark, source_dir)
    dest = work_dir(spark, "json_simple_to_csv")
    csv.write_csv(malformed(docs), fs.join(dest, "json", "_rejects", "malformed.csv"))
    return _to_csv(spark, flatten_simple(docs), "json_simple_to_csv", dest)


_STUDENT_COLS = """
    s->>'id' AS id, s->>'name' AS name,
    TRY_CAST(s->>'math' AS BIGINT) AS math, TRY_CAST(s->>'physics' AS BIGINT) AS physics,
    TRY_CAST(s->>'chemistry' AS BIGINT) AS chemistry"""

_NESTED_STUDENT_COLS = """
    s->>'id' AS id, s->>'name' AS name,
    TRY_CAST(s->'grade'->>'math' AS BIGINT) AS grade_math,
    TRY_CAST(s->'grade'->>'physics' AS BIGINT) AS grade_physics,
    TRY_CAST(s->'grade'->>'chemistry' AS BIGINT) AS grade_chemistry"""

_CLASS_COLS = """
    b->>'school_name' AS school_name,
    TRY_CAST(b->'class'->>'level' AS BIGINT) AS class_level,
    b->'class'->>'room' AS class_room, b->'class'->>'teacher' AS class_teacher"""

JSON_SIMPLE_TO_CSV_SQL = f"""
SELECT {_STUDENT_COLS}, file_name
FROM (SELECT file_name, unnest(json_extract(body, '$[*]')) AS s
      FROM school_json WHERE json_valid(body) AND json_type(body) = 'ARRAY')
"""


def json_multilevel_to_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header-and-records documents to CSV, header fields repeated on each student."""
    return _to_csv(spark, flatten_multilevel(documents(spark, source_dir)), "json_multilevel_to_csv")


JSON_MULTILEVEL_TO_CSV_SQL = f"""
SELECT {_STUDENT_COLS}, b->>'school_name' AS school_name, b->>'class' AS class, file_name
FROM (SELECT file_name, CAST(body AS JSON) AS b, unnest(json_extract(body, '$.students[*]')) AS s
      FROM school_json
      WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.class') = 'VARCHAR')
"""


def json_nested_meta_to_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested documents to CSV; nested fields become ``a_b`` columns."""
    return _to_csv(spark, flatten_nested(documents(spark, source_dir)), "json_nested_meta_to_csv")


JSON_NESTED_META_TO_CSV_SQL = f"""
SELECT {_NESTED_STUDENT_COLS}, {_CLASS_COLS}, file_name
FROM (SELECT file_name, CAST(body AS JSON) AS b, unnest(json_extract(body, '$.students[*]')) AS s
      FROM school_json
      WHERE json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.class') IN ('OBJECT', 'NULL'))
"""


def json_nested_cross_join_to_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nested flattening by pairing each document's header with its records."""
    return _to_csv(spark, flatten_nested_by_join(documents(spark, source_dir)), "json_nested_cross_join_to_csv")


JSON_NESTED_CROSS_JOIN_TO_CSV_SQL = JSON_NESTED_META_TO_CSV_SQL


def json_deeper_to_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with class facility flags to CSV, one row per student."""
    return _to_csv(spark, flatten_deeper(documents(spark, source_dir)), "json_deeper_to_csv")


JSON_DEEPER_TO_CSV_SQL = f"""
SELECT {_NESTED_STUDENT_COLS}, {_CLASS_COLS},
       TRY_CAST(b->'class'->'facility'->>'monitor' AS BOOLEAN) AS class_facility_monitor,
       TRY_CAST(b->'class'->'facility'->>'projector' AS BOOLEAN) AS class_facility_projector,
       file_name
FROM (SELECT file_name, CAST(body AS JSON) AS b, unnest(json_extract(body, '$.students[*]')) AS s
      FROM school_json
      WHERE json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.class') = 'OBJECT'
        AND json_type(body, '$.class.facility') IS NOT NULL)
"""


def json_header_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per nested document with its header flattened at every depth."""
    docs = documents(spark, source_dir)
    return flatten.header(docs, HEADER, keep=["file_name"], where=nested_shape(_doc()))


JSON_HEADER_FLATTEN_SQL = f"""
SELECT file_name, {_CLASS_COLS},
       TRY_CAST(b->'class'->'facility'->>'monitor' AS BOOLEAN) AS class_facility_monitor,
       TRY_CAST(b->'class'->'facility'->>'projector' AS BOOLEAN) AS class_facility_projector,
       b->>'$."school.code"' AS school_code
FROM (SELECT file_name, CAST(body AS JSON) AS b FROM school_json
      WHERE json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.class') IN ('OBJECT', 'NULL'))
"""


def json_document_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's status before flattening: ok, malformed or no_records.

    Malformed documents go to a quarantine table in the job's working folder, whole.
    """
    docs = documents(spark, source_dir)
    quarantine = fs.join(work_dir(spark, "json_document_validation"), "quarantine")
    write_table(docs.where(F.col(jd.DOC).isNull()).select("file_name", "doc_no", "body"), quarantine)
    return jd.validate(docs, RECORDS).select("file_name", "doc_no", "status")


JSON_DOCUMENT_VALIDATION_SQL = """
SELECT file_name, doc_no,
       CASE WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) = 'ARRAY' AND json_array_length(body) > 0 THEN 'ok'
            WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.students') = 'ARRAY'
                 AND json_array_length(body, '$.students') > 0 THEN 'ok'
            ELSE 'no_records' END AS status
FROM school_json
"""


def json_schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each field path, the JSON types it takes and in how many documents."""
    docs = spark.read.parquet(table_path(source_dir, "school_json"))
    return (
        jd.explode_type_paths(docs)
        .groupBy("path", "json_type")
        .agg(F.count(F.lit(1)).alias("documents"))
    )


JSON_SCHEMA_DRIFT_REPORT_SQL = r"""
WITH nodes AS (
    SELECT d.file_name, t.fullkey, t.type
    FROM school_json d, json_tree(d.body) t
    WHERE json_valid(d.body) AND t.fullkey <> '$'),
paths AS (
    SELECT file_name,
           regexp_replace(
               regexp_replace(regexp_replace(fullkey, '\[[0-9]+\]', '[]', 'g'), '"([^"]*)"', '\1', 'g'),
               '^\$\.?', '') AS path,
           CASE type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                     WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM nodes)
SELECT path, json_type, count(DISTINCT file_name) AS documents FROM paths GROUP BY path, json_type
"""


def json_document_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each object document as one typed row that keeps its nesting and file path.

    ``class`` is typed as an object (with its facility flags) and also kept as
    ``class_text`` for documents where it is text; ``class_kind`` tells which.
    """
    docs = documents(spark, source_dir)
    d = F.col(jd.DOC)
    # A student keeps both record shapes: a grade object, or flat subject marks.
    student = StructType(NESTED_STUDENT.fields + FLAT_STUDENT.fields[2:])
    row = F.struct(
        F.col("file_name"),
        F.col("doc_no"),
        F.try_variant_get(d, jd.at(("school_name",)), "string").alias("school_name"),
        F.try_variant_get(d, jd.at(("school.code",)), "string").alias("school_code"),
        jd.field_kind(d, ("class",)).alias("class_kind"),
        F.try_variant_get(d, jd.at(("class",)), DEEPER_CLASS.simpleString()).alias("class"),
        F.when(jd.field_kind(d, ("class",)) == "string", F.try_variant_get(d, jd.at(("class",)), "string")).alias("class_text"),
        F.try_variant_get(d, jd.at(RECORDS), f"array<{student.simpleString()}>").alias("students"),
    )
    # Object documents only, chosen inside the generator so each body is parsed once.
    return docs.select(F.inline(F.when(jd.is_object(d), F.array(row))))


SUBJECTS = ("math", "physics", "chemistry")


def subject_grades(docs: DataFrame) -> DataFrame:
    """``school_name, subject, records, grades, mean_grade`` over the student records of parsed documents.

    A grade is a number under the subject's name, in the record or in its
    ``grade`` object. Records that a document repeats count once.
    """
    d = _doc()
    school = F.when(jd.field_kind(d, ("school_name",)) == "string", F.try_variant_get(d, jd.at(("school_name",)), "string"))
    items = F.when(jd.is_array(d), jd.records(d, ())).otherwise(jd.records(d, RECORDS))
    # As text, a record's keys have a fixed order, so equal records are equal texts.
    distinct = F.array_distinct(F.transform(items, lambda item: F.coalesce(F.to_json(item), F.lit("null"))))
    records = docs.select(school.alias("school_name"), F.explode(distinct).alias("text")).select(
        "school_name", F.try_parse_json("text").alias("record")
    )

    def grade(subject: str) -> Column:
        found = [
            F.when(jd.field_kind(F.col("record"), path) == "number", F.try_variant_get("record", jd.at(path), "double"))
            for path in ((subject,), ("grade", subject))
        ]
        return F.coalesce(*found)

    graded = records.select("school_name", *[grade(s).alias(s) for s in SUBJECTS])
    schools = graded.groupBy("school_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.array(*[F.struct(F.lit(s).alias("subject"), F.count(s).alias("grades"), F.avg(s).alias("mean_grade")) for s in SUBJECTS]).alias("s"),
    )
    return schools.select("school_name", "records", F.inline("s")).select(
        "school_name", "subject", "records", "grades", "mean_grade"
    )


def school_subject_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each school's student records, grades and mean grade per subject, whatever shape its documents have."""
    return subject_grades(documents(spark, source_dir))


SCHOOL_SUBJECT_REPORT_SQL = """
WITH docs AS (SELECT file_name, CAST(body AS JSON) AS b FROM school_json WHERE json_valid(body)),
recs AS (
    SELECT DISTINCT file_name, CASE WHEN json_type(b) = 'OBJECT' THEN b->>'school_name' END AS school_name, CAST(s AS VARCHAR) AS s
    FROM (SELECT file_name, b,
                 unnest(CASE WHEN json_type(b) = 'ARRAY' THEN json_extract(b, '$[*]') ELSE json_extract(b, '$.students[*]') END) AS s
          FROM docs)),
grades AS (
    SELECT school_name, subject,
           coalesce(TRY_CAST(json_extract_string(s, '$.' || subject) AS DOUBLE),
                    TRY_CAST(json_extract_string(s, '$.grade.' || subject) AS DOUBLE)) AS grade
    FROM recs, (VALUES ('math'), ('physics'), ('chemistry')) t(subject))
SELECT school_name, subject, count(*) AS records, count(grade) AS grades, avg(grade) AS mean_grade
FROM grades GROUP BY school_name, subject
"""
