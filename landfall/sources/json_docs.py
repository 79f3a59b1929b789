"""JSON documents: read, parse once into a VARIANT, classify their shape.

A document is one JSON value per file (pretty-printed or compact). Files are
read whole, one row each, with their path, so many documents can share a
folder. Parsing uses Spark's ``try_parse_json``: a malformed body gives a null
VARIANT instead of failing the job, and later steps pick fields out of the
VARIANT without parsing the text again. A body with text after its value
(or two values) counts as malformed too.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import ship_package

DOC = "doc"


def read_json_files(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """``file_name, body``: every file under ``root`` matching ``pattern``, read whole.

    ``file_name`` is the file's path below ``root``, so documents from many
    folders keep telling where they came from.
    """
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(root, wholetext=True)
    )
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    base = root.rstrip("/").split("://", 1)[-1]
    relative = F.substring(path, F.locate(base, path) + F.lit(len(base) + 1), 1 << 30)
    return files.select(relative.alias("file_name"), F.col("value").alias("body"))


def read_json_records(spark: SparkSession, paths: str | list[str], schema) -> DataFrame:
    """Records of JSON files that each hold a top-level array: one row per element.

    Spark's JSON reader does this itself with ``multiLine``; each file is one
    task. ``file_name`` is the file's full path. A file that does not parse
    gives one row of nulls with ``_corrupt_record`` set when the schema has
    that column, so bad files can be set apart.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .json(paths)
        .withColumn("file_name", F.col("_metadata.file_path"))
    )


def exactly_one_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value and nothing after it.

    Such a text can stand both as the only element of an array and as a field of
    an object. A second value makes the array longer, and a closing bracket or
    brace too many ends one of the two early or makes it invalid. These are
    streaming token scans, much cheaper than building the value.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    enclosed = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit(',"end":0}')))) == 2
    return F.coalesce(alone & enclosed, F.lit(False))


def parse(docs: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``doc``, the parsed VARIANT; null when the body is not exactly one valid JSON value.

    Of a key repeated in an object the last value counts, for which this turns on
    the session's setting ``spark.sql.variant.allowDuplicateKeys``.
    """
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(body)
    return docs.withColumn(DOC, F.when(exactly_one_value(text), F.try_parse_json(text)))


def at(path: tuple[str, ...]) -> str:
    """A VARIANT path naming each key literally, so keys may contain dots."""
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in path)


def is_array(doc: Column) -> Column:
    return F.try_variant_get(doc, "$", "array<variant>").isNotNull()


def is_object(doc: Column) -> Column:
    return F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()


def field_kind(doc: Column, path: tuple[str, ...]) -> Column:
    """JSON type of the value at ``path``: object, array, string, number, boolean, null; SQL null if absent."""
    v = F.try_variant_get(doc, at(path), "variant")
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.is_variant_null(v), "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def records(doc: Column, path: tuple[str, ...]) -> Column:
    """The array at ``path`` (``()`` for the document itself) as ``array<variant>``."""
    return F.try_variant_get(doc, at(path) if path else "$", "array<variant>")


def validate(docs: DataFrame, record_path: tuple[str, ...] = ("students",)) -> DataFrame:
    """Adds ``status``: ``malformed``, ``no_records`` or ``ok``.

    A document yields records when it is a non-empty top-level array, or an
    object whose ``record_path`` holds a non-empty array.
    """
    d = F.col(DOC)
    n = F.when(is_array(d), F.size(records(d, ()))).otherwise(F.size(records(d, record_path)))
    return docs.withColumn(
        "status",
        F.when(d.isNull(), "malformed").when(F.coalesce(n, F.lit(0)) > 0, "ok").otherwise("no_records"),
    )


# --- type paths, for schema drift -------------------------------------------------------


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def type_paths(body: str) -> set[tuple[str, str]]:
    """Every ``(path, json_type)`` a document holds; empty when it does not parse.

    Keys join with ``.`` (a key holding a dot is kept whole) and array
    elements add ``[]``. The top-level value itself has no path.
    """
    try:
        root = json.loads(body, parse_constant=_reject_constant)
    except (ValueError, TypeError, RecursionError):
        return set()
    out: set[tuple[str, str]] = set()
    stack = [("", root, True)]
    while stack:
        path, value, top = stack.pop()
        if not top:
            out.add((path, _kind(value)))
        if isinstance(value, dict):
            for k, v in value.items():
                stack.append((f"{path}.{k}" if path else k, v, False))
        elif isinstance(value, list):
            for v in value:
                stack.append((f"{path}[]", v, False))
    return out


def explode_type_paths(docs: DataFrame, body: str = "body") -> DataFrame:
    """``path, json_type``: one row per distinct pair in each parsable document."""

    def walk(batches):
        for pdf in batches:
            paths, kinds = [], []
            for b in pdf[body]:
                if b is None:
                    continue
                for p, k in type_paths(b):
                    paths.append(p)
                    kinds.append(k)
            if paths:
                yield pd.DataFrame({"path": paths, "json_type": kinds})

    ship_package(docs.sparkSession)
    return docs.select(body).mapInPandas(walk, "path string, json_type string")
