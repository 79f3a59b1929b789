"""Flattening nested data: record paths, repeated meta fields, dotted columns.

These follow ``pandas.json_normalize``: one output row per element of the
array at the record path (an empty, null or missing array gives none), the
record's own fields first, then the chosen parent ("meta") fields repeated on
each record, and nested objects turned into columns named by their path. All
of it is expression work on one row at a time (``explode`` and field
extraction), so it runs inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from landfall.sources.json_docs import DOC, at, records

Field = tuple[tuple[str, ...], str]


def leaf_fields(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], DataType]]:
    """Every non-struct field of ``schema`` with its path, depth first, in schema order."""
    out = []
    for f in schema.fields:
        path = prefix + (f.name,)
        if isinstance(f.dataType, StructType):
            out.extend(leaf_fields(f.dataType, path))
        else:
            out.append((path, f.dataType))
    return out


def column_name(path: tuple[str, ...], sep: str = "_") -> str:
    """The flat name of a field: its keys joined by ``sep``; dots inside keys become ``sep`` too."""
    return sep.join(path).replace(".", sep)


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Turn struct columns into one column per leaf field, at any depth (one ``select``)."""
    cols = []
    for path, _ in leaf_fields(df.schema):
        c = F.col(f"`{path[0]}`")
        for k in path[1:]:
            c = c.getField(k)
        cols.append(c.alias(column_name(path, sep)))
    return df.select(*cols)


def extract(variant: Column, schema: StructType, sep: str = "_") -> list[Column]:
    """Leaf fields of ``schema`` taken out of a VARIANT, one flat column each.

    Each field is cast on its own (``try_variant_get``), so a value of the
    wrong type nulls that cell only; an absent key or a null parent gives null.
    """
    return [
        F.try_variant_get(variant, at(path), t.simpleString()).alias(column_name(path, sep))
        for path, t in leaf_fields(schema)
    ]


def normalize(
    docs: DataFrame,
    record_path: tuple[str, ...],
    record_schema: StructType,
    meta_schema: StructType | None = None,
    keep: list[str] | None = None,
    sep: str = "_",
    meta_prefix: str = "",
    where: Column | None = None,
) -> DataFrame:
    """One row per element of the array at ``record_path`` of the parsed document.

    ``where`` picks the documents to flatten. It is evaluated inside the
    generator (``explode(when(where, records))``) rather than as a filter, so
    it reads the already parsed document instead of being pushed below the
    parse and parsing each body again.

    ``record_path`` may be ``()`` for documents that are an array themselves.
    Columns: the record's leaf fields, then the meta leaf fields (named with
    ``meta_prefix`` in front), then ``keep``. A meta name equal to a record
    name is an error; give a prefix to keep both.
    """
    keep = keep or []
    meta_names, meta_cols = [], []
    if meta_schema is not None:
        meta_names = [meta_prefix + column_name(p, sep) for p, _ in leaf_fields(meta_schema)]
        meta_cols = [c.alias(n) for c, n in zip(extract(F.col(DOC), meta_schema, sep), meta_names)]
    items = records(F.col(DOC), record_path)
    if where is not None:
        items = F.when(where, items)
    exploded = docs.select(*keep, *meta_cols, F.explode(items).alias("_record"))
    record_cols = extract(F.col("_record"), record_schema, sep)
    clash = {column_name(p, sep) for p, _ in leaf_fields(record_schema)} & set(meta_names)
    if clash:
        raise ValueError(f"meta fields clash with record fields: {sorted(clash)}; rename one side")
    return exploded.select(*record_cols, *[F.col(f"`{n}`") for n in meta_names], *keep)


def header(
    docs: DataFrame, meta_schema: StructType, keep: list[str] | None = None, sep: str = "_", where: Column | None = None
) -> DataFrame:
    """One row per document with its header fields flattened (only where ``where`` holds)."""
    keep = keep or []
    row = F.array(F.struct(*[F.col(f"`{k}`") for k in keep], *extract(F.col(DOC), meta_schema, sep)))
    if where is not None:
        row = F.when(where, row)
    return docs.select(F.inline(row))
