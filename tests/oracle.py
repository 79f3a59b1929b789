"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

import os
import math

import duckdb


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of the source tables at ``scale``; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, source_dir: str):
    con = duckdb.connect()
    for name in os.listdir(source_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(source_dir, name)}')"
            )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", str(v)) if v is not None else ("null",)


def multiset(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_matches_sql(df, sql: str, source_dir: str):
    cols, expected = duckdb_result(sql, source_dir)
    got = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    e, g = multiset(expected), multiset(got)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    assert g == e, "values differ: " + str(next((a, b) for a, b in zip(g, e) if a != b))
