"""Scalar helpers for addresses and partition paths, as Spark expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def render_template(template: str, **columns: Column | str) -> Column:
    """Fill ``{name}`` placeholders of ``template`` with column values.

    ``render_template("https://h/{feed}/{version}.zip", feed="feed_code",
    version="version")`` becomes one ``concat`` of literals and columns.
    """
    pieces: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos : m.start()]))
        value = columns[m.group(1)]
        pieces.append((F.col(value) if isinstance(value, str) else value).cast("string"))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces) if pieces else F.lit("")


def version_range(first: int | Column, last: int | Column) -> Column:
    """The inclusive range of integer versions ``first .. last`` as an array."""
    lo = first if isinstance(first, Column) else F.lit(first).cast("bigint")
    hi = last if isinstance(last, Column) else F.lit(last).cast("bigint")
    return F.sequence(lo, hi)


def last_versions(latest: Column, n: int) -> Column:
    """The ``n`` consecutive versions ending at ``latest``, the latest included."""
    return F.sequence(latest - F.lit(n - 1), latest)


def partition_path(root: str, *parts: Column | str) -> Column:
    """``root/part1/part2/...`` as a column (parts may be columns or literals)."""
    cols = [F.lit(root.rstrip("/"))] + [p.cast("string") if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat_ws("/", *cols)


def partition_value(path: Column, depth_from_end: int = 1) -> Column:
    """The path segment ``depth_from_end`` places from the end (1 = last)."""
    return F.element_at(F.split(path, "/"), -depth_from_end)
