"""ZIP archives in a binary column, or in files that a column names: list, extract, and read members.

Each operator runs per partition in Python (``mapInPandas``) because it
needs ``zipfile``; batches are bounded in bytes by
``spark.sql.execution.arrow.maxBytesPerBatch``, so large archives do not pile
up in a worker. A text column of paths is read in place, so an archive may be
larger than a worker's memory. Members are read in chunks: hashed, written or
parsed as they come. A member is first read through once, so a damaged one
gives nothing rather than its first part.

A member path is unsafe when it is absolute (``/x``, ``\\x`` or ``C:x``) or
has a ``..`` segment; unsafe members are reported and never written.
"""

from __future__ import annotations

import csv as _csv
import hashlib
import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from landfall import fs
from landfall.session import ship_package

CHUNK = 1 << 20


# What a damaged or encrypted member raises when it is read.
UNREADABLE = (zipfile.BadZipFile, zlib.error, RuntimeError, OSError, EOFError, ValueError)
# Rows of member files that a task holds before it passes them on.
BATCH_ROWS = 20_000


def is_unsafe(name: str) -> bool:
    """True when a member path is absolute or climbs out with ``..``."""
    if name.startswith(("/", "\\")) or re.match(r"^[A-Za-z]:", name):
        return True
    return ".." in re.split(r"[/\\]", name)


def open_zip(content: bytes | str | None) -> zipfile.ZipFile | None:
    """The archive in ``content``, its bytes or its path; None when there is none or it is not a ZIP."""
    if content is None or len(content) == 0:
        return None
    try:
        if isinstance(content, str):
            store, path = fs.resolve(content)
            return zipfile.ZipFile(store.open_input_file(path))
        return zipfile.ZipFile(io.BytesIO(bytes(content)))
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, ValueError, EOFError):
        return None


def _chunks(z: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[bytes]:
    with z.open(info) as f:
        while chunk := f.read(CHUNK):
            yield chunk


def _member_digest(z: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[int, str]:
    h = hashlib.md5()
    n = 0
    for chunk in _chunks(z, info):
        h.update(chunk)
        n += len(chunk)
    return n, h.hexdigest()


def _is_whole(z: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    """Whether a member can be read to its end and has the right checksum."""
    try:
        _member_digest(z, info)
    except UNREADABLE:
        return False
    return True


def member_lines(z: zipfile.ZipFile, name: str, safe_only: bool = False) -> Iterator[tuple[list[str], Iterator[list[str]]]]:
    """Header and CSV records of each whole member whose last path segment is ``name``, parsed as they are read."""
    for info in z.infolist():
        if info.is_dir() or re.split(r"[/\\]", info.filename)[-1] != name or (safe_only and is_unsafe(info.filename)):
            continue
        if not _is_whole(z, info):
            continue
        _csv.field_size_limit(info.file_size + 1)  # a field may be as long as its file
        with z.open(info) as f:
            records = _csv.reader(io.TextIOWrapper(f, "utf-8-sig", errors="replace", newline=""))
            yield [h.strip() for h in next(records, [])], filter(None, records)


def opens_as_zip(content: Column) -> Column:
    """Boolean column: the binary value opens as a ZIP archive."""

    @F.pandas_udf(BooleanType())
    def _opens(s: pd.Series) -> pd.Series:
        return s.map(lambda c: open_zip(c) is not None)

    return _opens(content)


def explode_archives(df: DataFrame, keep: list[str], content: str = "content") -> DataFrame:
    """One row per member file of each archive: ``keep..., member, size, md5, safe, error``.

    Folder entries are skipped; an archive without members gives no row.
    Content that is empty or not a ZIP gives one row with ``error =
    'bad_archive'`` and null member fields; a member that cannot be read
    (bad checksum, unknown compression) has ``error = 'bad_member'``.
    """
    fields = [df.schema[k] for k in keep] + [
        StructField("member", StringType()),
        StructField("size", LongType()),
        StructField("md5", StringType()),
        StructField("safe", BooleanType()),
        StructField("error", StringType()),
    ]

    def run(batches):
        for pdf in batches:
            out = {k: [] for k in keep + ["member", "size", "md5", "safe", "error"]}

            def emit(row, member, size, md5, safe, error):
                for k in keep:
                    out[k].append(row[k])
                out["member"].append(member)
                out["size"].append(size)
                out["md5"].append(md5)
                out["safe"].append(safe)
                out["error"].append(error)

            for _, row in pdf.iterrows():
                z = open_zip(row[content])
                if z is None:
                    emit(row, None, None, None, None, "bad_archive")
                    continue
                with z:
                    for info in z.infolist():
                        if info.is_dir():
                            continue
                        try:
                            size, md5 = _member_digest(z, info)
                            emit(row, info.filename, size, md5, not is_unsafe(info.filename), None)
                        except UNREADABLE:
                            emit(row, info.filename, info.file_size, None, not is_unsafe(info.filename), "bad_member")
            res = pd.DataFrame(out)
            if len(res):
                yield res

    ship_package(df.sparkSession)
    return df.select(*keep, content).mapInPandas(run, StructType(fields))


def extract_archives(df: DataFrame, folder: str, keep: list[str], content: str = "content") -> DataFrame:
    """Write the safe members of each archive under the path in column ``folder``.

    A member lands at ``<folder>/<member path>`` with its bytes unchanged;
    rewriting a member on a retried task gives the same file. Returns one row
    per written file: ``keep..., rel_path, size, md5`` of the bytes written.
    Unsafe members and unreadable archives write nothing.
    """
    fields = [df.schema[k] for k in keep] + [
        StructField("rel_path", StringType()),
        StructField("size", LongType()),
        StructField("md5", StringType()),
    ]

    def run(batches):
        for pdf in batches:
            out = {k: [] for k in keep + ["rel_path", "size", "md5"]}
            for _, row in pdf.iterrows():
                z = open_zip(row[content])
                if z is None:
                    continue
                with z:
                    for info in z.infolist():
                        if info.is_dir() or is_unsafe(info.filename):
                            continue
                        if not _is_whole(z, info):
                            continue
                        size, md5 = fs.write_chunks(fs.join(row[folder], info.filename), _chunks(z, info))
                        for k in keep:
                            out[k].append(row[k])
                        out["rel_path"].append(info.filename)
                        out["size"].append(size)
                        out["md5"].append(md5)
            res = pd.DataFrame(out)
            if len(res):
                yield res

    ship_package(df.sparkSession)
    return df.select(*dict.fromkeys(keep + [folder, content])).mapInPandas(run, StructType(fields))


def read_member_csv(
    df: DataFrame, member: str, columns: list[str], keep: list[str], content: str = "content"
) -> DataFrame:
    """Rows of the CSV member whose last path segment is ``member``, by header name.

    Quoted fields may hold commas, quotes and line breaks; quotes are removed
    and the text is kept whole. Columns missing from a file's header are null,
    as are empty fields. Values stay text; cast them with Spark afterwards.
    An archive without the member gives no rows.
    """
    fields = [df.schema[k] for k in keep] + [StructField(c, StringType()) for c in columns]

    def run(batches):
        for pdf in batches:
            out = {k: [] for k in keep + columns}
            for _, row in pdf.iterrows():
                z = open_zip(row[content])
                if z is None:
                    continue
                with z:
                    for header, records in member_lines(z, member):
                        place = {h: i for i, h in enumerate(header)}
                        for record in records:
                            for k in keep:
                                out[k].append(row[k])
                            for c in columns:
                                i = place.get(c)
                                out[c].append((record[i] if i is not None and i < len(record) else None) or None)
                            if len(out[columns[0]]) >= BATCH_ROWS:
                                yield pd.DataFrame(out)
                                out = {k: [] for k in keep + columns}
            if out[columns[0]]:
                yield pd.DataFrame(out)

    ship_package(df.sparkSession)
    return df.select(*keep, content).mapInPandas(run, StructType(fields))


def member_items(df: DataFrame, item_keys: dict[str, str], keep: list[str], content: str = "content") -> DataFrame:
    """``keep..., member, item_id, digest`` for each identified line of the CSV members in ``item_keys``.

    ``item_keys`` maps a member's name without ``.txt`` to its identifying
    column. The digest covers a line's non-empty fields by header name, so the
    order of columns does not matter; of lines repeating an id, the last counts.
    A member also gives one row with a null ``item_id``, which shows that the
    archive holds it, lines or not. Unsafe and unreadable members give nothing.
    """
    names = ["member", "item_id", "digest"]
    fields = [df.schema[k] for k in keep] + [StructField(c, StringType()) for c in names]

    def items(z: zipfile.ZipFile, member: str, key: str) -> dict | None:
        found = None
        for header, records in member_lines(z, f"{member}.txt", safe_only=True):
            found = {None: None} if found is None else found
            for record in records:
                values = sorted((h, v) for h, v in zip(header, record) if v != "")
                found[dict(values).get(key, "")] = hashlib.md5(repr(values).encode("utf-8", "replace")).hexdigest()
        return found

    def run(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                z = open_zip(row[content])
                if z is None:
                    continue
                with z:
                    for member, key in item_keys.items():
                        found = items(z, member, key)
                        if found:
                            out = pd.DataFrame({"item_id": list(found), "digest": list(found.values())}, dtype=object)
                            yield out.assign(member=member, **{k: row[k] for k in keep})[keep + names]

    ship_package(df.sparkSession)
    return df.select(*keep, content).mapInPandas(run, StructType(fields))
