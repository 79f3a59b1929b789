"""Byte-level file access for drivers and executors.

Spark reads and writes tables; raw files (archives, copied objects, markers,
commit entries) are handled with ``pyarrow.fs``, which speaks local paths,
``file://``, HDFS, S3 and GCS URIs alike, so the same code runs on a laptop and
on a cluster. Every function takes a URI or an absolute path.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyarrow import fs as pafs


@lru_cache(maxsize=64)
def _filesystem_for(root: str) -> pafs.FileSystem:
    if root.startswith("file:"):
        return pafs.LocalFileSystem()
    fs, _ = pafs.FileSystem.from_uri(root)
    return fs


# Spark's names for S3 addresses, which pyarrow knows as s3.
_HADOOP_S3 = re.compile(r"^s3[an]://")
_SHORT_URI = re.compile(r"^([A-Za-z][A-Za-z0-9+.-]*):/(?!/)")


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """The filesystem and the path inside it for ``uri``.

    Hadoop-style URIs without an authority (``file:/tmp/x``) are accepted too.
    """
    uri = _HADOOP_S3.sub("s3://", uri)
    short = _SHORT_URI.match(uri)
    if short:
        uri = f"{short.group(1)}:///{uri[short.end():]}"
    if "://" not in uri:
        return _filesystem_for("file:"), uri
    scheme, rest = uri.split("://", 1)
    if scheme == "file":
        return _filesystem_for("file:"), "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    authority = rest.split("/", 1)[0]
    _, path = pafs.FileSystem.from_uri(uri)
    return _filesystem_for(f"{scheme}://{authority}"), path


def join(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def exists(uri: str) -> bool:
    fs, path = resolve(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def is_dir(uri: str) -> bool:
    fs, path = resolve(uri)
    return fs.get_file_info(path).type == pafs.FileType.Directory


def make_dirs(uri: str) -> None:
    fs, path = resolve(uri)
    fs.create_dir(path, recursive=True)


def read_bytes(uri: str) -> bytes:
    fs, path = resolve(uri)
    with fs.open_input_stream(path) as f:
        return f.read()


def digest(uri: str, chunk: int = 1 << 22) -> tuple[int, str]:
    """Length and MD5 of the file at ``uri``, read in chunks."""
    fs, path = resolve(uri)
    h = hashlib.md5()
    n = 0
    with fs.open_input_stream(path) as f:
        while True:
            block = f.read(chunk)
            if not block:
                break
            h.update(block)
            n += len(block)
    return n, h.hexdigest()


def write_bytes(uri: str, data: bytes) -> tuple[int, str]:
    """Write ``data`` to ``uri`` (replacing it); returns its length and MD5."""
    return write_chunks(uri, [data])


def write_chunks(uri: str, chunks: Iterable[bytes]) -> tuple[int, str]:
    """Write ``chunks`` one after another to ``uri`` (replacing it); returns the length and MD5 of the whole."""
    fs, path = resolve(uri)
    parent = path.rsplit("/", 1)[0]
    if parent:
        fs.create_dir(parent, recursive=True)
    digest, length = hashlib.md5(), 0
    with fs.open_output_stream(path) as f:
        for chunk in chunks:
            f.write(chunk)
            digest.update(chunk)
            length += len(chunk)
    return length, digest.hexdigest()


def write_text_atomic(uri: str, text: str) -> None:
    """Write a small text file under a temporary name, then move it in place."""
    fs, path = resolve(uri)
    parent, name = path.rsplit("/", 1)
    fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{name}.{uuid.uuid4().hex[:8]}.tmp"
    with fs.open_output_stream(tmp) as f:
        f.write(text.encode("utf-8"))
    fs.move(tmp, path)


def read_json(uri: str):
    return json.loads(read_bytes(uri).decode("utf-8"))


def move(src: str, dst: str) -> None:
    fs, src_path = resolve(src)
    _, dst_path = resolve(dst)
    parent = dst_path.rsplit("/", 1)[0]
    if parent:
        fs.create_dir(parent, recursive=True)
    fs.move(src_path, dst_path)


def delete_dir(uri: str) -> None:
    fs, path = resolve(uri)
    if fs.get_file_info(path).type == pafs.FileType.Directory:
        fs.delete_dir(path)


def delete_file(uri: str) -> None:
    fs, path = resolve(uri)
    if fs.get_file_info(path).type == pafs.FileType.File:
        fs.delete_file(path)


def list_children(uri: str) -> list[tuple[str, bool]]:
    """Names directly under ``uri`` with a flag that is true for folders."""
    fs, path = resolve(uri)
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return []
    infos = fs.get_file_info(pafs.FileSelector(path, recursive=False))
    return [(i.base_name, i.type == pafs.FileType.Directory) for i in infos]


def list_entries(uri: str, at_once: int = 10_000) -> Iterator[list[tuple[str, bool, int | None, float | None]]]:
    """What lies directly under ``uri``, some entries at a time: name, whether it is a folder, size, mtime (epoch seconds)."""
    fs, path = resolve(uri)
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return
    infos = fs.get_file_info(pafs.FileSelector(path, recursive=False))
    for at in range(0, len(infos), at_once):
        yield [
            (i.base_name, i.type == pafs.FileType.Directory, i.size, i.mtime.timestamp() if i.mtime is not None else None)
            for i in infos[at : at + at_once]
        ]


def list_files(uri: str) -> list[tuple[str, int, float | None]]:
    """Every file below ``uri``: path relative to it, size, mtime (epoch seconds)."""
    fs, path = resolve(uri)
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return []
    infos = fs.get_file_info(pafs.FileSelector(path, recursive=True))
    base = path.rstrip("/") + "/"
    out = []
    for i in infos:
        if i.type == pafs.FileType.File:
            mtime = i.mtime.timestamp() if i.mtime is not None else None
            out.append((i.path[len(base):], i.size, mtime))
    return out
