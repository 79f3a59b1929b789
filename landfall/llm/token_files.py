"""Token files: ids in one array, with document boundaries in Elias-Fano form.

A folder holds shards in ascending document order and a manifest. A shard is

    ids          unsigned 16-bit or 32-bit little-endian integers, all documents one after the other
    ends         where each document ends in the ids, Elias-Fano coded
    doc ids      less the first one, Elias-Fano coded
    footer       JSON with the counts and the places of the above, then its length in 4 bytes

Elias-Fano keeps a rising sequence of n numbers up to u in about n * (2 + log2(u / n))
bits and still finds any of them at once.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall import fs
from landfall.llm.shingles import text_groups
from landfall.plans.common import table_path
from landfall.session import ship_package, work_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
# Encoded pieces of text that each Python worker remembers, unless one group of texts has more.
CACHED_PIECES = 400_000
# New pieces encoded at a time.
LEARNT_PIECES = 1 << 15
# Bytes of text encoded at a time.
GROUP_BYTES = 1 << 21
READ_IDS = 1 << 22
SPACES = " \t\n\x0b\x0c\r"
WIDE_SPACES = [int.from_bytes(c.encode(), "big") for c in map(chr, range(0x80, 0x3001)) if c.isspace()]
MANIFEST = "shard int, path string, documents long, tokens long"


class EliasFano:
    """A rising sequence of integers from 0: low bits side by side, high bits as steps in a bit string."""

    BLOCK = 512  # bits between two entries of the directory of ones

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        ones = np.bitwise_count(np.pad(high, (0, -len(high) % (self.BLOCK // 8)))).reshape(-1, self.BLOCK // 8).sum(axis=1, dtype=np.int64)
        self.ones_before = np.concatenate([[0], np.cumsum(ones)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)[:, 64 - low_bits :]
        steps = np.zeros((top >> low_bits) + n + 1, np.uint8)
        steps[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(bits), np.packbits(steps))

    def select(self, first: int, last: int) -> np.ndarray:
        """The values from number ``first`` up to but without ``last``."""
        if last <= first:
            return np.empty(0, np.int64)
        block, end = np.searchsorted(self.ones_before, [first, last - 1], "right") - 1
        steps = np.unpackbits(self.high[block * self.BLOCK // 8 : (end + 1) * self.BLOCK // 8])
        ones = np.flatnonzero(steps)[first - self.ones_before[block] :][: last - first] + block * self.BLOCK
        at, to = first * self.low_bits, last * self.low_bits
        low = np.unpackbits(self.low[at // 8 : -(-to // 8)])[at % 8 :][: to - at].reshape(last - first, self.low_bits)
        wide = np.zeros((last - first, 64), np.uint8)
        wide[:, 64 - self.low_bits :] = low
        return (ones - np.arange(first, last) << self.low_bits) | np.packbits(wide, axis=1).view(">u8").ravel().astype(np.int64)


class PieceEncoder:
    """Encodes whole texts with a byte-level tokenizer and remembers its pieces.

    A byte-level tokenizer never joins a visible character with white space
    behind it, so pieces cut there encode alone as they do in the text. Each
    different piece of a group of texts is looked up once, whatever its count.
    Pieces are remembered in Arrow arrays, a few bytes each. When there are too
    many, those of the latest group of texts stay.
    """

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(vocabulary)
        tokens = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if len(tokens) <= 1 << 16 else "<u4")
        # In a byte-level vocabulary each character of a token stands for one byte.
        self.token_bytes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.token_bytes[list(tokens.values())] = [len(t) for t in tokens]
        self.pieces = pa.array([], pa.large_string())
        self.ids, self.ends = np.empty(0, self.dtype), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> np.ndarray:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(e.ids for e in coded), self.dtype)

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces many at a time: those between white space and a visible character as one text."""
        joined = [p for p in pieces if p[0] in SPACES and not p[-1].isspace()]
        alone = [p for p in pieces if p[0] not in SPACES or p[-1].isspace()]
        ids = self._encode(["".join(joined[at : at + 1000]) for at in range(0, len(joined), 1000)] + alone)
        lengths = np.fromiter((len(p.encode()) for p in chain(joined, alone)), np.int64, len(pieces))
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(lengths)) + 1
        self.pieces = pa.concat_arrays([self.pieces, pa.array(joined + alone, pa.large_string())])
        self.ends = np.concatenate([self.ends, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def _places(self, pieces: pa.LargeStringArray) -> np.ndarray:
        """The place of each of these different pieces among those remembered."""
        place = pc.index_in(pieces, value_set=self.pieces)
        if len(self.pieces) + place.null_count > CACHED_PIECES:
            known = place.drop_null()
            self.pieces = self.pieces.take(known)
            self.ids, self.ends = _ranges(self.ids, self.ends[known], self.ends[known.to_numpy() + 1])
            place = pc.index_in(pieces, value_set=self.pieces)
        if place.null_count:
            before, new = len(self.pieces), pieces.filter(place.is_null())
            for at in range(0, len(new), LEARNT_PIECES):
                self._learn(new.slice(at, LEARNT_PIECES).to_pylist())
            place = pc.coalesce(place, pc.add(pc.index_in(pieces, value_set=self.pieces[before:]), before))
        return place.to_numpy()

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For groups of texts in order: their ids one after the other, and where each text ends in them."""
        for data, offsets in text_groups(texts, GROUP_BYTES):
            data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
            starts = piece_starts(data, offsets)
            bounds = np.append(starts, len(data))
            pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
            place = self._places(pieces.dictionary)
            known, known_ends = _ranges(self.ids, self.ends[place], self.ends[place + 1])
            used = pieces.indices.to_numpy()
            ids, ends = _ranges(known, known_ends[used], known_ends[used + 1])
            yield ids, ends[np.searchsorted(starts, offsets[1:])]


def _ranges(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given ranges of ``values`` one after the other, and their bounds in the result."""
    sizes = last - first
    ends = np.append(0, np.cumsum(sizes))
    return values[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])], ends


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at the start of a text, and at ASCII white space behind a character that is not white space."""
    is_space = np.zeros(256, bool)
    is_space[list(SPACES.encode())] = True
    space = is_space[data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    at = np.flatnonzero(begins)
    at = at[data[at - 1] >= 0x80]
    # Other white space is two or three bytes long; a run that it begins stays whole.
    two = data[at - 1].astype(np.int32) | data[at - 2].astype(np.int32) << 8
    three = two | data[at - 3].astype(np.int32) << 16
    begins[at[np.isin(two, WIDE_SPACES) | np.isin(three, WIDE_SPACES)]] = False
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(begins)


@lru_cache(maxsize=1)
def piece_encoder(vocabulary: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps its pieces from task to task."""
    return PieceEncoder(vocabulary)


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Encode every text, with ``end_id`` behind it, and write shards and their manifest to a new ``folder``.

    Documents go in ascending order of their integer id; those with a null id
    come first. A null text counts as empty, and rows with equal ids are
    documents of their own. A task that runs again writes a shard of a new name;
    only shards in the manifest count.
    """
    ship_package(docs.sparkSession)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = piece_encoder(vocabulary), TaskContext.get().partitionId()
        path = fs.join(folder, f"shard-{shard:05d}-{uuid.uuid4().hex[:8]}.tokens")
        sizes, ids, nulls, out = [], [], 0, None
        for batch in batches:
            if out is None and batch.num_rows:
                fs.make_dirs(folder)
                files, place = fs.resolve(path)
                out = files.open_output_stream(place)
            for coded, stops in encoder(batch.column(1)):
                out.write(np.insert(coded, stops, end_id).data)
                sizes.append(np.diff(stops, prepend=0) + 1)
            nulls += batch.column(0).null_count
            ids.append(batch.column(0).drop_null().to_numpy())
        if out is None:
            return
        ids, ends = np.concatenate(ids), np.cumsum(np.concatenate(sizes))
        base = int(ids[0]) if len(ids) else 0
        parts = {"ends": EliasFano.encode(ends), "ids": EliasFano.encode(ids.astype(np.uint64) - np.uint64(base % (1 << 64)))}
        about = {"width": encoder.dtype.itemsize, "documents": len(ends), "tokens": int(ends[-1]), "null_ids": nulls, "first_id": base}
        for name, coded in parts.items():
            about[name] = [coded.n, coded.low_bits, len(coded.low), len(coded.high)]
            out.write(coded.low.tobytes() + coded.high.tobytes())
        footer = json.dumps(about).encode()
        out.write(footer + len(footer).to_bytes(4, "little"))
        out.close()
        yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "documents": len(ends), "tokens": int(ends[-1])}], manifest)

    manifest = pa.schema([("shard", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())])
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    in_order = texts.repartitionByRange("id").sortWithinPartitions("id")
    in_order.mapInArrow(run, MANIFEST).write.parquet(fs.join(folder, "manifest"))


def read_shard(path: str) -> Iterator[tuple[np.ndarray, np.ma.MaskedArray | list, np.ndarray]]:
    """Blocks of a shard: where each document begins and ends, their ids, and the tokens of the block."""
    files, place = fs.resolve(path)
    with files.open_input_file(place) as file:
        size = file.size()
        length = int.from_bytes(file.read_at(4, size - 4), "little")
        about = json.loads(file.read_at(length, size - 4 - length))
        at, coded = about["tokens"] * about["width"], {}
        for name in ("ends", "ids"):
            n, low_bits, low, high = about[name]
            data = np.frombuffer(file.read_at(low + high, at), np.uint8)
            coded[name], at = EliasFano(n, low_bits, data[:low], data[low:]), at + low + high
        first, begin = 0, 0
        while first < about["documents"]:
            # As many documents as READ_IDS hold on average, then fewer if these are long.
            count = max(1, min(about["documents"] - first, READ_IDS * about["documents"] // about["tokens"]))
            ends = coded["ends"].select(first, first + count)
            count = max(1, int(np.searchsorted(ends, begin + READ_IDS, "right")))
            bounds = np.concatenate([[begin], ends[:count]])
            count = len(bounds) - 1
            nulls = min(count, max(0, about["null_ids"] - first))
            after = first - about["null_ids"]
            ids = (coded["ids"].select(max(0, after), max(0, after + count)) + about["first_id"]).tolist()
            tokens = file.read_at(int(bounds[-1] - begin) * about["width"], begin * about["width"])
            yield bounds, [None] * nulls + ids, np.frombuffer(tokens, f"<u{about['width']}")
            first, begin = first + count, int(bounds[-1])


def read_tokens(spark: SparkSession, folder: str, digest: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens`` and the ``ids`` of every document in ``folder``.

    ``start`` counts the ids of all documents before it. With ``digest``, the
    column ``ids_crc32`` takes the place of ``ids``: the checksum of the ids as
    little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    shards = spark.read.schema(MANIFEST).parquet(fs.join(folder, "manifest"))
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))  # a row for each shard
    placed = shards.select("path", F.coalesce(before, F.lit(0)).alias("start"))
    last = "ids_crc32 long" if digest else "ids array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for batch in batches for r in batch.to_pylist()):
            for bounds, ids, tokens in read_shard(path):
                inside = bounds - bounds[0]
                if digest:
                    wide = memoryview(tokens.astype("<u4")).cast("B")
                    content = pa.array([zlib.crc32(wide[4 * a : 4 * b]) for a, b in zip(inside[:-1].tolist(), inside[1:].tolist())], pa.int64())
                else:
                    content = pa.ListArray.from_arrays(pa.array(inside, pa.int32()), pa.array(tokens.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(bounds[:-1] + start), pa.array(np.diff(bounds)), content],
                    ["doc_id", "start", "n_tokens", last.split()[0]],
                )

    spread = placed.repartition(max(1, min(10_000, shards.count())))
    return spread.mapInArrow(run, f"doc_id long, start long, n_tokens long, {last}")


def stored_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the session's working folder and read back each document's place and checksum."""
    folder = work_dir(docs.sparkSession, "tokens")
    write_tokens(docs, folder, vocabulary)
    return read_tokens(docs.sparkSession, folder, digest=True)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of all documents, read back from their token files."""
    return stored_tokens(spark.read.parquet(table_path(source_dir, "documents")))
