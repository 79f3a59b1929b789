"""Token files: exact round trip against the tokenizer on whole texts."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from landfall.llm import token_files
from landfall.llm.token_files import EliasFano, document_tokens, read_tokens, write_tokens


def encoded(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


@pytest.mark.parametrize("top", [0, 3, 1000, 2**40, 2**62])
def test_elias_fano_finds_every_value(top):
    rng = random.Random(top)
    for n in (1, 2, 63, 700, 5000):
        values = np.array(sorted(rng.randint(0, top) for _ in range(n)), np.int64)
        coded = EliasFano.encode(values)
        assert (coded.select(0, n) == values).all()
        for _ in range(20):
            a, b = sorted((rng.randint(0, n), rng.randint(0, n)))
            assert (coded.select(a, b) == values[a:b]).all()


def test_round_trip_of_odd_texts(spark, scratch, monkeypatch):
    texts = [
        None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "a\n b", "\n\na\t b c", "x  y", "it's  we'll", "<|endoftext|> a", "é𝄞 ñ 12 ½",
        "a b\n", "one two three", "word " * 50_000, "q" * 100_000, "   x", "x\x1c y", "x\x85 y z",
    ]
    rows = [(7 * i - 40, t, "s") for i, t in enumerate(texts)] + [(None, "no id", "s"), (9, "tie a", "s"), (9, "tie b", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    write_tokens(docs, scratch + "/tokens")
    found = sorted(read_tokens(spark, scratch + "/tokens").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r["start"] for r in found] == np.cumsum([0] + [r["n_tokens"] for r in found]).tolist()[:-1]
    assert sorted((r["doc_id"] or 0, r["ids"]) for r in found) == sorted((r[0] or 0, ids) for r, ids in zip(rows, encoded([r[1] for r in rows])))
    write_tokens(docs.limit(0), scratch + "/none")
    assert read_tokens(spark, scratch + "/none").count() == 0


def test_remembered_pieces_take_little_memory():
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    texts = pa.array([" ".join(f"w{i}" for i in range(at, at + 1000)) for at in range(0, 100_000, 1000)])
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    for _ in encoder(texts):
        pass
    del _
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 60 * 100_000


def test_pieces_of_later_groups_replace_earlier_ones(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_PIECES", 50)
    monkeypatch.setattr(token_files, "LEARNT_PIECES", 7)
    monkeypatch.setattr(token_files, "GROUP_BYTES", 100)
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab") * rng.randint(1, 9) + str(rng.randint(0, 40)) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    found = [part.tolist() for ids, ends in encoder(pa.array(texts)) for part in np.split(ids, ends[:-1])]
    assert found == [ids[:-1] for ids in encoded(texts)]


def test_stored_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{source}/documents.parquet").orderBy("doc_id").collect()
    start, expected = 0, []
    for doc, ids in zip(docs, encoded([d["text"] for d in docs])):
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, document_tokens(spark, source).collect())) == expected
