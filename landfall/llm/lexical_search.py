"""Best documents for each query text by weighted shared terms, exact and without scoring every document.

Documents are searched in blocks. In a block each query term has a posting list
of the documents that hold it, with its impact on their scores, and a sparse
table that answers the greatest impact in any stretch of the list in constant
time. The sum of those answers bounds every score in an interval of documents.
A query takes its intervals best bound first, splits each at the document of
greatest impact, and stops when no interval left can reach its worst kept hit.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.shingles import text_buffers
from landfall.plans.common import table_path
from landfall.session import ship_package, work_dir

HITS = 50
# Query terms, with repeats across queries, that are searched for in one pass over the documents.
PASS_TERMS = 1 << 20
# Postings and documents that one block holds, about; their sparse tables take some 14 times the postings' size.
BLOCK_POSTINGS, BLOCK_DOCS = 1 << 19, 1 << 14
# An interval of fewer documents is scored as a whole.
LEAF_DOCS = 256
# Documents are ordered by which of so many frequent query terms they hold, so that an interval's documents are alike and its bound is close.
ORDER_TERMS = 48
# Letters, digits and every byte beyond ASCII make terms; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def term_lists(texts: pa.Array) -> Iterator[list[bytes]]:
    """The terms of each text in order: runs of ASCII letters, digits and characters beyond ASCII; none for a null."""
    data, offsets = text_buffers(texts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[start:end].tobytes().translate(_TERM_BYTES).split()


def term_weight(documents: int, holders: int) -> int:
    """The weight of a term that ``holders`` of so many ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class Block:
    """Posting lists of a block of documents, with a sparse table of greatest impacts."""

    def __init__(self, ids: np.ndarray, missing: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        self.ids, self.missing = ids, missing
        self._bits = max(1, (len(ids) - 1).bit_length())
        order = np.argsort(term.astype(np.int64) << self._bits | doc)
        self._doc, self._impact = doc[order], impact[order]
        self._place = term[order].astype(np.int64) << self._bits | self._doc
        # Among equal impacts a scattered document wins, so that copies don't split off one by one.
        self._scatter, low = 0x9E3779B1, (1 << self._bits) - 1
        self._gather = pow(self._scatter, -1, 1 << self._bits)
        levels = [self._impact << self._bits | (self._doc * self._scatter & low)]
        longest = int(np.bincount(term).max(initial=1)) if len(term) else 1
        for k in range(longest.bit_length() - 1):
            last, half = levels[-1], 1 << k
            longer = last.copy()
            np.maximum(last[:-half], last[half:], out=longer[:-half])
            levels.append(longer)
        self._greatest = np.stack(levels)

    def _bounds(self, start: np.ndarray, end: np.ndarray) -> tuple[int, int]:
        """A bound of every score between posting places, and the document of greatest impact there."""
        some = end > start
        start, end = start[some], end[some]
        if not len(start):
            return 0, 0
        level = np.frexp(end - start)[1] - 1
        found = np.maximum(self._greatest[level, start], self._greatest[level, end - (1 << level)])
        low = (1 << self._bits) - 1
        return int((found >> self._bits).sum()), int(found.max()) & low

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Offer the documents that can be among the best for the distinct ``terms``."""
        lists = terms.astype(np.int64) << self._bits
        start, end = np.searchsorted(self._place, lists), np.searchsorted(self._place, lists + (1 << self._bits))
        held = end > start
        lists, start, end = lists[held], start[held], end[held]
        bound, top = self._bounds(start, end)
        waiting = [(-bound, 0, len(self.ids), top, start, end)]
        while waiting:
            bound, low, high, top, start, end = heapq.heappop(waiting)
            if -bound < best.least:
                return
            if high - low <= LEAF_DOCS:
                self._score(low, high, start, end, best)
                continue
            middle = top * self._gather & ((1 << self._bits) - 1)
            at = np.searchsorted(self._place, lists + middle)
            after = np.searchsorted(self._place, lists + middle + 1)
            self._score(middle, middle + 1, at, after, best)
            for a, b, s, e in ((low, middle, start, at), (middle + 1, high, after, end)):
                bound, top = self._bounds(s, e)
                if bound >= best.least:
                    heapq.heappush(waiting, (-bound, a, b, top, s, e))

    def _score(self, low: int, high: int, start: np.ndarray, end: np.ndarray, best: Best) -> None:
        """Offer every document from ``low`` up to ``high``, whose postings lie between the given places."""
        size = end - start
        places = np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())
        score = np.zeros(high - low, np.int64)
        np.add.at(score, self._doc[places] - low, self._impact[places])
        hits = np.flatnonzero(score >= best.least)
        if len(hits):
            best.offer(score[hits], self.ids[low + hits], self.missing[low + hits])


class Best:
    """The highest-scoring documents offered so far; of equal scores the lower id wins, and a missing id comes last."""

    def __init__(self, most: int) -> None:
        self.most, self.least = most, 1
        self.score, self.ids, self.missing = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def offer(self, score: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        score, ids, missing = (np.concatenate(pair) for pair in ((self.score, score), (self.ids, ids), (self.missing, missing)))
        first = np.lexsort((ids, missing, -score))[: self.most]
        self.score, self.ids, self.missing = score[first], ids[first], missing[first]
        if len(first) == self.most:
            self.least = int(self.score[-1])


def _postings(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id, n, terms, times`` for each document with a term: its length in terms, and the query terms it holds."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            length, held = [], []
            for terms in term_lists(batch.column(1)):
                length.append(len(terms))
                held.append(np.unique(np.array([t for t in map(number, terms) if t is not None], np.int32), return_counts=True))
            ends = pa.array(np.cumsum([0, *(len(t) for t, _ in held)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *(h[k] for h in held)]), pa.int32())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length, pa.int64()), *lists], ["id", "n", "terms", "times"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "id long, n long, terms array<int>, times array<int>").where("n > 0")


def _blocks(batches: Iterator[pa.RecordBatch], weight: np.ndarray, documents: int, terms: int) -> Iterator[Block]:
    """Blocks of bounded size from rows of :func:`_postings`."""
    held, postings, rows = [], 0, 0
    for batch in batches:
        for at in range(0, len(batch), 1024):
            part = batch.slice(at, 1024)
            held.append(part)
            postings, rows = postings + len(part.column(2).flatten()), rows + len(part)
            if postings >= BLOCK_POSTINGS or rows >= BLOCK_DOCS:
                yield _block(pa.Table.from_batches(held), weight, documents, terms)
                held, postings, rows = [], 0, 0
    if held:
        yield _block(pa.Table.from_batches(held), weight, documents, terms)


def _block(rows: pa.Table, weight: np.ndarray, documents: int, terms: int) -> Block:
    rows = rows.combine_chunks()
    ids, lists, times = (rows.column(c).combine_chunks() for c in ("id", "terms", "times"))
    sizes = np.diff(lists.offsets.to_numpy())
    doc, term, tf = np.repeat(np.arange(len(ids)), sizes), lists.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    length = 50 + 50 * rows.column("n").to_numpy() * documents // terms
    impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[doc]))
    mark = np.zeros(len(weight))  # the lighter a term, the more documents hold it
    mark[np.argsort(weight, kind="stable")[:ORDER_TERMS]] = 2.0 ** np.arange(ORDER_TERMS)[::-1][: len(weight)]
    order = np.lexsort((length, np.bincount(doc, mark[term], len(ids))))
    place = np.argsort(order)
    return Block(ids.fill_null(0).to_numpy()[order], ids.is_null().to_numpy(zero_copy_only=False)[order], place[doc], term, impact)


def _best_of_pass(docs: DataFrame, id_col: str, text_col: str, queries: list[set[bytes]], hits: int) -> DataFrame:
    """``query, id, score``: the best documents of each task for each of the numbered ``queries``."""
    spark = docs.sparkSession
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*queries)))}
    folder = work_dir(spark, "postings")
    _postings(docs, id_col, text_col, vocabulary).write.parquet(folder)
    postings = spark.read.parquet(folder)
    documents, terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.full(len(vocabulary), term_weight(documents, 0), np.int64)
    for term, holders in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # query terms only
        weight[term] = term_weight(documents, holders)
    wanted = [np.array(sorted(vocabulary[t] for t in q), np.int64) for q in queries]
    shared = spark.sparkContext.broadcast((weight, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, wanted = shared.value
        found = [Best(hits) for _ in wanted]
        for block in _blocks(batches, weight, documents, terms):
            for query, best in zip(wanted, found):
                if len(query):
                    block.search(query, best)
        for k, best in enumerate(found):
            if len(best.ids):
                columns = [pa.array(np.full(len(best.ids), k), pa.int32()), pa.array(best.ids, mask=best.missing), pa.array(best.score)]
                yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    return postings.mapInArrow(run, "query int, id long, score long")


def best_documents(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text", hits: int = HITS,
) -> DataFrame:
    """``query_id_col, rank, id_col, score``: up to ``hits`` documents for each query with the highest scores above 0.

    A document's score adds, for each distinct term of the query, the term's
    weight times a share that grows with its count and falls with the
    document's length. Equal scores rank by rising id, a null id last, and rows
    that repeat an id are ranked apart. Repeated query rows count once; different texts under one
    query id are searched apart. A null text or one without terms finds nothing and is never found.
    Queries are read in blocks of about ``PASS_TERMS`` terms, each searched in a pass of its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    key = queries.select(F.col(query_id_col).alias("key")).schema
    results, block, size = [], [], 0

    def search() -> None:
        numbered = spark.createDataFrame([(k, i) for k, (i, _) in enumerate(block)], f"number int, key {key['key'].dataType.simpleString()}")
        found = _best_of_pass(docs, id_col, text_col, [t for _, t in block], hits)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
        ranked = found.withColumn("rank", rank).where(F.col("rank") <= hits)
        results.append(ranked.join(F.broadcast(numbered), F.col("query") == F.col("number")).select(
            F.col("key").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"
        ))

    for row in queries.select(query_id_col, F.col(query_text_col).cast("string")).distinct().toLocalIterator():
        terms = set(next(term_lists(pa.array([row[1]], pa.string()))))
        block.append((row[0], terms))
        size += len(terms)
        if size >= PASS_TERMS:
            search()
            block, size = [], 0
    if block or not results:
        search()
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """``item_id, rank, doc_id, score``: the 50 documents closest to each benchmark item."""
    docs, items = (spark.read.parquet(table_path(source_dir, t)) for t in ("documents", "benchmark"))
    return best_documents(docs, items)
