"""Drop lines that repeat an earlier line, exactly or but for one word.

Lines are compared by their words. Equal lines are reduced to their earliest
place first. The rest meet over deletion neighbourhoods: a line emits a hashed
key for each way to leave out one word. Lines that differ in one word have the
same key at the same place, and a line with a word more has a key that equals
the whole other line. Each key keeps only its earliest line, so a frequent key
is an aggregate and never a list of pairs. The edit distance of each line to the
one it gives way to is verified on the words.

One edit leaves the first or the last words of a line as they are. Only lines
that share such an end with another line emit their neighbourhoods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.shingles import mix, powers, text_groups, word_hashes
from landfall.operators.joins import bounded_broadcast
from landfall.plans.common import table_path
from landfall.session import ship_package, work_dir

# Shorter lines only give way to equal ones.
FEWEST_WORDS = 5
# Words at either end of a line that are compared first, by the line's length.
ENDS = ((2, 4, 9), (4, 8, 17), (8, 16, 33), (16, 32, 1 << 40))


class LineHashes:
    """Hashes of word ranges of many lines, from running sums over all their words."""

    def __init__(self, words: np.ndarray) -> None:
        self.up, self.down = powers(1 << max(10, len(words).bit_length()))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.up[: len(words)], out=self.sums[1:])

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (self.sums[last] - self.sums[first]) * self.down[first]

    def without(self, first: np.ndarray, last: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Hashes of the ranges as they are when ``word`` is left out."""
        rest = (self.sums[last] - self.sums[word + 1]) * self.down[1]
        return (self.sums[word] - self.sums[first] + rest) * self.down[first]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lines(docs: DataFrame) -> DataFrame:
    """``id, row, line, hash, ends`` of each line that has a word; ``docs`` holds ``id, row, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in text_groups(batch.column(2)):
                newlines = np.flatnonzero(data[offsets[0] : offsets[-1]] == 10) + offsets[0]
                doc = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, newlines, "right") - 1])
                order = np.argsort(doc, kind="stable")
                starts, doc = np.concatenate([offsets[:-1], newlines + 1])[order], doc[order]
                number = np.arange(len(starts)) - np.searchsorted(doc, doc)
                words, first = word_hashes(data, np.append(starts, offsets[-1]))
                hashes, a, b = LineHashes(words), first[:-1], first[1:]
                held = b > a
                a, b, doc, number = a[held], b[held], doc[held], number[held]
                n = b - a
                whole = mix(hashes.of(a, b) + n.astype(np.uint64))
                ends = []
                for width, least, most in ENDS:
                    for side in (0, 1):
                        fits = (n >= max(least, FEWEST_WORDS - 1)) & (n <= most)
                        lo = np.where(fits, b - width if side else a, 0)
                        ends.append(np.where(fits, mix(hashes.of(lo, np.where(fits, lo + width, 0)) + np.uint64(2 * width + side)), np.uint64(0)))
                flat = np.stack(ends, axis=1)
                used = flat != 0
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(used.sum(axis=1))), pa.int32()), _signed(flat[used]))
                of_doc = pa.array(doc + done)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of_doc), batch.column(1).take(of_doc), pa.array(number), _signed(whole), lists],
                    ["id", "row", "line", "hash", "ends"],
                )
                done += len(offsets) - 1

    return docs.mapInArrow(run, "id long, row long, line long, hash long, ends array<long>")


def _neighbourhoods(lines: DataFrame) -> DataFrame:
    """``key, use`` for each way to leave out one word of a line; ``lines`` holds ``number, words``.

    ``use`` is four times the line's number, plus its role for the key: 0 is the whole line, 1 the
    line without a word, and 2 the same tied to the word's position.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            numbers = batch.column(0).to_numpy()
            for data, offsets in text_groups(batch.column(1)):
                words, first = word_hashes(data, offsets)
                hashes, a, b = LineHashes(words), first[:-1], first[1:]
                n = b - a
                line, word = np.repeat(np.arange(len(n)), n), np.arange(len(words))
                line, word = line[n[line] >= FEWEST_WORDS], word[n[line] >= FEWEST_WORDS]
                cut = hashes.without(a[line], b[line], word) + (n[line] - 1).astype(np.uint64)
                tied = mix(cut) + mix((word - a[line]).astype(np.uint64) + np.uint64(1))
                keys = np.concatenate([mix(hashes.of(a, b) + n.astype(np.uint64)), mix(cut), mix(tied)])
                of_line = np.concatenate([np.arange(len(n)), line, line]) + done
                role = np.repeat(np.arange(3), [len(n), len(line), len(line)])
                yield pa.RecordBatch.from_arrays([_signed(keys), pa.array(4 * numbers[of_line] + role)], ["key", "use"])
                done += len(offsets) - 1

    # Declared without nulls, so that no filter for them tells two uses apart and both read the same shuffle.
    return lines.select("number", "words").mapInArrow(run, "key long not null, use long not null")


def one_edit_apart(a: str, b: str) -> bool:
    """Whether two lines differ by at most one word put in, left out or changed, case and spacing aside."""
    a, b = (s.translate(_SMALL).split() for s in (a, b))
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return any(a[same + i :] == b[same + j :] for i, j in ((0, 0), (1, 1), (0, 1), (1, 0)))


_SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0", "abcdefghijklmnopqrstuvwxyz  ")


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    return docs.select(F.col(id_col).cast("long").alias("id"), row.alias("row"), F.col(text_col).cast("string").alias("text"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the session's working folder, where columns take a fraction of a checkpoint's room."""
    folder = work_dir(df.sparkSession, "lines")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, row, line, kept_id, kept_line`` for each line that gives way to an earlier one.

    Lines are the parts of a text between line ends, numbered from 0, and come
    in the order of document id (null first) and number. A line gives way if any
    earlier line equals it or is one word's edit away, whether or not that one
    stays itself; for the latter the longer line must have ``FEWEST_WORDS``. Lines without a word never do.
    ``row`` identifies the document by id and text, so equal rows count once.
    """
    ship_package(docs.sparkSession)
    texts = _identified(docs, id_col, text_col)
    place = F.struct("id", "row", "line")
    lines = _stored(_lines(texts))
    first = lines.groupBy("hash").agg(F.min(place).alias("first"), F.min_by("ends", place).alias("ends"), F.count("*").alias("n"))
    first = _stored(first)
    repeated = bounded_broadcast(first.where("n > 1").select("hash", "first"))
    equal = lines.join(repeated, "hash").where(place != F.col("first"))
    equal = equal.select("id", "row", "line", F.col("first.id").alias("kept_id"), F.col("first.line").alias("kept_line"))

    # All lines here differ, and so do the ends of one line.
    ends = first.select("first", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").count().where("count > 1").select("end")
    near = ends.join(bounded_broadcast(shared), "end", "left_semi").select("first.*").distinct()
    # Numbers in the order of places stand for them from here on.
    near = bounded_broadcast(near.orderBy("id", "row", "line").withColumn("number", F.monotonically_increasing_id()))
    # Only the lines wanted are shuffled, to keep one of those that repeated rows hold.
    held = texts.select("row", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    written = _stored(near.join(held, ["row", "line"]).select("id", "row", "line", "number", "words").dropDuplicates(["number"]))

    # Dealt out once, for finding the earliest line of each key and for joining the lines to them.
    keys = _neighbourhoods(written).repartition("key")
    number, role = F.shiftright("use", 2), F.col("use") % 4
    least = keys.groupBy("key").agg(*(F.min(F.when(role == k, number)).alias(f"least{k}") for k in range(3)), F.count("*").alias("n"))
    least = least.where("n > 1 AND (least2 IS NOT NULL OR (least0 IS NOT NULL AND least1 IS NOT NULL))")
    kept = F.when(role == 0, F.col("least1")).when(role == 1, F.col("least0")).otherwise(F.col("least2"))
    met = keys.join(least.hint("merge"), "key").select(number.alias("number"), kept.alias("kept"))
    pairs = met.where("kept < number").groupBy("number").agg(F.min("kept").alias("kept"))
    earlier = written.select(F.col("number").alias("kept"), F.col("id").alias("kept_id"), F.col("line").alias("kept_line"), F.col("words").alias("kept_words"))
    pairs = written.join(pairs, "number").join(earlier, "kept")

    @F.pandas_udf("boolean")
    def verified(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([one_edit_apart(x, y) for x, y in zip(a, b)], dtype=bool)

    edited = pairs.where(verified("words", "kept_words")).select("id", "row", "line", "kept_id", "kept_line")
    return equal.unionByName(edited)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds, and with the column ``lines_dropped``.

    Every row stays, even if its text becomes empty; a null text stays null.
    """
    dropped = repeated_lines(docs, id_col, text_col).groupBy(F.col("row").alias("dropped_row")).agg(F.collect_set("line").alias("dropped_lines"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        gone = [frozenset(d) if d is not None else () for d in dropped]
        return pd.Series([t if not d else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in d) for t, d in zip(texts, gone)], dtype=object)

    joined = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key")).join(
        dropped, F.col("row_key") == F.col("dropped_row"), "left"
    )
    text = F.when(F.col("dropped_lines").isNull(), F.col(f"doc.`{text_col}`")).otherwise(without(F.col(f"doc.`{text_col}`"), "dropped_lines"))
    columns = [text.alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != "lines_dropped"]
    return joined.select(*columns, F.coalesce(F.size("dropped_lines"), F.lit(0)).alias("lines_dropped"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, text, lines_dropped``: every document without the lines that repeat an earlier one."""
    return drop_repeated_lines(spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text"))
