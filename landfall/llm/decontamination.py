"""Find benchmark items inside documents by MinHash containment search.

An item counts as contained when a document holds at least ``least`` of its
five-word shingles; a shorter item is one shingle of its own length. Items are partitioned by their number of shingles. The
partition fixes how many minimum hashes sketch an item: one more than the
shingles an item of that size may lack. A document that contains the item thus
holds at least one of them, however long it is, and none is missed. Candidates
are then verified on all shingles of the item.

Documents are only cut into shingles, filtered against the sketches and, for
the few candidates, against the items' shingles; their own rows never shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.words import windows
from landfall.operators.joins import bounded_broadcast
from landfall.plans.common import table_path
from landfall.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8


# Letters of scripts that put no spaces between words: each counts as a word. Thai, Lao, Tibetan, Burmese, Khmer, kana and
# Han, as ranges, since looking up the script of each letter is slow.
UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"


def _worded(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``text`` cut into ``words``, without case and punctuation."""
    spaced = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), f"([{UNSPACED}])", " $1 ")
    plain = F.btrim(F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " "))
    return rows.withColumn("words", F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))).drop("text")


def _shingles(rows: DataFrame, widths: list[int]) -> DataFrame:
    """``rows`` with a column ``shingle`` in place of ``words``: a hash of each window of as many words as one of ``widths``."""
    kept = [c for c in rows.columns if c != "words"]
    cut = [
        rows.select(*kept, F.inline(windows(F.col("words"), n))).select(*kept, F.xxhash64(*(f"w{k}" for k in range(n))).alias("shingle"))
        for n in widths
    ]
    return reduce(DataFrame.unionByName, cut)


def contained_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", least: float = LEAST_CONTAINED,
) -> DataFrame:
    """``id_col, item_col, item_shingles, found_shingles, containment`` for each item found in a document.

    Words are runs of letters and digits in lower case, and single letters in
    scripts without spaces. An item with fewer than five words is found where a
    document holds all of it in order. Items without words are never found. Items are told apart by id and text, so an id may
    repeat or be null; equal rows count once. Rows of ``docs`` that repeat an id
    count as one document, and ids that are null as one more.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    item = items.select(F.xxhash64(item_col, item_text_col).alias("item"), F.col(item_col).alias("own_id"), F.col(item_text_col).alias("text"))
    worded = _worded(item.select("item", "text")).withColumn("width", F.least(F.size("words"), F.lit(SHINGLE_WORDS))).checkpoint()
    widths = sorted({SHINGLE_WORDS, *(r["width"] for r in worded.select("width").distinct().collect())} - {0})
    known = reduce(DataFrame.unionByName, (_shingles(worded.where(F.col("width") == n).select("item", "words"), [n]) for n in widths))
    known = known.distinct().checkpoint()
    sizes = known.groupBy("item").agg(F.count("*").alias("item_shingles"))
    own_ids = item.groupBy("item").agg(F.first("own_id").alias("own_id"))
    # Size partitions are a factor of two apart; each sketches its items for its largest size.
    largest = F.pow(F.lit(2), F.floor(F.log2("item_shingles")) + 1) - 1
    sketched = sizes.withColumn("hashes", (F.floor(largest * (1 - least) + 1e-9) + 1).cast("int"))
    sketches = (
        known.groupBy("item").agg(F.sort_array(F.collect_list(F.xxhash64("shingle", F.lit(1)))).alias("order"))
        .join(sketched, "item")
        .select("item", F.explode(F.slice("order", F.lit(1), F.col("hashes"))).alias("least_hash"))
    )
    probes = bounded_broadcast(sketches.select("least_hash").distinct())

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cut = _shingles(_worded(texts), widths)
    candidates = cut.withColumn("least_hash", F.xxhash64("shingle", F.lit(1))).join(probes, "least_hash", "left_semi")
    candidates = bounded_broadcast(candidates.select("id").distinct())

    near = texts.join(candidates, texts["id"].eqNullSafe(candidates["id"]), "left_semi")
    held = _shingles(_worded(near), widths).join(bounded_broadcast(known), "shingle")
    found = held.distinct().groupBy("id", "item").agg(F.count("*").alias("found_shingles")).join(sizes, "item").join(own_ids, "item")
    return found.where(F.col("found_shingles") >= least * F.col("item_shingles")).select(
        F.col("id").alias(id_col), F.col("own_id").alias(item_col), "item_shingles", "found_shingles",
        (F.col("found_shingles") / F.col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that contain none of ``items``, with their columns.

    Items of fewer than ``SHINGLE_WORDS`` words drop nothing, since clean texts hold such phrases too. Rows are told
    apart by id and text, so an id may repeat or be null without taking other rows along.
    """
    row = F.xxhash64(docs[id_col], docs[text_col])
    text = F.col(item_text_col)
    long_enough = _worded(items.select(text.alias("text"), text.alias("whole"))).where(F.size("words") >= SHINGLE_WORDS)
    long_enough = long_enough.select(F.lit(0).alias("item_id"), F.col("whole").alias("text"))
    found = contained_items(docs.select(row.alias("row"), F.col(text_col).alias("text")), long_enough, "row")
    found = bounded_broadcast(found.select(F.col("row").alias("found_row")).distinct())
    return docs.join(found, row == found["found_row"], "left_anti")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with the share of its shingles that the document holds."""
    return contained_items(
        spark.read.parquet(table_path(source_dir, "documents")), spark.read.parquet(table_path(source_dir, "benchmark"))
    )
