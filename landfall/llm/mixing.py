"""Mix sources to target weights with nested hash thresholds.

Every document has a fixed hash. A source takes whole passes over its documents
and, for what is left of its budget, those below a threshold on the hash. The
threshold comes from histograms: words are summed by source and hash bucket,
the bucket in which the budget ends is found, and only that bucket is summed
again in finer ones. Nothing is sorted but the buckets, and a source that holds
most rows is summed before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.words import word_count
from landfall.operators.joins import bounded_broadcast
from landfall.plans.common import table_path
from landfall.session import ensure_checkpoint_dir

BUCKET_BITS = 10
LEVELS = 4


def _place(doc_id: Column) -> Column:
    """A document's fixed place between 0 and 2**40, from its id."""
    return F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(1 << BUCKET_BITS * LEVELS))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Targets of the sources in ``sizes`` (``source, source_size``).

    Sources in code point order, null last, get ``weights`` in turn and divide
    ``share`` times all words by them. No target exceeds ``most`` times its
    source; what a source can't take goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    rows = sizes.withColumn("number", F.row_number().over(in_order))
    rows = rows.withColumn("weight", F.get(cycle, F.pmod(F.col("number") - 1, F.lit(len(weights)))).cast("double"))
    rows = rows.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limits in the order of limit by weight; the level is what a weight of 1 gets beyond that.
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    spent, gone = F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)), F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(every) * F.lit(float(share)) - spent) / (F.sum("weight").over(every) - gone)
    rows = rows.withColumn("level", level)
    target = F.least("limit", F.col("weight") * F.max("level").over(every))
    return rows.select("source", "source_size", "number", target.alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``passes`` over the whole source and the ``threshold`` below which documents are taken once more.

    ``sized`` holds ``number`` (of the source), ``place`` and ``size``.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("passes", passes)
    edge = targets.select("number", (F.col("target") - F.col("passes") * F.col("source_size")).alias("left"), F.lit(0).cast("long").alias("start"))
    for level in range(LEVELS):
        width = 1 << BUCKET_BITS * (LEVELS - 1 - level)
        bucket = F.floor((F.col("place") - F.col("start")) / F.lit(width))
        inside = sized.join(bounded_broadcast(edge), "number").withColumn("bucket", bucket)
        sums = inside.where((F.col("bucket") >= 0) & (F.col("bucket") < 1 << BUCKET_BITS)).groupBy("number", "left", "start", "bucket").agg(
            F.sum("size").alias("size")
        )
        reached = sums.withColumn("reached", F.sum("size").over(Window.partitionBy("number").orderBy("bucket")))
        last = reached.where(F.col("reached") > F.col("left")).groupBy("number").agg(
            F.min_by(F.struct("left", "start", "bucket", "size", "reached"), "bucket").alias("b")
        )
        edge = last.select(
            "number", (F.col("b.left") - F.col("b.reached") + F.col("b.size")).alias("left"),
            (F.col("b.start") + F.col("b.bucket") * F.lit(width)).cast("long").alias("start"), F.col("b.size").alias("size"),
        )
        if level < LEVELS - 1:
            edge = edge.drop("size")
    # The last bucket is a single place: take it too if that comes closer to the target.
    threshold = F.col("start") + F.when(F.col("size") - F.col("left") < F.col("left"), 1).otherwise(0)
    found = edge.select("number", threshold.alias("threshold"))
    return targets.join(found, "number", "left").withColumn("threshold", F.coalesce("threshold", F.lit(1 << BUCKET_BITS * LEVELS)))


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _place(F.col(id_col)).alias("place")
    ).checkpoint()


def _plan(sized: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = bounded_broadcast(targets)
    numbered = sized.join(targets.select(F.col("source").alias("named"), "number"), F.col("source").eqNullSafe(F.col("named")))
    return bounded_broadcast(_thresholds(numbered.select("number", "place", "size"), targets).withColumnRenamed("source", "named"))


def mixture(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
) -> DataFrame:
    """``id_col, size, source_size, target, taken`` for each row: words it has, and words the mix takes of it.

    A null text has no words; rows with a null source form one source. A row is
    taken whole each time, and rows with equal ids equally often.
    """
    sized = _sized(docs, id_col, text_col, source_col)
    joined = sized.join(_plan(sized, weights, share, most), F.col("source").eqNullSafe(F.col("named")))
    times = F.col("passes") + (F.col("place") < F.col("threshold")).cast("long")
    return joined.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def take_mixture(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its columns."""
    plan = _plan(_sized(docs, id_col, text_col, source_col), weights, share, most)
    chosen = plan.select("named", F.struct("passes", "threshold").alias("chosen"))
    joined = docs.select(F.struct("*").alias("row")).withColumn("from_source", F.col(f"row.`{source_col}`"))
    times = F.col("chosen.passes") + (_place(F.col(f"row.`{id_col}`")) < F.col("chosen.threshold")).cast("long")
    taken = joined.join(chosen, F.col("from_source").eqNullSafe(F.col("named")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select("row.*")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2 and 1 in turn and give 150 % of all words, none over twice its own."""
    return mixture(spark.read.parquet(table_path(source_dir, "documents")))
