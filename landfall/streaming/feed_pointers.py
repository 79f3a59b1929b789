"""Follow feeds continuously: pointer checks as a stream, each new version landed once.

For every micro-batch of pointer checks, the valid ones are logged to
completion marker yet is fetched and landed. The landing zone is therefore
the state: a restart re-reads the markers, so a version is never landed
twice, and a replayed batch rewrites its own log folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from landfall import fs
from landfall.plans.feed_loads import archive_attempts
from landfall.session import ensure_checkpoint_dir, work_dir
from landfall.sinks import landing
from landfall.sources import feeds
from landfall.streaming.sources import start, table_stream

CHECKS_LOG = "_checks"


def sync_stream(
    checks: DataFrame, attempts: Callable[[], DataFrame], root: str, checkpoint: str, every: str | None = None
) -> StreamingQuery | None:
    """Land every version the stream of pointer checks announces (continuously with ``every``).

    ``attempts`` gives the log of archive requests; each batch asks for it anew, so that it sees new archives.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        valid = feeds.valid_checks(batch)
        valid.write.mode("overwrite").parquet(fs.join(root, CHECKS_LOG, f"batch={batch_id}"))
        announced = valid.select("feed_code", "version").distinct().checkpoint(eager=True)
        done = landing.landed_among(announced, root).select("feed_code", "version").checkpoint(eager=True)
        todo = announced.join(done, ["feed_code", "version"], "left_anti")
        landing.land_archives(feeds.resolve_responses(todo, attempts()), root).checkpoint(eager=True)

    writer = (
        checks.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, every)


def landed_with_first_check(spark: SparkSession, root: str) -> DataFrame:
    """``feed_code, version, first_checked_at`` of every landed version."""
    log = spark.read.parquet(fs.join(root, CHECKS_LOG))
    first = log.groupBy("feed_code", "version").agg(F.min("checked_at").alias("first_checked_at"))
    return landing.landed(spark, root).select("feed_code", "version").join(first, ["feed_code", "version"])


def feed_pointer_stream_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``feed_pointers``, landing each announced version once; the landed versions."""
    work = work_dir(spark, "feed_pointer_stream_sync")
    root = fs.join(work, "landing")
    sync_stream(
        table_stream(spark, source_dir, "feed_pointers"),
        lambda: archive_attempts(spark, source_dir),
        root,
        fs.join(work, "_checkpoint"),
    )
    return landed_with_first_check(spark, root)
