"""Flatten JSON class documents as they arrive, exactly once.

Each micro-batch is parsed and flattened by the same functions as the batch
job. Its rows go to ``<out>/rows/batch=<id>`` and its malformed documents to
``<out>/quarantine/batch=<id>``; a batch replayed after a failure overwrites
its own folders, so the outputs hold every document once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from landfall import fs
from landfall.plans.json_loads import flatten_nested, malformed
from landfall.session import work_dir
from landfall.sources import json_docs
from landfall.streaming.sources import start, table_stream


def flatten_stream(docs: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Flatten the nested documents of the stream into ``<out>/rows``, quarantining bad ones."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = json_docs.parse(batch).persist()
        try:
            flatten_nested(parsed).write.mode("overwrite").parquet(fs.join(out, "rows", f"batch={batch_id}"))
            malformed(parsed).write.mode("overwrite").parquet(fs.join(out, "quarantine", f"batch={batch_id}"))
        finally:
            parsed.unpersist()

    writer = (
        docs.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, every)


def flattened(spark: SparkSession, out: str) -> DataFrame:
    """The rows written so far, without the batch column."""
    if not fs.exists(fs.join(out, "rows")):
        return None
    return spark.read.parquet(fs.join(out, "rows")).drop("batch")


def school_json_stream_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``school_json`` through the nested flattening; the rows afterwards."""
    work = work_dir(spark, "school_json_stream_flatten")
    out = fs.join(work, "out")
    flatten_stream(table_stream(spark, source_dir, "school_json"), out, fs.join(work, "_checkpoint"))
    rows = flattened(spark, out)
    return rows.select(*[F.col(c) for c in rows.columns])


# The stream yields the same rows as the batch nested flattening.
SCHOOL_JSON_STREAM_FLATTEN_SQL = """
SELECT s->>'id' AS id, s->>'name' AS name,
       TRY_CAST(s->'grade'->>'math' AS BIGINT) AS grade_math,
       TRY_CAST(s->'grade'->>'physics' AS BIGINT) AS grade_physics,
       TRY_CAST(s->'grade'->>'chemistry' AS BIGINT) AS grade_chemistry,
       b->>'school_name' AS school_name,
       TRY_CAST(b->'class'->>'level' AS BIGINT) AS class_level,
       b->'class'->>'room' AS class_room, b->'class'->>'teacher' AS class_teacher,
       file_name
FROM (SELECT file_name, CAST(body AS JSON) AS b, unnest(json_extract(body, '$.students[*]')) AS s
      FROM school_json
      WHERE json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.class') IN ('OBJECT', 'NULL'))
"""
