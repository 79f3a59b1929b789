"""Streaming sources over folders of Parquet files, and running a query to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


FILES_PER_BATCH = 1000


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """A stream of the rows of the Parquet files arriving in ``folder``.

    With ``table``, only ``<table>.parquet`` of the folder is read, be it one file
    or a folder of part files. The schema is taken once from the files already
    there, as a streaming source needs a fixed schema. All files are read, at most
    ``max_files_per_trigger`` in a batch, so a stop loses one batch of progress.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet" if table else folder
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if table and any(name.endswith(f"/{table}.parquet") for name in batch.inputFiles()[:1]):
        # A stream reads folders, so a single file is picked out of its own.
        reader, path = reader.option("pathGlobFilter", f"{table}.parquet"), folder
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def start(writer, every: str | None = None) -> StreamingQuery | None:
    """Start a configured ``DataStreamWriter``.

    Without ``every`` the query processes everything available now and
    returns when done (raising its error, if any). With ``every`` (such as
    ``"1 minute"``) it keeps running on that processing-time trigger and the
    running query is returned.
    """
    if every is None:
        run_to_end(writer.trigger(availableNow=True).start())
        return None
    return writer.trigger(processingTime=every).start()
