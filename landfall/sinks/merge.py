"""Merged tables: one current row per key, brought up to date load by load.

A merged table is a Parquet folder cut into blocks of neighbouring keys. A
merge rewrites only the blocks that hold new or changed rows; each is staged
whole and then swapped in, so a stopped merge is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from landfall import fs
from landfall.functions.digests import row_digest
from landfall.operators.joins import bounded_broadcast
from landfall.session import ensure_checkpoint_dir
from landfall.sinks.objects import finish_swap, staging_folder, swap_in

BLOCK = "key_block"
# Neighbouring keys in one block.
BLOCK_KEYS = 1_000_000
# Parts of a block that different tasks can write.
SLICES = 16
# The block of the row without a key, far from those of real keys.
NO_KEY_BLOCK = -(1 << 60)


def latest_rows(rows: DataFrame, key: str, newest_by: list[str], within: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the greatest by ``newest_by``, then by the other columns in their order.

    Null counts as the least value, and text is compared by bytes. Each task
    reduces its own rows to one per key before the shuffle. Rows already placed
    by columns that follow from the key, given as ``within``, stay where they are.
    """
    keys = [key, *(within or [])]
    others = [c for c in rows.columns if c not in keys and c not in newest_by]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*newest_by, *others)).alias("best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"best.{c}").alias(c) for c in rows.columns])


def read_merged(spark: SparkSession, dest: str, schema: StructType) -> DataFrame:
    """The current rows of ``dest`` under the source's ``schema``."""
    return _blocks(spark, dest, schema).drop(BLOCK)


def _blocks(spark: SparkSession, dest: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields]).add(BLOCK, LongType())).parquet(dest)


def _write_latest(rows: DataFrame, key: str, newest_by: list[str], block_keys: int, path: str) -> None:
    """Write the latest row of each key by block. Rows move once, in slices of a block, so a block has few files."""
    keys = -(-block_keys // SLICES)
    in_slices = rows.withColumn("key_slice", F.floor(F.col(key) / F.lit(keys)).cast("long")).repartition("key_slice")
    latest = latest_rows(in_slices, key, newest_by, within=["key_slice"]).drop("key_slice")
    latest.write.mode("overwrite").partitionBy(BLOCK).parquet(path)


def _block_numbers(rows: DataFrame) -> list[int]:
    """The distinct blocks of ``rows``: one number per million keys."""
    return [r[BLOCK] for r in rows.select(BLOCK).distinct().collect()]


def _changed_keys(source: DataFrame, stored: DataFrame, key: str, newest_by: list[str]) -> DataFrame:
    """The keys, with their blocks, of which ``source`` has a later version than ``stored``, or the first.

    Only ``newest_by`` and a digest of the other columns are compared. Keys with
    different rows that tie on ``newest_by`` are compared by all columns.
    """
    digest = row_digest([c for c in source.columns if c not in (key, BLOCK, *newest_by)])
    both = source.withColumn("is_stored", F.lit(False)).unionByName(stored.withColumn("is_stored", F.lit(True)))
    version = F.struct(*newest_by)
    # Moved before they are grouped, as one short row takes less room than what is kept of a group.
    short = both.select(key, BLOCK, *newest_by, digest.alias("row_digest"), "is_stored").repartition(key)
    states = short.groupBy(key, BLOCK).agg(
        F.max(F.struct(version.alias("version"), F.col("row_digest").alias("digest"))).alias("top"),
        F.max(F.struct(version.alias("version"), F.bitwise_not("row_digest").alias("digest"))).alias("low"),
        F.max(F.when(F.col("is_stored"), version)).alias("held"),
    )
    newer = ~F.col("top.version").eqNullSafe(F.col("held"))
    tied = F.col("top.digest") != F.bitwise_not(F.col("low.digest"))
    states = states.where(newer | tied).select(key, BLOCK, newer.alias("newer")).checkpoint()
    unsure = bounded_broadcast(states.where("NOT newer").select(F.col(key).alias("unsure_key")))
    compared = both.join(unsure, F.col(key).eqNullSafe(F.col("unsure_key")), "left_semi")
    later = latest_rows(compared, key, newest_by).where("NOT is_stored")
    return states.where("newer").select(key, BLOCK).unionByName(later.select(key, BLOCK)).checkpoint()


def merge_latest(
    source: DataFrame, dest: str, key: str, newest_by: list[str], block_keys: int = BLOCK_KEYS
) -> int:
    """Merge ``source`` into the table at ``dest``; returns the number of rows added or replaced.

    A row of ``source`` enters when the table lacks its ``key`` (a whole number)
    or holds an earlier version, by the order of :func:`latest_rows`. So rows
    may arrive late, repeated or in any cut, and a rerun changes nothing. Rows
    without a key are versions of one row, in a block of their own.
    """
    spark = source.sparkSession
    finish_swap(dest)
    block = F.floor(F.col(key) / F.lit(block_keys)).cast("long")
    in_blocks = source.withColumn(BLOCK, F.coalesce(block, F.lit(NO_KEY_BLOCK)))
    if not fs.exists(dest):
        staged = staging_folder(dest)
        _write_latest(in_blocks, key, newest_by, block_keys, staged)
        swap_in(staged, dest)
        return read_merged(spark, dest, source.schema).count()

    staging = fs.join(dest, "_staging")
    for name, _ in fs.list_children(staging):
        if name.endswith(".previous"):
            finish_swap(fs.join(dest, name.removesuffix(".previous")))
    ensure_checkpoint_dir(spark)
    stored = _blocks(spark, dest, source.schema)
    near = stored.where(F.col(BLOCK).isin(_block_numbers(in_blocks)))
    changed = _changed_keys(in_blocks, near, key, newest_by)
    blocks = _block_numbers(changed)
    if not blocks:
        return 0
    rows = in_blocks.unionByName(stored).where(F.col(BLOCK).isin(blocks))
    _write_latest(rows, key, newest_by, block_keys, staging)
    for block in blocks:
        name = f"{BLOCK}={block}"
        swap_in(fs.join(staging, name), fs.join(dest, name))
    return changed.count()
