"""Versioned transit feeds: pointers, fetches, archives, backfill and sync.

Inputs are the log of pointer checks (``feed_pointers``) and the log of
archive requests with their responses (``feed_archives``). A request for a
feed version is answered by the earliest successful attempt, else the latest
attempt, else 404. Landed versions live under ``<root>/<feed>/<version>/``
with a completion marker (:mod:`landfall.sinks.landing`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.paths import partition_path, render_template, version_range
from landfall.operators.joins import bounded_broadcast
from landfall.plans.common import table_path
from landfall.session import ensure_checkpoint_dir, work_dir
from landfall.sinks import landing
from landfall.sources import archives, feeds

# Address of one version of a feed's static archive.
URL_TEMPLATE = "file:///feeds/{feed_code}/static/{version}/transit.zip"
# Versions requested by the fixed-range download.
RANGE_FIRST, RANGE_LAST = 993, 1004
# Versions landed by a first load.
BACKFILL_VERSIONS = 10
# The incremental feed load starts from the landing zone as of this time.
SYNC_START = "2024-07-01 00:00:00"


def pointer_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "feed_pointers"))


def archive_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "feed_archives"))


def _with_url(df: DataFrame) -> DataFrame:
    return df.withColumn("url", render_template(URL_TEMPLATE, feed_code="feed_code", version="version"))


def _fetch_report(responses: DataFrame) -> DataFrame:
    return _with_url(responses).select(
        "feed_code", "version", "url", F.col("http_status").cast("int").alias("http_status"), *feeds.content_summary()
    )


def _fixed(df: DataFrame) -> DataFrame:
    """Materialize once, so files are written and listings taken a single time."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# --- pointers and fetches --------------------------------------------------------------


def feed_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feed's latest version from its newest valid pointer check."""
    return feeds.latest_versions(pointer_checks(spark, source_dir))


_VALID_CHECKS = r"""
SELECT feed_code, checked_at,
       CAST(regexp_extract(body, '^[ \t\r\n]*([0-9]+)[ \t\r\n]*$', 1) AS BIGINT) AS version
FROM feed_pointers
WHERE http_status = 200 AND regexp_matches(body, '^[ \t\r\n]*[0-9]+[ \t\r\n]*$')
"""

FEED_LATEST_VERSION_SQL = f"""
WITH v AS ({_VALID_CHECKS}),
best AS (SELECT feed_code, max(checked_at) AS checked_at FROM v GROUP BY feed_code)
SELECT f.feed_code, v.version AS latest_version, best.checked_at
FROM (SELECT DISTINCT feed_code FROM feed_pointers) f
LEFT JOIN best ON best.feed_code = f.feed_code
LEFT JOIN (SELECT DISTINCT * FROM v) v ON v.feed_code = best.feed_code AND v.checked_at = best.checked_at
"""


def last_n_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten versions ending at each feed's latest pointer."""
    latest = feeds.latest_versions(pointer_checks(spark, source_dir))
    return feeds.window_versions(latest, BACKFILL_VERSIONS)


_LATEST = f"SELECT * FROM ({FEED_LATEST_VERSION_SQL}) WHERE latest_version IS NOT NULL"

LAST_N_VERSIONS_SQL = f"""
SELECT feed_code, CAST(latest_version - 9 + i AS BIGINT) AS version
FROM ({_LATEST}) l, range(10) t(i)
"""

_RESPONSES = """
SELECT feed_code, version, http_status, content FROM (
    SELECT *, row_number() OVER (
        PARTITION BY feed_code, version
        ORDER BY CASE WHEN http_status = 200 THEN 0 ELSE 1 END,
                 CASE WHEN http_status = 200 THEN epoch_us(fetched_at) ELSE -epoch_us(fetched_at) END) AS rn
    FROM feed_archives) WHERE rn = 1
"""


def _fetch_sql(requests: str) -> str:
    return f"""
WITH req AS ({requests}), resp AS ({_RESPONSES})
SELECT req.feed_code, req.version,
       'file:///feeds/' || req.feed_code || '/static/' || req.version || '/transit.zip' AS url,
       CAST(coalesce(resp.http_status, 404) AS INTEGER) AS http_status,
       CAST(octet_length(resp.content) AS BIGINT) AS length, md5(resp.content) AS md5
FROM req LEFT JOIN resp ON resp.feed_code = req.feed_code AND resp.version = req.version
"""


def feed_fetch_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each feed's latest version, then fetch that version's archive."""
    latest = feeds.latest_versions(pointer_checks(spark, source_dir))
    requests = latest.where(F.col("latest_version").isNotNull()).select(
        "feed_code", F.col("latest_version").alias("version")
    )
    return _fetch_report(feeds.resolve_responses(requests, archive_attempts(spark, source_dir)))


FEED_FETCH_LATEST_SQL = _fetch_sql(f"SELECT feed_code, latest_version AS version FROM ({_LATEST})")


def feed_fetch_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request versions 993 to 1004 of every feed; one row per response."""
    attempts = archive_attempts(spark, source_dir)
    requests = attempts.select("feed_code").distinct().select(
        "feed_code", F.explode(version_range(RANGE_FIRST, RANGE_LAST)).alias("version")
    )
    return _fetch_report(feeds.resolve_responses(requests, attempts))


FEED_FETCH_VERSIONS_SQL = _fetch_sql(
    "SELECT f.feed_code, CAST(v AS BIGINT) AS version FROM (SELECT DISTINCT feed_code FROM feed_archives) f, "
    "range(993, 1005) t(v)"
)


# --- archives ----------------------------------------------------------------------------


def usable_responses(attempts: DataFrame) -> DataFrame:
    """The response to every requested feed version that has status 200."""
    requests = attempts.select("feed_code", "version").distinct()
    return feeds.resolve_responses(requests, attempts).where(F.col("http_status") == 200)


def archive_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every member of every fetched archive, with size, MD5 and a safety flag."""
    fetched = archive_attempts(spark, source_dir).where(F.col("http_status") == 200)
    return archives.explode_archives(fetched, ["feed_code", "version", "fetched_at"])


def archive_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the safe members of each usable archive into ``<dest>/<feed>/<version>/``."""
    dest = work_dir(spark, "archive_extract")
    usable = usable_responses(archive_attempts(spark, source_dir)).withColumn(
        "folder", partition_path(dest, F.col("feed_code"), F.col("version"))
    )
    return archives.extract_archives(usable, "folder", ["feed_code", "version"])


def feed_stops_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stops of every usable archive as one typed table."""
    usable = usable_responses(archive_attempts(spark, source_dir))
    rows = archives.read_member_csv(
        usable, "stops.txt", ["stop_id", "stop_name", "stop_lat", "stop_lon"], ["feed_code", "version"]
    )
    return rows.select(
        "feed_code",
        "version",
        "stop_id",
        "stop_name",
        F.col("stop_lat").try_cast("double").alias("stop_lat"),
        F.col("stop_lon").try_cast("double").alias("stop_lon"),
    )


def feed_trips_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trips of every usable archive, quoted fields kept whole."""
    usable = usable_responses(archive_attempts(spark, source_dir))
    return archives.read_member_csv(
        usable, "trips.txt", ["trip_id", "route_id", "service_id", "trip_headsign"], ["feed_code", "version"]
    )


# --- landing ---------------------------------------------------------------------------


def backfill(spark: SparkSession, latest: DataFrame, attempts: DataFrame, root: str, n: int = BACKFILL_VERSIONS) -> DataFrame:
    """Land the ``n`` versions ending at each feed's latest; skip versions already landed.

    Returns one row per window version: ``feed_code, version, status,
    http_status, length, md5``. Versions found landed (with a marker) are
    reported from their marker without being fetched again; the others are
    fetched, and landed when the response is a usable archive.
    """
    window = feeds.window_versions(latest, n)
    done = _fixed(landing.landed_among(window, root))
    todo = window.join(done.select("feed_code", "version"), ["feed_code", "version"], "left_anti")
    new = _fixed(landing.land_archives(feeds.resolve_responses(todo, attempts), root))
    kept = window.join(done, ["feed_code", "version"]).select(
        "feed_code", "version", F.lit("landed").alias("status"), "http_status", "length", "md5"
    )
    return kept.unionByName(new)


def _backfilled(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    latest = feeds.latest_versions(pointer_checks(spark, source_dir))
    return backfill(spark, latest, archive_attempts(spark, source_dir), root)


def feed_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load: land each feed's ten most recent versions, each with a marker."""
    return _backfilled(spark, source_dir, work_dir(spark, "feed_backfill"))


def missing_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of each feed's ten-version window that the backfill did not land."""
    root = work_dir(spark, "missing_versions")
    _backfilled(spark, source_dir, root)
    window = last_n_versions(spark, source_dir)
    done = _fixed(landing.landed_among(window, root)).select("feed_code", "version")
    return window.join(done, ["feed_code", "version"], "left_anti")


def landed_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed, how many versions the landing zone holds and the newest one."""
    root = work_dir(spark, "landed_versions")
    _backfilled(spark, source_dir, root)
    return landing.landed_summary(landing.landed(spark, root))


def ingestion_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed, whether the pointer's latest version is in the landing zone."""
    root = work_dir(spark, "ingestion_status")
    _backfilled(spark, source_dir, root)
    latest = feeds.latest_versions(pointer_checks(spark, source_dir)).where(F.col("latest_version").isNotNull())
    done = _fixed(landing.landed_among(latest.withColumnRenamed("latest_version", "version"), root)).select(
        "feed_code", F.col("version").alias("latest_version"), F.lit(True).alias("ingested")
    )
    return latest.join(done, ["feed_code", "latest_version"], "left").select(
        "feed_code", "latest_version", F.coalesce("ingested", F.lit(False)).alias("ingested")
    )


def sync_log(
    spark: SparkSession, checks: DataFrame, attempts: DataFrame, root: str, start: str, n: int = BACKFILL_VERSIONS
) -> DataFrame:
    """Replay the pointer checks from ``start`` on, landing each missing latest version.

    The landing zone first gets the backfill of the ten versions ending at
    each feed's latest valid check before ``start``. Every later valid check
    is then a sync of its version ``v``: it fetches nothing when ``v`` is
    landed, else fetches ``v`` and lands it when usable. Since a response
    does not change between checks, ``v`` is already landed at a check exactly
    when the backfill landed it, or it is usable and an earlier check named
    it; so the log is computed for all checks at once from the first check
    of each feed version, and each version to land is fetched and written
    once. Returns ``feed_code, checked_at, version, already_ingested,
    landed``.
    """
    start_ts = F.lit(start).cast("timestamp_ntz")
    before = checks.where(F.col("checked_at") < start_ts)
    backfilled = _fixed(backfill(spark, feeds.latest_versions(before), attempts, root, n))
    landed_before = backfilled.where(F.col("status") == "landed").select("feed_code", "version")
    syncs = feeds.valid_checks(checks).where(F.col("checked_at") >= start_ts)
    # Landed versions are not fetched again; each other version is fetched and landed once.
    missing = syncs.select("feed_code", "version").distinct().join(landed_before, ["feed_code", "version"], "left_anti")
    report = _fixed(landing.land_archives(feeds.resolve_responses(missing, attempts), root))
    usable = report.select("feed_code", "version", (F.col("status") == "landed").alias("usable"))
    # First check per feed version: a partial aggregate, so a feed checked very
    # often does not end up in one task; one row per version, broadcast back.
    first = syncs.groupBy("feed_code", "version").agg(F.min("checked_at").alias("first_check"))
    first = bounded_broadcast(first.join(usable, ["feed_code", "version"], "left"))
    # A version that was not fetched is there from the backfill.
    was_landed = F.col("usable").isNull() | (F.col("usable") & (F.col("checked_at") > F.col("first_check")))
    return syncs.join(first, ["feed_code", "version"]).select(
        "feed_code", "checked_at", "version", was_landed.alias("already_ingested"),
        (~was_landed & F.coalesce("usable", F.lit(False))).alias("landed"),
    )


def feed_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill as of 2024-07-01, then one sync per later valid pointer check."""
    root = work_dir(spark, "feed_incremental_load")
    return sync_log(
        spark, pointer_checks(spark, source_dir), archive_attempts(spark, source_dir), root, SYNC_START
    )


# --- live feeds over HTTP -------------------------------------------------------------------


def latest_from_pointers(spark: SparkSession, feeds_df: DataFrame, headers: dict[str, str] | None = None) -> DataFrame:
    """``feed_code, latest_version, checked_at``: fetch each feed's pointer URL now and parse it.

    ``feeds_df`` holds ``feed_code, pointer_url``. A failed or garbled
    response gives a null version, as for a logged check.
    """
    fetched = feeds.fetch_http(feeds_df.select("feed_code", "pointer_url"), url="pointer_url", headers=headers)
    checks = fetched.select(
        "feed_code",
        F.localtimestamp().cast("timestamp_ntz").alias("checked_at"),
        "http_status",
        F.decode(F.col("content"), "UTF-8").alias("body"),
    )
    return feeds.latest_versions(checks)


def sync_live(
    spark: SparkSession,
    feeds_df: DataFrame,
    url_template: str,
    root: str,
    headers: dict[str, str] | None = None,
    backfill_versions: int = 0,
) -> DataFrame:
    """One live sync: resolve each feed's latest version, then land it unless it is landed.

    ``feeds_df`` holds ``feed_code, pointer_url``; ``url_template`` names a
    version's archive with ``{feed_code}`` and ``{version}``. The version
    number is resolved first and the versioned address fetched after, so a
    release between the two requests cannot be mislabelled. With
    ``backfill_versions`` > 1, the whole window ending at the latest version
    is requested. Returns ``feed_code, version, already_ingested, status,
    http_status, length, md5`` (status null when nothing was fetched).
    """
    latest = _fixed(latest_from_pointers(spark, feeds_df, headers))
    wanted = feeds.window_versions(latest, max(1, backfill_versions))
    done = _fixed(landing.landed_among(wanted, root).select("feed_code", "version"))
    todo = wanted.join(done, ["feed_code", "version"], "left_anti")
    requests = todo.withColumn("url", render_template(url_template, feed_code="feed_code", version="version"))
    fetched = feeds.fetch_http(requests, url="url", headers=headers)
    landed_now = _fixed(landing.land_archives(fetched, root))
    already = wanted.join(done, ["feed_code", "version"]).select(
        "feed_code", "version", F.lit(True).alias("already_ingested"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("int").alias("http_status"),
        F.lit(None).cast("bigint").alias("length"), F.lit(None).cast("string").alias("md5"),
    )
    return already.unionByName(
        landed_now.select("feed_code", "version", F.lit(False).alias("already_ingested"), "status", "http_status", "length", "md5")
    )


# --- changes between releases ----------------------------------------------------------------

ITEM_KEYS = {"stops": "stop_id", "routes": "route_id", "trips": "trip_id"}


def release_changes(usable: DataFrame, item_keys: dict[str, str]) -> DataFrame:
    """Lines that differ between each feed version and the nearest lower one holding the same member.

    ``item_keys`` names the identifying column of each member (``stops`` for
    ``stops.txt``). Returns ``feed_code, version, previous_version, member,
    item_id, change``. Every line is sent to its own version and to the next
    one, so that a single aggregate compares both and no version is gathered.
    """
    lines = archives.member_items(usable, item_keys, ["feed_code", "version"])
    ensure_checkpoint_dir(usable.sparkSession)
    lines = lines.checkpoint()
    # One row per version and member, each in the order of its feed.
    held = lines.select("feed_code", "member", "version").distinct()
    in_order = Window.partitionBy("feed_code", "member").orderBy("version")
    held = held.select(
        "feed_code", "member", "version",
        F.lag("version").over(in_order).alias("before"), F.lead("version").over(in_order).alias("after"),
    )
    placed = lines.where("item_id IS NOT NULL").join(bounded_broadcast(held), ["feed_code", "member", "version"])
    none = F.lit(None).cast("string")
    sides = F.array(
        F.struct(F.col("version").alias("to"), F.col("before").alias("previous_version"), F.col("digest").alias("new"), none.alias("old")),
        F.struct(F.col("after").alias("to"), F.col("version").alias("previous_version"), none.alias("new"), F.col("digest").alias("old")),
    )
    pairs = placed.select("feed_code", "member", "item_id", F.inline(sides)).where("to IS NOT NULL AND previous_version IS NOT NULL")
    compared = pairs.groupBy("feed_code", "to", "previous_version", "member", "item_id").agg(
        F.max("new").alias("new"), F.max("old").alias("old")
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return compared.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "feed_code", F.col("to").alias("version"), "previous_version", "member", "item_id", change.alias("change")
    )


def feed_release_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops, routes and trips that each version of a feed adds, removes or changes."""
    return release_changes(usable_responses(archive_attempts(spark, source_dir)), ITEM_KEYS)
