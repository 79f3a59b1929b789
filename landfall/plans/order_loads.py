"""Current orders and what they sold: the merged order table and daily store sales.

The order table holds every version of an order, some of them repeated or
late. An order's latest version is the one with the greatest ``updated_at``,
then the greatest ``synced_at``; remaining ties go by the other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import bounded_broadcast
from landfall.plans.common import source_database
from landfall.session import work_dir
from landfall.sinks.merge import latest_rows, merge_latest, read_merged
from landfall.sources.database import read_table

KEY = "order_id"
NEWEST_BY = ["updated_at", "synced_at"]
# The first merge sees the source as it stood at this time.
FIRST_CUT = "2024-07-01 00:00:00"


def order_merge_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per order after a first load, a merge of the whole source, and a rerun of it."""
    dest = work_dir(spark, "order_merge_load")
    orders = read_table(spark, source_database(source_dir), "coffee_orders")
    merge_latest(orders.where(F.col("synced_at") < F.lit(FIRST_CUT).cast("timestamp_ntz")), dest, KEY, NEWEST_BY)
    for _ in range(2):
        merge_latest(orders, dest, KEY, NEWEST_BY)
    return read_merged(spark, dest, orders.schema)


_LATEST_FIRST = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "updated_at", "synced_at", "created_at", "store_code", "product", "cup_size", "quantity", "unit_price",
        "order_status", "payment_method", "loyalty_ref", "note",
    )
)

ORDER_MERGE_LOAD_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_LATEST_FIRST}) AS rn FROM coffee_orders)
WHERE rn = 1
"""


def daily_sales(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Paid orders, items and revenue per store and day of ``created_at``, each order counted once.

    Store codes are compared trimmed and in lower case; a store that ``stores``
    lacks keeps its sales, with a null name and city.
    """
    # Columns after the status can't change which values the latest version has here.
    needed = orders.select(
        KEY, "created_at", *NEWEST_BY, "store_code", "product", "cup_size", "quantity", "unit_price", "order_status"
    )
    paid = latest_rows(needed, KEY, NEWEST_BY).where(F.col("order_status") == "paid")
    sales = paid.groupBy(
        F.lower(F.trim("store_code")).alias("store_code"), F.to_date("created_at").alias("sale_date")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("quantity").cast("long")).alias("items"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
    )
    names = bounded_broadcast(stores.select("store_code", "store_name", "city").distinct())
    return sales.join(names, "store_code", "left").select(
        "store_code", "sale_date", "store_name", "city", "orders", "items", "revenue"
    )


def store_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each coffee store's paid orders, items and revenue per day."""
    db = source_database(source_dir)
    return daily_sales(read_table(spark, db, "coffee_orders"), read_table(spark, db, "coffee_stores"))


STORE_DAILY_SALES_SQL = f"""
WITH sales AS (
    SELECT lower(trim(store_code)) AS store_code, CAST(created_at AS DATE) AS sale_date, count(*) AS orders,
           CAST(sum(quantity) AS BIGINT) AS items, round(sum(quantity * unit_price), 6) AS revenue
    FROM ({ORDER_MERGE_LOAD_SQL}) WHERE order_status = 'paid' GROUP BY ALL)
SELECT s.store_code, sale_date, store_name, city, orders, items, revenue
FROM sales s LEFT JOIN (SELECT DISTINCT store_code, store_name, city FROM coffee_stores) c ON c.store_code = s.store_code
"""
