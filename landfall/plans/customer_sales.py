"""Sales of the music store by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.common import source_database
from landfall.sources.database import read_table


def sales_by_customer(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row for each customer id in either table: who it is, if known, and what was bought when.

    Invoices are summed before the join, so a customer with very many of them
    is one row there. Invoices without a customer id are summed as one unknown customer.
    """
    bought = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue"),
        F.min("invoice_date").alias("first_invoice"), F.max("invoice_date").alias("last_invoice"),
    ).withColumnRenamed("customer_id", "buyer")
    known = customers.select("customer_id", "first_name", "last_name", "country", F.lit(True).alias("known"))
    return known.join(bought, known["customer_id"] == bought["buyer"], "full").select(
        F.coalesce("customer_id", "buyer").alias("customer_id"), F.coalesce("known", F.lit(False)).alias("known"),
        "first_name", "last_name", "country", F.coalesce("invoices", F.lit(0)).alias("invoices"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "first_invoice", "last_invoice",
    )


def customer_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each customer of the music store has bought, with the invoices of unknown customers."""
    db = source_database(source_dir)
    return sales_by_customer(read_table(spark, db, "music_customers"), read_table(spark, db, "music_invoices"))


CUSTOMER_SALES_REPORT_SQL = """
SELECT coalesce(c.customer_id, i.customer_id) AS customer_id, c.customer_id IS NOT NULL AS known,
       any_value(first_name) AS first_name, any_value(last_name) AS last_name, any_value(country) AS country,
       count(invoice_id) AS invoices, coalesce(sum(total), 0) AS revenue,
       min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice
FROM music_customers c FULL JOIN music_invoices i ON c.customer_id = i.customer_id
GROUP BY c.customer_id, i.customer_id
"""
