"""Shared settings of the ingestion jobs over the source folder."""

from __future__ import annotations

from landfall.sources.database import SourceDatabase

# Tables of the operational source: the music store and the coffee shop.
SOURCE_TABLES = ("music_customers", "music_invoices", "coffee_stores", "coffee_orders")

# Run date of the export jobs, fixed for a whole run.
RUN_DATE = "2024-06-30"


def source_database(source_dir: str) -> SourceDatabase:
    """The source database exported to ``source_dir``, with its catalog table."""
    return SourceDatabase("parquet", source_dir, tables=SOURCE_TABLES, catalog="db_catalog")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"
