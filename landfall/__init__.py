"""landfall: data ingestion as Spark jobs.

Reads relational tables, workbook sheets, nested JSON, object stores and
versioned ZIP feeds; flattens and types what it reads; lands the result as
CSV, Parquet tables or unchanged files. On top of those operators it offers
repeatable loads: config- and catalog-driven exports, snapshot and dated full
loads, and incremental loads by high-water mark or by feed version.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
