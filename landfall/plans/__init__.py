"""The ingestion jobs. Each job takes ``(spark, source_folder)`` and returns a DataFrame."""
