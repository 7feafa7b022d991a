"""Daily sales processing on Spark: ingestion, backfill, pricing, USD conversion and reporting."""

__version__ = "0.1.0"
