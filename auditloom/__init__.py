"""Data quality jobs on Spark: ingest records, validate them against rules, handle failures."""

__version__ = "0.1.0"
