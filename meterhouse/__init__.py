"""Meterhouse: a trip-data warehouse on Apache Spark.

It lands monthly taxi trip files, loads them idempotently, deduplicates them into a star schema,
runs data quality checks and builds reports. See README.md for an overview.
"""

__version__ = "0.1.0"
