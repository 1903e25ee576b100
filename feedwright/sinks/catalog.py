"""Register the path-based tables written by the loads as views in the session catalog."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import SparkSession

# Loads run concurrently, and checking for a catalog object and then creating it is not atomic.
_CATALOG_LOCK = Lock()


def create_or_replace_view(
    spark: SparkSession, name: str, query: str, database_location: str
) -> None:
    """Create or replace the view ``database.table``, creating the database at ``database_location`` if it is missing.

    A view is read-only, is replaced atomically, and lists its files again on every read, so no session sees stale
    rows. To validate the query, Spark also lists the files during this call and reads the schema from one of them.
    """
    with _CATALOG_LOCK:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name.rpartition('.')[0]} LOCATION {database_location!r}"
        )
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
        )


def parquet_source(path: str) -> str:
    """Return the SQL table reference for the Parquet files at a path or glob pattern."""
    return f"parquet.`{path.replace('`', '``')}`"
