"""Spark session setup for the CLI. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance: results are the same under any session time zone and ANSI mode.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every broadcast, sort and aggregation allocates at least one memory page, up to 64 MB by default. Nightly loads
    # run dozens of these operations on tiny inputs. With this page size a task can still address 16 GB.
    "spark.buffer.pageSize": "2m",
    # Backfills and streams reuse the same few hundred generated classes; compile each only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the plan description at every stage; simple mode is much cheaper for wide schemas.
    "spark.sql.ui.explainMode": "simple",
    # Only streaming micro-batches are cached, and they are too short-lived to benefit from compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Recording a call site for every column expression makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "feedwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
