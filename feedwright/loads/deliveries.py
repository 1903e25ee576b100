"""Reconcile load reports with the actual row counts in the feed folders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from feedwright.environment import Environment, Feed
from feedwright.loads.run import LOADED, LoadReport
from feedwright.plans.layout import RUN_TIMESTAMP_COLUMN
from feedwright.sinks.feed import read_feed


def with_feed_row_counts(
    spark: SparkSession,
    environment: Environment,
    reports: Sequence[tuple[Feed, LoadReport]],
) -> DataFrame:
    """Return one row per report with its fields and ``feed_rows``, the row count read back from its feed."""

    def build_report_df(feed: Feed, report: LoadReport) -> DataFrame:
        feed_df = spark.range(0)
        if report.status == LOADED:
            schema = (
                environment.target(spark, feed).read().drop(RUN_TIMESTAMP_COLUMN).schema
            )
            feed_df = read_feed(spark, schema, report.feed_path)
        report_columns = [
            lit(value)
            .cast("string" if isinstance(value, str) else "bigint")
            .alias(name)
            for name, value in asdict(report).items()
        ]
        return feed_df.agg(*report_columns, count("*").alias("feed_rows"))

    return reduce(
        DataFrame.union, (build_report_df(feed, report) for feed, report in reports)
    )
