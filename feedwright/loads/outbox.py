"""Outbox for delete and repair feeds, whose rows cannot be recomputed once the target table has changed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from feedwright.environment import Environment
from feedwright.operators.joins import anti_join
from feedwright.periods import format_folder_timestamp
from feedwright.sinks.feed import is_write_complete, write_feed
from feedwright.sinks.table import KeyedTable


def add_to_feed(
    environment: Environment,
    feed_name: str,
    stamp: datetime,
    df: DataFrame,
    keys: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> str:
    """Merge the materialized ``df`` into the feed for this name and timestamp, and return the feed's path.

    Rows are upserted on ``keys``; without keys, they are deduplicated against earlier exports on all columns. A job
    that calls this before modifying its table can therefore be interrupted and retried without losing feed rows.
    """
    spark = df.sparkSession
    path = environment.export_path(feed_name, stamp)
    if is_write_complete(spark, path) and df.isEmpty():
        return path
    outbox = KeyedTable(
        spark,
        environment.path("runs", feed_name.lower(), format_folder_timestamp(stamp)),
        keys or df.columns,
    )
    if outbox.latest():
        existing_df = outbox.read()
        df = df.unionByName(
            anti_join(existing_df, df, keys) if keys else existing_df.subtract(df)
        )
    write_feed(outbox.read(outbox.replace(df)), path, rows_per_file=rows_per_file)
    return path
