"""Transaction feed archive: exports with a per-file row limit, and table recovery from delivered feeds."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, regexp_extract
from pyspark.sql.types import StructType

from feedwright.environment import Environment, Feed
from feedwright.errors import CorruptFeedError
from feedwright.functions.money import total
from feedwright.functions.times import parse_folder_timestamp, format_timestamp
from feedwright.loads.transactions import TRANSACTIONS
from feedwright.operators.filing import filed_by
from feedwright.operators.versions import drop_superseded
from feedwright.parallel import run_in_parallel
from feedwright.periods import LAST_MONTH, TimeWindow
from feedwright.plans.layout import RUN_TIMESTAMP_COLUMN
from feedwright.plans.transactions import (
    SALE_DAY,
    build_transaction_batch,
    transaction_schema,
)
from feedwright.scratch import materialize
from feedwright.sinks.feed import (
    CORRUPT_RECORD_COLUMN,
    read_feed,
    read_feed_permissive,
    write_feed,
    write_manifest,
)
from feedwright.sinks.files import Folder
from feedwright.sinks.staging import replace_table
from feedwright.sinks.versioned import Version
from feedwright.sources import Sources


def feed_split_export(
    spark: SparkSession,
    folder: str,
    window: TimeWindow = LAST_MONTH,
    rows_per_file: int = 10_000,
    environment: Environment | None = None,
) -> DataFrame:
    """Export a window's transactions as row-limited files with a manifest; return control totals read from the files."""
    environment = environment or Environment.scratch(spark)
    path = environment.export_path("Transaction_Export", window.end)
    batch = environment.without_erased(
        build_transaction_batch(Sources(spark, folder), window)
    ).drop(RUN_TIMESTAMP_COLUMN)
    write_feed(filed_by(batch, SALE_DAY), path, rows_per_file=rows_per_file)
    file_count, max_file_rows = (
        write_manifest(spark, batch.schema, path)
        .agg(count("*"), F.max("records"))
        .first()
    )
    return read_feed(spark, batch.schema, path).agg(
        count("*").alias("total_rows"),
        count_distinct("TransactionHeaderId").alias("transactions"),
        total("NetSalesAmount").alias("net_sales"),
        lit(file_count).cast("bigint").alias("files"),
        lit(max_file_rows or 0).cast("bigint").alias("largest_file_rows"),
    )


def rebuild_target(
    spark: SparkSession, environment: Environment, feed: Feed, schema: StructType
) -> Version:
    """Overwrite a target table with the contents of its feed folders, parsed using ``schema``.

    For each key, keep all records from the latest folder that contains it. Malformed records are quarantined.
    """
    archive = Folder(spark, environment.path("feeds", feed.table))
    folder_pattern = re.escape(feed.folder_prefix) + r"_(\d{14})"
    paths = [
        f"{archive.path}/{name}"
        for name in archive.names()
        if re.fullmatch(folder_pattern, name)
    ]
    if not paths:
        raise CorruptFeedError(f"there are no feed folders in {archive.path}")

    sent_at = parse_folder_timestamp(
        regexp_extract("feed_file", folder_pattern + "/[^/]+$", 1)
    )
    records = materialize(
        read_feed_permissive(spark, schema, *paths).withColumn(
            RUN_TIMESTAMP_COLUMN, sent_at
        ),
        "parsed-feeds",
    )
    malformed_df = records.filter(f"{CORRUPT_RECORD_COLUMN} IS NOT NULL").select(
        "feed_file", CORRUPT_RECORD_COLUMN
    )
    write_quarantine = partial(
        replace_table,
        malformed_df,
        environment.path("quarantine", f"{feed.table}_feeds"),
    )

    valid_df = records.filter(f"{CORRUPT_RECORD_COLUMN} IS NULL").select(
        *schema.names, RUN_TIMESTAMP_COLUMN
    )
    latest_df = drop_superseded(valid_df, feed.keys, RUN_TIMESTAMP_COLUMN).withColumn(
        RUN_TIMESTAMP_COLUMN, format_timestamp(RUN_TIMESTAMP_COLUMN)
    )
    restore_target = partial(environment.target(spark, feed).replace, latest_df)
    return run_in_parallel(spark, [restore_target, write_quarantine])[0]


def rebuild_transactions(spark: SparkSession, environment: Environment) -> Version:
    """Recover a lost transaction table from the environment's feeds, without reading the source data.

    These feeds do not include repairs, so any previous repairs must be rerun.
    """
    return rebuild_target(spark, environment, TRANSACTIONS, transaction_schema())
