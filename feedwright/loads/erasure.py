"""Permanently delete customers who requested erasure from all four target tables.

Customers are first added to the environment's erasure list, which is used to filter every later batch. For each
table, the keys of their rows are then exported downstream, the rows are deleted, and earlier versions are expired.
The data files of those versions are not deleted here; ``feedwright unused-files`` lists them afterwards.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from feedwright.environment import CUSTOMER_KEY, Environment, Feed
from feedwright.errors import ZERO_RECORDS
from feedwright.functions.columns import alias_columns
from feedwright.loads.nightly import (
    FEEDS,
    finish_together,
    nightly_runs,
    require_status,
)
from feedwright.loads.outbox import add_to_feed
from feedwright.loads.run import LOADED
from feedwright.operators.changes import written_before
from feedwright.operators.joins import join_dimension
from feedwright.parallel import run_in_parallel
from feedwright.periods import PERIOD_END
from feedwright.scratch import materialize_measured
from feedwright.sinks.feed import read_feed
from feedwright.sinks.files import Folder
from feedwright.sinks.table import KeyedTable
from feedwright.sources import Sources

ERASURE_TIME = PERIOD_END + timedelta(days=1)


def erase_customers(
    environment: Environment, customer_ids_df: DataFrame, stamp: datetime
) -> DataFrame:
    """Erase the given customers and return before/after row counts and exported key counts per job and EID.

    ``customer_ids_df`` must have a single column of customer IDs. The operation is safe to interrupt and retry at any
    point: with the same ``stamp``, the feeds retain all previously exported keys.
    """
    spark = customer_ids_df.sparkSession
    erased = environment.erased_customers(spark)
    new_erasures = erased.stage(
        environment.without_erased(
            customer_ids_df.toDF(CUSTOMER_KEY).dropna().distinct()
        )
    )
    if new_erasures.rows or erased.latest() is None:
        erased.upsert(new_erasures)

    loaded_feeds = [feed for feed in FEEDS if environment.target(spark, feed).latest()]
    audit_dfs = run_in_parallel(
        spark,
        [
            partial(_erase_from_target, environment, feed, erased, stamp)
            for feed in loaded_feeds
        ],
    )
    empty_df = _tag_customer_rows(erased.read().limit(0), "", "")
    counts = {
        name: count_if(col("counts_as") == name)
        for name in ("rows_before", "rows_after", "keys_sent")
    }
    return (
        reduce(DataFrame.union, audit_dfs, empty_df)
        .groupBy("job", CUSTOMER_KEY)
        .agg(*alias_columns(**counts))
    )


def customer_erasure(
    spark: SparkSession,
    folder: str,
    run_time: datetime = ERASURE_TIME,
    environment: Environment | None = None,
) -> DataFrame:
    """Apply erasure requests made before ``run_time`` to all four tables and export the deleted keys as feeds.

    If no environment is given, a scratch environment is first populated by one nightly run.
    """
    sources = Sources(spark, folder)
    if environment is None:
        environment = Environment.scratch(spark)
        require_status(
            finish_together(spark, nightly_runs(sources, environment)),
            LOADED,
            ZERO_RECORDS,
        )
    requests_df = sources.erasure_requests().filter(
        written_before("requested_at", run_time)
    )
    return erase_customers(environment, requests_df.select("customer_eid"), run_time)


def _erase_from_target(
    environment: Environment, feed: Feed, erased: KeyedTable, stamp: datetime
) -> DataFrame:
    """Delete erased customers from one target table and return tagged rows for the erasure report.

    Keys are exported first because a failed delivery could not be retried once they are deleted from the table.
    """
    spark = erased.spark
    target = environment.target(spark, feed)
    before_df = target.read()
    key_columns = dict.fromkeys([CUSTOMER_KEY, *feed.keys])
    matched_keys_df = (
        join_dimension(before_df, erased.read(), CUSTOMER_KEY, "left_semi")
        .select(*key_columns)
        .distinct()
    )
    keys_df, metrics = materialize_measured(matched_keys_df, "erased-keys")
    path = add_to_feed(environment, f"{feed.folder_prefix}_Erasures", stamp, keys_df)

    # Earlier table versions may contain these customers even if the current version does not.
    checkpoints = Folder(spark, environment.path("runs", "erasures", feed.table))
    checkpoint_file = f"{erased.latest().number}.json"
    if metrics["rows"] or not checkpoints.has(checkpoint_file):
        version = target.erase(keys_df, CUSTOMER_KEY)
        if not checkpoints.has(checkpoint_file):
            checkpoints.create_json(checkpoint_file, {"version": version.number})

    exported_df = read_feed(spark, keys_df.schema, path)
    dfs_by_metric = {
        "rows_before": before_df,
        "rows_after": target.read(),
        "keys_sent": exported_df,
    }
    return reduce(
        DataFrame.union,
        (_tag_customer_rows(df, feed.job, name) for name, df in dfs_by_metric.items()),
    )


def _tag_customer_rows(df: DataFrame, job: str, metric_name: str) -> DataFrame:
    return df.select(
        CUSTOMER_KEY, *alias_columns(job=lit(job), counts_as=lit(metric_name))
    )
