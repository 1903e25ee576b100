"""Repair data drift that incremental loads cannot correct.

Tables drift from their sources when corrections arrive outside the lookback window or are rejected, duplicates
are inserted, or a member's pets change without an update to the customer row. A repair reconciles a table with
the current source state, replacing and exporting only the keys that differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from feedwright.environment import Environment, Feed
from feedwright.loads.loyalty import LOYALTY, catch_up_loyalty
from feedwright.loads.outbox import add_to_feed
from feedwright.loads.transactions import TRANSACTIONS, catch_up_transactions
from feedwright.loads.watermarks import get_high_watermark
from feedwright.operators.changes import written_before, written_since, written_within
from feedwright.operators.compare import differing_keys
from feedwright.operators.joins import semi_join, anti_join
from feedwright.periods import (
    LAST_TWO_MONTHS,
    MISSED_NIGHTLY_RUNS,
    TimeWindow,
    format_run_time,
)
from feedwright.plans.layout import RUN_TIMESTAMP_COLUMN, with_run_timestamp
from feedwright.plans.loyalty import build_full_loyalty_batch
from feedwright.plans.transactions import to_transaction_feed, current_lines
from feedwright.scratch import materialize, materialize_measured
from feedwright.sources import Sources


def repair_target(
    environment: Environment,
    feed: Feed,
    snapshot_df: DataFrame,
    as_of: datetime,
    is_newer: Column,
    complete: bool = False,
) -> DataFrame:
    """Reconcile the target's rows with ``snapshot_df`` by key and return the repaired keys.

    Keys with a target row newer than the snapshot (``is_newer``) are skipped. Keys missing from the snapshot are
    retained unless ``complete`` is set, in which case they are deleted and exported as a delete feed. A missing table
    is treated as empty. Feeds are written first because a failed delivery could not be retried once the table changes.
    """
    target = environment.target(snapshot_df.sparkSession, feed)
    snapshot_df = materialize(environment.without_erased(snapshot_df), "current-state")
    target_df = (
        target.read()
        if target.latest()
        else with_run_timestamp(snapshot_df, as_of).limit(0)
    )
    diff_df = differing_keys(target_df, snapshot_df, feed.keys).filter(
        lit(complete) | (col("current_rows") > 0)
    )
    stale_keys_df = anti_join(diff_df, target_df.filter(is_newer), feed.keys)
    repair_keys_df, metrics = materialize_measured(
        stale_keys_df, "wrong-keys", gone=expr("count_if(current_rows = 0)")
    )
    if not metrics["rows"]:
        return repair_keys_df

    repair_batch = target.stage(
        with_run_timestamp(
            semi_join(snapshot_df, repair_keys_df, feed.keys).select(
                *snapshot_df.columns
            ),
            as_of,
        )
    )
    if repair_batch.rows:
        repairs_df = target.read(repair_batch).drop(RUN_TIMESTAMP_COLUMN)
        add_to_feed(
            environment,
            f"{feed.folder_prefix}_Repairs",
            as_of,
            repairs_df,
            feed.keys,
            feed.rows_per_file,
        )
    if metrics["gone"]:
        deleted_keys_df = repair_keys_df.filter("current_rows = 0").select(*feed.keys)
        add_to_feed(
            environment, f"{feed.folder_prefix}_Deletes", as_of, deleted_keys_df
        )
    target.replace_keys(repair_keys_df, repair_batch)
    return repair_keys_df


def transaction_details_repair(
    spark: SparkSession,
    folder: str,
    period: TimeWindow = LAST_TWO_MONTHS,
    environment: Environment | None = None,
) -> DataFrame:
    """Reconcile transactions that changed in ``period`` with their current lines and return the repaired keys.

    Lines are resolved as of the period's end or the high watermark, whichever is later, with no lookback window.
    Keys with no current lines retain their rows, so a sale is not deleted just because its store or product lookup
    no longer matches. If the table does not exist yet, the period is first backfilled month by month.
    """
    sources = Sources(spark, folder)
    environment = environment or Environment.scratch(spark)
    if environment.target(spark, TRANSACTIONS).latest() is None:
        catch_up_transactions(sources, environment, period)
    as_of = max(
        period.end, get_high_watermark(spark, environment, TRANSACTIONS) or period.end
    )
    # Versions are resolved per product, since two products can share a SKU, and one of them may have changed earlier.
    changed_sales_df = sources.sales().filter(written_within("update_tstmp", period))
    sales_as_of_df = sources.sales().filter(written_before("update_tstmp", as_of))
    snapshot_df = to_transaction_feed(
        current_lines(
            semi_join(sales_as_of_df, changed_sales_df, ["sales_instance_id"])
        ),
        sources,
    )
    return repair_target(
        environment,
        TRANSACTIONS,
        snapshot_df,
        as_of,
        written_since("UpdateDttm", as_of),
    )


def loyalty_summary_repair(
    spark: SparkSession,
    folder: str,
    nights: Sequence[datetime] = MISSED_NIGHTLY_RUNS,
    environment: Environment | None = None,
) -> DataFrame:
    """Complete the given nightly runs, then insert, update or delete out-of-sync members and return their keys."""
    sources = Sources(spark, folder)
    environment = environment or Environment.scratch(spark)
    catch_up_loyalty(sources, environment, nights)
    as_of = max(nights)
    snapshot_df = build_full_loyalty_batch(sources, as_of).drop(RUN_TIMESTAMP_COLUMN)
    return repair_target(
        environment,
        LOYALTY,
        snapshot_df,
        as_of,
        col(RUN_TIMESTAMP_COLUMN) > format_run_time(as_of),
        complete=True,
    )
