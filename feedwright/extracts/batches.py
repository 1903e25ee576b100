"""Dry runs that preview load batches and their effect on a table or feed, without modifying a real environment."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwright.environment import Environment, Feed
from feedwright.loads.bookings import BOOKINGS
from feedwright.loads.loyalty import LOYALTY
from feedwright.loads.pets import PETS
from feedwright.loads.transactions import TRANSACTIONS, stage_sales
from feedwright.operators.sieve import should_bloom_filter
from feedwright.operators.upsert import upsert
from feedwright.periods import (
    BOOKING_DELTA,
    BOOKING_HISTORY,
    LAST_MONTH,
    LAST_NIGHTLY_RUN,
    MONTH_BEFORE,
    PREVIOUS_WEEK_RUN,
    TimeWindow,
)
from feedwright.plans.bookings import build_booking_batch
from feedwright.plans.layout import RUN_TIMESTAMP_COLUMN
from feedwright.plans.loyalty import build_full_loyalty_batch, build_loyalty_batch
from feedwright.plans.pets import build_pet_batch
from feedwright.plans.transactions import get_sales_slice, build_transaction_batch
from feedwright.scratch import materialize, materialize_each, new_scratch_path
from feedwright.sinks.feed import read_feed, write_feed
from feedwright.sources import Sources


def member_summaries(
    spark: SparkSession, folder: str, run_time: datetime = LAST_NIGHTLY_RUN
) -> DataFrame:
    """Build the batch for a loyalty run."""
    return build_loyalty_batch(Sources(spark, folder), run_time)


def pet_profiles(
    spark: SparkSession, folder: str, run_time: datetime = LAST_NIGHTLY_RUN
) -> DataFrame:
    """Build the batch for a pet run."""
    return build_pet_batch(Sources(spark, folder), run_time)


def service_bookings(
    spark: SparkSession, folder: str, window: TimeWindow = BOOKING_DELTA
) -> DataFrame:
    """Build the batch for a booking run."""
    return build_booking_batch(Sources(spark, folder), window)


def transaction_details(
    spark: SparkSession, folder: str, window: TimeWindow = LAST_MONTH
) -> DataFrame:
    """Build the batch for a transaction run."""
    return build_transaction_batch(Sources(spark, folder), window)


def preview_upsert(feed: Feed, target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the target with the batch upserted. Both inputs are read repeatedly, so they are materialized first."""
    result = upsert(
        *materialize_each([target_df, batch_df], "dry-run"),
        feed.keys,
        evolve=feed.evolve,
    )
    if not should_bloom_filter(result.target):
        return result.rows()
    unchanged_df, inserts_df, remaining_upsert = replace(
        result, shared=materialize(result.shared, "shared-keys")
    ).sifted()
    return unchanged_df.union(inserts_df).union(remaining_upsert.rows())


def members_after_run(spark: SparkSession, folder: str) -> DataFrame:
    """Preview upserting the latest nightly batch into the previous week's full member snapshot."""
    sources = Sources(spark, folder)
    return preview_upsert(
        LOYALTY,
        build_full_loyalty_batch(sources, PREVIOUS_WEEK_RUN),
        build_loyalty_batch(sources, LAST_NIGHTLY_RUN),
    )


def pets_after_run(spark: SparkSession, folder: str) -> DataFrame:
    """Preview upserting the latest nightly batch into the previous week's pet profiles."""
    return preview_upsert(
        PETS,
        pet_profiles(spark, folder, PREVIOUS_WEEK_RUN),
        pet_profiles(spark, folder),
    )


def bookings_after_run(spark: SparkSession, folder: str) -> DataFrame:
    """Preview upserting the next incremental batch into the booking history."""
    return preview_upsert(
        BOOKINGS,
        service_bookings(spark, folder, BOOKING_HISTORY),
        service_bookings(spark, folder),
    )


def first_booking_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table created by an initial load of the booking history."""
    table = Environment.scratch(spark).target(spark, BOOKINGS)
    return table.read(table.upsert(service_bookings(spark, folder, BOOKING_HISTORY)))


def transaction_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that would be inserted, updated and rejected by upserting last month into the prior month."""
    batch_df = transaction_details(spark, folder)
    matched_keys_df = upsert(
        transaction_details(spark, folder, MONTH_BEFORE), batch_df, TRANSACTIONS.keys
    ).shared
    row_count = batch_df.count()
    return matched_keys_df.selectExpr(
        f"{row_count}L AS batch_rows",
        f"{row_count}L - coalesce(sum(batch_rows), 0) AS inserted_rows",
        "count_if(batch_rows = 1) AS updated_rows",
        "coalesce(sum(IF(batch_rows > 1, batch_rows, 0)), 0) AS rejected_rows",
    )


def staged_till_lines(
    spark: SparkSession, folder: str, window: TimeWindow = LAST_MONTH
) -> DataFrame:
    """Stage the POS lines that changed in the window and return them as downstream steps read them."""
    return stage_sales(
        get_sales_slice(Sources(spark, folder), window), Environment.scratch(spark)
    )


def _round_trip_feed(
    batch_df: DataFrame, rows_per_file: int | None = None
) -> DataFrame:
    feed_df = batch_df.drop(RUN_TIMESTAMP_COLUMN)
    path = new_scratch_path(batch_df.sparkSession, "dry-run")
    write_feed(feed_df, path, rows_per_file=rows_per_file)
    return read_feed(batch_df.sparkSession, feed_df.schema, path)


def bookings_as_received(spark: SparkSession, folder: str) -> DataFrame:
    """Write a booking batch to a feed and read it back as the consumer would."""
    return _round_trip_feed(service_bookings(spark, folder))


def members_as_received(
    spark: SparkSession, folder: str, rows_per_file: int = 1_000
) -> DataFrame:
    """Write a loyalty batch to a feed of small files and read it back as the consumer would."""
    return _round_trip_feed(member_summaries(spark, folder), rows_per_file)
