"""Last-touch attribution of retail purchases to grooming visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedwright.functions.columns import alias_columns
from feedwright.functions.money import total
from feedwright.functions.times import utc_to_store_time
from feedwright.operators.joins import join_aggregate
from feedwright.plans.bookings import (
    get_accounts,
    get_current_appointments,
    is_completed,
    get_person_customer_pairs,
)
from feedwright.plans.transactions import current_lines
from feedwright.sources import Sources


def get_visit_days(sources: Sources) -> DataFrame:
    """Return the distinct dates, in store time, on which each customer had a completed appointment."""
    completed_df = (
        get_current_appointments(sources.appointments())
        .filter(is_completed())
        .filter("due_date IS NOT NULL")
    )
    visit_day = utc_to_store_time("due_date").cast("date").alias("visit_day")
    person_visits_df = (
        completed_df.join(get_accounts(sources), "account_id")
        .select("person_id", visit_day)
        .distinct()
    )
    return (
        person_visits_df.join(get_person_customer_pairs(sources), "person_id")
        .select("customer_eid", "visit_day")
        .distinct()
    )


def grooming_retail_attribution(
    spark: SparkSession, folder: str, days_after: int = 2
) -> DataFrame:
    """Aggregate purchases per customer and visit day, from that day through ``days_after`` days later.

    Each visit is exploded into one row per day of its attribution window, and each day is attributed to the most
    recent visit. This turns the range join into an equi-join.
    """
    sources = Sources(spark, folder)
    visit_keys = ["customer_eid", "visit_day"]
    visits_df = get_visit_days(sources)
    window_days_df = visits_df.withColumn(
        "day_dt",
        expr(f"explode(sequence(visit_day, date_add(visit_day, {days_after})))"),
    )
    latest_visit_df = window_days_df.groupBy("customer_eid", "day_dt").agg(
        *alias_columns(visit_day="max(visit_day)")
    )
    attributed_sales_df = join_aggregate(
        current_lines(sources.sales()), latest_visit_df, ["customer_eid", "day_dt"]
    )
    metrics = alias_columns(
        transactions="count(DISTINCT sales_instance_id)",
        net_sales=total("net_sales_amt"),
    )
    return visits_df.join(
        attributed_sales_df.groupBy(*visit_keys).agg(*metrics), visit_keys, "left"
    ).fillna(0)
