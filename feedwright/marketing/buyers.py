"""Customer value and loyalty analytics: RFM scores, customer 360, sales by tier and enrollment cohorts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from feedwright.functions.columns import alias_columns
from feedwright.functions.money import total
from feedwright.functions.times import truncate_to_month
from feedwright.operators.joins import join_aggregate
from feedwright.operators.ranking import with_quantile_scores
from feedwright.operators.timeline import join_as_of_day
from feedwright.periods import PERIOD_END
from feedwright.plans.bookings import (
    get_accounts,
    get_current_appointments,
    is_completed,
    get_person_customer_pairs,
)
from feedwright.plans.loyalty import HAS_CARD, get_card_accounts, get_customer_cards
from feedwright.plans.pets import get_pet_counts
from feedwright.plans.transactions import current_lines
from feedwright.scratch import materialize
from feedwright.sources import Sources


def compute_rfm(sources: Sources, as_of: date) -> DataFrame:
    """Compute each customer's days since last purchase, transaction count and net sales before ``as_of``."""
    sales_df = current_lines(sources.sales()).filter(
        f"customer_eid IS NOT NULL AND day_dt < DATE '{as_of}'"
    )
    metrics = alias_columns(
        recency_days=f"datediff(DATE '{as_of}', max(day_dt))",
        frequency="count(DISTINCT sales_instance_id)",
        monetary=total("net_sales_amt"),
    )
    return sales_df.groupBy("customer_eid").agg(*metrics)


def customer_rfm_scores(
    spark: SparkSession, folder: str, as_of: date = PERIOD_END.date()
) -> DataFrame:
    """Score every buyer by quintile, from 1 (worst) to 5 (best), on recency, frequency and monetary value."""
    rfm_df = materialize(compute_rfm(Sources(spark, folder), as_of), "buyers")
    ranking_columns = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "monetary_score": col("monetary"),
    }
    return with_quantile_scores(rfm_df, ranking_columns, levels=5)


def _aggregate_grooming_by_customer(sources: Sources) -> DataFrame:
    """Return the appointment count and last grooming time for each customer.

    Appointments are pre-aggregated per person, so a shared person ID fans out one row instead of every appointment.
    """
    appointments_df = get_current_appointments(sources.appointments()).join(
        get_accounts(sources), "account_id"
    )
    person_grooming_df = appointments_df.groupBy("person_id").agg(
        *alias_columns(
            appointments="count(*)",
            last_groomed=F.max(when(is_completed(), col("due_date"))),
        )
    )
    by_customer = join_aggregate(
        get_person_customer_pairs(sources), person_grooming_df, ["person_id"]
    ).groupBy("customer_eid")
    return by_customer.agg(
        *alias_columns(
            appointments="sum(appointments)", last_groomed="max(last_groomed)"
        )
    )


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer with loyalty card status and pet, grooming and purchase metrics.

    Each input is aggregated to one row per customer, so the final joins share the same partitioning.
    """
    sources = Sources(spark, folder)
    card_status_df = (
        sources.customers()
        .groupBy("customer_eid")
        .agg(*alias_columns(has_card=f"count_if({HAS_CARD}) > 0"))
    )
    purchase_metrics = alias_columns(
        transactions="count(DISTINCT sales_instance_id)",
        net_sales=total("net_sales_amt"),
        last_purchase="max(day_dt)",
    )
    return (
        card_status_df.join(
            get_pet_counts(sources, sources.pet_links()), "customer_eid", "left"
        )
        .join(_aggregate_grooming_by_customer(sources), "customer_eid", "left")
        .join(
            current_lines(sources.sales())
            .groupBy("customer_eid")
            .agg(*purchase_metrics),
            "customer_eid",
            "left",
        )
        .fillna(0)
    )


def _get_tier_changes(sources: Sources) -> DataFrame:
    """Return each customer's tier history by effective date.

    A change takes effect at the first midnight at or after its update timestamp.
    """
    updates_df = sources.customers().filter("update_dt_tm IS NOT NULL")
    effective_date = alias_columns(
        day_dt="date_add(date(update_dt_tm - INTERVAL 1 MICROSECOND), 1)"
    )
    latest_tier_sql = (
        "max(struct(update_dt_tm, upper(nullif(member_descriptor, '')) AS tier)).tier"
    )
    return updates_df.groupBy("customer_eid", *effective_date).agg(
        *alias_columns(tier=f"coalesce({latest_tier_sql}, 'NONE')")
    )


def tier_sales_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly sales by each buyer's loyalty tier as of the start of the sale date."""
    sources = Sources(spark, folder)
    by_day = current_lines(sources.sales()).groupBy("customer_eid", "day_dt")
    daily_sales_df = by_day.agg(
        *alias_columns(lines="count(*)", net="sum(net_sales_amt)")
    )
    sales_with_tier_df = join_as_of_day(
        daily_sales_df, _get_tier_changes(sources), ["customer_eid"], "day_dt", "tier"
    )
    group_columns = alias_columns(
        sale_month=truncate_to_month("day_dt"),
        tier="coalesce(tier, nvl2(customer_eid, 'UNKNOWN', 'ANONYMOUS'))",
    )
    metrics = alias_columns(
        line_count="sum(lines)",
        customers="count(DISTINCT customer_eid)",
        net_sales=total("net"),
    )
    return sales_with_tier_df.groupBy(*group_columns).agg(*metrics)


def _assign_cohorts(sources: Sources) -> DataFrame:
    enrollments_df = get_card_accounts(sources).filter("enrollment_date IS NOT NULL")
    first_enrollments_df = enrollments_df.groupBy("loyalty_nbr").agg(
        *alias_columns(enrolled="min(enrollment_date)")
    )
    by_customer = join_aggregate(
        get_customer_cards(sources), first_enrollments_df, ["loyalty_nbr"]
    ).groupBy("customer_eid")
    return by_customer.agg(
        *alias_columns(cohort_month=truncate_to_month(F.min("enrolled")))
    )


def enrollment_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly buyer counts and net sales for each first-enrollment cohort, from its enrollment month onward."""
    sources = Sources(spark, folder)
    cohorts_df = _assign_cohorts(sources)
    by_month = current_lines(sources.sales()).groupBy(
        "customer_eid", *alias_columns(sale_month=truncate_to_month("day_dt"))
    )
    activity_df = (
        by_month.agg(*alias_columns(net="sum(net_sales_amt)"))
        .join(cohorts_df, "customer_eid")
        .filter("sale_month >= cohort_month")
        .groupBy("cohort_month", "sale_month")
        .agg(*alias_columns(buyers="count(*)", net_sales=total("net")))
    )
    cohort_sizes_df = cohorts_df.groupBy("cohort_month").agg(
        *alias_columns(cohort_size="count(*)")
    )
    return activity_df.join(cohort_sizes_df, "cohort_month").selectExpr(
        "cohort_month",
        "sale_month",
        "cohort_size",
        "buyers",
        "buyers / cohort_size AS active_share",
        "net_sales",
    )
