"""Extracts that show the output of each filter, deduplication and join in the loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.changes import written_at, written_within, within_lookback
from feedwright.operators.joins import join_aggregate, with_group_count
from feedwright.operators.versions import first_per_key
from feedwright.periods import (
    BOOKING_DELTA,
    LAST_MONTH,
    LAST_NIGHTLY_RUN,
    PERIOD_END,
    TimeWindow,
)
from feedwright.plans import bookings, loyalty, pets, transactions
from feedwright.sources import Sources


def customers_of_run(
    spark: SparkSession, folder: str, run_time: datetime = LAST_NIGHTLY_RUN
) -> DataFrame:
    """Return the customer rows written by one nightly batch."""
    return (
        Sources(spark, folder).customers().filter(written_at("update_dt_tm", run_time))
    )


def changed_till_lines(
    spark: SparkSession, folder: str, window: TimeWindow = LAST_MONTH
) -> DataFrame:
    """Return the POS transaction lines updated in the window, regardless of sale date."""
    changed_df = (
        Sources(spark, folder).sales().filter(written_within("update_tstmp", window))
    )
    return changed_df.filter("sales_instance_id IS NOT NULL")


def recently_sold_lines(
    spark: SparkSession, folder: str, end: datetime = PERIOD_END
) -> DataFrame:
    """Return the POS lines within the correction lookback period of a load ending at ``end``."""
    return (
        Sources(spark, folder)
        .sales()
        .filter(within_lookback("day_dt", end, transactions.LOOKBACK_DAYS))
    )


def links_of_run(
    spark: SparkSession, folder: str, run_time: datetime = LAST_NIGHTLY_RUN
) -> DataFrame:
    """Return the link rows eligible for a pet run because the customer, the pet or the link changed."""
    eligible_df = pets.get_eligible_links(Sources(spark, folder), run_time)
    return eligible_df.select("customer_eid", "pet_eid", "update_dt_tm", "pet_updated")


def distinct_card_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct customer rows that have a loyalty card."""
    return loyalty.get_card_holders(Sources(spark, folder).customers())


def first_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest link row for each customer and pet."""
    links_df = Sources(spark, folder).pet_links()
    return first_per_key(
        links_df,
        ["customer_eid", "pet_eid"],
        ["update_dt_tm", links_df.active_flag.desc()],
    )


def counted_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registrations in the loyalty feed's pet count, deduplicated to one per actively linked animal."""
    sources = Sources(spark, folder)
    linked_df = (
        sources.pet_links()
        .filter("active_flag")
        .join(pets.get_registrations(sources), "pet_eid")
    )
    return first_per_key(linked_df, pets.ANIMAL_KEYS, pets.survivor_order()).select(
        *pets.ANIMAL_KEYS, "pet_eid"
    )


def animals_per_species(
    spark: SparkSession, folder: str, run_time: datetime = LAST_NIGHTLY_RUN
) -> DataFrame:
    """Count deduplicated animals per customer and species. Any load step can be queried as a SQL view this way."""
    return spark.sql(
        "SELECT customer_eid, animal_species AS species, count(*) AS animals FROM {kept} GROUP BY ALL",
        kept=pets.get_surviving_registrations(Sources(spark, folder), run_time),
    )


def pets_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Count actively linked animals per customer, omitting customers with none."""
    sources = Sources(spark, folder)
    return pets.get_pet_counts(sources, sources.pet_links())


def links_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Add the customer's total link row count to each link row, which helps identify animal shelters."""
    return with_group_count(
        Sources(spark, folder).pet_links(), ["customer_eid"], "customer_links"
    )


def memberships_per_card(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest membership for each card number."""
    latest_df = loyalty.get_latest_memberships(
        loyalty.get_card_accounts(Sources(spark, folder))
    )
    return latest_df.select(
        "loyalty_nbr",
        "internal_member_id",
        "enrollment_date",
        "ranking.ranking_set_level",
    )


def unambiguous_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest order item for each work order and service, excluding ties."""
    return bookings.get_billed_items(Sources(spark, folder).order_items())


def work_orders_with_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the work orders that have a matching order, with its store number."""
    sources = Sources(spark, folder)
    return (
        sources.work_orders()
        .join(sources.orders(), "order_id")
        .select("work_order_id", "order_id", "store_number")
    )


def cards_with_pet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer and card with the customer's pet count, defaulting to 0."""
    cards_df = loyalty.get_customer_cards(Sources(spark, folder))
    return join_aggregate(
        cards_df, pets_per_customer(spark, folder), ["customer_eid"], "left"
    ).fillna({"total_pets": 0})


def cards_with_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Join each customer and card to the card's latest membership."""
    cards_df = loyalty.get_customer_cards(Sources(spark, folder))
    return join_aggregate(
        cards_df, memberships_per_card(spark, folder), ["loyalty_nbr"]
    )


def card_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's card number with its account ID variants in the loyalty system."""
    sources = Sources(spark, folder)
    variants_df = (
        loyalty.get_card_accounts(sources)
        .select("loyalty_nbr", "member_account_id")
        .distinct()
    )
    return loyalty.get_customer_cards(sources).join(variants_df, "loyalty_nbr")


def numbered_till_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all POS lines with a matching product and store, enriched with SKU and store numbers."""
    sources = Sources(spark, folder)
    lines_df = transactions.with_sku_and_store_numbers(sources.sales(), sources)
    return lines_df.select(
        "sales_instance_id", "day_dt", "sku_nbr", "site_nbr", "net_sales_amt"
    )


def visits_of_window(
    spark: SparkSession, folder: str, window: TimeWindow = BOOKING_DELTA
) -> DataFrame:
    """Return the appointment versions in the window that have a matching work order."""
    sources = Sources(spark, folder)
    visits_df = bookings.get_changed_appointments(sources, window).join(
        sources.work_orders(), "work_order_id"
    )
    return visits_df.select(
        "appointment_id", "svcs_update_tstmp", "work_order_id", "work_order_number"
    )


def keepers_with_pets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pet owner with their last update time and every pet ever linked to them."""
    sources = Sources(spark, folder)
    owners_df = (
        sources.customers()
        .groupBy("customer_eid")
        .agg(F.max("update_dt_tm").alias("last_change"))
    )
    linked_pets_df = (
        sources.pet_links()
        .select("customer_eid", "pet_eid")
        .distinct()
        .join(sources.pets(), "pet_eid")
    )
    return join_aggregate(linked_pets_df, owners_df, ["customer_eid"]).select(
        "customer_eid", "last_change", "pet_eid", "pet_name"
    )
