"""Data quality audits for the booking load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from feedwright.functions.columns import alias_columns
from feedwright.functions.money import format_price
from feedwright.operators.changes import written_before
from feedwright.operators.joins import join_aggregate
from feedwright.operators.profile import profile_string_columns
from feedwright.operators.versions import latest_with_tie_flag
from feedwright.periods import ALL_BOOKINGS, LAST_NIGHTLY_RUN, PERIOD_END, TimeWindow
from feedwright.plans.bookings import (
    ITEM_KEYS,
    get_accounts,
    get_assets,
    build_booking_batch,
    get_changed_services,
    get_current_appointments,
    item_price,
    get_person_customer_pairs,
    get_service_products,
    get_window_sources,
)
from feedwright.plans.layout import RUN_TIMESTAMP_COLUMN
from feedwright.plans.pets import (
    ANIMAL_KEYS,
    get_surviving_registrations,
    get_registrations,
)
from feedwright.sources import Sources

# Maps each appointment drop reason to the flag that must be true to pass that check, in evaluation order.
_DROP_REASON_FLAGS = {
    "no_account": "has_account",
    "no_customer": "has_customer",
    "no_work_order": "has_work_order",
    "no_order": "has_order",
    "no_item": "has_item",
    "items_tied": "has_billed_item",
    "no_product": "has_service",
    "no_asset": "has_asset",
}


def _select_with_flag(df: DataFrame, flag_col: str, *columns: str) -> DataFrame:
    return df.selectExpr(*columns, f"true AS {flag_col}")


def _check_account_joins(sources: Sources) -> DataFrame:
    customer_person_ids = _select_with_flag(
        sources.customers().select("person_id").distinct(), "has_customer", "person_id"
    )
    return join_aggregate(
        _select_with_flag(get_accounts(sources), "has_account", "*"),
        customer_person_ids,
        ["person_id"],
        "left",
    )


def _check_work_order_joins(sources: Sources) -> DataFrame:
    products = _select_with_flag(
        get_service_products(sources), "has_product", "service_product_id"
    )
    latest_items = latest_with_tie_flag(
        sources.order_items(), ITEM_KEYS, "created_date"
    )
    agg_exprs = alias_columns(
        has_item="true",
        has_billed_item="bool_or(NOT tied)",
        has_service="bool_or(NOT tied AND has_product)",
        services="count_if(NOT tied AND has_product)",
    )
    item_stats = (
        latest_items.join(products, "service_product_id", "left")
        .groupBy("work_order_id")
        .agg(*agg_exprs)
    )
    return (
        _select_with_flag(
            sources.work_orders(),
            "has_work_order",
            "work_order_id",
            "order_id",
            "asset_id",
        )
        .join(
            _select_with_flag(sources.orders(), "has_order", "order_id"),
            "order_id",
            "left",
        )
        .join(
            _select_with_flag(get_assets(sources), "has_asset", "asset_id"),
            "asset_id",
            "left",
        )
        .join(item_stats, "work_order_id", "left")
    )


def booking_join_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each appointment's latest version reaches the feed, or the first join that drops it."""
    sources = Sources(spark, folder)
    appointments = get_current_appointments(sources.appointments()).join(
        _check_account_joins(sources), "account_id", "left"
    )
    flagged = join_aggregate(
        appointments, _check_work_order_joins(sources), ["work_order_id"], "left"
    )
    when_clauses = " ".join(
        f"WHEN {flag} IS NOT TRUE THEN '{reason}'"
        for reason, flag in _DROP_REASON_FLAGS.items()
    )
    return flagged.withColumn(
        "outcome", expr(f"CASE {when_clauses} ELSE 'delivered' END")
    ).selectExpr(
        "appointment_id",
        "outcome",
        "IF(outcome = 'delivered', services, 0) AS service_lines",
    )


def current_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item count and latest item per work order and service. Item fields are null on a tie for latest."""
    items = Sources(spark, folder).order_items().dropna(subset=list(ITEM_KEYS))
    item_struct = struct(
        "order_item_id", item_price().alias("price"), "hard_delete_flag"
    )
    by_created_date = items.groupBy(*ITEM_KEYS, "created_date").agg(
        *alias_columns(entries="count(*)", entry=F.max(item_struct))
    )
    services = by_created_date.groupBy(*ITEM_KEYS).agg(
        *alias_columns(
            item_rows="sum(entries)", newest="max(struct(created_date, entries, entry))"
        )
    )
    latest_item = expr("IF(newest.entries = 1, newest.entry, NULL)")
    output_cols = alias_columns(
        newest_rows="newest.entries",
        order_item_id=latest_item["order_item_id"],
        price_text=format_price(latest_item["price"]),
        hard_delete_flag=latest_item["hard_delete_flag"],
    )
    return services.select(*ITEM_KEYS, "item_rows", *output_cols)


def booking_feed_profile(
    spark: SparkSession, folder: str, window: TimeWindow = ALL_BOOKINGS
) -> DataFrame:
    """Profile the feed's string columns for missing values and embedded delimiters, quotes or line breaks."""
    return profile_string_columns(
        build_booking_batch(Sources(spark, folder), window).drop(RUN_TIMESTAMP_COLUMN),
        r'[|"\r\n]',
    )


def booking_missed_changes(
    spark: SparkSession, folder: str, until: datetime = PERIOD_END
) -> DataFrame:
    """Return appointments that have a matching work order and stale booking rows.

    The load sends an appointment only when a new version of it arrives, so it misses order items, invoices
    and order voids recorded after the latest version.
    """
    sources = Sources(spark, folder)
    sent_appointments = get_current_appointments(
        sources.appointments().filter(written_before("svcs_update_tstmp", until))
    )
    items = sources.order_items().filter(written_before("created_date", until))
    work_order_changes = (
        sources.work_orders()
        .join(
            items.groupBy("work_order_id").agg(
                *alias_columns(item_entered="max(created_date)")
            ),
            "work_order_id",
            "left",
        )
        .join(
            sources.orders().withColumnRenamed("void_date_time", "voided"),
            "order_id",
            "left",
        )
        .join(
            sources.records("invoice", "invoice_id", "created_date AS invoiced"),
            "invoice_id",
            "left",
        )
    )
    change_cols = ["item_entered", "invoiced", "voided"]
    unsent_exprs = {
        column: when(
            expr(f"{column} > svcs_update_tstmp") & written_before(column, until),
            col(column),
        )
        for column in change_cols
    }
    joined = sent_appointments.join(work_order_changes, "work_order_id")
    return joined.select(
        "appointment_id", *alias_columns(last_sent="svcs_update_tstmp", **unsent_exprs)
    ).dropna("all", subset=change_cols)


def booking_pet_audit(
    spark: SparkSession,
    folder: str,
    window: TimeWindow = ALL_BOOKINGS,
    run_time: datetime = LAST_NIGHTLY_RUN,
) -> DataFrame:
    """Check whether each (customer, pet) pair in the booking feed has a match in the pet feed.

    The pet feed sends one registration per animal, while bookings can reference any of them. ``profile_pet_eid``
    is the one that was sent. ``outcome`` is 'found', 'repointed' if a different registration was sent, 'not_sent'
    if the customer has no profile for that animal, or 'unknown_pet'.
    """
    sources = Sources(spark, folder)
    services = get_changed_services(get_window_sources(sources, window), window)
    person_pets = services.select("person_id", "pet_eid").dropna().distinct()
    booked_pets = (
        join_aggregate(get_person_customer_pairs(sources), person_pets, ["person_id"])
        .select("customer_eid", "pet_eid")
        .distinct()
    )
    enriched_pets = booked_pets.join(get_registrations(sources), "pet_eid", "left")
    profiles = get_surviving_registrations(sources, run_time).selectExpr(
        *ANIMAL_KEYS, "pet_eid AS profile_pet_eid"
    )
    outcome = """
        CASE WHEN animal_name IS NULL THEN 'unknown_pet' WHEN profile_pet_eid IS NULL THEN 'not_sent'
             WHEN profile_pet_eid = pet_eid THEN 'found' ELSE 'repointed' END AS outcome
    """
    joined = join_aggregate(enriched_pets, profiles, ANIMAL_KEYS, "left")
    return joined.selectExpr("customer_eid", "pet_eid", "profile_pet_eid", outcome)
