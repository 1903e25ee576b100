"""Grooming appointment reports: change feed, booking rates, rebookings and add-on attach rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, expr, struct

from feedwright.functions.codes import to_int_flag
from feedwright.functions.columns import alias_columns
from feedwright.functions.text import to_string_or_empty
from feedwright.functions.times import truncate_to_month, utc_to_store_time
from feedwright.operators.changes import written_before, written_since
from feedwright.operators.joins import join_dimension, join_aggregate
from feedwright.operators.timeline import min_over_later_rows
from feedwright.periods import BOOKING_DELTA, TimeWindow
from feedwright.plans import bookings
from feedwright.plans.bookings import (
    get_current_appointments,
    is_cancelled,
    is_completed,
)
from feedwright.scratch import materialize
from feedwright.sources import Sources


def booking_change_feed(
    spark: SparkSession, folder: str, window: TimeWindow = BOOKING_DELTA
) -> DataFrame:
    """Return the old and new status and due date of each appointment that changed in the window.

    ``change`` is 'insert' for a new appointment, 'update' if either value differs, and 'touch' otherwise.
    """
    timestamp_col = "svcs_update_tstmp"
    versions = (
        Sources(spark, folder)
        .appointments()
        .filter(written_before(timestamp_col, window.end))
    )
    flagged = versions.withColumns(
        {
            "in_window": written_since(timestamp_col, window.start),
            "state": struct(timestamp_col, "status", "due_date"),
        }
    )
    aggregations = alias_columns(
        old="max(IF(in_window, NULL, state))",
        new="max(state)",
        versions=f"count(DISTINCT IF(in_window, {timestamp_col}, NULL))",
    )
    changed = (
        flagged.groupBy("appointment_id").agg(*aggregations).filter("versions > 0")
    )
    is_unchanged = (
        "upper(old.status) <=> upper(new.status) AND old.due_date <=> new.due_date"
    )
    return changed.selectExpr(
        "appointment_id",
        f"CASE WHEN old IS NULL THEN 'insert' WHEN {is_unchanged} THEN 'touch' ELSE 'update' END AS change",
        "old.status AS old_status",
        "new.status AS new_status",
        "old.due_date AS old_due_date",
        "new.due_date AS new_due_date",
        "versions",
    )


def _get_dated_visits(sources: Sources) -> DataFrame:
    appointments = get_current_appointments(sources.appointments()).filter(
        "due_date IS NOT NULL"
    )
    return appointments.join(sources.work_orders(), "work_order_id")


def store_booking_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count cancellations, no-shows and walk-ins by store, local month and channel, using the feed's definitions."""
    sources = Sources(spark, folder)
    group_keys = alias_columns(
        store_number=to_string_or_empty("store_number"),
        due_month=truncate_to_month(utc_to_store_time("due_date")),
        channel=bookings.booking_channel(),
    )
    metrics = alias_columns(
        appointments="count(*)",
        cancelled=count_if(is_cancelled()),
        no_shows=count_if(bookings.is_no_show()),
        walk_ins=count_if(bookings.is_walk_in()),
    )
    counts = (
        _get_dated_visits(sources)
        .join(sources.orders(), "order_id")
        .groupBy(*group_keys)
        .agg(*metrics)
    )
    return counts.selectExpr("*", "no_shows / appointments AS no_show_rate")


def booking_rebook_flags(
    spark: SparkSession, folder: str, grace_hours: int = 24
) -> DataFrame:
    """Return the pet's next due date and a rebooking flag for each completed visit.

    The flag is set if any later visit was booked before this visit's due date plus ``grace_hours``.
    """
    uncancelled = (
        _get_dated_visits(Sources(spark, folder))
        .filter("asset_id IS NOT NULL")
        .filter(~is_cancelled())
    )
    derived_cols = alias_columns(
        completed=is_completed(), next_due_date="due_date", first_booked="created_date"
    )
    visits = materialize(
        uncancelled.select("appointment_id", "asset_id", "due_date", *derived_cols),
        "pet-visits",
    )
    next_visits = min_over_later_rows(
        visits, ["asset_id"], "due_date", ["next_due_date", "first_booked"]
    )
    completed = visits.filter("completed").select(
        "appointment_id", "asset_id", "due_date"
    )
    rebook_flag = to_int_flag(
        expr(f"first_booked < due_date + INTERVAL {grace_hours} HOURS")
    ).alias("rebook_flag")
    joined = join_aggregate(completed, next_visits, ["asset_id", "due_date"])
    return joined.select(*completed.columns, "next_due_date", rebook_flag)


def service_addon_attach_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each add-on appears on the same work order as each main service.

    SKUs are deduplicated per work order first, so the size of the service catalog bounds the pairs per work order.
    """
    sources = Sources(spark, folder)
    class_flags = alias_columns(
        main=bool_or(col("class_id").isin(*bookings.MAIN_SERVICE_CLASSES)),
        addon=bool_or(col("class_id").isin(*bookings.ADD_ON_CLASSES)),
    )
    service_skus = (
        sources.skus()
        .groupBy(*alias_columns(sku="sku_nbr"))
        .agg(*class_flags)
        .filter("main OR addon")
    )
    products = bookings.get_service_products(sources).withColumnRenamed(
        "stock_keeping_unit", "sku"
    )
    items = bookings.get_billed_items(sources.order_items()).filter(
        "hard_delete_flag IS NOT TRUE"
    )
    services = items.join(
        join_dimension(products, service_skus, "sku"), "service_product_id"
    )
    sold_services = materialize(
        services.select("work_order_id", "sku", "main", "addon").distinct(),
        "sold-services",
    )

    main_services = sold_services.filter("main").selectExpr(
        "work_order_id", "sku AS main_sku"
    )
    addons = sold_services.filter("addon").selectExpr(
        "work_order_id", "sku AS addon_sku"
    )
    pairs = (
        main_services.join(addons, "work_order_id")
        .filter("main_sku <> addon_sku")
        .groupBy("main_sku", "addon_sku")
    )
    return (
        pairs.agg(*alias_columns(work_orders="count(*)"))
        .join(
            main_services.groupBy("main_sku").agg(
                *alias_columns(main_work_orders="count(*)")
            ),
            "main_sku",
        )
        .selectExpr("*", "work_orders / main_work_orders AS attach_rate")
    )
