"""The service booking feed: one row per appointment version, customer row and service."""

from __future__ import annotations

from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, desc, expr, lit, upper

from feedwright.functions.codes import to_int_flag, classify, matches_code
from feedwright.functions.money import format_price
from feedwright.functions.text import concat_full_name, to_string_or_empty
from feedwright.functions.times import (
    to_epoch_seconds,
    utc_to_store_time,
    format_timestamp,
)
from feedwright.operators.changes import written_within
from feedwright.operators.joins import join_dimension, prefilter_for_join
from feedwright.operators.versions import first_per_key, newest_if_unique
from feedwright.periods import TimeWindow
from feedwright.plans.layout import apply_layout, with_run_timestamp
from feedwright.scratch import materialize, materialize_each
from feedwright.sources import Sources

BOOKING_KEYS = ("ServicesAppointmentId", "EID", "PetEID", "SKU")
ITEM_KEYS = ("work_order_id", "service_product_id")
SHORT_WINDOW_THRESHOLD = timedelta(days=92)

# Code mappings and constants used by the feed.
CHANNELS = {
    "IN-STORE": ("STORE", "IN-STORE"),
    "DIGITAL": ("ONLINE", "ONLINE MOBILE"),
    "SRC": ("SRC",),
}
OTHER_CHANNEL = "OTHER"
MAIN_SERVICE_CLASSES = (812, 813)
ADD_ON_CLASSES = (811,)
SOURCE_SYSTEM = "PRISM"
SOURCE_STATUS_PREFIX = "PSVC_"
SERVICE_CATEGORY = "Grooming"
WALK_IN_SECONDS = 300


def booking_channel() -> Column:
    return classify(upper("creation_channel"), CHANNELS, OTHER_CHANNEL)


def primary_flag() -> Column:
    """Return '1' for a main service, '0' for an add-on and '' otherwise."""
    return classify(
        col("class_id"), {"1": MAIN_SERVICE_CLASSES, "0": ADD_ON_CLASSES}, ""
    )


def source_status() -> Column:
    return concat(lit(SOURCE_STATUS_PREFIX), "status")


def is_completed() -> Column:
    return matches_code("status", "COMPLETED")


def is_cancelled() -> Column:
    return matches_code("status", "CANCELED")


def is_no_show() -> Column:
    """Flag no-shows. The feed's definition includes all cancellations."""
    return is_cancelled() | matches_code("cancellation_reason", "NO-SHOW")


def lead_seconds() -> Column:
    """Return the seconds from booking to scheduled start; negative if booked after the start."""
    return to_epoch_seconds("sched_start_time") - to_epoch_seconds("created_date")


def is_walk_in() -> Column:
    return lead_seconds() < WALK_IN_SECONDS


def item_price() -> Column:
    """Return the total price, falling back to quantity times unit price if it is null."""
    return expr("coalesce(total_price, quantity * unit_price)")


def format_store_time(utc_column: str) -> Column:
    return to_string_or_empty(format_timestamp(utc_to_store_time(utc_column)))


def get_current_appointments(appointments: DataFrame) -> DataFrame:
    """Deduplicate appointments, keeping the latest version of each."""
    return first_per_key(appointments, ["appointment_id"], [desc("svcs_update_tstmp")])


def get_billed_items(items: DataFrame) -> DataFrame:
    """Return the latest item per work order and service. Ties are ambiguous, so those keys are dropped."""
    return newest_if_unique(items, ITEM_KEYS, "created_date").drop("created_date")


def get_accounts(sources: Sources) -> DataFrame:
    return sources.records("account", "account_id", "person_id")


def get_assets(sources: Sources) -> DataFrame:
    """Return the asset records, which represent pets in the services system."""
    return sources.records("asset", "asset_id", "pet_eid")


def get_service_products(sources: Sources) -> DataFrame:
    return sources.records("product", "service_product_id", "stock_keeping_unit")


def get_person_customer_pairs(sources: Sources) -> DataFrame:
    """Return the distinct (person_id, customer_eid) pairs across all customer versions."""
    return (
        sources.customers()
        .filter("person_id IS NOT NULL")
        .select("person_id", "customer_eid")
        .distinct()
    )


def with_orders(work_orders: DataFrame, sources: Sources) -> DataFrame:
    """Inner join work orders to their order and pet, and left join the invoice and requested groomer."""
    invoices = sources.records(
        "invoice", "invoice_id", "invoice_number", "created_date AS invoiced_at"
    )
    groomers = sources.records("resource", "resource_id", "resource_name")
    orders = sources.orders().join(invoices, "invoice_id", "left")
    return (
        work_orders.join(get_assets(sources), "asset_id")
        .join(groomers, "resource_id", "left")
        .join(orders, "order_id")
    )


def with_items(work_orders: DataFrame, items: DataFrame, sources: Sources) -> DataFrame:
    """Join work orders to their billed ``items``. A product match is required; a SKU match is optional."""
    skus = sources.skus().selectExpr(
        "sku_nbr AS stock_keeping_unit", "sku_desc", "class_id"
    )
    services = get_billed_items(items).join(
        get_service_products(sources), "service_product_id"
    )
    return join_dimension(
        work_orders.join(services, "work_order_id"), skus, "stock_keeping_unit", "left"
    )


def with_services(
    work_orders: DataFrame, items: DataFrame, sources: Sources
) -> DataFrame:
    """Add order details to rows with work order columns and expand them to one row per billed service."""
    return with_items(with_orders(work_orders, sources), items, sources)


def to_booking_feed(services: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the feed columns, then ``extra_columns``, from appointments joined to their services and customers."""
    return apply_layout(
        services, _booking_layout() | {name: name for name in extra_columns}
    )


@cache
def _booking_layout() -> dict[str, Column | str]:
    """Return the column mapping in the consumer's order and spelling. Cached to save about a thousand JVM calls."""
    return {
        "EID": "customer_eid",
        "ServicesSourceCD": lit(SOURCE_SYSTEM),
        "ServicesAppointmentId": to_string_or_empty("appointment_id"),
        "AppointmentNbr": to_string_or_empty("work_order_number"),
        "ServicesBookingNbr": to_string_or_empty("appointment_number"),
        "POSInvoiceId": to_string_or_empty("invoice_number"),
        "InvoiceCreateDttm": format_store_time("invoiced_at"),
        "ServicesOrderId": to_string_or_empty("order_id"),
        "WebOrderNbr": to_string_or_empty("order_number"),
        "ServicesRedemptionId": to_string_or_empty("redemption_id"),
        "StoreNbr": to_string_or_empty("store_number"),
        "AppointmentDttm": format_store_time("due_date"),
        "AppointmentStatus": to_string_or_empty("status"),
        "SourceStatus": source_status(),
        "AppointmentChannel": booking_channel(),
        "OrderVoidReason": to_string_or_empty("void_reason"),
        "OrderVoidDttm": format_store_time("void_date_time"),
        "ServicesCategory": lit(SERVICE_CATEGORY),
        "PetEID": to_string_or_empty("pet_eid"),
        "SKU": to_string_or_empty("stock_keeping_unit"),
        "SKUDesc": "sku_desc",
        "PrimaryFlag": primary_flag(),
        "CancelledFlag": to_int_flag(is_cancelled()),
        "NoShowFlag": to_int_flag(is_no_show()),
        "RebookFlag": lit("0"),
        "WalkInFlag": to_int_flag(is_walk_in()),
        "TotalPrice": format_price(item_price()),
        "Quantity": to_string_or_empty("quantity"),
        "AssignedEmployeeName": concat_full_name("staff_first_name", "staff_last_name"),
        "RequestedEmployeeName": to_string_or_empty("resource_name"),
        "AppointmentCreateDttm": format_store_time("created_date"),
        "AppointmentUpdateDttm": format_store_time("last_modified_date"),
        "HardDeleteFlag": "hard_delete_flag",
    }


def get_changed_appointments(sources: Sources, window: TimeWindow) -> DataFrame:
    """Return the appointment versions written within the window."""
    return sources.appointments().filter(written_within("svcs_update_tstmp", window))


class WindowSources(Sources):
    """Sources prefiltered, before any shuffle, to the rows referenced by a short window's appointments.

    Each intermediate result is materialized so that its join keys have a known size and can be broadcast to later scans.
    """

    def __init__(self, sources: Sources, window: TimeWindow) -> None:
        super().__init__(sources.spark, sources.location)
        appointments = materialize(get_changed_appointments(sources, window), "window")
        filtered_work_orders = prefilter_for_join(
            sources.work_orders(), appointments, "work_order_id"
        )
        work_orders, accounts = materialize_each(
            [
                filtered_work_orders,
                prefilter_for_join(get_accounts(sources), appointments, "account_id"),
            ],
            "window",
        )
        orders = materialize(
            prefilter_for_join(sources.orders(), work_orders, "order_id"), "window"
        )
        self._referrers = {
            "account": appointments,
            "asset": work_orders,
            "invoice": orders,
        }
        self._tables = {
            "svcs_appointment": appointments,
            "svcs_work_order": work_orders,
            "svcs_order": orders,
            "svcs_order_item": prefilter_for_join(
                sources.order_items(), work_orders, "work_order_id"
            ),
            "cdm_customer": prefilter_for_join(
                sources.customers(), accounts, "person_id"
            ),
        }

    def table(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else super().table(name)

    def records(self, record_type: str, id_column: str, *columns: str) -> DataFrame:
        records = super().records(record_type, id_column, *columns)
        referencing_df = self._referrers.get(record_type)
        return (
            records
            if referencing_df is None
            else prefilter_for_join(records, referencing_df, id_column)
        )


def get_window_sources(sources: Sources, window: TimeWindow) -> Sources:
    """Prefilter the sources if the window is short. A long window reads most of every table anyway."""
    return (
        WindowSources(sources, window)
        if window.end - window.start <= SHORT_WINDOW_THRESHOLD
        else sources
    )


def get_changed_services(
    sources: Sources, window: TimeWindow, customers: DataFrame | None = None
) -> DataFrame:
    """Join the window's appointment versions to their services, account ``person_id`` and, if given, ``customers``.

    Appointments, work orders and items are each joined to their lookup tables while their rows are narrow. They are
    then joined on the work order ID, so the wide rows are never shuffled.
    """
    appointments = get_changed_appointments(sources, window).join(
        get_accounts(sources), "account_id"
    )
    if customers is not None:
        appointments = appointments.join(customers, "person_id")
    appointment_orders = appointments.join(
        with_orders(sources.work_orders(), sources), "work_order_id"
    )
    return with_items(appointment_orders, sources.order_items(), sources)


def build_booking_batch(sources: Sources, window: TimeWindow) -> DataFrame:
    """Build a window's batch, using its end as the run timestamp. Each customer version and duplicate yields a row."""
    window_sources = get_window_sources(sources, window)
    services = get_changed_services(
        window_sources,
        window,
        window_sources.customers().select("person_id", "customer_eid"),
    )
    return with_run_timestamp(to_booking_feed(services), window.end)
