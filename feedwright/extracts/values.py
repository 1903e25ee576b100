"""Extracts that show source values alongside the output of the feeds' formatting rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower

from feedwright.functions.codes import to_int_flag
from feedwright.functions.columns import alias_columns
from feedwright.functions.money import format_price
from feedwright.functions.text import (
    sentinel_to_empty,
    canonicalize_name,
    concat_full_name,
    to_string_or_empty,
    collapse_whitespace,
)
from feedwright.periods import LAST_NIGHTLY_RUN
from feedwright.plans import bookings
from feedwright.plans.layout import apply_layout, with_run_timestamp
from feedwright.plans.pets import UNKNOWN_BIRTH_DATE, active_text, get_registrations
from feedwright.plans.transactions import TRANSACTION_LAYOUT
from feedwright.sources import Sources


def renamed_till_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all POS lines with the feed's column names, omitting the SKU and store numbers from the master tables."""
    sales_df = Sources(spark, folder).sales()
    return apply_layout(
        sales_df,
        {
            name: column
            for name, column in TRANSACTION_LAYOUT.items()
            if column in sales_df.columns
        },
    )


def labelled_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Return appointment versions with the constant labels that the consumer uses to identify the source."""
    label_cols = alias_columns(
        source=lit(bookings.SOURCE_SYSTEM), category=lit(bookings.SERVICE_CATEGORY)
    )
    return (
        Sources(spark, folder)
        .appointments()
        .select("appointment_id", "svcs_update_tstmp", *label_cols)
    )


def stamped_links(
    spark: SparkSession, folder: str, run_time: datetime = LAST_NIGHTLY_RUN
) -> DataFrame:
    """Return a snapshot of the pet links with the run timestamp added."""
    return with_run_timestamp(Sources(spark, folder).pet_links(), run_time)


def defaulted_pet_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pet's species, gender and weight as strings, replacing null with ''."""
    string_cols = {
        column: to_string_or_empty(column) for column in ("species", "gender", "weight")
    }
    return (
        Sources(spark, folder).pets().select("pet_eid", *alias_columns(**string_cols))
    )


def canonical_pet_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pet's raw name and the canonical name used in the feeds."""
    return (
        Sources(spark, folder)
        .pets()
        .select(
            "pet_eid",
            "pet_name",
            *alias_columns(canonical=canonicalize_name("pet_name")),
        )
    )


def single_spaced_pet_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pet's untruncated free-text fields, with whitespace collapsed to single spaces."""
    note_cols = (
        "breed_description",
        "color_desc",
        "pet_markings",
        "service_restrictions",
        "medical_conditions",
    )
    return (
        Sources(spark, folder)
        .pets()
        .select(
            "pet_eid",
            *(collapse_whitespace(column).alias(column) for column in note_cols),
        )
    )


def known_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pet's raw and cleaned birth date, where the 'unknown' sentinel becomes ''."""
    cleaned_cols = alias_columns(
        shown=sentinel_to_empty("birth_date", UNKNOWN_BIRTH_DATE)
    )
    return Sources(spark, folder).pets().select("pet_eid", "birth_date", *cleaned_cols)


def pet_flag_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each link's two active flags, their combined string value, and the pet's do-not-book flag and reason."""
    sources = Sources(spark, folder)
    string_cols = alias_columns(
        active=active_text(),
        do_not_book=to_string_or_empty("do_not_book_flag"),
        reason=lower("do_not_book_reason"),
    )
    linked_df = sources.pet_links().join(get_registrations(sources), "pet_eid")
    return linked_df.select(
        "customer_eid", "pet_eid", "active_flag", "pet_active", *string_cols
    )


def appointment_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each appointment version's raw and normalized booking channel."""
    channel_cols = alias_columns(channel=bookings.booking_channel())
    return (
        Sources(spark, folder)
        .appointments()
        .select("appointment_id", "creation_channel", *channel_cols)
    )


def local_appointment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each appointment version's timestamps in the store time zone."""
    time_cols = [
        bookings.format_store_time(column).alias(column)
        for column in ("due_date", "created_date", "last_modified_date")
    ]
    return Sources(spark, folder).appointments().select("appointment_id", *time_cols)


def walk_ins(spark: SparkSession, folder: str) -> DataFrame:
    """Return each appointment version's booking lead time and walk-in flag."""
    walk_in_cols = alias_columns(
        lead_seconds=bookings.lead_seconds(), walk_in=to_int_flag(bookings.is_walk_in())
    )
    return Sources(spark, folder).appointments().select("appointment_id", *walk_in_cols)


def _get_visits(sources: Sources) -> DataFrame:
    return sources.appointments().join(sources.work_orders(), "work_order_id", "left")


def unused_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each appointment version's status and cancellation reason, with the cancelled and no-show flags."""
    flag_cols = alias_columns(
        cancelled=to_int_flag(bookings.is_cancelled()),
        no_show=to_int_flag(bookings.is_no_show()),
    )
    return _get_visits(Sources(spark, folder)).select(
        "appointment_id", "status", "cancellation_reason", *flag_cols
    )


def composed_booking_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prefixed status and the groomer's full name. Each is null if any of its inputs is null."""
    concat_cols = alias_columns(
        source_status=bookings.source_status(),
        groomer=concat_full_name("staff_first_name", "staff_last_name"),
    )
    return _get_visits(Sources(spark, folder)).select("appointment_id", *concat_cols)


def printed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order item's price, formatted for the feed."""
    return (
        Sources(spark, folder)
        .order_items()
        .select(
            "order_item_id", *alias_columns(price=format_price(bookings.item_price()))
        )
    )


def service_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each billed service as a primary service or an add-on."""
    sources = Sources(spark, folder)
    services_df = bookings.with_services(
        sources.work_orders(), sources.order_items(), sources
    )
    return services_df.select(
        "order_item_id",
        "class_id",
        *alias_columns(primary_flag=bookings.primary_flag()),
    )
