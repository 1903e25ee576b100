"""Customer audiences for marketing campaigns, delivered as feeds."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    expr,
    lit,
    regexp_extract,
    when,
    year,
)

from feedwright.environment import Environment
from feedwright.functions.text import BLANK_NAME
from feedwright.operators.changes import written_before
from feedwright.operators.joins import join_aggregate
from feedwright.periods import LAST_NIGHTLY_RUN, PERIOD_END
from feedwright.plans.bookings import (
    get_assets,
    get_current_appointments,
    is_cancelled,
    is_completed,
)
from feedwright.plans.pets import get_surviving_registrations
from feedwright.scratch import materialize
from feedwright.sinks.feed import write_feed
from feedwright.sources import Sources

MIN_BIRTH_DATE = date(1900, 1, 1)


def _deliver(
    audience_df: DataFrame,
    feed_name: str,
    stamp: datetime,
    environment: Environment | None,
) -> DataFrame:
    materialized_df = materialize(audience_df, "audience")
    write_feed(
        materialized_df,
        (environment or Environment.scratch(audience_df.sparkSession)).export_path(
            feed_name, stamp
        ),
    )
    return materialized_df


def next_anniversary(date_column: Column, today: date) -> Column:
    """Return the first anniversary on or after ``today``; 29 February maps to the 28th in non-leap years."""
    month_offset = (today.year - year(date_column)) * 12
    anniversary = add_months(date_column, month_offset)
    return when(anniversary >= lit(today), anniversary).otherwise(
        add_months(date_column, month_offset + 12)
    )


def pet_birthday_audience(
    spark: SparkSession,
    folder: str,
    run_time: datetime = LAST_NIGHTLY_RUN,
    days_ahead: int = 30,
    environment: Environment | None = None,
) -> DataFrame:
    """Export and return the pet feed's active pets with an upcoming birthday, excluding invalid birth dates."""
    today = run_time.date()
    birth_date = regexp_extract("birth_date", r"^\d{4}-\d\d-\d\d", 0).try_cast("date")
    active_pets_df = (
        get_surviving_registrations(Sources(spark, folder), run_time)
        .filter("active = 'true'")
        .withColumn("born", birth_date)
    )
    valid_pets_df = active_pets_df.filter(
        f"born >= DATE '{MIN_BIRTH_DATE}' AND born < DATE '{today}'"
    )
    birthdays_df = valid_pets_df.withColumn(
        "next_birthday", next_anniversary(col("born"), today)
    )
    audience_df = birthdays_df.filter(
        f"datediff(next_birthday, DATE '{today}') < {days_ahead}"
    ).selectExpr(
        "customer_eid AS EID",
        "pet_eid AS PetEID",
        f"nullif(animal_name, '{BLANK_NAME}') AS PetName",
        "next_birthday",
        "year(next_birthday) - year(born) AS turns",
    )
    return _deliver(audience_df, "Pet_Birthdays", run_time, environment)


def grooming_reminder_audience(
    spark: SparkSession,
    folder: str,
    now: datetime = PERIOD_END,
    overdue_days: tuple[int, int] = (42, 180),
    environment: Environment | None = None,
) -> DataFrame:
    """Export and return active owners of bookable pets that are overdue for grooming with no upcoming appointment."""
    sources = Sources(spark, folder)
    is_past = written_before("due_date", now)
    pet_grooming_df = (
        get_current_appointments(sources.appointments())
        .join(sources.work_orders(), "work_order_id")
        .join(get_assets(sources), "asset_id")
        .groupBy("pet_eid")
        .agg(
            F.max(when(is_past & is_completed(), col("due_date"))).alias(
                "last_groomed"
            ),
            count_if(~is_past & ~is_cancelled()).alias("upcoming"),
        )
        .withColumn(
            "days_since", expr(f"datediff(DATE '{now.date()}', date(last_groomed))")
        )
    )
    overdue_pets_df = pet_grooming_df.filter("upcoming = 0").filter(
        col("days_since").between(*overdue_days)
    )
    bookable_pets_df = sources.pets().filter(
        "active_flag AND do_not_book_flag IS NOT TRUE"
    )
    owners_df = (
        sources.pet_links().filter("active_flag").select("customer_eid", "pet_eid")
    )
    reminders_df = join_aggregate(
        owners_df,
        overdue_pets_df.join(bookable_pets_df, "pet_eid", "left_semi"),
        ["pet_eid"],
    )
    audience_df = reminders_df.select(
        "customer_eid", "pet_eid", "last_groomed", "days_since"
    ).distinct()
    return _deliver(audience_df, "Grooming_Reminders", now, environment)
