"""Predict which grooming bookings will be cancelled or missed."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from feedwright.environment import Environment
from feedwright.functions.codes import to_int_flag
from feedwright.functions.columns import alias_columns
from feedwright.models.logistic import LogisticModel, score
from feedwright.models.store import save_model
from feedwright.operators.changes import written_before, written_within
from feedwright.operators.joins import join_aggregate
from feedwright.periods import LAST_TWO_MONTHS, TimeWindow
from feedwright.plans.bookings import (
    CHANNELS,
    booking_channel,
    get_current_appointments,
    is_cancelled,
    is_no_show,
    lead_seconds,
)
from feedwright.scratch import materialize
from feedwright.sources import Sources


def _get_bookings(sources: Sources) -> DataFrame:
    appointments = get_current_appointments(sources.appointments()).join(
        sources.work_orders(), "work_order_id", "left"
    )
    derived_columns = alias_columns(
        booked_on="date(least(created_date, due_date))",
        lead_seconds=lead_seconds(),
        channel=booking_channel(),
        cancelled=to_int_flag(is_cancelled()),
        no_show=to_int_flag(is_no_show()),
    )
    return appointments.select(
        "appointment_id", "account_id", "work_order_id", "due_date", *derived_columns
    )


def _with_scoring_split(bookings: DataFrame, period: TimeWindow) -> DataFrame:
    """Return the training and scoring bookings, distinguished by the ``scored`` flag.

    Cancellation reasons are stored on the work order. To avoid label leakage, a training booking that
    shares a work order with a scoring booking is labeled from its status alone.
    """
    in_scoring_period = written_within("due_date", period)
    scoring_work_orders = (
        bookings.filter(in_scoring_period)
        .selectExpr("work_order_id", "true AS shared")
        .distinct()
    )
    flagged = join_aggregate(
        bookings.filter(written_before("due_date", period.end)),
        scoring_work_orders,
        ["work_order_id"],
        "left",
    )
    label = expr("IF(shared AND NOT scored, cancelled, no_show)")
    return flagged.withColumn("scored", in_scoring_period).withColumn("no_show", label)


def _with_attendance_history(bookings: DataFrame) -> DataFrame:
    """Add the account's counts of ``missed`` and ``kept`` appointments before the booking date.

    Outcomes in the scoring set are excluded. Running totals are computed over daily aggregates rather than
    individual appointments, so a high-volume walk-in account does not cause skew.
    """
    outcomes = bookings.filter("NOT scored").selectExpr(
        "account_id",
        "date_add(date(due_date), 1) AS booked_on",
        "no_show AS missed",
        "1 - no_show AS kept",
    )
    account_day_keys = ["account_id", "booked_on"]
    by_day = outcomes.union(bookings.selectExpr(*account_day_keys, "0", "0")).groupBy(
        *account_day_keys
    )
    cumulative_window = Window.partitionBy("account_id").orderBy("booked_on")
    history = by_day.agg(
        *(
            F.sum(F.sum(outcome)).over(cumulative_window).alias(outcome)
            for outcome in ("missed", "kept")
        )
    )
    return join_aggregate(bookings, history, account_day_keys, "left")


def _build_features() -> dict[str, Column]:
    return {
        "log_lead_hours": expr("log1p(greatest(lead_seconds, 0) / 3600)"),
        "log_lead_days": expr("log1p(greatest(lead_seconds, 0) / 86400)"),
        "lead_unknown": to_int_flag(isnull("lead_seconds")),
        "log_missed": expr("log1p(coalesce(missed, 0))"),
        "log_kept": expr("log1p(coalesce(kept, 0))"),
        **{
            f"channel_{channel}": to_int_flag(col("channel") == channel)
            for channel in CHANNELS
        },
    }


def no_show_model(
    spark: SparkSession,
    folder: str,
    period: TimeWindow = LAST_TWO_MONTHS,
    environment: Environment | None = None,
) -> DataFrame:
    """Train on appointments due before ``period`` and score those due in it, using features known at booking time."""
    features = _build_features()
    bookings = materialize(
        _with_scoring_split(_get_bookings(Sources(spark, folder)), period), "bookings"
    )
    examples = materialize(
        _with_attendance_history(bookings).withColumns(features), "examples"
    )
    model = LogisticModel.fit(examples.filter("NOT scored"), list(features), "no_show")
    predictions, metrics = score(
        model, examples.filter("scored"), "appointment_id", "no_show"
    )
    save_model(
        spark,
        environment or Environment.scratch(spark),
        "no_shows",
        asdict(model),
        metrics,
    )
    return predictions
