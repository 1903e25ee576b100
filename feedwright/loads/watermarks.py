"""Track load watermarks with one marker file per completed window, named after its start and end."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from feedwright.environment import Environment, Feed
from feedwright.periods import TimeWindow
from feedwright.sinks.files import Folder

_TIMESTAMP_FORMAT = "%Y%m%d%H%M%S.%f"


def record_window(
    spark: SparkSession, environment: Environment, feed: Feed, window: TimeWindow
) -> None:
    folder = _get_watermark_folder(spark, environment, feed)
    filename = (
        f"{window.start:{_TIMESTAMP_FORMAT}}-{window.end:{_TIMESTAMP_FORMAT}}.json"
    )
    if not folder.has(filename):
        folder.create_json(
            filename, {"start": str(window.start), "next_start": str(window.end)}
        )


def list_completed_windows(
    spark: SparkSession, environment: Environment, feed: Feed
) -> list[TimeWindow]:
    bounds = (
        filename.removesuffix(".json").split("-")
        for filename in _get_watermark_folder(spark, environment, feed).names()
    )
    return [
        TimeWindow(
            datetime.strptime(start, _TIMESTAMP_FORMAT),
            datetime.strptime(end, _TIMESTAMP_FORMAT),
        )
        for start, end in bounds
    ]


def get_high_watermark(
    spark: SparkSession, environment: Environment, feed: Feed
) -> datetime | None:
    """Return the latest end time of any completed window, or None if no window has completed."""
    return max(
        (window.end for window in list_completed_windows(spark, environment, feed)),
        default=None,
    )


def find_missing_windows(
    spark: SparkSession, environment: Environment, feed: Feed, period: TimeWindow
) -> list[TimeWindow]:
    """Return the unprocessed windows in ``period``, plus any gap between the high watermark and the period's start."""
    start = min(
        period.start, get_high_watermark(spark, environment, feed) or period.start
    )
    return list(
        TimeWindow(start, period.end).without(
            list_completed_windows(spark, environment, feed)
        )
    )


def _get_watermark_folder(
    spark: SparkSession, environment: Environment, feed: Feed
) -> Folder:
    return Folder(spark, environment.path("watermarks", feed.table))
