"""Helpers for materializing intermediate results that require corpus-sized shuffles."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame

from feedwright.scratch import materialize_measured

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_with_metrics(
    df: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize_measured` with eager shuffle file cleanup enabled.

    By default Spark keeps shuffle files until a later garbage collection, so they accumulate on disk across steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return materialize_measured(df, purpose, **metrics)
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)


def materialize_and_cleanup(df: DataFrame, purpose: str) -> DataFrame:
    return materialize_with_metrics(df, purpose)[0]
