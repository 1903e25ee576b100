"""Column layout helpers shared by all feeds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from feedwright.periods import format_run_time

# Timestamp of the run that last wrote a row. Present in tables but not in feed files.
RUN_TIMESTAMP_COLUMN = "file_dt_tm"


def apply_layout(df: DataFrame, layout: Mapping[str, Column | str]) -> DataFrame:
    """Select and rename the layout's columns, in layout order."""
    return df.select(*layout.values()).toDF(*layout)


def with_run_timestamp(df: DataFrame, stamp: datetime) -> DataFrame:
    return df.withColumn(RUN_TIMESTAMP_COLUMN, lit(format_run_time(stamp)))
