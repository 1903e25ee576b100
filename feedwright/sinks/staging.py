"""Plain Parquet tables that are overwritten on each run: staging, quarantine and report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwright.sinks.files import Folder


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rows_per_file: int = 0
) -> DataFrame:
    """Overwrite the table's data and schema, and return a DataFrame that reads the written files."""
    Folder(rows.sparkSession, path).require_replaceable()
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", maxRecordsPerFile=rows_per_file
    )
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
