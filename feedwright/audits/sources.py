"""Data quality audits to run on the source tables before loading."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, dayofweek, lit, percentile

from feedwright.functions.columns import alias_columns
from feedwright.operators.changes import written_within
from feedwright.operators.profile import profile_keys
from feedwright.parallel import run_in_parallel
from feedwright.periods import LAST_MONTH, TimeWindow
from feedwright.sources import SCHEMAS, Sources

# Key columns and update timestamp column of each versioned table.
VERSIONED_TABLES = {
    "cdm_customer": (("customer_eid",), "update_dt_tm"),
    "cdm_customer_pet": (("customer_eid", "pet_eid"), "update_dt_tm"),
    "loyalty_member": (("internal_member_id",), "standard_update_tstmp"),
    "svcs_appointment": (("appointment_id",), "svcs_update_tstmp"),
    "sales_trans_sku": (("sales_instance_id", "product_id"), "update_tstmp"),
}


class ForeignKey(NamedTuple):
    """A column that references the same-named column of a ``parent`` table, or service records of that type."""

    table: str
    column: str
    parent: str


# Foreign keys that the loads join on.
FOREIGN_KEYS = (
    ForeignKey("cdm_customer_pet", "customer_eid", "cdm_customer"),
    ForeignKey("cdm_customer_pet", "pet_eid", "cdm_pet"),
    ForeignKey("svcs_appointment", "account_id", "account"),
    ForeignKey("svcs_appointment", "work_order_id", "svcs_work_order"),
    ForeignKey("svcs_work_order", "order_id", "svcs_order"),
    ForeignKey("svcs_work_order", "asset_id", "asset"),
    ForeignKey("svcs_work_order", "resource_id", "resource"),
    ForeignKey("svcs_order", "invoice_id", "invoice"),
    ForeignKey("svcs_order_item", "work_order_id", "svcs_work_order"),
    ForeignKey("svcs_order_item", "service_product_id", "product"),
    ForeignKey("sales_trans_sku", "customer_eid", "cdm_customer"),
    ForeignKey("sales_trans_sku", "product_id", "sku_master"),
    ForeignKey("sales_trans_sku", "location_id", "site_master"),
)


def source_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null keys, exact duplicates, and keys with multiple versions or conflicting rows per versioned table."""
    sources = Sources(spark, folder)

    def profile_table(table: str) -> DataFrame:
        return profile_keys(sources.table(table), *VERSIONED_TABLES[table]).selectExpr(
            f"'{table}' AS table_name", "*"
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, [partial(profile_table, table) for table in VERSIONED_TABLES]
        ),
    )


def source_volume_audit(
    spark: SparkSession,
    folder: str,
    period: TimeWindow = LAST_MONTH,
    weeks: int = 4,
    factor: float = 3.0,
) -> DataFrame:
    """Compare each versioned table's daily row count with the same-weekday median over the preceding ``weeks``.

    A load fails only on a completely empty batch. This audit also flags days on which a source's volume was
    abnormally low or high: ``verdict`` is 'missing', 'low', 'high' or 'usual'.
    """
    sources = Sources(spark, folder)
    scan_window = TimeWindow(period.start - timedelta(weeks=weeks), period.end)
    last_day = (period.end - timedelta(microseconds=1)).date()

    def get_arrivals(table: str, timestamp_col: str) -> DataFrame:
        landed = (
            sources.table(table)
            .filter(written_within(timestamp_col, scan_window))
            .selectExpr(f"date({timestamp_col}) AS day", "1 AS n")
        )
        date_spine = spark.sql(
            f"SELECT explode(sequence(DATE '{scan_window.start.date()}', DATE '{last_day}')), 0"
        )
        return landed.union(date_spine).withColumn("table_name", lit(table))

    arrivals = reduce(
        DataFrame.union,
        (
            get_arrivals(table, timestamp_col)
            for table, (_, timestamp_col) in VERSIONED_TABLES.items()
        ),
    )
    daily_counts = arrivals.groupBy("table_name", "day").agg(
        *alias_columns(landed_rows="sum(n)")
    )
    baseline_window = (
        Window.partitionBy("table_name", dayofweek("day"))
        .orderBy("day")
        .rowsBetween(-weeks, -1)
    )
    verdict = f"""
        CASE WHEN landed_rows = 0 AND usual_rows > 0 THEN 'missing' WHEN landed_rows * {factor} < usual_rows THEN 'low'
             WHEN landed_rows > usual_rows * {factor} THEN 'high' ELSE 'usual' END AS verdict
    """
    with_baseline = daily_counts.withColumn(
        "usual_rows", percentile("landed_rows", 0.5).over(baseline_window)
    )
    return with_baseline.filter(f"day >= DATE '{period.start.date()}'").selectExpr(
        "*", verdict
    )


def _ids(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], *, of_parent: bool
) -> DataFrame:
    """Unpivot to one row per input row and foreign key, with the ID in ``number`` or ``text`` depending on its type."""
    dtypes = dict(df.dtypes)

    def build_stack_args(fk: ForeignKey) -> str:
        value_sql = (
            f"bigint(NULL), {fk.column}"
            if dtypes[fk.column] == "string"
            else f"{fk.column}, string(NULL)"
        )
        return f"{FOREIGN_KEYS.index(fk)}, {value_sql}"

    stack_expr = f"stack({len(foreign_keys)}, {', '.join(map(build_stack_args, foreign_keys))}) AS (link, number, text)"
    return df.selectExpr(stack_expr, f"{of_parent} AS of_parent")


def _read_parent_table(sources: Sources, fk: ForeignKey) -> DataFrame:
    return (
        sources.table(fk.parent)
        if fk.parent in SCHEMAS
        else sources.records(fk.parent, fk.column)
    )


def source_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity by counting null and orphaned values for each foreign key.

    Each child table is scanned once for all its foreign keys, which are matched to parent IDs in a single aggregation.
    """
    sources = Sources(spark, folder)
    fks_by_table = groupby(FOREIGN_KEYS, key=lambda fk: fk.table)
    child_ids = [
        _ids(sources.table(table), list(fks), of_parent=False)
        for table, fks in fks_by_table
    ]
    parent_ids = [
        _ids(_read_parent_table(sources, fk), [fk], of_parent=True)
        for fk in FOREIGN_KEYS
    ]
    # Add a null-ID parent row per foreign key so that empty tables still appear in the report.
    placeholders = spark.range(len(FOREIGN_KEYS), numPartitions=1).selectExpr(
        "int(id)", "NULL", "NULL", "true"
    )
    grouped_ids = reduce(
        DataFrame.union, [*child_ids, *parent_ids, placeholders]
    ).groupBy("link", "number", "text")
    reference_counts = grouped_ids.agg(
        *alias_columns(n="count_if(NOT of_parent)", known="bool_or(of_parent)")
    )

    is_null = "number IS NULL AND text IS NULL"
    agg_exprs = alias_columns(
        table_name=lit([fk.table for fk in FOREIGN_KEYS])[col("link")],
        column_name=lit([fk.column for fk in FOREIGN_KEYS])[col("link")],
        total_rows="sum(n)",
        null_rows=f"sum(IF({is_null}, n, 0))",
        orphan_rows=f"sum(IF(known OR {is_null}, 0, n))",
        orphan_values=f"count_if(NOT (known OR {is_null}))",
    )
    return reference_counts.groupBy("link").agg(*agg_exprs).drop("link")
