"""Load job for a consolidated transaction table with exactly one row per merge key."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from feedwright.environment import Environment
from feedwright.errors import AmbiguousMatchError
from feedwright.functions.columns import alias_columns
from feedwright.functions.money import total
from feedwright.operators.versions import newest_distinct
from feedwright.parallel import run_in_parallel
from feedwright.periods import LAST_TWO_MONTHS, TimeWindow
from feedwright.plans.transactions import (
    TRANSACTION_ID,
    TRANSACTION_KEYS,
    build_transaction_batch,
)
from feedwright.sinks.staging import replace_table
from feedwright.sinks.table import KeyedTable
from feedwright.sinks.versioned import StagedBatch
from feedwright.sources import Sources


def consolidate_by_merge_key(batch: DataFrame) -> DataFrame:
    """Aggregate to one row per merge key, summing the distinct lines at that key's latest ``UpdateDttm``."""
    quantity_cols = ("SalesQuantity", "ReturnQuantity")
    amount_cols = (
        "SalesAmount",
        "ReturnAmount",
        "DiscountAmount",
        "NetSalesAmount",
        "NetMarginAmount",
    )
    aggregations = {
        "TransactionDttm": F.min("TransactionDttm"),
        "EID": F.min("EID"),
        "line_rows": count("*"),
        **{name: coalesce(F.sum(name), lit(0)) for name in quantity_cols},
        **{name: total(name) for name in amount_cols},
        "UpdateDttm": F.max("UpdateDttm"),
    }
    return (
        newest_distinct(batch, TRANSACTION_KEYS, "UpdateDttm")
        .groupBy(*TRANSACTION_KEYS)
        .agg(*alias_columns(**aggregations))
    )


def require_unique(df: DataFrame, keys: tuple[str, ...]) -> None:
    duplicate = df.groupBy(*keys).count().filter("count > 1").first()
    if duplicate is not None:
        raise AmbiguousMatchError(f"a key occurs more than once: {duplicate.asDict()}")


def transaction_consolidated_load(
    spark: SparkSession,
    folder: str,
    period: TimeWindow = LAST_TWO_MONTHS,
    environment: Environment | None = None,
) -> DataFrame:
    """Upsert exactly one row per merge key, so corrections are never rejected, and return the table.

    Lines with a null SKU have no valid merge key and are quarantined.
    """
    sources, environment = Sources(spark, folder), environment or Environment.scratch(
        spark
    )
    path = environment.path("tables", "crm_transaction_totals")
    table = KeyedTable(
        spark, path, TRANSACTION_KEYS, evolve=False, range_key=TRANSACTION_ID
    )

    def stage_window(window: TimeWindow) -> StagedBatch:
        batch = environment.without_erased(build_transaction_batch(sources, window))
        quarantine_path = environment.path(
            "quarantine", "lines_without_sku", window.label
        )
        tasks = [
            partial(
                table.stage, consolidate_by_merge_key(batch.filter("SKU IS NOT NULL"))
            ),
            partial(replace_table, batch.filter("SKU IS NULL"), quarantine_path),
        ]
        staged, _ = run_in_parallel(spark, tasks)
        require_unique(table.read(staged), TRANSACTION_KEYS)
        return staged

    for staged in run_in_parallel(
        spark, [partial(stage_window, window) for window in period.months()]
    ):
        table.upsert(staged)
    return table.read()
