"""Streaming jobs for POS line items and their corrections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedwright.environment import Environment
from feedwright.functions.columns import alias_columns
from feedwright.functions.money import total
from feedwright.operators.joins import semi_join
from feedwright.operators.versions import newest_distinct
from feedwright.parallel import run_in_parallel
from feedwright.plans.layout import apply_layout
from feedwright.plans.transactions import (
    LINE_KEYS,
    TRANSACTION_ID,
    TRANSACTION_KEYS,
    TRANSACTION_LAYOUT,
    current_lines,
    with_sku_and_store_numbers,
)
from feedwright.scratch import materialize
from feedwright.sinks.staging import replace_table
from feedwright.sources import Sources
from feedwright.streaming.job import StreamJob


class TransactionStream(StreamJob):
    """Maintain the distinct transaction rows with the latest timestamp per key. Invalid rows are quarantined."""

    name = "transaction_details"
    reads = ("sales_trans_sku",)
    keys = TRANSACTION_KEYS
    range_key = TRANSACTION_ID

    def prepare(self, batch: DataFrame) -> DataFrame:
        reject_reason = """
            CASE WHEN sales_instance_id IS NULL THEN 'no_header' WHEN known_product IS NULL THEN 'unknown_product'
                 WHEN sku_nbr IS NULL THEN 'no_sku' WHEN known_site IS NULL THEN 'unknown_site' END AS reason
        """
        enriched_df = with_sku_and_store_numbers(batch, self.sources, "left")
        return enriched_df.selectExpr(
            *batch.columns, "sku_nbr", "site_nbr", reject_reason
        )

    def apply(self, batch: DataFrame, run_id: str) -> None:
        invalid_df = batch.filter("reason IS NOT NULL").drop("sku_nbr", "site_nbr")
        valid_df = apply_layout(batch.filter("reason IS NULL"), TRANSACTION_LAYOUT)
        deduplicate = partial(newest_distinct, keys=self.keys, stamp="UpdateDttm")
        write_quarantine = partial(
            replace_table, invalid_df, self.path("quarantine", run_id)
        )
        run_in_parallel(
            self.spark,
            [
                partial(self.target.fold, valid_df, deduplicate, run_id),
                write_quarantine,
            ],
        )


class StoreSalesStream(StreamJob):
    """Maintain totals of the current line items per store and day.

    Each batch adds its line items' new values and retracts their previous values, so totals are never fully
    recomputed. A correction that moves a line item to another store or day also moves its amounts.
    """

    name = "store_sales"
    reads = ("sales_trans_sku",)
    # The store ID can be null and would never match as a join key, so totals are replaced by day.
    keys = ("day_dt",)
    memory_keys = LINE_KEYS

    def apply(self, batch: DataFrame, run_id: str) -> None:
        rewritten = self.memory.rewritten_by(
            self.memory.fold(batch, current_lines, run_id)
        )
        before, after = (
            semi_join(line_items, batch, LINE_KEYS) for line_items in rewritten
        )
        deltas = materialize(
            _aggregate_deltas(
                _compute_deltas(after, 1).union(_compute_deltas(before, -1))
            ),
            "store-changes",
        )
        self.target.fold(
            deltas, lambda df: _aggregate_deltas(df).filter("line_count > 0"), run_id
        )


def _compute_deltas(line_items: DataFrame, sign: int) -> DataFrame:
    return line_items.selectExpr(
        "location_id",
        "day_dt",
        f"{sign} AS line_count",
        f"IF(update_tstmp > load_tstmp, {sign}, 0) AS corrected_lines",
        f"{sign} * net_sales_amt AS net_sales",
        f"{sign} * return_amt AS returned",
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    agg_exprs = alias_columns(
        line_count="sum(line_count)",
        corrected_lines="sum(corrected_lines)",
        net_sales=total("net_sales"),
        returned=total("returned"),
    )
    return deltas.groupBy("location_id", "day_dt").agg(*agg_exprs)


def transaction_details_stream(
    spark: SparkSession, folder: str, environment: Environment | None = None
) -> DataFrame:
    """Replay all POS line items through :class:`TransactionStream` and return the target table."""
    return TransactionStream(Sources(spark, folder), environment).replay()


def store_sales_stream(
    spark: SparkSession, folder: str, environment: Environment | None = None
) -> DataFrame:
    """Replay all POS line items through :class:`StoreSalesStream` and return the target table."""
    return StoreSalesStream(Sources(spark, folder), environment).replay()
