"""The transaction details feed, and the corrected sales lines used as input to the sales analyses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.operators.changes import written_within, within_lookback
from feedwright.operators.joins import semi_join, join_dimension
from feedwright.operators.versions import newest_distinct
from feedwright.periods import TimeWindow
from feedwright.plans.layout import apply_layout, with_run_timestamp
from feedwright.sources import SCHEMAS, Sources

TRANSACTION_ID = "TransactionHeaderId"
TRANSACTION_KEYS = ("SKU", TRANSACTION_ID)
SALE_DAY = "TransactionDttm"
LINE_KEYS = ("sales_instance_id", "product_id")
HAS_LINE_KEY = "sales_instance_id IS NOT NULL AND product_id IS NOT NULL"
LOOKBACK_DAYS = 90

# Maps output columns, in the consumer's order and spelling, to their source columns.
TRANSACTION_LAYOUT = {
    "TransactionHeaderId": "sales_instance_id",
    "TransactionDttm": "day_dt",
    "EID": "customer_eid",
    "SKU": "sku_nbr",
    "StoreNbr": "site_nbr",
    "LoyaltyRedemptionId": "loyalty_redemption_id",
    "SalesAmount": "sales_amt",
    "SalesQuantity": "sales_qty",
    "ReturnAmount": "return_amt",
    "ReturnQuantity": "return_qty",
    "DiscountAmount": "discount_amt",
    "DiscountQuantity": "discount_qty",
    "DiscountReturnAmount": "discount_return_amt",
    "DiscountReturnQuantity": "discount_return_qty",
    "ClearenceAmount": "clearance_amt",
    "ClearenceQuantity": "clearance_qty",
    "ClearenceReturnAmount": "clearance_return_amt",
    "ClearenceReturnQuantity": "clearance_return_qty",
    "CouponAmount": "pos_coupon_amt",
    "CouponQuantity": "pos_coupon_qty",
    "NetSalesAmount": "net_sales_amt",
    "NetMarginAmount": "net_margin_amt",
    "ExchangeRatePCT": "exch_rate_pct",
    "CreateDttm": "load_tstmp",
    "UpdateDttm": "update_tstmp",
}


def transaction_schema() -> StructType:
    """Return the feed's schema, with the column types used in the table."""
    source_types = (
        SCHEMAS["sales_trans_sku"] | SCHEMAS["sku_master"] | SCHEMAS["site_master"]
    )
    return StructType.fromDDL(
        ", ".join(
            f"{name} {source_types[column]}"
            for name, column in TRANSACTION_LAYOUT.items()
        )
    )


def current_lines(sales: DataFrame) -> DataFrame:
    """Return the latest sales lines without exact duplicates. A product scanned twice remains two lines.

    The result is partitioned by transaction, which avoids a shuffle when counting transactions downstream.
    """
    return newest_distinct(
        sales.filter(HAS_LINE_KEY),
        LINE_KEYS,
        "update_tstmp",
        spread_by=["sales_instance_id"],
    )


def filter_current_lines_selective(sales: DataFrame, condition: str) -> DataFrame:
    """Return the current lines matching a highly selective condition. Only keys and timestamps of other rows are needed."""
    candidates = sales.filter(condition)
    versions = semi_join(sales, candidates, LINE_KEYS)
    latest_timestamps = versions.groupBy(*LINE_KEYS).agg(
        F.max("update_tstmp").alias("update_tstmp")
    )
    return candidates.distinct().join(
        latest_timestamps, latest_timestamps.columns, "left_semi"
    )


def get_sales_slice(
    sources: Sources, window: TimeWindow, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the sales lines updated in the window that have a transaction ID and a sale date in the lookback period."""
    condition = written_within("update_tstmp", window) & within_lookback(
        "day_dt", window.end, lookback_days
    )
    return sources.sales().filter(condition).filter("sales_instance_id IS NOT NULL")


def with_sku_and_store_numbers(
    lines: DataFrame, sources: Sources, how: str = "inner"
) -> DataFrame:
    """Add SKU and store numbers. After a left join, ``known_product`` and ``known_site`` can be null."""
    skus = sources.skus().selectExpr("product_id", "sku_nbr", "true AS known_product")
    sites = sources.sites().selectExpr("location_id", "site_nbr", "true AS known_site")
    return join_dimension(
        join_dimension(lines, skus, "product_id", how), sites, "location_id", how
    )


def to_transaction_feed(lines: DataFrame, sources: Sources) -> DataFrame:
    """Project sales lines to the feed layout, dropping lines with no matching product or store."""
    return apply_layout(with_sku_and_store_numbers(lines, sources), TRANSACTION_LAYOUT)


def build_transaction_batch(
    sources: Sources, window: TimeWindow, stamp: datetime | None = None
) -> DataFrame:
    """Build a window's batch, including all versions and duplicates. The run timestamp defaults to the window end."""
    return with_run_timestamp(
        to_transaction_feed(get_sales_slice(sources, window), sources),
        stamp or window.end,
    )
