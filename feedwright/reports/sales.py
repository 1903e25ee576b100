"""Store and product sales reports, with corrections applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, unix_date

from feedwright.environment import Environment
from feedwright.functions.columns import alias_columns
from feedwright.functions.money import to_money, total
from feedwright.functions.times import truncate_to_month
from feedwright.operators.cooccurrence import find_frequent_pairs
from feedwright.operators.joins import join_dimension, join_aggregate
from feedwright.operators.versions import first_per_key, top_per_key
from feedwright.plans.transactions import (
    HAS_LINE_KEY,
    LINE_KEYS,
    current_lines,
    with_sku_and_store_numbers,
)
from feedwright.scratch import materialize
from feedwright.sinks.staging import replace_table
from feedwright.sources import Sources


def store_daily_sales(
    spark: SparkSession, folder: str, environment: Environment | None = None
) -> DataFrame:
    """Write each store's daily totals to a table partitioned by month, and return them.

    The totals include net sales in home currency and rolling 7-day net sales.
    """
    sources = Sources(spark, folder)
    environment = environment or Environment.scratch(spark)
    metrics = {
        "transactions": "count(DISTINCT sales_instance_id)",
        "gross_sales": total("sales_amt"),
        "returned": total("return_amt"),
        "net_sales": total("net_sales_amt"),
        "net_margin": total("net_margin_amt"),
        "net_sales_home": total(expr("net_sales_amt * coalesce(exch_rate_pct, 1.0)")),
    }
    daily_totals = (
        current_lines(sources.sales())
        .groupBy("location_id", "day_dt")
        .agg(*alias_columns(**metrics))
    )
    window_7d = (
        Window.partitionBy("location_id")
        .orderBy(unix_date("day_dt"))
        .rangeBetween(-6, 0)
    )
    derived_cols = alias_columns(
        net_sales_7d=to_money(F.sum("net_sales").over(window_7d)),
        sale_month=truncate_to_month("day_dt"),
    )
    report = join_dimension(daily_totals, sources.sites(), "location_id").select(
        "location_id", "day_dt", "site_nbr", *metrics, *derived_cols
    )
    path = environment.path("reports", "store_daily_sales")
    return replace_table(
        report.hint("rebalance", "sale_month"), path, ["sale_month"]
    ).drop("sale_month")


def store_top_skus(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` SKUs by net sales for each store and month."""
    sources = Sources(spark, folder)
    group_keys = ["location_id", "sale_month"]
    lines = with_sku_and_store_numbers(current_lines(sources.sales()), sources).filter(
        "sku_nbr IS NOT NULL"
    )
    metrics = alias_columns(
        net_sales=total("net_sales_amt"),
        net_units="sum(nvl(sales_qty, 0L) - nvl(return_qty, 0L))",
    )
    sku_sales = (
        lines.withColumn("sale_month", truncate_to_month("day_dt"))
        .groupBy(*group_keys, "sku_nbr")
        .agg(*metrics)
    )
    top_skus = top_per_key(sku_sales, group_keys, [desc("net_sales"), "sku_nbr"], count)
    return top_skus.select(*group_keys, "position", "sku_nbr", "net_sales", "net_units")


def basket_pair_rules(
    spark: SparkSession, folder: str, min_baskets: int = 3
) -> DataFrame:
    """Return association rules for product pairs sold together in at least ``min_baskets`` transactions.

    Each pair yields a rule in each direction, with its confidence and lift.
    """
    # A product is in a basket if any of its current lines is a sale, so only the highest-quantity one is needed.
    keyed_lines = Sources(spark, folder).sales().filter(HAS_LINE_KEY)
    sales = first_per_key(
        keyed_lines, LINE_KEYS, [desc("update_tstmp"), desc("sales_qty")]
    ).filter("sales_qty > 0")
    basket_items = materialize(
        sales.selectExpr("sales_instance_id AS basket", "product_id AS item"), "baskets"
    )
    basket_count = basket_items.select("basket").distinct().count()
    support = basket_items.groupBy("item").count()

    rules = find_frequent_pairs(basket_items, min_baskets).selectExpr(
        "stack(2, a, b, b, a) AS (one, other)", "baskets"
    )
    for side in ("one", "other"):
        rules = join_aggregate(rules, support.toDF(side, f"with_{side}"), [side])
    return rules.selectExpr(
        "one AS product_id",
        "other AS other_product_id",
        "baskets AS pair_baskets",
        "baskets / with_one AS confidence",
        f"baskets / with_one * {basket_count} / with_other AS lift",
    )
