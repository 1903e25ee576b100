"""Data quality audits for the transaction load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, isnull, lit, when

from feedwright.environment import Environment
from feedwright.functions.columns import alias_columns
from feedwright.functions.money import to_money, total
from feedwright.functions.times import truncate_to_month
from feedwright.loads.transactions import TRANSACTIONS
from feedwright.operators.changes import written_before, written_within, within_lookback
from feedwright.operators.skew import repartition_unless_skewed
from feedwright.operators.upsert import upsert
from feedwright.periods import LAST_MONTH, LAST_THREE_MONTHS, MONTH_BEFORE, TimeWindow
from feedwright.plans.transactions import (
    LOOKBACK_DAYS,
    TRANSACTION_KEYS,
    current_lines,
    filter_current_lines_selective,
    build_transaction_batch,
    with_sku_and_store_numbers,
)
from feedwright.scratch import materialize, materialize_each
from feedwright.sinks.staging import replace_table
from feedwright.sources import Sources


def find_merge_conflicts(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], stamp: str
) -> DataFrame:
    """Find duplicate merge keys in a batch and report whether an upsert would reject them or insert duplicates."""
    keys = list(keys)
    row_counts = (
        repartition_unless_skewed(batch.dropna(subset=keys), keys)
        .groupBy(*batch.columns)
        .count()
    )
    agg_exprs = alias_columns(
        batch_rows="sum(count)",
        distinct_rows="count(*)",
        versions=f"count(DISTINCT {stamp})",
    )
    duplicate_keys = row_counts.groupBy(*keys).agg(*agg_exprs).filter("batch_rows > 1")
    target_counts = target.groupBy(*keys).agg(*alias_columns(target_rows="count(*)"))
    outcome = expr("IF(target_rows > 0, 'ambiguous_match', 'duplicate_insert')")
    return (
        duplicate_keys.join(target_counts, keys, "left")
        .fillna({"target_rows": 0})
        .withColumn("outcome", outcome)
    )


def merge_conflict_report(
    spark: SparkSession,
    folder: str,
    loaded: TimeWindow = MONTH_BEFORE,
    incoming: TimeWindow = LAST_MONTH,
) -> DataFrame:
    """Report conflicts from merging the ``incoming`` window's transactions into a table built from ``loaded``."""
    sources = Sources(spark, folder)
    target = build_transaction_batch(sources, loaded)
    batch = build_transaction_batch(sources, incoming)
    return find_merge_conflicts(target, batch, TRANSACTION_KEYS, "UpdateDttm")


def transaction_exclusions(
    spark: SparkSession,
    folder: str,
    window: TimeWindow = LAST_MONTH,
    environment: Environment | None = None,
) -> DataFrame:
    """Quarantine changed sales lines that are excluded from the batch, each with the first matching reason."""
    sources = Sources(spark, folder)
    environment = environment or Environment.scratch(spark)
    changed_lines = sources.sales().filter(written_within("update_tstmp", window))
    reason = (
        when(isnull("sales_instance_id"), "no_header")
        .when(~within_lookback("day_dt", window.end, LOOKBACK_DAYS), "beyond_lookback")
        .when(isnull("known_product"), "unknown_product")
        .when(isnull("known_site"), "unknown_site")
    )
    classified_lines = with_sku_and_store_numbers(
        changed_lines, sources, "left"
    ).select(*changed_lines.columns, reason.alias("reason"))
    path = environment.path("quarantine", "excluded_till_lines", window.label)
    return replace_table(classified_lines.filter("reason IS NOT NULL"), path).select(
        "sales_instance_id",
        "product_id",
        "location_id",
        "day_dt",
        "update_tstmp",
        "net_sales_amt",
        "reason",
    )


def sales_lookback_misses(
    spark: SparkSession, folder: str, lookbacks: Sequence[int] = (30, 60, 90, 120, 180)
) -> DataFrame:
    """Count the late-arriving rows and corrections that a daily load would miss, per month and lookback.

    Sales lines are pre-aggregated by age, so only the aggregates are evaluated against each lookback.
    """
    lines = (
        Sources(spark, folder)
        .sales()
        .filter("sales_instance_id IS NOT NULL")
        .distinct()
    )
    totals_by_age = lines.groupBy(
        *alias_columns(
            update_month=truncate_to_month("update_tstmp"),
            age_at_run="datediff(date(update_tstmp), day_dt) + 1",
            correction="update_tstmp > load_tstmp",
        )
    ).agg(*alias_columns(n="count(*)", net="sum(net_sales_amt)"))
    with_lookbacks = totals_by_age.withColumn(
        "lookback_days", explode(lit(list(lookbacks)))
    )
    is_missed = "age_at_run > lookback_days"
    agg_exprs = alias_columns(
        changed_rows="sum(n)",
        missed_rows=f"sum(IF({is_missed}, n, 0))",
        missed_corrections=f"sum(IF({is_missed} AND correction, n, 0))",
        missed_net_sales=total(expr(f"IF({is_missed}, net, NULL)")),
    )
    return with_lookbacks.groupBy("update_month", "lookback_days").agg(*agg_exprs)


def compute_control_totals(
    sources: Sources, target: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compare a transaction table's row count and net sales per sale date with the source as of ``cutoff``."""
    lines = current_lines(
        sources.sales().filter(written_before("update_tstmp", cutoff))
    )
    combined = lines.selectExpr(
        "day_dt", "net_sales_amt AS net", "true AS in_source"
    ).union(target.selectExpr("TransactionDttm", "NetSalesAmount", "false"))
    agg_exprs = alias_columns(
        source_rows="count_if(in_source)",
        target_rows="count_if(NOT in_source)",
        source_net_sales=total(expr("IF(in_source, net, NULL)")),
        target_net_sales=total(expr("IF(in_source, NULL, net)")),
    )
    comparison_cols = alias_columns(
        difference=to_money(expr("target_net_sales - source_net_sales")),
        balanced="source_rows = target_rows AND source_net_sales = target_net_sales",
    )
    return combined.groupBy("day_dt").agg(*agg_exprs).select("*", *comparison_cols)


def _replay_monthly_loads(sources: Sources, period: TimeWindow) -> DataFrame:
    """Rebuild the target table by replaying the period's monthly loads, keeping only the reconciliation columns."""
    columns = (*TRANSACTION_KEYS, "TransactionDttm", "NetSalesAmount")
    batches = [
        build_transaction_batch(sources, window).select(*columns)
        for window in period.months()
    ]
    target, *remaining_batches = materialize_each(batches, "monthly-batch")
    for batch in remaining_batches:
        target = materialize(
            upsert(target, batch, TRANSACTION_KEYS).rows(), "replayed-transactions"
        )
    return target


def transaction_control_totals(
    spark: SparkSession,
    folder: str,
    period: TimeWindow = LAST_THREE_MONTHS,
    environment: Environment | None = None,
) -> DataFrame:
    """Reconcile an environment's transaction table, loaded up to the end of the period, with the source.

    If no environment is given, the period's monthly loads are replayed instead.
    """
    sources = Sources(spark, folder)
    target = (
        environment.target(spark, TRANSACTIONS).read()
        if environment
        else _replay_monthly_loads(sources, period)
    )
    return compute_control_totals(sources, target, period.end)


def redemption_reuse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return loyalty redemptions used in more than one transaction, based on the latest version of each sales line."""
    redemption_lines = filter_current_lines_selective(
        Sources(spark, folder).sales(), "loyalty_redemption_id IS NOT NULL"
    )
    agg_exprs = alias_columns(
        transactions="count(DISTINCT sales_instance_id)",
        customers="count(DISTINCT customer_eid)",
        stores="count(DISTINCT location_id)",
        first_day="min(day_dt)",
        last_day="max(day_dt)",
        net_sales=total("net_sales_amt"),
    )
    return (
        redemption_lines.groupBy("loyalty_redemption_id")
        .agg(*agg_exprs)
        .filter("transactions > 1")
    )
