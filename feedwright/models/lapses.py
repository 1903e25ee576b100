"""Customer lapse (churn) prediction."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedwright.environment import Environment
from feedwright.functions.columns import alias_columns
from feedwright.models.logistic import LogisticModel, score
from feedwright.models.store import save_model
from feedwright.periods import LAST_TWO_MONTHS
from feedwright.plans.transactions import current_lines
from feedwright.scratch import materialize, materialize_each
from feedwright.sources import Sources

# Features aggregate a buyer's daily sales; ``age`` is null on and after the cutoff date. Counts cover only
# the last quarter so that they are comparable between scoring and training, which has less history.
_IN_QUARTER = "age <= 90"
_FEATURES = {
    "log_recency": "log1p(min(age))",
    "log_visits": f"log1p(count_if({_IN_QUARTER}))",
    "log_recent_visits": "log1p(sum(exp(-age / 30)))",
    "log_spend": f"log1p(greatest(sum(IF({_IN_QUARTER}, net, 0)), 0))",
}


def _build_labeled_features(
    daily_sales: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``lapsed`` label for customers who bought before ``cutoff_date``."""
    days_ago = f"datediff(DATE '{cutoff_date}', day_dt)"
    observed_sales = daily_sales.filter(f"{days_ago} > -{horizon_days}").selectExpr(
        "*", f"IF({days_ago} > 0, {days_ago}, NULL) AS age"
    )
    buyers = observed_sales.groupBy("customer_eid").agg(
        *alias_columns(**_FEATURES, lapsed="int(count(age) = count(*))")
    )
    return buyers.filter("log_recency IS NOT NULL")


def customer_lapse_model(
    spark: SparkSession,
    folder: str,
    today: date = LAST_TWO_MONTHS.start.date(),
    horizon_days: int = 60,
    environment: Environment | None = None,
) -> DataFrame:
    """Predict each buyer's probability of making no purchase in the ``horizon_days`` starting ``today``.

    The model is trained with a cutoff one horizon earlier, so its labels are fully observed by ``today``.
    """
    lines = current_lines(Sources(spark, folder).sales()).filter(
        "customer_eid IS NOT NULL"
    )
    daily_sales = materialize(
        lines.groupBy("customer_eid", "day_dt").agg(
            *alias_columns(net="sum(net_sales_amt)")
        ),
        "shopping-days",
    )
    cutoff_dates = (today - timedelta(days=horizon_days), today)
    training_df, scoring_df = materialize_each(
        [
            _build_labeled_features(daily_sales, cutoff, horizon_days)
            for cutoff in cutoff_dates
        ],
        "buyers",
    )
    model = LogisticModel.fit(training_df, list(_FEATURES), "lapsed")
    predictions, metrics = score(model, scoring_df, "customer_eid", "lapsed")
    save_model(
        spark,
        environment or Environment.scratch(spark),
        "lapses",
        asdict(model),
        metrics,
    )
    return predictions
