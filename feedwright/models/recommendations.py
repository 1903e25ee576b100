"""Recommend products that a buyer has not purchased yet.

Buyers are clustered into taste groups and recommended their group's most popular products. Groups are seeded
from the best sellers and grown by label propagation: each buyer is assigned a group by a weighted vote of their
products, and each product is assigned the group with most of its buyers. No step compares buyers or products
pairwise, so the cost is linear in the number of purchases, even for high-volume house cards.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from feedwright.environment import Environment
from feedwright.functions.columns import alias_columns
from feedwright.models.store import save_model
from feedwright.operators.joins import semi_join, join_aggregate
from feedwright.operators.ranking import with_running_total
from feedwright.operators.versions import first_per_key, top_per_key
from feedwright.periods import LAST_MONTH
from feedwright.plans.transactions import LINE_KEYS, current_lines
from feedwright.scratch import materialize, materialize_each
from feedwright.sinks.staging import replace_table
from feedwright.sources import Sources

PURCHASE_KEYS = ["customer_eid", "product_id"]
# Reserved group names. All other groups are named after their seed product.
GLOBAL_GROUP = "everyone"
UNASSIGNED_GROUP = "undecided"
# Products with equal buyer counts are hashed into this many bands, so no single task sorts the long tail.
_TIE_BANDS = 64


def _count_product_buyers_by_group(
    purchases: DataFrame, buyer_groups: DataFrame
) -> DataFrame:
    return (
        join_aggregate(purchases, buyer_groups, ["customer_eid"])
        .groupBy("taste", "product_id")
        .agg(*alias_columns(buyers="count(*)"))
    )


def _count_product_buyers_overall(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(*alias_columns(taste=lit(GLOBAL_GROUP)), "product_id").agg(
        *alias_columns(buyers="count(*)")
    )


def assign_taste_groups(
    purchases: DataFrame, num_groups: int = 128, iterations: int = 2
) -> DataFrame:
    """Return each buyer's ``taste`` group and number of products purchased (``owned``)."""

    def assign_buyers(product_groups: DataFrame) -> DataFrame:
        by_buyer_group = join_aggregate(
            purchases, product_groups, ["product_id"], "left"
        ).groupBy("customer_eid", "taste")
        votes = by_buyer_group.agg(
            *alias_columns(votes="sum(buyers)", products="count(*)")
        ).groupBy("customer_eid")
        aggregations = alias_columns(
            taste=f"coalesce(max(struct(votes, taste)).taste, '{UNASSIGNED_GROUP}')",
            owned="sum(products)",
        )
        return materialize(votes.agg(*aggregations), "tastes")

    seeds = (
        _count_product_buyers_overall(purchases)
        .orderBy(desc("buyers"), "product_id")
        .limit(num_groups)
    )
    buyer_groups = assign_buyers(
        seeds.withColumn("taste", col("product_id").cast("string"))
    )
    for _ in range(iterations):
        counts = _count_product_buyers_by_group(
            purchases, buyer_groups.filter(col("taste") != UNASSIGNED_GROUP)
        )
        buyer_groups = assign_buyers(
            first_per_key(counts, ["product_id"], [desc("buyers"), desc("taste")])
        )
    return buyer_groups


def rank_products(purchases: DataFrame, buyer_groups: DataFrame) -> DataFrame:
    """Rank products by buyer count, within each taste group and globally."""
    counts = _count_product_buyers_by_group(purchases, buyer_groups).union(
        _count_product_buyers_overall(purchases)
    )
    band = expr(f"pmod(xxhash64(product_id), {_TIE_BANDS}) - buyers * {_TIE_BANDS}")
    return with_running_total(counts, ["taste"], band, ["product_id"], lit(1), "rank")


def recommend_products(
    purchases: DataFrame, buyer_groups: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return each buyer's top ``count`` new products from their group's ranking, or the global one if it is too short.

    For a buyer with n purchased products, the top n + ``count`` ranks are enough, so only those are read.
    """
    ranking_sizes = rankings.groupBy("taste").agg(*alias_columns(ranked="count(*)"))
    candidate_ranks = join_aggregate(buyer_groups, ranking_sizes, ["taste"]).selectExpr(
        "customer_eid",
        f"IF(ranked >= owned + {count}, taste, '{GLOBAL_GROUP}') AS taste",
        f"explode(sequence(1, owned + {count})) AS rank",
    )
    candidates = candidate_ranks.join(rankings, ["taste", "rank"]).join(
        purchases, PURCHASE_KEYS, "left_anti"
    )
    return top_per_key(candidates, ["customer_eid"], ["rank"], count).select(
        "customer_eid", "position", "product_id"
    )


def compute_hit_rates(
    holdout: DataFrame, **recommendations: DataFrame
) -> dict[str, float | None]:
    """For each recommendation set, compute the share of holdout buyers who bought a recommended product."""
    for name, products in recommendations.items():
        holdout = holdout.join(
            products.selectExpr(*PURCHASE_KEYS, f"1 AS {name}"), PURCHASE_KEYS, "left"
        )
    buyer_hits = holdout.groupBy("customer_eid").agg(
        *alias_columns(**{name: f"max(nvl({name}, 0))" for name in recommendations})
    )
    return (
        buyer_hits.agg(
            *alias_columns(
                buyers="count(*)", **{name: f"avg({name})" for name in recommendations}
            )
        )
        .first()
        .asDict()
    )


def product_recommendations(
    spark: SparkSession,
    folder: str,
    today: date = LAST_MONTH.start.date(),
    count: int = 10,
    environment: Environment | None = None,
) -> DataFrame:
    """Recommend from purchases before ``today`` and report the holdout hit rate against a best-seller baseline."""
    environment = environment or Environment.scratch(spark)
    sales = Sources(spark, folder).sales()
    lines = current_lines(
        sales.select(*LINE_KEYS, "update_tstmp", "customer_eid", "day_dt", "sales_qty")
    )
    by_purchase = lines.filter("customer_eid IS NOT NULL AND sales_qty > 0").groupBy(
        *PURCHASE_KEYS
    )
    purchases = materialize(
        by_purchase.agg(*alias_columns(earlier=f"min(day_dt) < DATE '{today}'")),
        "purchases",
    )
    training_purchases = purchases.filter("earlier").select(*PURCHASE_KEYS)

    buyer_groups = assign_taste_groups(training_purchases)
    rankings_path = environment.path("models", "taste_rankings")
    rankings = replace_table(
        rank_products(training_purchases, buyer_groups), rankings_path
    )

    later_purchases = purchases.filter("NOT earlier")
    holdout = later_purchases.join(buyer_groups, "customer_eid", "left_semi")
    baseline_groups = semi_join(
        buyer_groups, later_purchases, ["customer_eid"]
    ).withColumn("taste", lit(GLOBAL_GROUP))
    recommendation_sets = [
        recommend_products(training_purchases, groups, rankings, count)
        for groups in (buyer_groups, baseline_groups)
    ]
    recommendations, best_sellers = materialize_each(recommendation_sets, "offers")
    metrics = compute_hit_rates(
        holdout, hit_rate=recommendations, best_seller_hit_rate=best_sellers
    )
    save_model(
        spark, environment, "recommendations", {"rankings": rankings_path}, metrics
    )
    return recommendations
