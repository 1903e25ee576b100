"""Consolidated views of customer versions and loyalty card memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.columns import alias_columns
from feedwright.operators.skew import repartition_unless_skewed
from feedwright.operators.timeline import build_state_periods
from feedwright.plans.loyalty import HAS_CARD, get_card_accounts, get_latest_memberships
from feedwright.sources import Sources

# The condition each attribute value must meet to be eligible for the golden record.
_VALIDITY_CONDITIONS = {
    "person_id": "trim(person_id) <> ''",
    "loyalty_nbr": HAS_CARD,
    "profile_complete_flag": "profile_complete_flag IS NOT NULL",
    "enrollment_country": "trim(enrollment_country) <> ''",
    "registration_channel": "trim(registration_channel) <> ''",
    "member_descriptor": "trim(member_descriptor) <> ''",
}


def customer_golden_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer with the latest valid value of each attribute, taking the greatest on ties."""
    latest_values = {
        name: f"max(IF({condition}, struct(update_dt_tm, {name}), NULL)).{name}"
        for name, condition in _VALIDITY_CONDITIONS.items()
    }
    aggregations = alias_columns(
        **latest_values, update_dt_tm="max(update_dt_tm)", source_rows="count(*)"
    )
    return Sources(spark, folder).customers().groupBy("customer_eid").agg(*aggregations)


def customer_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's card and tier, with numbered, contiguous versions."""
    timestamped = Sources(spark, folder).customers().filter("update_dt_tm IS NOT NULL")
    by_timestamp = repartition_unless_skewed(timestamped, ["customer_eid"]).groupBy(
        "customer_eid", "update_dt_tm"
    )
    states = by_timestamp.agg(
        *alias_columns(state="max(struct(loyalty_nbr, member_descriptor))")
    )
    return build_state_periods(
        states, ["customer_eid"], "update_dt_tm", "state"
    ).selectExpr(
        "customer_eid",
        "int(number) AS version",
        "state.*",
        "update_dt_tm AS valid_from",
        "until AS valid_to",
    )


def current_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest membership and ranking, and the membership count, for each raw card account id."""
    accounts = get_card_accounts(Sources(spark, folder))
    counts = accounts.groupBy("member_account_id").agg(
        *alias_columns(memberships="count(DISTINCT internal_member_id)")
    )
    return (
        get_latest_memberships(accounts, "member_account_id")
        .join(counts, "member_account_id")
        .select(
            "member_account_id",
            "internal_member_id",
            "enrollment_date",
            "enrollment_location",
            "memberships",
            "ranking.ranking_set",
            "ranking.ranking_set_level",
            "ranking.ranking_set_level_join_date",
        )
    )
