"""Data quality audits for the loyalty and pet loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from feedwright.functions.columns import alias_columns
from feedwright.operators.changes import written_at_or_before
from feedwright.operators.joins import join_aggregate
from feedwright.operators.versions import drop_superseded
from feedwright.periods import LAST_NIGHTLY_RUN
from feedwright.plans.loyalty import (
    HAS_CARD,
    IS_CARD_ACCOUNT,
    get_card_accounts,
    get_customer_cards,
    get_member_accounts,
)
from feedwright.plans.pets import (
    get_surviving_registrations,
    get_pet_counts,
    get_registrations,
)
from feedwright.sources import Sources


def loyalty_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For each (customer, card) pair, count the memberships and customers associated with the card."""
    sources = Sources(spark, folder)
    cards = get_customer_cards(sources)
    agg_exprs = alias_columns(
        memberships=f"count(DISTINCT IF({IS_CARD_ACCOUNT}, internal_member_id, NULL))"
    )
    membership_counts = (
        get_member_accounts(sources).groupBy("loyalty_nbr").agg(*agg_exprs)
    )
    customer_counts = cards.groupBy("loyalty_nbr").agg(
        *alias_columns(customers_on_card="count(*)")
    )
    card_stats = customer_counts.join(membership_counts, "loyalty_nbr", "left")
    outcome = (
        when(expr("memberships > 1"), "several_members")
        .when(expr("memberships = 1"), "matched")
        .when(expr("memberships = 0"), "other_id_type")
        .otherwise("no_member")
    )
    output_cols = alias_columns(
        memberships="coalesce(memberships, 0)",
        customers_on_card="customers_on_card",
        outcome=outcome,
    )
    return join_aggregate(cards, card_stats, ["loyalty_nbr"]).select(
        "customer_eid", "loyalty_nbr", *output_cols
    )


def loyalty_missed_changes(
    spark: SparkSession, folder: str, as_of: datetime = LAST_NIGHTLY_RUN
) -> DataFrame:
    """Return cardholders whose loyalty summary is stale.

    The nightly load sends a member only when the customer row changes, so it misses later changes to
    their pet links, pets and memberships.
    """
    sources = Sources(spark, folder)
    as_of_filter = written_at_or_before("update_dt_tm", as_of)
    versions = (
        sources.customers()
        .filter(as_of_filter)
        .selectExpr("customer_eid", "loyalty_nbr", "update_dt_tm AS last_sent")
    )
    cards = drop_superseded(versions, ["customer_eid"], "last_sent").filter(HAS_CARD)

    accounts = get_card_accounts(sources).filter(
        written_at_or_before("standard_update_tstmp", as_of)
    )
    card_changes = accounts.groupBy("loyalty_nbr").agg(
        *alias_columns(member_changed="max(standard_update_tstmp)")
    )
    cards_by_customer = join_aggregate(
        cards, card_changes, ["loyalty_nbr"], "left"
    ).groupBy("customer_eid")
    member_changes = cards_by_customer.agg(
        *alias_columns(last_sent="max(last_sent)", member_changed="max(member_changed)")
    )

    pets = get_registrations(sources).filter(written_at_or_before("pet_updated", as_of))
    pets_by_customer = (
        sources.pet_links()
        .filter(as_of_filter)
        .join(pets, "pet_eid", "left")
        .groupBy("customer_eid")
    )
    pet_changes = pets_by_customer.agg(
        *alias_columns(link_changed="max(update_dt_tm)", pet_changed="max(pet_updated)")
    )

    change_cols = ["link_changed", "pet_changed", "member_changed"]
    unsent_exprs = [
        f"IF({column} > last_sent, {column}, NULL) AS {column}"
        for column in change_cols
    ]
    unsent_changes = member_changes.join(
        pet_changes, "customer_eid", "left"
    ).selectExpr("customer_eid", "last_sent", *unsent_exprs)
    return unsent_changes.dropna(how="all", subset=change_cols)


def pet_count_reconciliation(
    spark: SparkSession, folder: str, run_time: datetime = LAST_NIGHTLY_RUN
) -> DataFrame:
    """Return customers whose pet count in the loyalty feed differs from their active pet count in the pet feed.

    The loyalty feed requires only an active link; the pet feed also requires the surviving registration to be active.
    """
    sources = Sources(spark, folder)
    links = sources.pet_links()
    agg_exprs = alias_columns(
        feed_pets="count(*)", feed_active_pets="count_if(active = 'true')"
    )
    count_dfs = [
        get_pet_counts(sources, links),
        get_surviving_registrations(sources, run_time)
        .groupBy("customer_eid")
        .agg(*agg_exprs),
        links.groupBy("customer_eid").agg(
            *alias_columns(linked_pets="count(DISTINCT pet_eid)")
        ),
    ]
    customers = sources.customers().select("customer_eid").distinct()
    for count_df in count_dfs:
        customers = customers.join(count_df, "customer_eid", "left")
    return customers.fillna(0).filter("total_pets <> feed_active_pets")
