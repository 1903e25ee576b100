"""The loyalty summary feed: card holders with their membership, ranking and pet count."""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, desc, get, inline, lit, when

from feedwright.functions.text import to_string_or_empty, parse_digits
from feedwright.functions.times import format_timestamp
from feedwright.operators.changes import written_at, written_at_or_before
from feedwright.operators.joins import join_aggregate, prefilter_for_join
from feedwright.operators.versions import drop_superseded, first_per_key
from feedwright.plans.layout import (
    RUN_TIMESTAMP_COLUMN,
    apply_layout,
    with_run_timestamp,
)
from feedwright.plans.pets import count_linked_animals, get_pet_counts
from feedwright.scratch import materialize
from feedwright.sources import Sources

LOYALTY_KEYS = ("EID",)
HAS_CARD = "loyalty_nbr <> 0"
IS_CARD_ACCOUNT = "id_type_external_reference = 'LoyaltyID'"


def get_member_accounts(sources: Sources) -> DataFrame:
    """Explode each membership version to one row per account. Numeric account IDs are parsed into ``loyalty_nbr``."""
    accounts = sources.members().select("*", inline("accounts")).drop("accounts")
    return accounts.withColumn("loyalty_nbr", parse_digits(col("member_account_id")))


def get_card_accounts(sources: Sources) -> DataFrame:
    """Return the member accounts that represent a loyalty card."""
    return get_member_accounts(sources).filter(IS_CARD_ACCOUNT)


def latest_ranking(rankings_column: str = "rankings") -> Column:
    """Return the ranking with the latest join date. Null dates sort last, and ties keep the first array element."""

    def pick_latest(acc: Column, ranking: Column) -> Column:
        join_date = ranking["ranking_set_level_join_date"]
        latest_join_date = acc["ranking_set_level_join_date"]
        should_replace = acc.isNull() | coalesce(
            join_date > latest_join_date, join_date.isNotNull()
        )
        return when(should_replace, ranking).otherwise(acc)

    return aggregate(rankings_column, get(rankings_column, 0), pick_latest)


def get_latest_memberships(accounts: DataFrame, key: str = "loyalty_nbr") -> DataFrame:
    """Return the latest membership version for each non-null ``key``, with its latest ``ranking``."""
    order_by = [desc("standard_update_tstmp"), desc("internal_member_id")]
    latest = first_per_key(accounts.filter(f"{key} IS NOT NULL"), [key], order_by)
    return latest.select(
        key,
        "internal_member_id",
        "enrollment_date",
        "enrollment_location",
        latest_ranking().alias("ranking"),
    )


def get_customer_cards(sources: Sources) -> DataFrame:
    """Return the distinct (customer_eid, loyalty_nbr) pairs across all customer versions with a card."""
    return (
        sources.customers()
        .filter(HAS_CARD)
        .select("customer_eid", "loyalty_nbr")
        .distinct()
    )


def get_card_holders(customers: DataFrame) -> DataFrame:
    """Return the distinct customer rows with a card, ignoring ``person_id`` because it is not in the feed."""
    return customers.filter(HAS_CARD).drop("person_id").distinct()


def get_changed_card_holders(sources: Sources, *run_times: datetime) -> DataFrame:
    return get_card_holders(
        sources.customers().filter(written_at("update_dt_tm", *run_times))
    )


def to_loyalty_feed(
    card_holders: DataFrame, memberships: DataFrame, pet_counts: DataFrame
) -> DataFrame:
    """Build feed rows for card holders with a membership, using each row's update time as its run timestamp."""
    # Any number of customers may share a card, but each customer has only a few distinct rows.
    members = join_aggregate(card_holders, memberships, ["loyalty_nbr"])
    return apply_layout(
        members.join(pet_counts, "customer_eid", "left"), _summary_layout()
    )


@cache
def _summary_layout() -> dict[str, Column | str]:
    """Return the column mapping in the consumer's order and spelling."""
    return {
        "EID": "customer_eid",
        "LoyaltyNbr": "loyalty_nbr",
        "ProfileCompletionFlag": coalesce("profile_complete_flag", lit(False)),
        "CountryOfEnrollment": to_string_or_empty("enrollment_country"),
        "EnrollmentDttm": format_timestamp("enrollment_date"),
        "StoreOfEnrollment": to_string_or_empty("enrollment_location"),
        "TotalPets": coalesce("total_pets", lit(0)),
        "RegistrationChannel": "registration_channel",
        "MemberDescriptor": "member_descriptor",
        "RankingSet": "ranking.ranking_set",
        "RankingSetLevel": "ranking.ranking_set_level",
        "RankingSetLevelJoinDate": format_timestamp(
            "ranking.ranking_set_level_join_date"
        ),
        "RankingMemberDescriptorExpirationDate": format_timestamp(
            "ranking.ranking_member_descriptor_expiration_date"
        ),
        RUN_TIMESTAMP_COLUMN: format_timestamp("update_dt_tm"),
    }


def build_loyalty_batch(sources: Sources, *run_times: datetime) -> DataFrame:
    """Build an incremental batch of the members whose customer row was written at one of ``run_times``.

    Card holders and their pet links are materialized first, so they can prefilter the membership and pet scans.
    """
    card_holders = materialize(
        get_changed_card_holders(sources, *run_times), "card-holders"
    )
    active_links = (
        sources.pet_links().filter("active_flag").select("customer_eid", "pet_eid")
    )
    links = materialize(
        prefilter_for_join(active_links, card_holders, "customer_eid"), "pet-links"
    )
    pet_counts = count_linked_animals(
        links.join(prefilter_for_join(sources.pets(), links, "pet_eid"), "pet_eid")
    )
    memberships = get_latest_memberships(
        prefilter_for_join(get_card_accounts(sources), card_holders, "loyalty_nbr")
    )
    return to_loyalty_feed(card_holders, memberships, pet_counts)


def build_full_loyalty_batch(sources: Sources, as_of: datetime) -> DataFrame:
    """Build a full batch from the latest customer rows at ``as_of``. A missing card never falls back to an older one."""
    customers = sources.customers().filter(written_at_or_before("update_dt_tm", as_of))
    card_holders = get_card_holders(
        drop_superseded(customers, ["customer_eid"], "update_dt_tm")
    )
    pet_counts = get_pet_counts(sources, sources.pet_links())
    return with_run_timestamp(
        to_loyalty_feed(
            card_holders, get_latest_memberships(get_card_accounts(sources)), pet_counts
        ),
        as_of,
    )
