"""Streaming jobs for changes to customers and customer-pet links."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from feedwright.environment import Environment
from feedwright.functions.columns import alias_columns
from feedwright.operators.joins import prefilter_for_join
from feedwright.operators.versions import drop_superseded, first_per_key
from feedwright.plans.loyalty import (
    HAS_CARD,
    LOYALTY_KEYS,
    to_loyalty_feed,
    get_card_accounts,
    get_latest_memberships,
)
from feedwright.plans.pets import get_pet_counts
from feedwright.scratch import materialize
from feedwright.sources import Sources
from feedwright.streaming.job import StreamJob


class LoyaltyStream(StreamJob):
    """Maintain the loyalty table from each customer's latest records.

    A customer is removed if their latest version has no card or membership. The membership and pet count
    lookups are computed once each time the job starts.
    """

    name = "loyalty_summary"
    reads = ("cdm_customer",)
    keys = LOYALTY_KEYS
    memory_keys = ("customer_eid",)

    @cached_property
    def _memberships_and_pets(self) -> list[DataFrame]:
        return self.store_lookups(
            memberships=get_latest_memberships(get_card_accounts(self.sources)),
            pet_counts=get_pet_counts(self.sources, self.sources.pet_links()),
        )

    def prepare(self, batch: DataFrame) -> DataFrame:
        return batch.filter("update_dt_tm IS NOT NULL").drop("person_id")

    def apply(self, batch: DataFrame, run_id: str) -> None:
        def get_latest_customers(df: DataFrame) -> DataFrame:
            return drop_superseded(df, ["customer_eid"], "update_dt_tm").distinct()

        cardholders = materialize(
            self.remember(batch, get_latest_customers, run_id).filter(HAS_CARD),
            "card-holders",
        )
        memberships, pet_counts = self._memberships_and_pets
        lookups = prefilter_for_join(
            memberships, cardholders, "loyalty_nbr"
        ), prefilter_for_join(pet_counts, cardholders, "customer_eid")
        summaries = to_loyalty_feed(cardholders, *lookups)
        self.target.replace_keys(
            batch.selectExpr("customer_eid AS EID"), summaries, run_id
        )


class PetLinkStream(StreamJob):
    """Maintain linked and active pet counts per customer. Active links take precedence on timestamp ties."""

    name = "pet_links"
    reads = ("cdm_customer_pet",)
    keys = memory_keys = ("customer_eid",)

    def apply(self, batch: DataFrame, run_id: str) -> None:
        def get_latest_links(df: DataFrame) -> DataFrame:
            return first_per_key(
                df,
                ["customer_eid", "pet_eid"],
                [desc("update_dt_tm"), desc("active_flag")],
            )

        links = self.remember(batch, get_latest_links, run_id)
        agg_exprs = alias_columns(
            linked_pets="count(*)",
            active_pets="count_if(active_flag)",
            last_change="max(update_dt_tm)",
        )
        self.target.replace_keys(
            batch, links.groupBy("customer_eid").agg(*agg_exprs), run_id
        )


def replay_loyalty_stream(
    spark: SparkSession, folder: str, environment: Environment | None = None
) -> DataFrame:
    """Replay all customer rows through :class:`LoyaltyStream` and return the target table."""
    return LoyaltyStream(Sources(spark, folder), environment).replay()


def replay_pet_link_stream(
    spark: SparkSession, folder: str, environment: Environment | None = None
) -> DataFrame:
    """Replay all customer-pet link rows through :class:`PetLinkStream` and return the target table."""
    return PetLinkStream(Sources(spark, folder), environment).replay()
