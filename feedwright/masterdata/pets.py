"""Deduplicate pet registrations and group pet owners into households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from feedwright.functions.columns import alias_columns
from feedwright.functions.text import to_upper_alphanumeric
from feedwright.operators.components import (
    cluster_by_shared_values,
    with_component_root,
)
from feedwright.operators.joins import join_aggregate
from feedwright.operators.spelling import find_one_edit_pairs
from feedwright.plans.pets import ANIMAL_KEYS, get_registrations
from feedwright.scratch import materialize
from feedwright.sources import Sources

MIN_FUZZY_NAME_LENGTH = 4


def _get_linked_pets(sources: Sources) -> DataFrame:
    """Return one row per registered pet and linked customer, including inactive links."""
    # Force a sort-merge join: a few well-compressed columns of millions of pets only look small enough to broadcast.
    pets = get_registrations(sources).hint("merge")
    return (
        sources.pet_links()
        .select("customer_eid", "pet_eid")
        .distinct()
        .join(pets, "pet_eid")
    )


def pet_duplicate_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each of a customer's pet registrations to the surviving record used in the feeds."""
    pets = materialize(
        _get_linked_pets(Sources(spark, folder)).select(
            *ANIMAL_KEYS, "pet_eid", "pet_updated"
        ),
        "kept-pets",
    )
    # Pick the earliest update, then the highest id: structs compare with nulls first, and ~ reverses the id order.
    aggregations = alias_columns(
        survivor_pet_eid="min_by(pet_eid, struct(pet_updated, ~pet_eid))",
        group_size="count(*)",
    )
    return join_aggregate(
        pets, pets.groupBy(*ANIMAL_KEYS).agg(*aggregations), ANIMAL_KEYS
    ).selectExpr(
        "customer_eid",
        "pet_eid",
        "animal_name AS canonical_name",
        "survivor_pet_eid",
        "group_size",
    )


def pet_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of pet names at edit distance 1 within each customer and species."""
    normalized = _get_linked_pets(Sources(spark, folder)).select(
        "customer_eid",
        *alias_columns(
            species="upper(animal_species)", name=to_upper_alphanumeric("pet_name")
        ),
    )
    name_counts = (
        normalized.filter(length("name") >= MIN_FUZZY_NAME_LENGTH)
        .groupBy(*normalized.columns)
        .count()
    )
    return find_one_edit_pairs(
        materialize(name_counts, "pet-names"), ["customer_eid", "species"], "name"
    ).selectExpr(
        "customer_eid",
        "species",
        "a.name AS name_a",
        "b.name AS name_b",
        "a.count AS pets_a",
        "b.count AS pets_b",
    )


def pet_households(spark: SparkSession, folder: str) -> DataFrame:
    """Group active pet owners into households connected by shared pets, directly or transitively."""
    links = Sources(spark, folder).pet_links().filter("active_flag")
    roots = cluster_by_shared_values(links, "customer_eid", ["pet_eid"])
    # Attribute each pet to a single owner to avoid double counting in the household totals.
    first_owners = (
        links.groupBy("pet_eid")
        .agg(*alias_columns(customer_eid="min(customer_eid)", pets="1"))
        .drop("pet_eid")
    )
    pet_counts = (
        first_owners.union(links.selectExpr("customer_eid", "0"))
        .groupBy("customer_eid")
        .sum("pets")
    )
    household_members = with_component_root(
        pet_counts.toDF("customer_eid", "counted_pets"),
        roots,
        "customer_eid",
        "household_id",
    )
    sizes = household_members.groupBy("household_id").agg(
        *alias_columns(customers="count(*)", pets="sum(counted_pets)")
    )
    return join_aggregate(household_members, sizes, ["household_id"]).select(
        "customer_eid", "household_id", "customers", "pets"
    )
