"""The pet profile feed: one cleaned row per customer and distinct animal.

Owners may register the same animal again with a different spelling. Registrations are deduplicated
by canonical name, species and breed, keeping the least recently updated one.
"""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count,
    desc,
    expr,
    lit,
    lower,
)

from feedwright.functions.columns import alias_columns
from feedwright.functions.text import (
    sentinel_to_empty,
    canonicalize_name,
    to_string_or_empty,
    collapse_whitespace,
)
from feedwright.operators.changes import written_at, written_at_or_before
from feedwright.operators.joins import join_aggregate
from feedwright.operators.versions import first_per_key
from feedwright.periods import format_run_time
from feedwright.plans.layout import apply_layout, with_run_timestamp
from feedwright.sources import Sources

PET_KEYS = ("EID", "PetEID")
ANIMAL_KEYS = ("customer_eid", "animal_name", "animal_species", "animal_breed")
UNKNOWN_BIRTH_DATE = "0001-01-01 00:00:00"
_PET_COLUMN_RENAMES = {"active_flag": "pet_active", "update_dt_tm": "pet_updated"}


@cache
def _animal_key_columns() -> dict[str, Column]:
    """Return the normalized key columns used to deduplicate registrations."""
    return {
        "animal_name": canonicalize_name("pet_name"),
        "animal_species": to_string_or_empty("species"),
        "animal_breed": collapse_whitespace("breed_description"),
    }


def get_registrations(sources: Sources) -> DataFrame:
    """Return the pets with their deduplication keys, renaming columns that collide with the link table's."""
    return (
        sources.pets()
        .withColumnsRenamed(_PET_COLUMN_RENAMES)
        .withColumns(_animal_key_columns())
    )


def survivor_order() -> list[Column]:
    """Return the sort order that determines which duplicate registration is kept."""
    return [asc_nulls_first("pet_updated"), desc("pet_eid")]


def active_text() -> Column:
    """Return 'true' if both link and pet are active, 'false' if either is inactive and '' if unknown."""
    return to_string_or_empty(expr("active_flag AND pet_active"))


def get_pet_counts(sources: Sources, links: DataFrame) -> DataFrame:
    """Count each customer's distinct animals with an active link as ``total_pets``, ignoring the pet's active flag."""
    return count_linked_animals(
        links.filter("active_flag").join(sources.pets(), "pet_eid")
    )


def count_linked_animals(linked_pets: DataFrame) -> DataFrame:
    """Count each customer's distinct animals as ``total_pets``, given links already joined to their pets."""
    animals = linked_pets.select(
        "customer_eid", *alias_columns(**_animal_key_columns())
    ).distinct()
    return animals.groupBy("customer_eid").agg(count("*").alias("total_pets"))


def get_eligible_links(sources: Sources, run_time: datetime) -> DataFrame:
    """Join links to pets, keeping rows whose customer was updated at ``run_time``, or whose pet or link was by then.

    Customer versions are aggregated to a single flag first to avoid join fan-out. The pets table is never
    broadcast, because its free-text columns use far more memory than its size on disk suggests.
    """
    customer_changed = bool_or(written_at("update_dt_tm", run_time)).alias(
        "customer_changed"
    )
    customers = sources.customers().groupBy("customer_eid").agg(customer_changed)
    pets = sources.pets().withColumnsRenamed(_PET_COLUMN_RENAMES).hint("merge")
    linked_pets = join_aggregate(sources.pet_links(), customers, ["customer_eid"]).join(
        pets, "pet_eid"
    )
    return linked_pets.withColumns(_animal_key_columns()).filter(
        col("customer_changed")
        | written_at_or_before("pet_updated", run_time)
        | written_at_or_before("update_dt_tm", run_time)
    )


def get_surviving_registrations(sources: Sources, run_time: datetime) -> DataFrame:
    """Deduplicate a run's registrations to one per animal, with the highest ``active`` value among its links."""
    candidates = get_eligible_links(sources, run_time).withColumn(
        "active", active_text()
    )
    return first_per_key(candidates, ANIMAL_KEYS, [*survivor_order(), desc("active")])


def profile_layout(run_time: datetime) -> dict[str, Column | str]:
    """Return the column mapping for deduplicated registrations, in the consumer's order and spelling."""
    run_timestamp = lit(format_run_time(run_time))
    return _profile_values() | {
        "CreateDttm": run_timestamp,
        "UpdateDttm": run_timestamp,
    }


@cache
def _profile_values() -> dict[str, Column | str]:
    return {
        "EID": "customer_eid",
        "PetEID": "pet_eid",
        "ActiveFlag": "active",
        "PetName": "animal_name",
        "BirthDate": sentinel_to_empty("birth_date", UNKNOWN_BIRTH_DATE),
        "SpeciesDescription": "animal_species",
        "SpeciesIsFirstParty": to_string_or_empty("species_is_first_party"),
        "BreedDescription": "animal_breed",
        "BreedIsAgressive": to_string_or_empty("breed_is_aggressive"),
        "MixedBreedFlag": to_string_or_empty("mixed_breed_flag"),
        "Gender": to_string_or_empty("gender"),
        "ColorDescription": collapse_whitespace("color_desc"),
        "Markings": collapse_whitespace("pet_markings"),
        "Weight": to_string_or_empty("weight"),
        "ChildFlag": to_string_or_empty("child_flag"),
        "SpayedNeuteredFlag": to_string_or_empty("spayed_neutered_flag"),
        "AdoptionFlag": to_string_or_empty("adoption_flag"),
        "AdoptionDate": lit(""),
        "ServiceRestrictions": collapse_whitespace("service_restrictions"),
        "MedicalConditions": collapse_whitespace("medical_conditions"),
        "DoNotBookFlag": to_string_or_empty("do_not_book_flag"),
        "DoNotBookReason": lower("do_not_book_reason"),
    }


def build_pet_batch(sources: Sources, run_time: datetime) -> DataFrame:
    """Build the batch for a nightly run. It contains nearly all pets, not just that night's changes."""
    return with_run_timestamp(
        apply_layout(
            get_surviving_registrations(sources, run_time), profile_layout(run_time)
        ),
        run_time,
    )
