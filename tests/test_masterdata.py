"""Test the master data jobs against reference SQL."""

import pytest

from feedwright.masterdata import customers, identity, pets, sql
from feedwright.periods import LAST_NIGHTLY_RUN
from feedwright.sinks.table import KeyedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    make_sources,
)

EXPECTED_SQL = {
    customers.customer_golden_record: sql.GOLDEN_RECORDS,
    customers.customer_version_history: sql.CARD_AND_TIER_PERIODS,
    customers.current_membership: sql.CURRENT_MEMBERSHIPS,
    identity.customer_identity_clusters: sql.IDENTITY_CLUSTERS,
    identity.identity_cluster_update: sql.CHANGED_MASTERS,
    pets.pet_households: sql.HOUSEHOLDS,
    pets.pet_duplicate_map: sql.SURVIVING_REGISTRATIONS,
    pets.pet_near_duplicates: sql.FUZZY_NAME_MATCHES,
}


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_matches_sql(result_of, folder, job):
    assert_matches_sql(result_of(job), folder, EXPECTED_SQL[job])


def test_incremental_identity_map_matches_full_rebuild(spark, folder, environment):
    identity.identity_cluster_update(spark, folder, environment=environment)
    identity_table = KeyedTable(
        spark, environment.path("tables", "identity_map"), ["customer_eid"]
    )
    assert_matches_sql(
        identity_table.read(),
        folder,
        f"SELECT customer_eid, master_eid FROM ({sql.IDENTITY_CLUSTERS})",
    )


def test_clustering_handles_long_chain_and_hub(spark, tmp_path):
    """Adjacent chain customers share a card, person ID or pet. A row in the last nightly run links the hub to the chain's end."""
    chain_ids = range(2, 202)
    hub_ids = range(1000, 4000)
    initial_time = parse_timestamp("2021-01-01")
    customer_rows = [
        (n, f"p{(n + 1) // 2}", n // 2, initial_time) for n in chain_ids
    ] + [(n, None, 777, initial_time) for n in hub_ids]
    customer_rows.append((chain_ids[-1], None, 777, LAST_NIGHTLY_RUN))
    customer_pets = [(n, pet_id) for n in chain_ids for pet_id in (n, n + 1)] + [
        (n, 0) for n in hub_ids
    ]
    folder = make_sources(
        spark,
        tmp_path,
        cdm_customer=[
            dict(zip(("customer_eid", "person_id", "loyalty_nbr", "update_dt_tm"), row))
            for row in customer_rows
        ],
        cdm_customer_pet=[
            {"customer_eid": n, "pet_eid": pet_id, "active_flag": True}
            for n, pet_id in customer_pets
        ],
    ).location

    assert_same_rows(
        identity.customer_identity_clusters(spark, folder),
        [(n, 2, 3200) for n in (*chain_ids, *hub_ids)],
    )
    assert_same_rows(
        identity.identity_cluster_update(spark, folder), [(n, 1000, 2) for n in hub_ids]
    )
    expected_households = [(n, 2, 200, 201) for n in chain_ids] + [
        (n, 1000, 3000, 1) for n in hub_ids
    ]
    assert_same_rows(pets.pet_households(spark, folder), expected_households)
