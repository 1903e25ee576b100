"""Reference SQL (DuckDB dialect) for the master data jobs, used in tests."""

from __future__ import annotations

from feedwright.plans import sql as rules


def _latest_valid_value(column: str, condition: str) -> str:
    return f"first({column} ORDER BY update_dt_tm DESC NULLS LAST, {column} DESC) FILTER ({condition}) AS {column}"


def _latest_nonblank_text(column: str) -> str:
    return _latest_valid_value(column, f"trim({column}, ' ') <> ''")


def _connected_components(customers_sql: str, tokens_sql: str) -> str:
    """Build a query mapping each customer to the smallest id reachable through shared tokens."""
    return f"""
    WITH RECURSIVE held AS (SELECT DISTINCT * FROM ({tokens_sql})),
    steps AS (SELECT DISTINCT x.customer_eid AS here, y.customer_eid AS there FROM held x JOIN held y USING (token)),
    reach(origin, customer_eid) AS (
        SELECT DISTINCT customer_eid, customer_eid FROM ({customers_sql})
        UNION SELECT origin, there FROM reach JOIN steps ON here = customer_eid WHERE there > origin
    )
    SELECT customer_eid, min(origin) AS master_eid FROM reach GROUP BY customer_eid
    """


def _identity_map(condition: str) -> str:
    customers_sql = f"SELECT * FROM cdm_customer WHERE {condition}"
    tokens_sql = f"""
    SELECT customer_eid, 'card ' || loyalty_nbr AS token FROM ({customers_sql}) WHERE loyalty_nbr <> 0
    UNION SELECT customer_eid, 'person ' || person_id FROM ({customers_sql}) WHERE person_id <> ''
    """
    return _connected_components(customers_sql, tokens_sql)


_ACTIVE_LINKS = (
    "SELECT customer_eid, pet_eid AS token FROM cdm_customer_pet WHERE active_flag"
)
_LINKED_PETS = f"""
SELECT * FROM (SELECT DISTINCT customer_eid, pet_eid FROM cdm_customer_pet) JOIN ({rules.REGISTRATIONS}) USING (pet_eid)
"""

GOLDEN_RECORDS = f"""
SELECT customer_eid, {_latest_nonblank_text("person_id")}, {_latest_valid_value("loyalty_nbr", "loyalty_nbr <> 0")},
       {_latest_valid_value("profile_complete_flag", "profile_complete_flag IS NOT NULL")}, {_latest_nonblank_text("enrollment_country")},
       {_latest_nonblank_text("registration_channel")}, {_latest_nonblank_text("member_descriptor")},
       max(update_dt_tm) AS update_dt_tm, count(*) AS source_rows
FROM cdm_customer GROUP BY customer_eid
"""

CARD_AND_TIER_PERIODS = """
WITH states AS (
    SELECT DISTINCT ON (customer_eid, update_dt_tm) * FROM cdm_customer WHERE update_dt_tm IS NOT NULL
    ORDER BY loyalty_nbr DESC NULLS LAST, member_descriptor DESC NULLS LAST
), starts AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY customer_eid ORDER BY update_dt_tm)
    QUALIFY row_number() OVER w = 1 OR loyalty_nbr IS DISTINCT FROM lag(loyalty_nbr) OVER w
            OR member_descriptor IS DISTINCT FROM lag(member_descriptor) OVER w
)
SELECT customer_eid, (row_number() OVER w)::INT AS version, loyalty_nbr, member_descriptor,
       update_dt_tm AS valid_from, lead(update_dt_tm) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY customer_eid ORDER BY update_dt_tm)
"""

CURRENT_MEMBERSHIPS = f"""
SELECT member_account_id, internal_member_id, enrollment_date, enrollment_location,
       (SELECT count(DISTINCT internal_member_id) FROM ({rules.CARD_ACCOUNTS}) listed
        WHERE listed.member_account_id = newest.member_account_id) AS memberships,
       ranking.ranking_set, ranking.ranking_set_level, ranking.ranking_set_level_join_date
FROM ({rules.latest_memberships("member_account_id")}) newest
"""

IDENTITY_CLUSTERS = f"SELECT *, count(*) OVER (PARTITION BY master_eid) AS cluster_size FROM ({_identity_map('true')})"

CHANGED_MASTERS = f"""
SELECT customer_eid, was.master_eid AS old_master_eid, now.master_eid AS new_master_eid
FROM ({_identity_map("true")}) now
LEFT JOIN ({_identity_map("update_dt_tm IS NULL OR update_dt_tm < '2021-04-30 02:00:00'")}) was USING (customer_eid)
WHERE was.master_eid IS DISTINCT FROM now.master_eid
"""

HOUSEHOLDS = f"""
WITH homes AS ({_connected_components(_ACTIVE_LINKS, _ACTIVE_LINKS)}), sizes AS (
    SELECT master_eid, count(DISTINCT customer_eid) AS customers, count(DISTINCT token) AS pets
    FROM homes JOIN ({_ACTIVE_LINKS}) USING (customer_eid) GROUP BY master_eid
)
SELECT customer_eid, master_eid AS household_id, customers, pets FROM homes JOIN sizes USING (master_eid)
"""

SURVIVING_REGISTRATIONS = f"""
SELECT customer_eid, pet_eid, animal_name AS canonical_name,
       first_value(pet_eid) OVER (animal ORDER BY pet_updated NULLS FIRST, pet_eid DESC) AS survivor_pet_eid,
       count(*) OVER animal AS group_size
FROM ({_LINKED_PETS}) WINDOW animal AS (PARTITION BY customer_eid, animal_name, animal_species, animal_breed)
"""

FUZZY_NAME_MATCHES = f"""
WITH spellings AS (
    SELECT customer_eid, {rules.upper("animal_species")} AS species,
           upper(regexp_replace(pet_name, '[^a-zA-Z0-9]', '', 'g')) AS name, count(*) AS pets
    FROM ({_LINKED_PETS}) WHERE length(name) >= 4 GROUP BY 1, 2, 3
)
SELECT customer_eid, species, a.name AS name_a, b.name AS name_b, a.pets AS pets_a, b.pets AS pets_b
FROM spellings a JOIN spellings b USING (customer_eid, species)
WHERE a.name < b.name AND levenshtein(a.name, b.name) = 1
"""
