"""Reference SQL (DuckDB dialect) used by the tests to verify the extracts for the default period."""

from __future__ import annotations

from feedwright.loads.sql import TRANSACTION_RUN_STATS
from feedwright.plans import sql as rules
from feedwright.plans.sql import (
    trim_to_null,
    records,
    collapse_whitespace,
    format_store_time,
    text,
    apply_upserts,
)

_VISITS = "svcs_appointment LEFT JOIN svcs_work_order USING (work_order_id)"
_CARDS = "(SELECT DISTINCT customer_eid, loyalty_nbr FROM cdm_customer WHERE loyalty_nbr <> 0)"
_EARLIER_MEMBERS = rules.full_loyalty_batch("2021-04-23 02:00:00")


def _round_trip_sql(batch_sql: str, typed_columns: str) -> str:
    """Build SQL that simulates a feed round trip. The empty first UNION branch preserves the column order."""
    return f"""
    WITH sent AS MATERIALIZED (SELECT * EXCLUDE (file_dt_tm) FROM ({batch_sql}))
    SELECT * FROM sent WHERE false
    UNION ALL BY NAME SELECT {typed_columns}, {trim_to_null(f"COLUMNS(* EXCLUDE ({typed_columns}))")} FROM sent
    """


RENAMED_POS_LINES = f"""
SELECT * EXCLUDE (SKU, StoreNbr)
FROM (SELECT {rules.TRANSACTION_COLUMNS} FROM (SELECT *, NULL AS sku_nbr, NULL AS site_nbr FROM sales_trans_sku))
"""
LABELLED_APPOINTMENTS = """
SELECT appointment_id, svcs_update_tstmp, 'PRISM' AS source, 'Grooming' AS category FROM svcs_appointment
"""
TIMESTAMPED_PET_LINKS = (
    "SELECT *, '2021-04-30 02:00:00' AS file_dt_tm FROM cdm_customer_pet"
)
DEFAULTED_PET_DETAILS = f"""
SELECT pet_eid, {text("species")} AS species, {text("gender")} AS gender, {text("weight")} AS weight FROM cdm_pet
"""
CANONICAL_PET_NAMES = (
    f"SELECT pet_eid, pet_name, animal_name AS canonical FROM ({rules.REGISTRATIONS})"
)
NORMALIZED_PET_NOTES = f"""
SELECT pet_eid, {collapse_whitespace("breed_description")} AS breed_description, {collapse_whitespace("color_desc")} AS color_desc,
       {collapse_whitespace("pet_markings")} AS pet_markings, {collapse_whitespace("service_restrictions")} AS service_restrictions,
       {collapse_whitespace("medical_conditions")} AS medical_conditions
FROM cdm_pet
"""
KNOWN_BIRTH_DATES = """
SELECT pet_eid, birth_date, if(birth_date <> '0001-01-01 00:00:00', birth_date, '') AS shown FROM cdm_pet
"""
PET_FLAG_STRINGS = f"""
SELECT customer_eid, pet_eid, active_flag, pet_active, {text("active_flag AND pet_active")} AS active,
       {text("do_not_book_flag")} AS do_not_book, lower(do_not_book_reason) AS reason
FROM cdm_customer_pet JOIN ({rules.REGISTRATIONS}) USING (pet_eid)
"""
APPOINTMENT_CHANNELS = f"SELECT appointment_id, creation_channel, {rules.CHANNEL} AS channel FROM svcs_appointment"
LOCAL_APPOINTMENT_TIMES = f"""
SELECT appointment_id, {format_store_time("due_date")} AS due_date, {format_store_time("created_date")} AS created_date,
       {format_store_time("last_modified_date")} AS last_modified_date
FROM svcs_appointment
"""
WALK_INS = f"""
SELECT appointment_id, date_diff('second', created_date, sched_start_time) AS lead_seconds,
       ({rules.WALK_IN})::INT AS walk_in
FROM svcs_appointment
"""
UNUSED_SLOTS = f"""
SELECT appointment_id, status, cancellation_reason, ({rules.CANCELLED})::INT AS cancelled,
       ({rules.NO_SHOW})::INT AS no_show
FROM {_VISITS}
"""
CONCATENATED_BOOKING_FIELDS = f"""
SELECT appointment_id, 'PSVC_' || status AS source_status, staff_first_name || ' ' || staff_last_name AS groomer
FROM {_VISITS}
"""
FORMATTED_PRICES = (
    f"SELECT order_item_id, {rules.PRICE_TEXT} AS price FROM svcs_order_item"
)
SERVICE_CLASSES = f"""
SELECT order_item_id, class_id, {rules.PRIMARY_FLAG} AS primary_flag
FROM ({rules.BILLED_ITEMS}) JOIN svcs_work_order USING (work_order_id) JOIN svcs_order USING (order_id)
JOIN {records("asset")} asset ON asset.record_id = asset_id
JOIN {records("product")} product ON product.record_id = service_product_id
LEFT JOIN sku_master ON sku_nbr = product.stock_keeping_unit
"""

CUSTOMERS_IN_RUN = (
    "SELECT * FROM cdm_customer WHERE update_dt_tm = '2021-04-30 02:00:00'"
)
CHANGED_POS_LINES = f"""
SELECT * FROM sales_trans_sku WHERE {rules.month("update_tstmp")} = '2021-04-01' AND sales_instance_id IS NOT NULL
"""
RECENTLY_SOLD_LINES = "SELECT * FROM sales_trans_sku WHERE day_dt >= '2021-01-31'"
PET_LINKS_IN_RUN = f"""
SELECT customer_eid, pet_eid, update_dt_tm, pet_updated FROM ({rules.eligible_links("2021-04-30 02:00:00")})
"""
DISTINCT_CARD_HOLDERS = (
    "SELECT DISTINCT * EXCLUDE (person_id) FROM cdm_customer WHERE loyalty_nbr <> 0"
)
EARLIEST_PET_LINKS = """
SELECT DISTINCT ON (customer_eid, pet_eid) * FROM cdm_customer_pet
ORDER BY update_dt_tm NULLS FIRST, active_flag DESC NULLS LAST
"""
REGISTRATION_COUNTS = f"""
SELECT customer_eid, animal_name, animal_species, animal_breed,
       first(pet_eid ORDER BY pet_updated NULLS FIRST, pet_eid DESC) AS pet_eid
FROM cdm_customer_pet JOIN ({rules.REGISTRATIONS}) USING (pet_eid) WHERE active_flag GROUP BY 1, 2, 3, 4
"""
ANIMALS_PER_SPECIES = f"""
SELECT EID AS customer_eid, SpeciesDescription AS species, count(*) AS animals FROM ({rules.PET_BATCH}) GROUP BY 1, 2
"""
LINKS_WITH_TOTALS = "SELECT *, count(*) OVER (PARTITION BY customer_eid) AS customer_links FROM cdm_customer_pet"
MEMBERSHIPS_PER_CARD = f"""
SELECT card AS loyalty_nbr, internal_member_id, enrollment_date, ranking.ranking_set_level
FROM ({rules.latest_memberships("card")})
"""
UNAMBIGUOUS_ITEMS = f"SELECT * EXCLUDE (created_date) FROM ({rules.BILLED_ITEMS})"
WORK_ORDERS_WITH_STORES = """
SELECT work_order_id, order_id, store_number FROM svcs_work_order JOIN svcs_order USING (order_id)
"""
CARDS_WITH_PET_COUNTS = f"""
SELECT customer_eid, loyalty_nbr, coalesce(total_pets, 0) AS total_pets
FROM {_CARDS} LEFT JOIN ({rules.PET_COUNTS}) USING (customer_eid)
"""
CARDS_WITH_MEMBERSHIPS = f"""
SELECT loyalty_nbr, customer_eid, internal_member_id, enrollment_date, ranking_set_level
FROM {_CARDS} JOIN ({MEMBERSHIPS_PER_CARD}) USING (loyalty_nbr)
"""
CARD_NUMBER_VARIANTS = f"""
SELECT DISTINCT loyalty_nbr, customer_eid, member_account_id
FROM {_CARDS} JOIN ({rules.CARD_ACCOUNTS}) ON card = loyalty_nbr
"""
POS_LINES_WITH_SKU_AND_SITE = """
SELECT sales_instance_id, day_dt, sku_nbr, site_nbr, net_sales_amt
FROM sales_trans_sku JOIN sku_master USING (product_id) JOIN site_master USING (location_id)
"""
VISITS_IN_WINDOW = """
SELECT appointment_id, svcs_update_tstmp, work_order_id, work_order_number
FROM svcs_appointment JOIN svcs_work_order USING (work_order_id)
WHERE svcs_update_tstmp >= '2021-03-29 15:00:01' AND svcs_update_tstmp < '2021-05-01'
"""
OWNERS_WITH_PETS = """
SELECT customer_eid, max(cdm_customer.update_dt_tm) AS last_change, pet_eid, pet_name
FROM cdm_customer JOIN cdm_customer_pet USING (customer_eid) JOIN cdm_pet USING (pet_eid) GROUP BY ALL
"""

MEMBERS_AFTER_RUN = apply_upserts("EID", _EARLIER_MEMBERS, rules.LOYALTY_BATCH)
BOOKING_HISTORY = rules.booking_batch("2019-01-01 00:00:00", "2021-03-29 15:00:01")
TRANSACTION_RUN_COUNTS = f"""
SELECT batch_rows, inserted_rows, updated_rows, rejected_rows
FROM ({TRANSACTION_RUN_STATS}) WHERE run_stamp = '2021-05-01 00:00:00'
"""
BOOKINGS_ROUND_TRIP = _round_trip_sql(
    rules.BOOKING_BATCH, "EID, CancelledFlag, NoShowFlag, WalkInFlag, HardDeleteFlag"
)
MEMBERS_ROUND_TRIP = _round_trip_sql(
    rules.LOYALTY_BATCH, "EID, LoyaltyNbr, ProfileCompletionFlag, TotalPets"
)
