"""Reference SQL (DuckDB dialect) that the tests use to compute expected audit results for the default period."""

from __future__ import annotations

from feedwright.loads.sql import TRANSACTIONS_AFTER_CATCH_UP
from feedwright.plans import sql as rules
from feedwright.plans.sql import money, month, records


def _key_stats_sql(table: str, keys: str, stamp: str) -> str:
    keyed_rows = f"(FROM {table} WHERE {' AND '.join(f'{key} IS NOT NULL' for key in keys.split(', '))})"
    return f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM {keyed_rows}) AS null_key_rows,
           (SELECT count(*) FROM {keyed_rows}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {keyed_rows})) AS copy_rows,
           (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {keyed_rows})) AS distinct_keys,
           (SELECT count(*) FROM (SELECT {keys} FROM (SELECT DISTINCT {keys}, {stamp} FROM {keyed_rows})
                                  GROUP BY {keys} HAVING count(*) > 1)) AS versioned_keys,
           (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM (SELECT DISTINCT * FROM {keyed_rows})
                                  GROUP BY {keys}, {stamp} HAVING count(*) > 1)) AS conflicting_keys
    FROM {table}
    """


def _foreign_key_stats_sql(table: str, column: str, parent_ids_sql: str) -> str:
    is_orphan = f"{column} IS NOT NULL AND {column} NOT IN ({parent_ids_sql})"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows, count(*) FILTER ({is_orphan}) AS orphan_rows,
           count(DISTINCT {column}) FILTER ({is_orphan}) AS orphan_values
    FROM {table}
    """


def _record_ids_sql(record_type: str) -> str:
    return f"SELECT record_id FROM {records(record_type)}"


KEY_STATS = " UNION ALL ".join(
    [
        _key_stats_sql("cdm_customer", "customer_eid", "update_dt_tm"),
        _key_stats_sql("cdm_customer_pet", "customer_eid, pet_eid", "update_dt_tm"),
        _key_stats_sql("loyalty_member", "internal_member_id", "standard_update_tstmp"),
        _key_stats_sql("svcs_appointment", "appointment_id", "svcs_update_tstmp"),
        _key_stats_sql(
            "sales_trans_sku", "sales_instance_id, product_id", "update_tstmp"
        ),
    ]
)

FOREIGN_KEY_STATS = " UNION ALL ".join(
    [
        _foreign_key_stats_sql(
            "cdm_customer_pet", "customer_eid", "SELECT customer_eid FROM cdm_customer"
        ),
        _foreign_key_stats_sql(
            "cdm_customer_pet", "pet_eid", "SELECT pet_eid FROM cdm_pet"
        ),
        _foreign_key_stats_sql(
            "svcs_appointment", "account_id", _record_ids_sql("account")
        ),
        _foreign_key_stats_sql(
            "svcs_appointment",
            "work_order_id",
            "SELECT work_order_id FROM svcs_work_order",
        ),
        _foreign_key_stats_sql(
            "svcs_work_order", "order_id", "SELECT order_id FROM svcs_order"
        ),
        _foreign_key_stats_sql("svcs_work_order", "asset_id", _record_ids_sql("asset")),
        _foreign_key_stats_sql(
            "svcs_work_order", "resource_id", _record_ids_sql("resource")
        ),
        _foreign_key_stats_sql("svcs_order", "invoice_id", _record_ids_sql("invoice")),
        _foreign_key_stats_sql(
            "svcs_order_item",
            "work_order_id",
            "SELECT work_order_id FROM svcs_work_order",
        ),
        _foreign_key_stats_sql(
            "svcs_order_item", "service_product_id", _record_ids_sql("product")
        ),
        _foreign_key_stats_sql(
            "sales_trans_sku", "customer_eid", "SELECT customer_eid FROM cdm_customer"
        ),
        _foreign_key_stats_sql(
            "sales_trans_sku", "product_id", "SELECT product_id FROM sku_master"
        ),
        _foreign_key_stats_sql(
            "sales_trans_sku", "location_id", "SELECT location_id FROM site_master"
        ),
    ]
)

MERGE_CONFLICTS = f"""
WITH stored AS ({rules.MARCH_TRANSACTIONS}), repeated AS (
    SELECT SKU, TransactionHeaderId, count(*) AS batch_rows, count(DISTINCT incoming) AS distinct_rows,
           count(DISTINCT UpdateDttm) AS versions
    FROM ({rules.APRIL_TRANSACTIONS}) incoming WHERE SKU IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT *, if(target_rows > 0, 'ambiguous_match', 'duplicate_insert') AS outcome
FROM (SELECT *, (SELECT count(*) FROM stored s
                 WHERE s.SKU = r.SKU AND s.TransactionHeaderId = r.TransactionHeaderId) AS target_rows
      FROM repeated r)
"""

EXCLUDED_LINES = """
SELECT sales_instance_id, product_id, location_id, day_dt, update_tstmp, net_sales_amt,
       CASE WHEN sales_instance_id IS NULL THEN 'no_header'
            WHEN day_dt < '2021-01-31' THEN 'beyond_lookback'
            WHEN (product_id IN (SELECT product_id FROM sku_master)) IS NOT TRUE THEN 'unknown_product'
            WHEN (location_id IN (SELECT location_id FROM site_master)) IS NOT TRUE THEN 'unknown_site' END AS reason
FROM sales_trans_sku WHERE update_tstmp >= '2021-04-01' AND update_tstmp < '2021-05-01' AND reason IS NOT NULL
"""

LOOKBACK_MISSES = f"""
SELECT {month("update_tstmp")} AS update_month, lookback_days, count(*) AS changed_rows,
       count(*) FILTER (missed) AS missed_rows,
       count(*) FILTER (missed AND update_tstmp > load_tstmp) AS missed_corrections,
       {money("sum(net_sales_amt) FILTER (missed)")} AS missed_net_sales
FROM (SELECT *, day_dt < update_tstmp::DATE + 1 - lookback_days AS missed
      FROM (SELECT DISTINCT *, unnest([30, 60, 90, 120, 180]) AS lookback_days
            FROM sales_trans_sku WHERE sales_instance_id IS NOT NULL))
GROUP BY 1, 2
"""

CONTROL_TOTALS = f"""
WITH from_source AS (
    SELECT day_dt, count(*) AS n, sum(net_sales_amt) AS net
    FROM (SELECT DISTINCT * FROM sales_trans_sku
          WHERE sales_instance_id IS NOT NULL AND product_id IS NOT NULL AND update_tstmp < '2021-05-01'
          QUALIFY update_tstmp = max(update_tstmp) OVER (PARTITION BY sales_instance_id, product_id))
    GROUP BY day_dt
), from_target AS (
    SELECT TransactionDttm AS day_dt, count(*) AS n, sum(NetSalesAmount) AS net
    FROM ({TRANSACTIONS_AFTER_CATCH_UP}) GROUP BY 1
)
SELECT day_dt, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       {money("s.net")} AS source_net_sales, {money("t.net")} AS target_net_sales,
       {money("target_net_sales - source_net_sales")} AS difference,
       source_rows = target_rows AND difference = 0 AS balanced
FROM from_source s FULL JOIN from_target t USING (day_dt)
"""

REUSED_REDEMPTIONS = f"""
SELECT loyalty_redemption_id, count(DISTINCT sales_instance_id) AS transactions,
       count(DISTINCT customer_eid) AS customers, count(DISTINCT location_id) AS stores,
       min(day_dt) AS first_day, max(day_dt) AS last_day, {money("sum(net_sales_amt)")} AS net_sales
FROM ({rules.CURRENT_LINES}) WHERE loyalty_redemption_id IS NOT NULL GROUP BY 1 HAVING transactions > 1
"""

BOOKING_DROP_REASONS = f"""
WITH billed AS (
    SELECT work_order_id, count(*) FILTER (service_product_id IN ({_record_ids_sql("product")})) AS services
    FROM ({rules.BILLED_ITEMS}) GROUP BY 1
), judged AS (
    SELECT appointment_id, services,
           CASE WHEN account.record_id IS NULL THEN 'no_account'
                WHEN (account.person_id IN (SELECT person_id FROM cdm_customer)) IS NOT TRUE THEN 'no_customer'
                WHEN w.work_order_id IS NULL THEN 'no_work_order'
                WHEN (w.order_id IN (SELECT order_id FROM svcs_order)) IS NOT TRUE THEN 'no_order'
                WHEN NOT EXISTS (SELECT 1 FROM svcs_order_item i WHERE i.work_order_id = w.work_order_id
                                 AND service_product_id IS NOT NULL) THEN 'no_item'
                WHEN services IS NULL THEN 'items_tied'
                WHEN services = 0 THEN 'no_product'
                WHEN (asset_id IN ({_record_ids_sql("asset")})) IS NOT TRUE THEN 'no_asset'
                ELSE 'delivered' END AS outcome
    FROM ({rules.CURRENT_APPOINTMENTS}) a
    LEFT JOIN {records("account")} account ON account.record_id = a.account_id
    LEFT JOIN svcs_work_order w ON w.work_order_id = a.work_order_id
    LEFT JOIN billed ON billed.work_order_id = w.work_order_id
)
SELECT appointment_id, outcome, if(outcome = 'delivered', services, 0) AS service_lines FROM judged
"""

RESOLVED_ITEMS = f"""
WITH counted AS (
    SELECT work_order_id, service_product_id, count(*) AS item_rows, count(*) FILTER (place = 1) AS newest_rows
    FROM (SELECT *, rank() OVER (PARTITION BY work_order_id, service_product_id
                                 ORDER BY created_date DESC NULLS LAST) AS place FROM svcs_order_item)
    WHERE work_order_id IS NOT NULL AND service_product_id IS NOT NULL GROUP BY 1, 2
)
SELECT counted.*, order_item_id, {rules.PRICE_TEXT} AS price_text, hard_delete_flag
FROM counted LEFT JOIN ({rules.BILLED_ITEMS}) USING (work_order_id, service_product_id)
"""

BOOKING_TEXT_PROFILE = rf"""
SELECT column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows,
       count(*) FILTER (cell = '') AS empty_rows, count(DISTINCT nullif(cell, '')) AS distinct_values,
       coalesce(max(length(cell)), 0)::INT AS max_length,
       count(*) FILTER (regexp_matches(cell, '[|"\r\n]')) AS special_rows
FROM (SELECT * EXCLUDE (EID, CancelledFlag, NoShowFlag, WalkInFlag, HardDeleteFlag, file_dt_tm)
      FROM ({rules.ALL_BOOKINGS})) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""

CARD_MATCHES = f"""
WITH listed AS ({rules.MEMBER_ACCOUNTS}), counted AS (
    SELECT customer_eid, loyalty_nbr,
           (SELECT count(DISTINCT internal_member_id) FROM listed
            WHERE card = loyalty_nbr AND id_type = 'LoyaltyID') AS memberships,
           count(*) OVER (PARTITION BY loyalty_nbr) AS customers_on_card
    FROM (SELECT DISTINCT customer_eid, loyalty_nbr FROM cdm_customer WHERE loyalty_nbr <> 0)
)
SELECT *, CASE WHEN memberships = 1 THEN 'matched' WHEN memberships > 1 THEN 'several_members'
               WHEN loyalty_nbr IN (SELECT card FROM listed) THEN 'other_id_type' ELSE 'no_member' END AS outcome
FROM counted
"""

STALE_MEMBERS = f"""
WITH cards AS (
    SELECT customer_eid, loyalty_nbr, update_dt_tm AS last_sent
    FROM ({rules.latest_customer_rows("update_dt_tm <= '2021-04-30 02:00:00'")}) WHERE loyalty_nbr <> 0
), links AS (
    SELECT * FROM cards JOIN cdm_customer_pet USING (customer_eid) WHERE update_dt_tm <= '2021-04-30 02:00:00'
), events AS (
    SELECT customer_eid, last_sent, 'link' AS kind, update_dt_tm AS changed FROM links
    UNION ALL SELECT customer_eid, last_sent, 'pet', p.update_dt_tm FROM links JOIN cdm_pet p USING (pet_eid)
    UNION ALL SELECT customer_eid, last_sent, 'member', standard_update_tstmp
              FROM cards JOIN ({rules.CARD_ACCOUNTS}) ON card = loyalty_nbr
)
SELECT customer_eid, last_sent, max(changed) FILTER (kind = 'link') AS link_changed,
       max(changed) FILTER (kind = 'pet') AS pet_changed, max(changed) FILTER (kind = 'member') AS member_changed
FROM events WHERE changed > last_sent AND changed <= '2021-04-30 02:00:00' GROUP BY 1, 2
"""

PET_COUNT_MISMATCHES = f"""
WITH feed AS ({rules.PET_BATCH})
SELECT * FROM (
    SELECT customer_eid, coalesce(total_pets, 0) AS total_pets,
           (SELECT count(*) FROM feed WHERE EID = c.customer_eid) AS feed_pets,
           (SELECT count(*) FROM feed WHERE EID = c.customer_eid AND ActiveFlag = 'true') AS feed_active_pets,
           (SELECT count(DISTINCT pet_eid) FROM cdm_customer_pet l WHERE l.customer_eid = c.customer_eid) AS linked_pets
    FROM (SELECT DISTINCT customer_eid FROM cdm_customer) c LEFT JOIN ({rules.PET_COUNTS}) USING (customer_eid)
) WHERE total_pets <> feed_active_pets
"""

DAILY_VOLUMES = """
WITH landed(table_name, stamp) AS (
    SELECT 'cdm_customer', update_dt_tm FROM cdm_customer
    UNION ALL SELECT 'cdm_customer_pet', update_dt_tm FROM cdm_customer_pet
    UNION ALL SELECT 'loyalty_member', standard_update_tstmp FROM loyalty_member
    UNION ALL SELECT 'svcs_appointment', svcs_update_tstmp FROM svcs_appointment
    UNION ALL SELECT 'sales_trans_sku', update_tstmp FROM sales_trans_sku
), days AS (
    SELECT table_name, day::DATE AS day, count(stamp) AS landed_rows
    FROM (SELECT table_name, unnest(range(DATE '2021-03-04', DATE '2021-05-01', INTERVAL 1 DAY)) AS day
          FROM (SELECT DISTINCT table_name FROM landed))
    LEFT JOIN (SELECT *, stamp::DATE::TIMESTAMP AS day FROM landed) USING (table_name, day) GROUP BY 1, 2
)
SELECT *, CASE WHEN landed_rows = 0 AND usual_rows > 0 THEN 'missing' WHEN 3 * landed_rows < usual_rows THEN 'low'
               WHEN landed_rows > 3 * usual_rows THEN 'high' ELSE 'usual' END AS verdict
FROM (SELECT *, (SELECT median(landed_rows) FROM days earlier
                 WHERE earlier.table_name = days.table_name AND days.day - earlier.day IN (7, 14, 21, 28)) AS usual_rows
      FROM days WHERE day >= '2021-04-01')
"""

STALE_BOOKINGS = f"""
WITH sent AS (
    SELECT DISTINCT ON (appointment_id) *, svcs_update_tstmp AS last_sent FROM svcs_appointment
    WHERE svcs_update_tstmp < '2021-05-01' ORDER BY svcs_update_tstmp DESC
), events(work_order_id, kind, happened) AS (
    SELECT work_order_id, 'item', created_date FROM svcs_work_order JOIN svcs_order_item USING (work_order_id)
    UNION ALL SELECT work_order_id, 'void', void_date_time FROM svcs_work_order JOIN svcs_order USING (order_id)
    UNION ALL SELECT work_order_id, 'invoice', created_date
              FROM svcs_work_order JOIN svcs_order USING (order_id)
              JOIN {rules.records("invoice")} ON record_id = invoice_id
)
SELECT appointment_id, last_sent, max(happened) FILTER (kind = 'item') AS item_entered,
       max(happened) FILTER (kind = 'invoice') AS invoiced, max(happened) FILTER (kind = 'void') AS voided
FROM sent JOIN events USING (work_order_id) WHERE happened > last_sent AND happened < '2021-05-01' GROUP BY 1, 2
"""

BOOKED_PETS = f"""
SELECT booked.customer_eid, booked.pet_eid, PetEID AS profile_pet_eid,
       CASE WHEN PetEID = booked.pet_eid THEN 'found' WHEN PetEID IS NOT NULL THEN 'repointed'
            WHEN pet.pet_eid IS NOT NULL THEN 'not_sent' ELSE 'unknown_pet' END AS outcome
FROM (SELECT DISTINCT EID AS customer_eid, nullif(PetEID, '')::BIGINT AS pet_eid FROM ({rules.ALL_BOOKINGS})) booked
LEFT JOIN ({rules.REGISTRATIONS}) pet ON pet.pet_eid = booked.pet_eid
LEFT JOIN ({rules.PET_BATCH}) ON EID = customer_eid AND PetName = animal_name
     AND SpeciesDescription = animal_species AND BreedDescription = animal_breed
WHERE booked.pet_eid IS NOT NULL
"""
