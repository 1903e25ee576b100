"""Reference SQL (DuckDB dialect) for the expected final state of each stream's target table, used in tests."""

from __future__ import annotations

from feedwright.plans import sql as rules
from feedwright.plans.sql import money

LATEST_TRANSACTIONS = f"""
SELECT DISTINCT * FROM ({rules.transactions("FROM sales_trans_sku")})
WHERE SKU IS NOT NULL AND TransactionHeaderId IS NOT NULL
QUALIFY UpdateDttm = max(UpdateDttm) OVER (PARTITION BY SKU, TransactionHeaderId)
"""

STORE_DAY_TOTALS = f"""
SELECT location_id, day_dt, count(*) AS line_count, count(*) FILTER (update_tstmp > load_tstmp) AS corrected_lines,
       {money("sum(net_sales_amt)")} AS net_sales, {money("sum(return_amt)")} AS returned
FROM ({rules.CURRENT_LINES}) GROUP BY 1, 2
"""

LATEST_MEMBERS = rules.loyalty_summaries(
    rules.latest_customer_rows("update_dt_tm IS NOT NULL")
)

ACTIVE_PET_COUNTS = """
SELECT customer_eid, count(DISTINCT pet_eid) AS linked_pets,
       count(DISTINCT pet_eid) FILTER (active_flag AND update_dt_tm IS NOT DISTINCT FROM newest) AS active_pets,
       max(update_dt_tm) AS last_change
FROM (SELECT *, max(update_dt_tm) OVER (PARTITION BY customer_eid, pet_eid) AS newest FROM cdm_customer_pet)
GROUP BY customer_eid
"""

LATEST_BOOKINGS = (
    f"SELECT DISTINCT * FROM ({rules.bookings(rules.CURRENT_APPOINTMENTS)})"
)

STATUS_CHANGES = """
SELECT appointment_id, changed_at,
       lag(new_status) OVER (PARTITION BY appointment_id ORDER BY changed_at) AS old_status, new_status
FROM (SELECT DISTINCT appointment_id, svcs_update_tstmp AS changed_at, coalesce(upper(status), '') AS new_status
      FROM svcs_appointment)
QUALIFY old_status IS DISTINCT FROM new_status
"""

BOOKING_VALUES = f"""
WITH items AS (
    SELECT DISTINCT ON (work_order_id, service_product_id) * FROM svcs_order_item
    WHERE service_product_id IS NOT NULL ORDER BY created_date DESC NULLS LAST, order_item_id DESC
)
SELECT appointment_id, work_order_id, status, count(order_item_id) AS service_lines,
       sum(coalesce(total_price, quantity * unit_price::DECIMAL(24,3), 0))::DECIMAL(33,3) AS booked_value
FROM ({rules.CURRENT_APPOINTMENTS}) LEFT JOIN (FROM items WHERE hard_delete_flag IS NOT TRUE) USING (work_order_id)
GROUP BY 1, 2, 3
"""
