"""Reference SQL (DuckDB dialect) for the models' populations and ground-truth labels, used in tests."""

from __future__ import annotations

from feedwright.plans import sql as rules

NO_SHOW_OUTCOMES = f"""
SELECT appointment_id, ({rules.NO_SHOW})::INT AS no_show
FROM ({rules.CURRENT_APPOINTMENTS}) LEFT JOIN svcs_work_order USING (work_order_id)
WHERE due_date >= '2021-03-01' AND due_date < '2021-05-01'
"""

LAPSE_OUTCOMES = f"""
SELECT customer_eid, (NOT bool_or(day_dt BETWEEN '2021-03-01' AND '2021-04-29'))::INT AS lapsed
FROM ({rules.CURRENT_LINES}) WHERE customer_eid IS NOT NULL GROUP BY 1 HAVING min(day_dt) < '2021-03-01'
"""

FIRST_PURCHASES = f"""
SELECT customer_eid, product_id, min(day_dt) < '2021-04-01' AS earlier
FROM ({rules.CURRENT_LINES}) WHERE customer_eid IS NOT NULL AND sales_qty > 0 GROUP BY 1, 2
"""
