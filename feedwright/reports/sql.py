"""Reference SQL (DuckDB dialect) that tests use to compute each report's expected output for the default period."""

from __future__ import annotations

from feedwright.plans import sql as rules
from feedwright.plans.sql import money, month, records

DAILY_STORE_SALES = f"""
WITH days AS (
    SELECT location_id, day_dt, site_nbr, count(DISTINCT sales_instance_id) AS transactions,
           {money("sum(sales_amt)")} AS gross_sales, {money("sum(return_amt)")} AS returned,
           {money("sum(net_sales_amt)")} AS net_sales, {money("sum(net_margin_amt)")} AS net_margin,
           {money("round(sum(net_sales_amt::DECIMAL(22,2) * coalesce(exch_rate_pct, 1.0)), 2)")} AS net_sales_home
    FROM ({rules.CURRENT_LINES}) JOIN site_master USING (location_id) GROUP BY 1, 2, 3
)
SELECT *, (SELECT {money("sum(net_sales)")} FROM days recent WHERE recent.location_id = days.location_id
           AND days.day_dt - recent.day_dt BETWEEN 0 AND 6) AS net_sales_7d
FROM days
"""

BEST_SELLING_SKUS = f"""
SELECT location_id, sale_month,
       (row_number() OVER (PARTITION BY location_id, sale_month ORDER BY net_sales DESC, sku_nbr))::INT AS position,
       sku_nbr, net_sales, net_units
FROM (SELECT location_id, {month("day_dt")} AS sale_month, sku_nbr, {money("sum(net_sales_amt)")} AS net_sales,
             (coalesce(sum(sales_qty), 0) - coalesce(sum(return_qty), 0))::BIGINT AS net_units
      FROM ({rules.CURRENT_LINES}) JOIN site_master USING (location_id) JOIN sku_master USING (product_id)
      WHERE sku_nbr IS NOT NULL GROUP BY 1, 2, 3)
QUALIFY position <= 10
"""

PRODUCTS_SOLD_TOGETHER = f"""
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT sales_instance_id, product_id FROM ({rules.CURRENT_LINES}) WHERE sales_qty > 0)
)
SELECT one.product_id, other.product_id AS other_product_id, count(*) AS pair_baskets,
       count(*) / one.support AS confidence,
       count(*) / one.support * (SELECT count(DISTINCT sales_instance_id) FROM entries) / other.support AS lift
FROM entries one JOIN entries other USING (sales_instance_id) WHERE one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id, one.support, other.support HAVING count(*) >= 3
"""

EXACT_REACH = f"""
SELECT location_id, {month("day_dt")} AS sale_month, count(*) AS source_rows, count(DISTINCT customer_eid) AS customers
FROM sales_trans_sku WHERE customer_eid IS NOT NULL AND location_id IS NOT NULL GROUP BY CUBE (1, 2)
"""

SORTED_LAGS = f"""
SELECT {month("update_tstmp")} AS update_month, if(update_tstmp > load_tstmp, 'correction', 'first_load') AS kind,
       list_sort(list(date_diff('second', day_dt::TIMESTAMP, date_trunc('second', update_tstmp)))) AS lags
FROM sales_trans_sku GROUP BY 1, 2
"""

HEAVY_HITTERS = """
SELECT column_name, key_value, count(*) AS estimated_rows, (SELECT count(*) FROM sales_trans_sku) AS total_rows
FROM sales_trans_sku UNPIVOT (key_value FOR column_name IN (customer_eid, product_id, location_id))
GROUP BY 1, 2 HAVING count(*) * 200 >= (SELECT count(*) FROM sales_trans_sku)
"""

APPOINTMENT_CHANGES = """
WITH earlier AS (
    SELECT DISTINCT ON (appointment_id) * FROM svcs_appointment
    WHERE svcs_update_tstmp < '2021-03-29 15:00:01' ORDER BY svcs_update_tstmp DESC
), recent AS (
    SELECT DISTINCT ON (appointment_id) *,
           count(DISTINCT svcs_update_tstmp) OVER (PARTITION BY appointment_id) AS versions
    FROM svcs_appointment WHERE svcs_update_tstmp >= '2021-03-29 15:00:01' AND svcs_update_tstmp < '2021-05-01'
    ORDER BY svcs_update_tstmp DESC
)
SELECT appointment_id,
       CASE WHEN o.svcs_update_tstmp IS NULL THEN 'insert'
            WHEN upper(o.status) IS DISTINCT FROM upper(n.status) OR o.due_date IS DISTINCT FROM n.due_date
            THEN 'update' ELSE 'touch' END AS change,
       o.status AS old_status, n.status AS new_status, o.due_date AS old_due_date, n.due_date AS new_due_date, versions
FROM recent n LEFT JOIN earlier o USING (appointment_id)
"""

BOOKING_RATES = f"""
SELECT coalesce(store_number, '') AS store_number, {month("due_date - INTERVAL 7 HOUR")} AS due_month,
       {rules.CHANNEL} AS channel, count(*) AS appointments, count(*) FILTER ({rules.CANCELLED}) AS cancelled,
       count(*) FILTER ({rules.NO_SHOW}) AS no_shows, count(*) FILTER ({rules.WALK_IN}) AS walk_ins,
       no_shows / appointments AS no_show_rate
FROM ({rules.CURRENT_APPOINTMENTS}) JOIN svcs_work_order USING (work_order_id) JOIN svcs_order USING (order_id)
WHERE due_date IS NOT NULL GROUP BY 1, 2, 3
"""

REBOOKINGS = f"""
WITH visits AS (
    SELECT * FROM ({rules.CURRENT_APPOINTMENTS}) JOIN svcs_work_order USING (work_order_id)
    WHERE due_date IS NOT NULL AND asset_id IS NOT NULL
)
SELECT v.appointment_id, v.asset_id, v.due_date, min(f.due_date) AS next_due_date,
       (bool_or(f.created_date < v.due_date + INTERVAL 24 HOUR) IS TRUE)::INT AS rebook_flag
FROM (FROM visits WHERE {rules.COMPLETED}) v
LEFT JOIN (FROM visits WHERE NOT ({rules.CANCELLED})) f ON f.asset_id = v.asset_id AND f.due_date > v.due_date
GROUP BY 1, 2, 3
"""

ATTACH_RATES = f"""
WITH sold AS (
    SELECT work_order_id, sku_nbr, class_id FROM ({rules.BILLED_ITEMS})
    JOIN {records("product")} ON record_id = service_product_id JOIN sku_master ON sku_nbr = stock_keeping_unit
    WHERE hard_delete_flag IS NOT TRUE
), mains AS (
    SELECT *, count(DISTINCT work_order_id) OVER (PARTITION BY sku_nbr) AS main_work_orders
    FROM sold WHERE class_id IN (812, 813)
)
SELECT mains.sku_nbr AS main_sku, sold.sku_nbr AS addon_sku, count(DISTINCT work_order_id) AS work_orders,
       main_work_orders, work_orders / main_work_orders AS attach_rate
FROM mains JOIN sold USING (work_order_id) WHERE sold.class_id = 811 AND sold.sku_nbr <> mains.sku_nbr
GROUP BY 1, 2, 4
"""
