"""Reference SQL (DuckDB dialect) for the marketing jobs over the default period, used in tests."""

from __future__ import annotations

from feedwright.plans import sql as rules
from feedwright.plans.sql import money, month, records

_CUSTOMER_APPOINTMENTS = f"""
SELECT DISTINCT customer_eid, appointment_id, status, due_date
FROM ({rules.CURRENT_APPOINTMENTS}) JOIN {records("account")} ON record_id = account_id
JOIN cdm_customer USING (person_id)
"""

RFM_METRICS = f"""
SELECT customer_eid, (DATE '2021-05-01' - max(day_dt))::INT AS recency_days,
       count(DISTINCT sales_instance_id) AS frequency, {money("sum(net_sales_amt)")} AS monetary
FROM ({rules.CURRENT_LINES}) WHERE customer_eid IS NOT NULL AND day_dt < '2021-05-01' GROUP BY customer_eid
"""

BUYER_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
          (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
          (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM ({RFM_METRICS})
"""

CUSTOMER_OVERVIEW = f"""
SELECT customer_eid, has_card, coalesce(total_pets, 0) AS total_pets, coalesce(booked, 0) AS appointments,
       last_groomed, coalesce(bought, 0) AS transactions, {money("net")} AS net_sales, last_purchase
FROM (SELECT customer_eid, bool_or(loyalty_nbr <> 0) IS TRUE AS has_card FROM cdm_customer GROUP BY 1)
LEFT JOIN ({rules.PET_COUNTS}) USING (customer_eid)
LEFT JOIN (SELECT customer_eid, count(*) AS booked, max(due_date) FILTER ({rules.COMPLETED}) AS last_groomed
           FROM ({_CUSTOMER_APPOINTMENTS}) GROUP BY 1) USING (customer_eid)
LEFT JOIN (SELECT customer_eid, count(DISTINCT sales_instance_id) AS bought, sum(net_sales_amt) AS net,
                  max(day_dt) AS last_purchase
           FROM ({rules.CURRENT_LINES}) GROUP BY 1) USING (customer_eid)
"""

SALES_BY_TIER = f"""
SELECT {month("day_dt")} AS sale_month,
       CASE WHEN line.customer_eid IS NULL THEN 'ANONYMOUS' WHEN update_dt_tm IS NULL THEN 'UNKNOWN'
            ELSE coalesce(held, 'NONE') END AS tier,
       count(*) AS line_count, count(DISTINCT line.customer_eid) AS customers,
       {money("sum(net_sales_amt)")} AS net_sales
FROM ({rules.CURRENT_LINES}) line
ASOF LEFT JOIN (SELECT customer_eid, update_dt_tm, max({rules.upper("nullif(member_descriptor, '')")}) AS held
                FROM cdm_customer WHERE update_dt_tm IS NOT NULL GROUP BY 1, 2) version
     ON version.customer_eid = line.customer_eid AND day_dt::TIMESTAMP >= update_dt_tm
GROUP BY 1, 2
"""

COHORT_ACTIVITY = f"""
WITH cohorts AS (
    SELECT customer_eid, {month("min(enrollment_date)")} AS cohort_month
    FROM cdm_customer JOIN ({rules.CARD_ACCOUNTS}) ON card = loyalty_nbr WHERE loyalty_nbr <> 0 GROUP BY 1
)
SELECT cohort_month, {month("day_dt")} AS sale_month, cohort_size, count(DISTINCT customer_eid) AS buyers,
       buyers / cohort_size AS active_share, {money("sum(net_sales_amt)")} AS net_sales
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts)
JOIN ({rules.CURRENT_LINES}) USING (customer_eid)
WHERE day_dt >= cohort_month GROUP BY 1, 2, 3
"""

UPCOMING_BIRTHDAYS = rf"""
WITH dated AS (
    SELECT *, try_cast(left(BirthDate, 10) AS DATE) AS born FROM ({rules.PET_BATCH})
    WHERE ActiveFlag = 'true' AND regexp_matches(BirthDate, '^\d\d\d\d-\d\d-\d\d')
)
SELECT EID, PetEID, nullif(PetName, 'BLANK') AS PetName, next_birthday, (2021 - year(born))::INT AS turns
FROM dated JOIN (SELECT DATE '2021-04-30' + range::INT AS next_birthday FROM range(30))
     ON strftime(born, '%m-%d') = strftime(next_birthday, '%m-%d')
WHERE born >= '1900-01-01' AND born < '2021-04-30'
"""

GROOMING_REMINDERS = f"""
WITH visits AS (
    SELECT pet_eid, status, due_date FROM ({rules.CURRENT_APPOINTMENTS})
    JOIN svcs_work_order USING (work_order_id) JOIN {records("asset")} ON record_id = asset_id
)
SELECT DISTINCT customer_eid, pet_eid, last_groomed, (DATE '2021-05-01' - last_groomed::DATE)::INT AS days_since
FROM (SELECT pet_eid, max(due_date) AS last_groomed FROM visits
      WHERE due_date < '2021-05-01' AND {rules.COMPLETED} GROUP BY 1)
JOIN cdm_pet pet USING (pet_eid) JOIN cdm_customer_pet link USING (pet_eid)
ANTI JOIN (FROM visits WHERE due_date >= '2021-05-01' AND NOT ({rules.CANCELLED})) USING (pet_eid)
WHERE days_since BETWEEN 42 AND 180 AND pet.active_flag AND link.active_flag AND do_not_book_flag IS NOT TRUE
"""

PURCHASES_AFTER_VISITS = f"""
WITH visits AS (
    SELECT DISTINCT customer_eid, (due_date - INTERVAL 7 HOUR)::DATE AS visit_day
    FROM ({_CUSTOMER_APPOINTMENTS}) WHERE {rules.COMPLETED} AND due_date IS NOT NULL
), credited AS (
    SELECT visits.*, sales_instance_id, net_sales_amt
    FROM ({rules.CURRENT_LINES}) line
    ASOF JOIN visits ON visits.customer_eid = line.customer_eid AND day_dt >= visit_day
    WHERE day_dt - visit_day <= 2
)
SELECT customer_eid, visit_day, count(DISTINCT sales_instance_id) AS transactions,
       {money("sum(net_sales_amt)")} AS net_sales
FROM visits LEFT JOIN credited USING (customer_eid, visit_day) GROUP BY 1, 2
"""
