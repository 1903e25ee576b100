"""Reference SQL (DuckDB dialect) used by the tests to compute expected load results for the default period."""

from __future__ import annotations

from feedwright.plans import sql as rules
from feedwright.plans.sql import trim_to_null, money, apply_upserts

_BOOKING_KEYS = "ServicesAppointmentId, EID, PetEID, SKU"
_TRANSACTION_KEYS = "SKU, TransactionHeaderId"
_CATCH_UP_DATES = ("2021-04-29", "2021-04-30", "2021-05-01", "2021-05-02", "2021-05-03")

ALL_MEMBERS = rules.full_loyalty_batch("2021-04-30 02:00:00")

MEMBERS_AFTER_CATCH_UP = apply_upserts(
    "EID",
    *(rules.loyalty_batch(f"{run_date} 02:00:00") for run_date in _CATCH_UP_DATES),
)

PETS_AFTER_RELOAD = apply_upserts(
    "EID, PetEID", rules.EARLIER_PET_BATCH, rules.PET_BATCH
)

PET_FEED_ROUND_TRIP = f"""
SELECT EID, PetEID, {trim_to_null("COLUMNS(* EXCLUDE (EID, PetEID, file_dt_tm))")} FROM ({rules.PET_BATCH})
"""

PET_PROFILE_CHANGES = f"""
WITH was AS (SELECT * EXCLUDE (CreateDttm, UpdateDttm, file_dt_tm) FROM ({rules.EARLIER_PET_BATCH})),
     now AS (SELECT * EXCLUDE (CreateDttm, UpdateDttm, file_dt_tm) FROM ({rules.PET_BATCH}))
SELECT EID, PetEID,
       CASE WHEN o.EID IS NULL THEN 'insert' WHEN n.EID IS NULL THEN 'delete' ELSE 'update' END AS change,
       coalesce(n.PetName, o.PetName) AS PetName, o.ActiveFlag AS old_active_flag, n.ActiveFlag AS new_active_flag
FROM (FROM was EXCEPT FROM now) o FULL JOIN (FROM now EXCEPT FROM was) n USING (EID, PetEID)
"""

BOOKINGS_AFTER_HISTORY = apply_upserts(
    _BOOKING_KEYS,
    rules.booking_batch("2019-01-01 00:00:00", "2021-03-29 15:00:01"),
    rules.BOOKING_BATCH,
)

HARD_DELETES_PER_STORE = f"""
SELECT StoreNbr, count(*) AS rows_before, count(*) FILTER (gone) AS rows_deleted,
       count(*) FILTER (NOT gone) AS rows_after, count(DISTINCT ({_BOOKING_KEYS})) FILTER (gone) AS keys_deleted
FROM (SELECT *, bool_and(HardDeleteFlag IS TRUE) OVER (PARTITION BY {_BOOKING_KEYS}) AS gone
      FROM ({rules.ALL_BOOKINGS}))
GROUP BY StoreNbr
"""

LOADED_TRANSACTIONS = rules.transaction_batch("2021-04-01", "2021-05-01", "06:00:00")

TRANSACTIONS_AFTER_CATCH_UP = apply_upserts(
    _TRANSACTION_KEYS,
    rules.FEBRUARY_TRANSACTIONS,
    rules.MARCH_TRANSACTIONS,
    rules.APRIL_TRANSACTIONS,
)

TRANSACTION_RUN_STATS = f"""
WITH sent AS (
    SELECT file_dt_tm,
           SKU IS NOT NULL AND file_dt_tm > min(file_dt_tm) OVER (PARTITION BY {_TRANSACTION_KEYS}) AS known,
           count(*) OVER (PARTITION BY {_TRANSACTION_KEYS}, file_dt_tm) AS rivals
    FROM ({rules.MARCH_TRANSACTIONS} UNION ALL {rules.APRIL_TRANSACTIONS})
), kept AS (
    SELECT file_dt_tm, count(*) AS kept_rows, sum(NetSalesAmount) AS kept_sales
    FROM ({apply_upserts(_TRANSACTION_KEYS, rules.MARCH_TRANSACTIONS, rules.APRIL_TRANSACTIONS)}) GROUP BY file_dt_tm
)
SELECT file_dt_tm AS run_stamp, count(*) AS batch_rows, count(*) FILTER (NOT known) AS inserted_rows,
       count(*) FILTER (known AND rivals = 1) AS updated_rows, count(*) FILTER (known AND rivals > 1) AS rejected_rows,
       count(*) AS feed_rows, coalesce(max(kept_rows), 0) AS target_rows, {money("max(kept_sales)")} AS target_net_sales
FROM sent LEFT JOIN kept USING (file_dt_tm) GROUP BY file_dt_tm
"""

STAGED_SALES = rules.sales_slice("2021-04-01", "2021-05-01")

CONSOLIDATED_TRANSACTIONS = f"""
SELECT SKU, TransactionHeaderId, min(TransactionDttm) AS TransactionDttm, min(EID) AS EID, count(*) AS line_rows,
       coalesce(sum(SalesQuantity), 0)::BIGINT AS SalesQuantity,
       coalesce(sum(ReturnQuantity), 0)::BIGINT AS ReturnQuantity,
       {money("sum(SalesAmount)")} AS SalesAmount, {money("sum(ReturnAmount)")} AS ReturnAmount,
       {money("sum(DiscountAmount)")} AS DiscountAmount, {money("sum(NetSalesAmount)")} AS NetSalesAmount,
       {money("sum(NetMarginAmount)")} AS NetMarginAmount, max(UpdateDttm) AS UpdateDttm
FROM (SELECT * FROM ({rules.MARCH_TRANSACTIONS} UNION {rules.APRIL_TRANSACTIONS}) WHERE SKU IS NOT NULL
      QUALIFY UpdateDttm = max(UpdateDttm) OVER (PARTITION BY {_TRANSACTION_KEYS}))
GROUP BY {_TRANSACTION_KEYS}
"""

NIGHTLY_DELIVERIES = " UNION ALL ".join(
    f"""
    SELECT '{job}' AS job, 'qa_apps.{table}' AS target_table, '{feed_folder}' AS feed_folder,
           if(count(*) > 0, 'loaded', 'Zero Records') AS status,
           count(*) AS target_rows, count(*) AS feed_rows, count(DISTINCT EID) AS customers
    FROM ({batch_sql})
    """
    for job, table, feed_folder, batch_sql in (
        (
            "loyalty_summary_load",
            "crm_loyalty_summary",
            "Loyalty_Summary_20210430020000",
            rules.LOYALTY_BATCH,
        ),
        ("pet_profile_load", "crm_pet", "Pet_20210430020000", rules.PET_BATCH),
        (
            "service_booking_load",
            "crm_service_booking",
            "Service_Booking_20210501000000",
            rules.BOOKING_BATCH,
        ),
        (
            "transaction_details_load",
            "crm_transaction_details",
            "Transaction_Details_20210501060000",
            LOADED_TRANSACTIONS,
        ),
    )
)

EXPORT_TOTALS = f"""
SELECT count(*) AS total_rows, count(DISTINCT TransactionHeaderId) AS transactions,
       {money("sum(NetSalesAmount)")} AS net_sales
FROM ({rules.APRIL_TRANSACTIONS})
"""


def _repair_report_sql(
    keys: str, target_sql: str, snapshot_sql: str, join_type: str
) -> str:
    return f"""
    WITH have AS MATERIALIZED (SELECT * EXCLUDE (file_dt_tm) FROM ({target_sql})), want AS MATERIALIZED ({snapshot_sql})
    SELECT {keys}, coalesce(stored_rows, 0) AS stored_rows, coalesce(current_rows, 0) AS current_rows
    FROM (FROM (SELECT {keys}, count(*) AS current_rows FROM want GROUP BY ALL)
          {join_type} JOIN (SELECT {keys}, count(*) AS stored_rows FROM have GROUP BY ALL) USING ({keys}))
    SEMI JOIN ((FROM have EXCEPT ALL FROM want) UNION ALL (FROM want EXCEPT ALL FROM have)) USING ({keys})
    """


_LINES_OF_CHANGED_TRANSACTIONS = """
SELECT DISTINCT * FROM sales_trans_sku WHERE update_tstmp < '2021-05-01' AND sales_instance_id IS NOT NULL
QUALIFY update_tstmp = max(update_tstmp) OVER (PARTITION BY sales_instance_id, product_id)
    AND max(update_tstmp) OVER (PARTITION BY sales_instance_id) >= '2021-03-01'
"""

CURRENT_TRANSACTIONS = f"SELECT * FROM ({rules.transactions(_LINES_OF_CHANGED_TRANSACTIONS)}) WHERE SKU IS NOT NULL"

REPAIRED_TRANSACTIONS = _repair_report_sql(
    _TRANSACTION_KEYS,
    apply_upserts(
        _TRANSACTION_KEYS, rules.MARCH_TRANSACTIONS, rules.APRIL_TRANSACTIONS
    ),
    CURRENT_TRANSACTIONS,
    "LEFT",
)

REPAIRED_MEMBERS = _repair_report_sql(
    "EID",
    MEMBERS_AFTER_CATCH_UP,
    f"SELECT * EXCLUDE (file_dt_tm) FROM ({rules.full_loyalty_batch('2021-05-03 02:00:00')})",
    "FULL",
)

TRANSACTION_FEED_TEXT = f"""
SELECT {trim_to_null("COLUMNS(* EXCLUDE (CreateDttm, UpdateDttm, file_dt_tm))::VARCHAR")},
       strftime(COLUMNS(['CreateDttm', 'UpdateDttm']), '%Y-%m-%dT%H:%M:%S.%gZ')
FROM ({LOADED_TRANSACTIONS})
"""

ERASED_ROWS_PER_CUSTOMER = " UNION ALL ".join(
    f"""
    SELECT '{job}' AS job, EID, count(*) AS rows_before, count(*) FILTER (customer_eid IS NULL) AS rows_after,
           count(DISTINCT row({keys})) FILTER (customer_eid IS NOT NULL) AS keys_sent
    FROM ({batch_sql})
    LEFT JOIN (SELECT DISTINCT customer_eid FROM erasure_request WHERE requested_at < '2021-05-02')
    ON EID = customer_eid GROUP BY EID
    """
    for job, keys, batch_sql in (
        ("loyalty_summary_load", "EID", rules.LOYALTY_BATCH),
        ("pet_profile_load", "PetEID", rules.PET_BATCH),
        ("service_booking_load", _BOOKING_KEYS, rules.BOOKING_BATCH),
        ("transaction_details_load", _TRANSACTION_KEYS, LOADED_TRANSACTIONS),
    )
)

_STAGED_MARCH = f"SELECT customer_eid AS EID, '' AS file_dt_tm FROM ({rules.sales_slice('2021-03-01', '2021-04-01')})"

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, file_dt_tm, count(*) AS stored_rows, count(DISTINCT EID) AS customers
    FROM ({table_sql}) GROUP BY file_dt_tm
    """
    for table_name, table_sql in (
        ("qa_apps.crm_loyalty_summary", MEMBERS_AFTER_CATCH_UP),
        ("qa_apps.crm_pet", PETS_AFTER_RELOAD),
        ("qa_apps.crm_service_booking", BOOKINGS_AFTER_HISTORY),
        ("qa_apps.crm_transaction_details", TRANSACTIONS_AFTER_CATCH_UP),
        (
            "apps.crm_transaction_details",
            rules.transaction_batch("2021-03-01", "2021-04-01", "06:00:00"),
        ),
        ("work.sales_trans_sku_subset", _STAGED_MARCH),
    )
)
