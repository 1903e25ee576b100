"""Reference implementations of the feed rules in DuckDB SQL, used as building blocks for testing the jobs."""

from __future__ import annotations

CURRENT_LINES = """
SELECT DISTINCT * FROM sales_trans_sku
WHERE sales_instance_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY update_tstmp = max(update_tstmp) OVER (PARTITION BY sales_instance_id, product_id)
"""

CURRENT_APPOINTMENTS = """
SELECT DISTINCT * FROM svcs_appointment
QUALIFY svcs_update_tstmp = max(svcs_update_tstmp) OVER (PARTITION BY appointment_id)
"""

BILLED_ITEMS = """
SELECT * FROM svcs_order_item i
WHERE (SELECT count(*) FROM svcs_order_item rival
       WHERE rival.work_order_id = i.work_order_id AND rival.service_product_id = i.service_product_id
         AND (rival.created_date >= i.created_date OR i.created_date IS NULL)) = 1
"""

MEMBER_ACCOUNTS = """
SELECT * EXCLUDE (account), account.member_account_id AS member_account_id,
       account.id_type_external_reference AS id_type,
       CASE WHEN regexp_full_match(account.member_account_id, '[0-9]+')
            THEN try_cast(account.member_account_id AS BIGINT) END AS card
FROM (SELECT * EXCLUDE (accounts), unnest(accounts) AS account FROM loyalty_member)
"""

CARD_ACCOUNTS = f"SELECT * FROM ({MEMBER_ACCOUNTS}) WHERE id_type = 'LoyaltyID'"

LATEST_RANKING = """
list_filter(rankings, lambda r: r IS NOT NULL AND r.ranking_set_level_join_date IS NOT DISTINCT FROM
            list_max(list_transform(rankings, lambda s: s.ranking_set_level_join_date)))[1]
"""

# Code mappings and flags for the booking feed.
CHANNEL = """
CASE upper(creation_channel) WHEN 'STORE' THEN 'IN-STORE' WHEN 'IN-STORE' THEN 'IN-STORE'
     WHEN 'ONLINE' THEN 'DIGITAL' WHEN 'ONLINE MOBILE' THEN 'DIGITAL' WHEN 'SRC' THEN 'SRC' ELSE 'OTHER' END
"""
PRIMARY_FLAG = (
    "CASE class_id WHEN 811 THEN '0' WHEN 812 THEN '1' WHEN 813 THEN '1' ELSE '' END"
)
COMPLETED = "(upper(status) = 'COMPLETED') IS TRUE"
CANCELLED = "(upper(status) = 'CANCELED') IS TRUE"
NO_SHOW = (
    "(upper(status) = 'CANCELED' OR upper(cancellation_reason) = 'NO-SHOW') IS TRUE"
)
WALK_IN = "(date_trunc('second', sched_start_time) - date_trunc('second', created_date) < INTERVAL 300 SECOND) IS TRUE"

# Apply half-even rounding to integer mills (thousandths), because DuckDB only supports it for floating-point types.
_PRICE = "coalesce(total_price, quantity * unit_price::DECIMAL(24,3))"
_MILLS = f"(abs({_PRICE}) * 1000)::HUGEINT"
_CENTS = f"(({_MILLS} + 4 + {_MILLS} // 10 % 2) // 10)::BIGINT"
PRICE_TEXT = f"if({_PRICE} < 0, '-', '') || format('{{:,}}.{{:02d}}', {_CENTS} // 100, {_CENTS} % 100)"


def text(expr: str) -> str:
    return f"coalesce(({expr})::VARCHAR, '')"


def collapse_whitespace(expr: str) -> str:
    return text(rf"regexp_replace({expr}, '[\s\x0B]+', ' ', 'g')")


def upper(expr: str) -> str:
    """Uppercase ``expr``, expanding the sharp s first because DuckDB's case mapping is one-to-one."""
    return f"upper(replace({expr}, 'ß', 'ss'))"


def format_timestamp(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"


def format_store_time(expr: str) -> str:
    return text(format_timestamp(f"{expr} - INTERVAL 7 HOUR"))


def trim_to_null(expr: str) -> str:
    return (
        rf"nullif(regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')"
    )


def money(expr: str) -> str:
    return f"coalesce({expr}, 0)::DECIMAL(22,2)"


def month(expr: str) -> str:
    return f"date_trunc('month', {expr})::DATE"


def records(record_type: str) -> str:
    return f"(SELECT * FROM svcs_lookup WHERE record_type = '{record_type}')"


REGISTRATIONS = f"""
SELECT * EXCLUDE (active_flag, update_dt_tm), active_flag AS pet_active, update_dt_tm AS pet_updated,
       CASE WHEN regexp_matches(pet_name, '[a-zA-Z0-9]')
            THEN {upper("regexp_replace(pet_name, '[^a-zA-Z0-9] ', '', 'g')")} ELSE 'BLANK' END AS animal_name,
       {text("species")} AS animal_species, {collapse_whitespace("breed_description")} AS animal_breed
FROM cdm_pet
"""

PET_COUNTS = f"""
SELECT customer_eid, count(DISTINCT (animal_name, animal_species, animal_breed)) AS total_pets
FROM cdm_customer_pet JOIN ({REGISTRATIONS}) USING (pet_eid) WHERE active_flag GROUP BY customer_eid
"""


def eligible_links(run_time: str) -> str:
    return f"""
    SELECT * FROM cdm_customer_pet link JOIN ({REGISTRATIONS}) USING (pet_eid)
    WHERE EXISTS (SELECT 1 FROM cdm_customer c WHERE c.customer_eid = link.customer_eid
                  AND (c.update_dt_tm = '{run_time}' OR least(pet_updated, link.update_dt_tm) <= '{run_time}'))
    """


def pet_batch(run_time: str) -> str:
    return f"""
    SELECT DISTINCT ON (customer_eid, animal_name, animal_species, animal_breed)
           customer_eid AS EID, pet_eid AS PetEID, {text("active_flag AND pet_active")} AS ActiveFlag,
           animal_name AS PetName, {text("nullif(birth_date, '0001-01-01 00:00:00')")} AS BirthDate,
           animal_species AS SpeciesDescription, {text("species_is_first_party")} AS SpeciesIsFirstParty,
           animal_breed AS BreedDescription, {text("breed_is_aggressive")} AS BreedIsAgressive,
           {text("mixed_breed_flag")} AS MixedBreedFlag, {text("gender")} AS Gender,
           {collapse_whitespace("color_desc")} AS ColorDescription, {collapse_whitespace("pet_markings")} AS Markings,
           {text("weight")} AS Weight, {text("child_flag")} AS ChildFlag,
           {text("spayed_neutered_flag")} AS SpayedNeuteredFlag, {text("adoption_flag")} AS AdoptionFlag,
           '' AS AdoptionDate, {collapse_whitespace("service_restrictions")} AS ServiceRestrictions,
           {collapse_whitespace("medical_conditions")} AS MedicalConditions, {text("do_not_book_flag")} AS DoNotBookFlag,
           lower(do_not_book_reason) AS DoNotBookReason,
           '{run_time}' AS CreateDttm, '{run_time}' AS UpdateDttm, '{run_time}' AS file_dt_tm
    FROM ({eligible_links(run_time)})
    ORDER BY pet_updated NULLS FIRST, pet_eid DESC, ActiveFlag DESC
    """


def latest_memberships(key: str) -> str:
    return f"""
    SELECT DISTINCT ON ({key}) *, {LATEST_RANKING} AS ranking FROM ({CARD_ACCOUNTS}) WHERE {key} IS NOT NULL
    ORDER BY standard_update_tstmp DESC, internal_member_id DESC
    """


def latest_customer_rows(condition: str) -> str:
    return f"""
    SELECT * FROM cdm_customer WHERE {condition}
    QUALIFY update_dt_tm = max(update_dt_tm) OVER (PARTITION BY customer_eid)
    """


def loyalty_summaries(customers_query: str) -> str:
    return f"""
    SELECT customer_eid AS EID, loyalty_nbr AS LoyaltyNbr, profile_complete_flag IS TRUE AS ProfileCompletionFlag,
           {text("enrollment_country")} AS CountryOfEnrollment, {format_timestamp("enrollment_date")} AS EnrollmentDttm,
           {text("enrollment_location")} AS StoreOfEnrollment, coalesce(total_pets, 0) AS TotalPets,
           registration_channel AS RegistrationChannel, member_descriptor AS MemberDescriptor,
           ranking.ranking_set AS RankingSet, ranking.ranking_set_level AS RankingSetLevel,
           {format_timestamp("ranking.ranking_set_level_join_date")} AS RankingSetLevelJoinDate,
           {format_timestamp("ranking.ranking_member_descriptor_expiration_date")} AS RankingMemberDescriptorExpirationDate,
           {format_timestamp("update_dt_tm")} AS file_dt_tm
    FROM (SELECT DISTINCT * EXCLUDE (person_id) FROM ({customers_query}) WHERE loyalty_nbr <> 0)
    JOIN ({latest_memberships("card")}) ON card = loyalty_nbr
    LEFT JOIN ({PET_COUNTS}) USING (customer_eid)
    """


def loyalty_batch(run_time: str) -> str:
    return loyalty_summaries(
        f"SELECT * FROM cdm_customer WHERE update_dt_tm = '{run_time}'"
    )


def full_loyalty_batch(as_of: str) -> str:
    customers_query = latest_customer_rows(f"update_dt_tm <= '{as_of}'")
    return f"SELECT * REPLACE ('{as_of}' AS file_dt_tm) FROM ({loyalty_summaries(customers_query)})"


def bookings(appointments_query: str) -> str:
    return f"""
    SELECT customer_eid AS EID, 'PRISM' AS ServicesSourceCD, appointment_id AS ServicesAppointmentId,
           {text("work_order_number")} AS AppointmentNbr, {text("appointment_number")} AS ServicesBookingNbr,
           {text("invoice.invoice_number")} AS POSInvoiceId,
           {format_store_time("invoice.created_date")} AS InvoiceCreateDttm,
           order_id AS ServicesOrderId, {text("order_number")} AS WebOrderNbr,
           {text("redemption_id")} AS ServicesRedemptionId, {text("store_number")} AS StoreNbr,
           {format_store_time("due_date")} AS AppointmentDttm, {text("status")} AS AppointmentStatus,
           'PSVC_' || status AS SourceStatus, {CHANNEL} AS AppointmentChannel,
           {text("void_reason")} AS OrderVoidReason, {format_store_time("void_date_time")} AS OrderVoidDttm,
           'Grooming' AS ServicesCategory, {text("asset.pet_eid")} AS PetEID,
           {text("product.stock_keeping_unit")} AS SKU, sku_desc AS SKUDesc, {PRIMARY_FLAG} AS PrimaryFlag,
           ({CANCELLED})::INT AS CancelledFlag, ({NO_SHOW})::INT AS NoShowFlag, '0' AS RebookFlag,
           walk_in::INT AS WalkInFlag, {PRICE_TEXT} AS TotalPrice, {text("quantity")} AS Quantity,
           staff_first_name || ' ' || staff_last_name AS AssignedEmployeeName,
           {text("groomer.resource_name")} AS RequestedEmployeeName,
           {format_store_time("appointment.created_date")} AS AppointmentCreateDttm,
           {format_store_time("last_modified_date")} AS AppointmentUpdateDttm, hard_delete_flag AS HardDeleteFlag
    FROM (SELECT *, {WALK_IN} AS walk_in FROM ({appointments_query})) appointment
    JOIN svcs_work_order USING (work_order_id)
    JOIN svcs_order USING (order_id)
    JOIN ({BILLED_ITEMS}) USING (work_order_id)
    JOIN {records("product")} product ON product.record_id = service_product_id
    JOIN {records("asset")} asset ON asset.record_id = asset_id
    JOIN {records("account")} account ON account.record_id = account_id
    JOIN cdm_customer ON cdm_customer.person_id = account.person_id
    LEFT JOIN {records("invoice")} invoice ON invoice.record_id = invoice_id
    LEFT JOIN {records("resource")} groomer ON groomer.record_id = resource_id
    LEFT JOIN sku_master ON sku_nbr = product.stock_keeping_unit
    """


def booking_batch(start: str, end: str) -> str:
    appointments_query = f"SELECT * FROM svcs_appointment WHERE svcs_update_tstmp >= '{start}' AND svcs_update_tstmp < '{end}'"
    return f"SELECT *, '{end}' AS file_dt_tm FROM ({bookings(appointments_query)})"


def sales_slice(start: str, end: str) -> str:
    return f"""
    SELECT * FROM sales_trans_sku
    WHERE sales_instance_id IS NOT NULL AND DATE '{end}' - day_dt <= 90
      AND update_tstmp >= '{start}' AND update_tstmp < '{end}'
    """


# The transaction feed's column names, in the consumer's order and spelling.
TRANSACTION_COLUMNS = """
sales_instance_id AS TransactionHeaderId, day_dt AS TransactionDttm, customer_eid AS EID,
sku_nbr AS SKU, site_nbr AS StoreNbr, loyalty_redemption_id AS LoyaltyRedemptionId,
sales_amt AS SalesAmount, sales_qty AS SalesQuantity,
return_amt AS ReturnAmount, return_qty AS ReturnQuantity,
discount_amt AS DiscountAmount, discount_qty AS DiscountQuantity,
discount_return_amt AS DiscountReturnAmount, discount_return_qty AS DiscountReturnQuantity,
clearance_amt AS ClearenceAmount, clearance_qty AS ClearenceQuantity,
clearance_return_amt AS ClearenceReturnAmount, clearance_return_qty AS ClearenceReturnQuantity,
pos_coupon_amt AS CouponAmount, pos_coupon_qty AS CouponQuantity,
net_sales_amt AS NetSalesAmount, net_margin_amt AS NetMarginAmount,
exch_rate_pct AS ExchangeRatePCT, load_tstmp AS CreateDttm, update_tstmp AS UpdateDttm
"""


def transactions(lines: str) -> str:
    return f"""
    SELECT {TRANSACTION_COLUMNS}
    FROM ({lines}) JOIN sku_master USING (product_id) JOIN site_master USING (location_id)
    """


def transaction_batch(start: str, end: str, time_of_day: str = "00:00:00") -> str:
    return f"SELECT *, '{end} {time_of_day}' AS file_dt_tm FROM ({transactions(sales_slice(start, end))})"


def apply_upserts(keys: str, target: str, *batches: str) -> str:
    """Build a query for the result of upserting each batch into ``target`` in order; ``keys`` is comma-separated."""
    join_condition = " AND ".join(f"t.{key} = b.{key}" for key in keys.split(", "))
    for batch in batches:
        target = f"""
        WITH stored AS MATERIALIZED ({target}), incoming AS MATERIALIZED ({batch}),
             lone AS (SELECT * FROM incoming QUALIFY count(*) OVER (PARTITION BY {keys}) = 1)
        SELECT t.* FROM stored t WHERE NOT EXISTS (SELECT 1 FROM lone b WHERE {join_condition})
        UNION ALL SELECT b.* FROM stored t JOIN lone b ON {join_condition}
        UNION ALL SELECT b.* FROM incoming b WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE {join_condition})
        """
    return target


LOYALTY_BATCH = loyalty_batch("2021-04-30 02:00:00")
PET_BATCH = pet_batch("2021-04-30 02:00:00")
EARLIER_PET_BATCH = pet_batch("2021-04-23 02:00:00")
BOOKING_BATCH = booking_batch("2021-03-29 15:00:01", "2021-05-01 00:00:00")
ALL_BOOKINGS = booking_batch("2019-01-01 00:00:00", "2021-05-01 00:00:00")
FEBRUARY_TRANSACTIONS = transaction_batch("2021-02-01", "2021-03-01")
MARCH_TRANSACTIONS = transaction_batch("2021-03-01", "2021-04-01")
APRIL_TRANSACTIONS = transaction_batch("2021-04-01", "2021-05-01")
