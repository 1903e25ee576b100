"""Test audits, marketing jobs and reports against hand-calculated results for a small synthetic store."""

from datetime import date
from decimal import Decimal

import pytest

from feedwright.audits import bookings, loyalty, sources, transactions
from feedwright.marketing import attribution, audiences, buyers
from feedwright.reports import grooming, sales
from tests.support import assert_same_rows, parse_timestamp, make_sources


def make_timestamp(text):
    return parse_timestamp(f"2021-{text}")


def make_date(text):
    return date.fromisoformat(f"2021-{text}")


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_sales_line(
    transaction_id,
    product_id,
    sale_date,
    customer_id,
    net_amount,
    loaded=None,
    corrected=None,
    **overrides,
):
    keys = {
        "sales_instance_id": transaction_id,
        "product_id": product_id,
        "location_id": 1,
        "customer_eid": customer_id,
    }
    timestamps = {
        "load_tstmp": make_timestamp(loaded or sale_date),
        "update_tstmp": make_timestamp(corrected or loaded or sale_date),
    }
    return (
        keys
        | timestamps
        | {
            "day_dt": make_date(sale_date),
            "sales_qty": 1,
            "net_sales_amt": Decimal(net_amount),
        }
        | overrides
    )


NEW_YEAR = make_timestamp("01-01 02:00")
FIRST_VISIT = make_timestamp("03-10 02:00")
SECOND_VISIT = make_timestamp("04-20 18:00")
JANUARY = make_date("01-01")
MARCH = make_date("03-01")
APRIL = make_date("04-01")
SECOND_BASKET_AMOUNT = Decimal("21.01")

SOURCE_DATA = {
    "sku_master": table(
        "product_id sku_nbr class_id sku_desc",
        (1, "A", 812, "Bath|Brush"),
        (2, "B", 811),
        (3, "A"),
    ),
    "site_master": table("location_id site_nbr", (1, "0001")),
    "sales_trans_sku": [
        make_sales_line(1, 1, "03-10", 1, "10"),
        *2
        * [
            make_sales_line(
                1, 1, "03-10", 1, "8", corrected="04-02", loyalty_redemption_id=7
            )
        ],
        make_sales_line(1, 2, "03-10", 1, "5"),
        make_sales_line(
            2,
            1,
            "03-12",
            2,
            "20",
            loyalty_redemption_id=7,
            exch_rate_pct=Decimal("0.5"),
        ),
        make_sales_line(2, 2, "03-12", 2, "1.01", exch_rate_pct=Decimal("0.5")),
        make_sales_line(3, 1, "04-20", 1, "3"),
        make_sales_line(3, 2, "04-20", 1, "4"),
        make_sales_line(4, 9, "04-20", None, "2"),
        make_sales_line(5, 3, "01-05", 3, "6", loaded="04-20"),
        make_sales_line(None, 1, "04-20", 1, "9"),
    ],
    "cdm_customer": table(
        "customer_eid person_id loyalty_nbr update_dt_tm member_descriptor",
        (1, "p1", 11, NEW_YEAR, "silver"),
        (1, "p1", 11, make_timestamp("04-01 02:00"), "Gold"),
        (2, "p2", 22, NEW_YEAR),
        (4, "p4", 0, NEW_YEAR),
    ),
    "loyalty_member": table(
        "internal_member_id standard_update_tstmp enrollment_date accounts",
        (
            100,
            make_timestamp("04-10"),
            make_timestamp("04-05"),
            [("011", "LoyaltyID"), ("22", "Email")],
        ),
    ),
    "cdm_pet": table(
        "pet_eid pet_name species active_flag update_dt_tm birth_date",
        (1, "Rex", "Dog", True, NEW_YEAR, "2019-05-10 00:00:00"),
        (2, "REX", "Dog", True, make_timestamp("04-15 02:00")),
        (3, "Tom", "Cat", False, NEW_YEAR, "2020-05-01 00:00:00"),
    ),
    "cdm_customer_pet": table(
        "customer_eid pet_eid active_flag update_dt_tm",
        (1, 1, True, NEW_YEAR),
        (1, 2, True, make_timestamp("04-20 02:00")),
        (2, 3, True, NEW_YEAR),
        (2, 99, False, NEW_YEAR),
    ),
    "svcs_lookup": [
        *table(
            "record_id record_type person_id",
            ("a1", "account", "p1"),
            ("a9", "account", "p9"),
        ),
        *table("record_id record_type pet_eid", ("s1", "asset", 2)),
        *table(
            "record_id record_type stock_keeping_unit",
            ("bath", "product", "A"),
            ("nails", "product", "B"),
        ),
        *table(
            "record_id record_type created_date",
            ("bill", "invoice", make_timestamp("03-20")),
        ),
    ],
    "svcs_order": table("order_id store_number invoice_id", ("o1", "0001", "bill")),
    "svcs_work_order": table(
        "work_order_id order_id asset_id cancellation_reason",
        ("w1", "o1", "s1"),
        ("w2", "o1", "s1", "No-Show"),
    ),
    "svcs_order_item": table(
        "order_item_id work_order_id service_product_id created_date total_price quantity unit_price",
        ("i1", "w1", "bath", make_timestamp("03-01"), Decimal("1234.505")),
        ("i2", "w1", "nails", make_timestamp("03-15"), None, 2, Decimal("2.5")),
        ("i3", "w2", "bath", make_timestamp("03-01")),
        ("i4", "w2", "bath", make_timestamp("03-01")),
    ),
    "svcs_appointment": table(
        "appointment_id account_id status svcs_update_tstmp work_order_id due_date creation_channel created_date "
        "sched_start_time",
        ("v1", "a1", "Scheduled", make_timestamp("03-01"), "w1", FIRST_VISIT),
        (
            "v1",
            "a1",
            "Completed",
            make_timestamp("03-11"),
            "w1",
            FIRST_VISIT,
            "Store",
            make_timestamp("03-10 01:58"),
            FIRST_VISIT,
        ),
        ("v2", "a1", "Scheduled", make_timestamp("03-11"), "w2", SECOND_VISIT),
        (
            "v2",
            "a1",
            "Not Served",
            make_timestamp("04-05"),
            "w2",
            SECOND_VISIT,
            "Online",
            make_timestamp("03-10 03:00"),
            SECOND_VISIT,
        ),
        ("v3", "a9", "Scheduled", make_timestamp("04-06")),
    ),
}

EXPECTED_ROWS = {
    sources.source_key_audit: [
        ("cdm_customer", 4, 0, 0, 3, 1, 0),
        ("cdm_customer_pet", 4, 0, 0, 4, 0, 0),
        ("loyalty_member", 1, 0, 0, 1, 0, 0),
        ("svcs_appointment", 5, 0, 0, 3, 2, 0),
        ("sales_trans_sku", 11, 1, 1, 8, 1, 0),
    ],
    sources.source_link_audit: [
        ("cdm_customer_pet", "pet_eid", 4, 0, 1, 1),
        ("sales_trans_sku", "customer_eid", 11, 1, 1, 1),
        ("sales_trans_sku", "product_id", 11, 0, 1, 1),
    ],
    sources.source_volume_audit: [
        ("sales_trans_sku", make_date("04-02"), 2, 0.0, "high"),
        ("sales_trans_sku", make_date("04-09"), 0, 1.0, "missing"),
        ("sales_trans_sku", make_date("04-20"), 5, 0.0, "high"),
    ],
    transactions.merge_conflict_report: [("A", 1, 2, 1, 1, 1, "ambiguous_match")],
    transactions.transaction_exclusions: [
        (4, 9, 1, make_date("04-20"), make_timestamp("04-20"), 2, "unknown_product"),
        (5, 3, 1, make_date("01-05"), make_timestamp("04-20"), 6, "beyond_lookback"),
        (None, 1, 1, make_date("04-20"), make_timestamp("04-20"), 9, "no_header"),
    ],
    transactions.transaction_control_totals: [
        (make_date("01-05"), 1, 0, 6, 0, -6, False),
        (make_date("03-10"), 2, 2, 13, 15, 2, False),
        (make_date("03-12"), 2, 2, SECOND_BASKET_AMOUNT, SECOND_BASKET_AMOUNT, 0, True),
        (make_date("04-20"), 3, 2, 9, 7, -2, False),
    ],
    transactions.sales_lookback_misses: [
        *((MARCH, lookback, 4, 0, 0, 0) for lookback in (30, 60, 90, 120, 180)),
        *((APRIL, lookback, 5, 1, 0, 6) for lookback in (30, 60, 90)),
        *((APRIL, lookback, 5, 0, 0, 0) for lookback in (120, 180)),
    ],
    transactions.redemption_reuse_audit: [
        (7, 2, 2, 1, make_date("03-10"), make_date("03-12"), 28)
    ],
    bookings.booking_join_loss: [
        ("v1", "delivered", 2),
        ("v2", "items_tied", 0),
        ("v3", "no_customer", 0),
    ],
    bookings.current_order_items: [
        ("w1", "bath", 1, 1, "i1", "1,234.50", None),
        ("w1", "nails", 1, 1, "i2", "5.00", None),
        ("w2", "bath", 2, 2, None, None, None),
    ],
    # Join fan-out: 2 versions of the first appointment x 2 customer rows x 3 sku_master rows = 12 rows.
    bookings.booking_feed_profile: [
        ("SKU", 12, 0, 0, 2, 1, 0),
        ("SKUDesc", 12, 8, 0, 1, 10, 4),
    ],
    bookings.booking_missed_changes: [
        (
            "v1",
            make_timestamp("03-11"),
            make_timestamp("03-15"),
            make_timestamp("03-20"),
            None,
        )
    ],
    bookings.booking_pet_audit: [(1, 2, 1, "repointed")],
    loyalty.loyalty_match_audit: [
        (1, 11, 1, 1, "matched"),
        (2, 22, 0, 1, "other_id_type"),
    ],
    loyalty.loyalty_missed_changes: [
        (
            1,
            make_timestamp("04-01 02:00"),
            make_timestamp("04-20 02:00"),
            make_timestamp("04-15 02:00"),
            make_timestamp("04-10"),
        )
    ],
    loyalty.pet_count_reconciliation: [(2, 1, 1, 0, 2)],
    buyers.customer_360: [
        (1, True, 1, 2, FIRST_VISIT, 2, 20, make_date("04-20")),
        (2, True, 1, 0, None, 1, SECOND_BASKET_AMOUNT, make_date("03-12")),
        (4, False, 0, 0, None, 0, 0, None),
    ],
    buyers.customer_rfm_scores: [
        (1, 11, 2, 20, 4, 4, 2),
        (2, 50, 1, SECOND_BASKET_AMOUNT, 2, 1, 4),
        (3, 116, 1, 6, 1, 1, 1),
    ],
    buyers.tier_sales_as_of: [
        (JANUARY, "UNKNOWN", 1, 1, 6),
        (MARCH, "SILVER", 2, 1, 13),
        (MARCH, "NONE", 2, 1, SECOND_BASKET_AMOUNT),
        (APRIL, "GOLD", 2, 1, 7),
        (APRIL, "ANONYMOUS", 1, 0, 2),
    ],
    buyers.enrollment_cohort_activity: [(APRIL, APRIL, 1, 1, 1.0, 7)],
    audiences.pet_birthday_audience: [(1, 1, "REX", make_date("05-10"), 2)],
    audiences.grooming_reminder_audience: [(1, 2, FIRST_VISIT, 52)],
    attribution.grooming_retail_attribution: [(1, make_date("03-09"), 1, 13)],
    sales.store_daily_sales: [
        (1, make_date("01-05"), "0001", 1, 0, 0, 6, 0, 6, 6),
        (1, make_date("03-10"), "0001", 1, 0, 0, 13, 0, 13, 13),
        (
            1,
            make_date("03-12"),
            "0001",
            1,
            0,
            0,
            SECOND_BASKET_AMOUNT,
            0,
            Decimal("10.51"),
            Decimal("34.01"),
        ),
        (1, make_date("04-20"), "0001", 2, 0, 0, 9, 0, 9, 9),
    ],
    sales.store_top_skus: [
        (1, JANUARY, 1, "A", 6, 1),
        (1, MARCH, 1, "A", 28, 2),
        (1, MARCH, 2, "B", Decimal("6.01"), 2),
        (1, APRIL, 1, "B", 4, 1),
        (1, APRIL, 2, "A", 3, 1),
    ],
    sales.basket_pair_rules: [(1, 2, 3, 1.0, 5 / 3), (2, 1, 3, 1.0, 5 / 3)],
    grooming.booking_change_feed: [
        ("v2", "update", "Scheduled", "Not Served", SECOND_VISIT, SECOND_VISIT, 1),
        ("v3", "insert", None, "Scheduled", None, None, 1),
    ],
    grooming.store_booking_rates: [
        ("0001", MARCH, "IN-STORE", 1, 0, 0, 1, 0.0),
        ("0001", APRIL, "DIGITAL", 1, 0, 1, 0, 1.0),
    ],
    grooming.booking_rebook_flags: [("v1", "s1", FIRST_VISIT, SECOND_VISIT, 1)],
    grooming.service_addon_attach_rates: [("A", "B", 1, 1, 1.0)],
}

# For jobs with large outputs, compare only the relevant rows.
ROW_FILTERS = {
    sources.source_link_audit: lambda row: row.orphan_rows,
    sources.source_volume_audit: lambda row: row.table_name == "sales_trans_sku"
    and row.verdict != "usual",
    bookings.booking_feed_profile: lambda row: row.column_name.startswith("SKU"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return make_sources(spark, tmp_path_factory.mktemp("shop"), **SOURCE_DATA).location


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_matches_expected_rows(result_of, job):
    assert_same_rows(filter(ROW_FILTERS.get(job), result_of(job)), EXPECTED_ROWS[job])
