"""Test each audit against its reference SQL query."""

import pytest

from feedwright.audits import bookings, loyalty, sources, sql, transactions
from feedwright.periods import LAST_MONTH
from feedwright.plans.transactions import build_transaction_batch
from feedwright.sources import SCHEMAS, Sources
from tests.support import assert_matches_sql, make_sources, run_sql

EXPECTED_SQL = {
    sources.source_key_audit: sql.KEY_STATS,
    sources.source_link_audit: sql.FOREIGN_KEY_STATS,
    sources.source_volume_audit: sql.DAILY_VOLUMES,
    transactions.merge_conflict_report: sql.MERGE_CONFLICTS,
    transactions.transaction_exclusions: sql.EXCLUDED_LINES,
    transactions.sales_lookback_misses: sql.LOOKBACK_MISSES,
    transactions.transaction_control_totals: sql.CONTROL_TOTALS,
    transactions.redemption_reuse_audit: sql.REUSED_REDEMPTIONS,
    bookings.booking_join_loss: sql.BOOKING_DROP_REASONS,
    bookings.current_order_items: sql.RESOLVED_ITEMS,
    bookings.booking_feed_profile: sql.BOOKING_TEXT_PROFILE,
    bookings.booking_missed_changes: sql.STALE_BOOKINGS,
    bookings.booking_pet_audit: sql.BOOKED_PETS,
    loyalty.loyalty_match_audit: sql.CARD_MATCHES,
    loyalty.loyalty_missed_changes: sql.STALE_MEMBERS,
    loyalty.pet_count_reconciliation: sql.PET_COUNT_MISMATCHES,
}


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_matches_sql(result_of, folder, job):
    assert_matches_sql(result_of(job), folder, EXPECTED_SQL[job])


def test_quarantine_and_batch_counts_sum_to_window_total(
    spark, messy_folder, environment
):
    transactions.transaction_exclusions(spark, messy_folder, environment=environment)
    quarantined_df = spark.read.parquet(
        environment.path("quarantine", "excluded_till_lines", LAST_MONTH.label)
    )
    _, [(changed_count,)] = run_sql(
        messy_folder,
        "SELECT count(*) FROM sales_trans_sku WHERE month(update_tstmp) = 4",
    )

    assert quarantined_df.columns == [*SCHEMAS["sales_trans_sku"], "reason"]
    assert (
        quarantined_df.count()
        + build_transaction_batch(Sources(spark, messy_folder), LAST_MONTH).count()
        == changed_count
    )


@pytest.mark.parametrize(
    ("audit", "rows"),
    [
        (sources.source_key_audit, 5),
        (sources.source_link_audit, 13),
        (bookings.booking_feed_profile, 28),
    ],
)
def test_empty_tables_are_reported_with_zeros(spark, tmp_path, audit, rows):
    report = audit(spark, make_sources(spark, tmp_path).location).collect()
    assert len(report) == rows
    assert {value for row in report for value in row if not isinstance(value, str)} == {
        0
    }
