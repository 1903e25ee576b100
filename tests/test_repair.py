"""Test that repairs idempotently reconcile a table with its sources without reverting newer data."""

from feedwright.loads.repair import loyalty_summary_repair, transaction_details_repair
from feedwright.plans.sql import APRIL_TRANSACTIONS, MARCH_TRANSACTIONS, apply_upserts
from tests.support import parse_timestamp, make_sources


def test_empty_sources_need_no_repair(spark, tmp_path):
    folder = make_sources(spark, tmp_path).location
    assert (
        loyalty_summary_repair(spark, folder).collect()
        == transaction_details_repair(spark, folder).collect()
        == []
    )
