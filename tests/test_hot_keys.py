"""Test that jobs return complete, exact results when they switch plans to handle a hot key."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from feedwright.audits import sources, transactions
from feedwright.audits import sql as audit_sql
from feedwright.loads import consolidated, repair
from feedwright.loads import sql as load_sql
from feedwright.masterdata import customers
from feedwright.masterdata import sql as masterdata_sql
from feedwright.operators.skew import repartition_unless_skewed, has_hot_key
from feedwright.reports import sales
from feedwright.reports import sql as report_sql
from feedwright.sources import Sources
from feedwright.streaming import sales as sales_streams
from feedwright.streaming import sql as stream_sql
from tests.messy import generate_messy_tables
from tests.support import assert_matches_sql, parse_timestamp, make_sources

EXPECTED_SQL = {
    sources.source_key_audit: audit_sql.KEY_STATS,
    transactions.merge_conflict_report: audit_sql.MERGE_CONFLICTS,
    consolidated.transaction_consolidated_load: load_sql.CONSOLIDATED_TRANSACTIONS,
    repair.transaction_details_repair: load_sql.REPAIRED_TRANSACTIONS,
    customers.customer_version_history: masterdata_sql.CARD_AND_TIER_PERIODS,
    sales.store_daily_sales: report_sql.DAILY_STORE_SALES,
    sales_streams.transaction_details_stream: stream_sql.LATEST_TRANSACTIONS,
    sales_streams.store_sales_stream: stream_sql.STORE_DAY_TOTALS,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create tables skewed toward one sales line and one customer, with duplicates, ties and multiple versions."""
    tables = generate_messy_tables(seed=2)
    base_time = parse_timestamp("2021-04-02 12:00:00")
    hot_line = {
        "sales_instance_id": 1,
        "product_id": 0,
        "location_id": 0,
        "day_dt": date(2021, 4, 1),
        "load_tstmp": base_time,
    }
    tables["sales_trans_sku"] += [
        hot_line
        | {"sales_qty": n % 500, "update_tstmp": base_time + timedelta(days=n % 3)}
        for n in range(15_000)
    ]
    tables["cdm_customer"] += [
        {
            "customer_eid": 1,
            "loyalty_nbr": n // 70 % 3,
            "update_dt_tm": base_time + timedelta(minutes=n // 2),
        }
        for n in range(6000)
    ]
    return make_sources(spark, tmp_path_factory.mktemp("hot"), **tables).location


def test_detects_hot_keys(spark, folder):
    assert has_hot_key(Sources(spark, folder).sales(), ["sales_instance_id"])
    assert has_hot_key(Sources(spark, folder).customers(), ["customer_eid"])
    assert not has_hot_key(Sources(spark, folder).appointments(), ["appointment_id"])


def test_partition_size_stays_bounded_for_large_input(spark):
    partition_counts_df = (
        repartition_unless_skewed(spark.range(4_000_000), ["id"])
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 4_000_000 and max(sizes) < 300_000


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_matches_sql(result_of, folder, job):
    assert_matches_sql(result_of(job), folder, EXPECTED_SQL[job])
