"""Test that reports match reference SQL and estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import desc

from feedwright.reports import estimates, grooming, sales, sql
from feedwright.sinks.files import Folder
from feedwright.sources import Sources
from tests.support import assert_matches_sql, assert_same_rows, get_data_dir, run_sql

EXPECTED_SQL = {
    sales.store_daily_sales: sql.DAILY_STORE_SALES,
    sales.store_top_skus: sql.BEST_SELLING_SKUS,
    sales.basket_pair_rules: sql.PRODUCTS_SOLD_TOGETHER,
    estimates.sales_heavy_hitters: sql.HEAVY_HITTERS,
    grooming.booking_change_feed: sql.APPOINTMENT_CHANGES,
    grooming.store_booking_rates: sql.BOOKING_RATES,
    grooming.booking_rebook_flags: sql.REBOOKINGS,
    grooming.service_addon_attach_rates: sql.ATTACH_RATES,
}


@pytest.fixture(params=["large", "messy"])
def estimated_folder(request):
    """Return the data directory for estimate tests. Only the large sample makes the estimates approximate."""
    return (
        get_data_dir("sf0.1")
        if request.param == "large"
        else request.getfixturevalue("messy_folder")
    )


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_matches_sql(result_of, folder, job):
    assert_matches_sql(result_of(job), folder, EXPECTED_SQL[job])


def test_daily_sales_are_partitioned_by_month(spark, messy_folder, environment):
    sales.store_daily_sales(spark, messy_folder, environment)
    partitions = Folder(spark, environment.path("reports", "store_daily_sales")).names()
    assert partitions[:2] == ["sale_month=2020-12-01", "sale_month=2021-01-01"]


def test_reach_estimate_is_within_error_bound(spark, estimated_folder):
    columns, rows = run_sql(estimated_folder, sql.EXACT_REACH)
    exact = {row[:3]: row[3] for row in rows}
    result_df = estimates.store_reach_estimate(spark, estimated_folder)
    estimated = {row[:3]: row.customers for row in result_df.collect()}

    assert result_df.dtypes == columns
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - count) <= max(2, 0.05 * count)
        for group, count in exact.items()
    )


def test_reach_estimate_is_unaffected_by_duplicates_or_batch_splits(spark):
    sales_df = Sources(spark, get_data_dir("sf0.1")).sales()
    full_sketches = estimates.build_reach_sketches(sales_df)
    high_amount_df = sales_df.filter("sales_amt >= 10").orderBy(desc("product_id"))
    low_amount_df = sales_df.filter("nvl(sales_amt, 0) <= 20")
    batch_sketches = estimates.build_reach_sketches(high_amount_df).union(
        estimates.build_reach_sketches(low_amount_df)
    )
    assert_same_rows(
        *(
            estimates.estimate_reach(sketches).drop("source_rows")
            for sketches in (full_sketches, batch_sketches)
        )
    )


def test_lag_quantiles_are_within_rank_error_bound(spark, estimated_folder):
    lags = {
        (month, kind): values
        for month, kind, values in run_sql(estimated_folder, sql.SORTED_LAGS)[1]
    }
    rows = estimates.sales_lag_quantiles(spark, estimated_folder).collect()

    assert_same_rows(
        [row[:3] for row in rows],
        [(*group, p) for group in lags for p in (500, 900, 990, 999)],
    )
    for row in rows:
        values = lags[row.update_month, row.kind]
        min_rank = bisect_left(values, row.lag_seconds) + 1
        max_rank = bisect_right(values, row.lag_seconds)
        target_rank = len(values) * row.permille / 1000
        tolerance = len(values) / 2000 + 1
        assert row.source_rows == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )
