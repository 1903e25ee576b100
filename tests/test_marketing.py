"""Test the marketing jobs against reference SQL."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from feedwright.marketing import attribution, audiences, buyers, sql
from feedwright.periods import LAST_NIGHTLY_RUN, PERIOD_END
from feedwright.sinks.feed import read_feed
from tests.support import assert_matches_sql, assert_same_rows, get_data_dir

EXPECTED_SQL = {
    buyers.customer_360: sql.CUSTOMER_OVERVIEW,
    buyers.customer_rfm_scores: sql.BUYER_SCORES,
    buyers.tier_sales_as_of: sql.SALES_BY_TIER,
    buyers.enrollment_cohort_activity: sql.COHORT_ACTIVITY,
    audiences.pet_birthday_audience: sql.UPCOMING_BIRTHDAYS,
    audiences.grooming_reminder_audience: sql.GROOMING_REMINDERS,
    attribution.grooming_retail_attribution: sql.PURCHASES_AFTER_VISITS,
}


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_matches_sql(result_of, folder, job):
    assert_matches_sql(result_of(job), folder, EXPECTED_SQL[job])


@pytest.mark.parametrize(
    ("job", "name", "stamp"),
    [
        (audiences.pet_birthday_audience, "Pet_Birthdays", LAST_NIGHTLY_RUN),
        (audiences.grooming_reminder_audience, "Grooming_Reminders", PERIOD_END),
    ],
)
def test_audience_is_exported_as_feed(spark, environment, job, name, stamp):
    audience_df = job(spark, get_data_dir("sf0.001"), environment=environment)
    exported_df = read_feed(
        spark, audience_df.schema, environment.export_path(name, stamp)
    )
    key_columns = audience_df.columns[:2]
    assert audience_df.count() > 0
    assert_same_rows(exported_df.select(*key_columns), audience_df.select(*key_columns))


@pytest.mark.parametrize(
    ("born", "today", "expected"),
    [
        (date(2016, 2, 29), date(2021, 2, 28), date(2021, 2, 28)),
        (date(2016, 2, 29), date(2023, 3, 1), date(2024, 2, 29)),
        (date(2019, 1, 5), date(2021, 12, 20), date(2022, 1, 5)),
    ],
)
def test_next_anniversary(spark, born, today, expected):
    assert (
        spark.range(1).select(audiences.next_anniversary(lit(born), today)).first()[0]
        == expected
    )
