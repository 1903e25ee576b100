"""Test load results against reference SQL."""

import pytest

from feedwright.loads import (
    archive,
    sql,
)
from tests.support import assert_matches_sql


def test_split_export_totals_match_batch(spark, folder):
    stats_df = archive.feed_split_export(spark, folder, rows_per_file=150)
    assert_matches_sql(
        stats_df.drop("files", "largest_file_rows"), folder, sql.EXPORT_TOTALS
    )
    row = stats_df.first()
    assert row.largest_file_rows == 150
    assert row.files * 150 >= row.total_rows
