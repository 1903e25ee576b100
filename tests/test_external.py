"""Test in-place upserts into a partitioned external table."""

from datetime import date

import pytest
from pyspark.sql import SparkSession

from feedwright.errors import SchemaMismatchError
from feedwright.sinks.external import upsert_in_place
from tests.support import assert_same_rows, make_df

SCHEMA = "id int, value int, day date"
TABLE = "default.plain_sales"
MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2021, 3, day) for day in (1, 2, 3, 4))
EXISTING_ROWS = [
    (1, 0, MONDAY),
    (2, 0, TUESDAY),
    (3, 0, WEDNESDAY),
    (3, 0, WEDNESDAY),
    (4, 0, WEDNESDAY),
    (5, 0, None),
]
# Key 1 has conflicting updates, 2 and 5 leave their old partitions empty, 3 is duplicated in the target, and null keys always insert.
BATCH_ROWS = [
    (1, 1, MONDAY),
    (1, 2, MONDAY),
    (2, 1, THURSDAY),
    (3, 1, WEDNESDAY),
    (5, 1, THURSDAY),
    (None, 1, THURSDAY),
]
EXPECTED_ROWS = [EXISTING_ROWS[0], EXISTING_ROWS[4], *BATCH_ROWS[2:], BATCH_ROWS[3]]


@pytest.fixture
def home(spark, tmp_path):
    writer = (
        make_df(spark, SCHEMA, EXISTING_ROWS)
        .write.partitionBy("day")
        .option("path", str(tmp_path / "table"))
    )
    writer.saveAsTable(TABLE, mode="overwrite")
    return tmp_path / "table"


def test_moves_rows_between_partitions_and_preserves_unaffected_files(
    spark, tmp_path, home
):
    unaffected_files = set(home.glob(f"day={MONDAY}/*"))
    assert_same_rows(spark.table(TABLE), EXISTING_ROWS)
    for _ in range(2):
        result = upsert_in_place(
            TABLE, make_df(spark, SCHEMA, BATCH_ROWS), ["id"], str(tmp_path / "work")
        )
    assert_same_rows(spark.table(TABLE), EXPECTED_ROWS)
    assert_same_rows(spark.read.parquet(str(home)), EXPECTED_ROWS)
    assert_same_rows(spark.read.parquet(result.rejects), BATCH_ROWS[:2])
    assert set(home.glob(f"day={MONDAY}/*")) == unaffected_files


def test_retry_recovers_from_failure_between_writes(spark, tmp_path, home, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SparkSession, "sql", lambda *_: 1 / 0)
        upsert_in_place(
            TABLE, make_df(spark, SCHEMA, BATCH_ROWS), ["id"], str(tmp_path / "work")
        )
    upsert_in_place(
        TABLE, make_df(spark, SCHEMA, BATCH_ROWS), ["id"], str(tmp_path / "work")
    )
    assert_same_rows(spark.table(TABLE), EXPECTED_ROWS)


def test_empty_batch_or_schema_mismatch_leaves_table_unchanged(spark, tmp_path, home):
    original_files = set(home.glob("day=*/*"))
    upsert_in_place(TABLE, make_df(spark, SCHEMA, []), ["id"], str(tmp_path / "empty"))
    with pytest.raises(SchemaMismatchError, match="value"):
        upsert_in_place(
            TABLE,
            make_df(spark, SCHEMA, BATCH_ROWS).drop("value"),
            ["id"],
            str(tmp_path / "unfit"),
        )
    assert set(home.glob("day=*/*")) == original_files
