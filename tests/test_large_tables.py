"""Test writes to tables whose partitions are too large to shuffle for a small update."""

import pytest

from feedwright.operators import sieve
from feedwright.sinks import table as tables
from feedwright.sinks.table import KeyedTable
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    make_df,
    session_settings,
    shuffled_rows,
)

ROW_COUNT = 20_000
WRITE_OPERATIONS = {
    "upsert": lambda table, df: table.upsert(df),
    "replace keys": lambda table, df: table.replace_keys(df.select("id"), df),
    "fold": lambda table, df: table.fold(
        df, lambda combined_df: combined_df.groupBy("id").max("n").toDF("id", "n")
    ),
}


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sieve, "SIFTED_BYTES", 0)
    keyed_table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    keyed_table.replace(spark.range(ROW_COUNT).selectExpr("id", "0 AS n"))
    return keyed_table


@pytest.mark.parametrize("change", WRITE_OPERATIONS)
def test_unchanged_rows_are_not_shuffled(spark, table, monkeypatch, change):
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 0)
    updates = dict.fromkeys(range(0, ROW_COUNT + 1, 500), 1)
    with session_settings(spark, LARGE_TABLE_CONF), shuffled_rows(
        spark
    ) as shuffle_counts:
        WRITE_OPERATIONS[change](
            table, make_df(spark, "id bigint, n int", updates.items())
        )
    assert_same_rows(
        table.read(), (dict.fromkeys(range(ROW_COUNT), 0) | updates).items()
    )
    shuffled_key_count = ROW_COUNT if change == "upsert" else 0
    assert 0 < sum(shuffle_counts) - shuffled_key_count < 1000


def test_upsert_compacts_small_files_and_rejects_conflicting_keys(
    spark, table, tmp_path
):
    batch_df = make_df(
        spark,
        "id bigint, note string",
        [(1, "a"), (2, "b"), (2, "c"), (-1, "d"), (None, "e")],
    )
    version = table.upsert(batch_df, rejects=str(tmp_path / "rejects"))
    expected_existing_rows = [
        (key, 0, "a" if key == 1 else None) for key in range(ROW_COUNT)
    ]
    assert_same_rows(
        table.read(), [*expected_existing_rows, (-1, None, "d"), (None, None, "e")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejects")), [(2, "b"), (2, "c")]
    )
    assert len(table.read().inputFiles()) == len(version.partitions)
