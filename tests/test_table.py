"""Tests for the upsert operator and the KeyedTable sink."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwright.errors import AmbiguousMatchError, SchemaMismatchError
from feedwright.operators.upsert import upsert
from feedwright.sinks.files import Folder
from feedwright.sinks.table import KeyedTable
from tests.support import assert_same_rows, make_df, session_settings

SCHEMA = "id bigint, code string, value int"
KEYS = ["id", "code"]
ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2, 3]),
        st.sampled_from([None, "", "a", "A"]),
        st.integers(0, 3),
    )
)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), KEYS)


def upsert_row_by_row(target, batch):
    def find_key_matches(row, candidates):
        return [
            candidate
            for candidate in candidates
            if candidate[:2] == row[:2] and None not in row[:2]
        ]

    updated_target = [
        (
            find_key_matches(row, batch)[0]
            if len(find_key_matches(row, batch)) == 1
            else row
        )
        for row in target
    ]
    inserted = [row for row in batch if not find_key_matches(row, target)]
    rejected = [
        row
        for row in batch
        if find_key_matches(row, target) and len(find_key_matches(row, batch)) > 1
    ]
    return updated_target + inserted, inserted, rejected


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(target=ROWS_STRATEGY, batch=ROWS_STRATEGY)
@example(
    target=[(1, "a", 0), (1, "a", 1), (2, "", 0), (None, "a", 0), (3, "a", 0)],
    batch=[
        (1, "a", 3),
        (2, "", 3),
        (2, "", 3),
        (None, "a", 3),
        (3, "A", 3),
        (3, "A", 3),
    ],
)
def test_upsert_matches_reference_implementation(
    spark, tmp_path_factory, target, batch
):
    expected, inserted, rejected = upsert_row_by_row(target, batch)
    assert_same_rows(
        upsert(
            make_df(spark, SCHEMA, target), make_df(spark, SCHEMA, batch), KEYS
        ).rows(),
        expected,
    )

    folder = tmp_path_factory.mktemp("upsert")
    table = KeyedTable(spark, str(folder / "table"), KEYS)
    table.upsert(make_df(spark, SCHEMA, target))
    version = table.upsert(
        make_df(spark, SCHEMA, batch), rejects=str(folder / "rejects")
    )
    assert_same_rows(table.read(), expected)
    assert (version.inserted, version.rejected) == (len(inserted), len(rejected))
    assert version.inserted + version.updated + version.rejected == len(batch)
    if rejected:
        assert_same_rows(spark.read.parquet(str(folder / "rejects")), rejected)


def test_upsert_is_idempotent(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "a", 0), (2, "a", 0)]))
    for _ in range(2):
        table.upsert(make_df(spark, SCHEMA, [(2, "a", None), (3, "a", 1)]))
        assert_same_rows(table.read(), [(1, "a", 0), (2, "a", None), (3, "a", 1)])


def test_retry_of_latest_run_is_skipped(spark, table):
    def sum_by_key(df):
        return df.groupBy(*KEYS).agg(F.sum("value").alias("value"))

    for run_id in ("first", "second", "second"):
        table.fold(make_df(spark, SCHEMA, [(1, "a", 5)]), sum_by_key, run_id)
    for _ in range(2):
        table.upsert(make_df(spark, SCHEMA, [(None, "a", 1)]), "third")
    assert_same_rows(table.read(), [(1, "a", 10), (None, "a", 1)])


def test_latest_returns_version_committed_by_another_instance(spark, table):
    assert table.latest() is None
    other_instance = KeyedTable(spark, table.path, KEYS)
    versions = [
        other_instance.upsert(make_df(spark, SCHEMA, [(1, "a", value)]))
        for value in (1, 2)
    ]
    assert table.latest() == versions[-1]


def test_ambiguous_match_fails_upsert_without_committing(spark, table):
    initial_version = table.replace(make_df(spark, SCHEMA, [(1, "a", 0)]))
    with pytest.raises(AmbiguousMatchError):
        table.upsert(make_df(spark, SCHEMA, [(1, "a", 1), (1, "a", 1), (2, "a", 1)]))
    assert table.latest() == initial_version


def make_range_df(spark, start, end, value=0):
    return spark.range(start, end, numPartitions=4).selectExpr(
        "id", "'a' AS code", f"{value} AS value"
    )


def list_partition_files(table, partitions):
    return [
        file
        for partition in partitions
        for file in Path(table.path, "data", partition.folder).glob("*.parquet")
    ]


def test_unaffected_partitions_are_neither_read_nor_rewritten(spark, table):
    lowest, *middle, highest = table.replace(make_range_df(spark, 0, 50_000)).partitions
    original_contents = {
        file: file.read_bytes() for file in list_partition_files(table, middle)
    }
    for file in original_contents:
        file.write_text("deliberately damaged, so that reading it would fail")

    table.upsert(
        make_df(spark, SCHEMA, [(0, "a", 1), (None, "b", 1), (50_000, "a", 1)])
    )
    latest_version = table.delete(make_df(spark, SCHEMA, [(49_999, "a", None)]))

    assert len(middle) > 1 and set(latest_version.partitions) & {
        lowest,
        *middle,
        highest,
    } == set(middle)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_same_rows(table.read().groupBy("value").count(), [(0, 49_998), (1, 3)])


def test_small_files_do_not_accumulate_with_high_parallelism(spark, table):
    spark.conf.set("spark.sql.files.minPartitionNum", "2000")
    try:
        for batch_index in range(20):
            version = table.upsert(
                make_range_df(
                    spark, 500 * batch_index, 500 * batch_index + 600, value=batch_index
                )
            )
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert (
        1
        < len(list_partition_files(table, version.partitions))
        == len(version.partitions)
        < 10
    )
    assert table.read().count() == 10_100 > table.rewritten_by(version)[1].count()


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", [-(2**63), 2**63 - 1, *range(2**60, 2**60 + 40)]),
        (
            "string",
            ["", " ", "'", '"\\', "a", "B", "é", "\uffff", "😀", *map(str, range(30))],
        ),
        ("date", [date(2021, 3, 1) + timedelta(days=n) for n in range(40)]),
    ],
)
def test_upsert_matches_each_key_type_as_range_partitions_change(
    spark, tmp_path, monkeypatch, kind, values
):
    monkeypatch.setattr("feedwright.sinks.ranges.MIN_RANGE_VALUES", 1)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    schema = f"id {kind}, value int"
    table.replace(make_df(spark, schema, [(key, 0) for key in values[::2]]))
    table.delete(make_df(spark, schema, [(key, 0) for key in values[:20]]))
    table.upsert(make_df(spark, schema, [(key, 1) for key in values]))
    latest_version = table.upsert(make_df(spark, schema, [(key, 2) for key in values]))
    assert len(latest_version.partitions) > 2 and latest_version.updated == len(values)
    assert_same_rows(table.read(), [(key, 2) for key in values])


def test_catalog_name_resolves_to_latest_rows_and_schema(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "it's"), KEYS, name="shop.things")
    table.replace(make_df(spark, SCHEMA, []))
    assert (spark.table("shop.things").dtypes, spark.table("shop.things").count()) == (
        table.read().dtypes,
        0,
    )

    table.upsert(make_range_df(spark, 0, 50_000))
    version = table.upsert(
        make_df(
            spark,
            "note string, CODE string, ID bigint",
            [("x", "a", 0), ("y", "a", -1)],
        )
    )
    assert {partition.columns for partition in version.partitions} == {3, 4}
    for df in (table.read(), spark.table("shop.things")):
        assert (df.columns, df.count()) == (["id", "code", "value", "note"], 50_001)
        expected = [(-1, "a", None, "y"), (0, "a", 0, "x"), (49_999, "a", 0, None)]
        assert_same_rows(df.filter("id IN (-1, 0, 49999)"), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lossy_cast_raises_error_with_column_name(spark, tmp_path, ansi):
    table = KeyedTable(spark, str(tmp_path), ["id"], evolve=False)
    initial_version = table.replace(
        make_df(spark, "id int, units int, price decimal(5,2)", [(1, 1, Decimal(1))])
    )
    wider_schema = "id bigint, units double, price decimal(9,3)"
    lossy_rows = {
        "units": (1, 2.9, Decimal(1)),
        "price": (1, 2.0, Decimal("1.239")),
        "id": (2**32 + 1, 2.0, Decimal(1)),
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for column, row in lossy_rows.items():
            with pytest.raises(SchemaMismatchError, match=f"column {column} "):
                table.upsert(make_df(spark, wider_schema, [row]))
        assert table.latest() == initial_version
        table.upsert(make_df(spark, wider_schema, [(1, 2.0, Decimal("1.230"))]))
    assert_same_rows(table.read(), [(1, 2, Decimal("1.23"))])


def test_fixed_schema_ignores_extra_columns_and_reports_missing_columns(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), KEYS, evolve=False)
    table.replace(make_df(spark, SCHEMA, [(1, "a", 1)]))
    table.upsert(make_df(spark, f"{SCHEMA}, note string", [(1, "a", 2, "x")]))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(SchemaMismatchError, match="value"):
        table.upsert(make_df(spark, "id bigint, code string", [(2, "a")]))
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert_same_rows(table.read(), [(1, "a", 2)])


def test_replace_keys_rejects_mismatched_column_types(spark, table):
    initial_version = table.replace(make_df(spark, SCHEMA, [(1, "a", 1)]))
    mismatched_df = make_df(
        spark, "id bigint, code string, value string", [(1, "a", "one")]
    )
    with pytest.raises(SchemaMismatchError, match="value:string"):
        table.replace_keys(mismatched_df, mismatched_df)
    assert table.latest() == initial_version


def test_readers_have_snapshot_isolation(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "a", 1)]))
    snapshot_df = table.read()
    staged_batch = table.stage(make_df(spark, SCHEMA, [(1, "a", 2)]))
    assert_same_rows(table.read(), [(1, "a", 1)])
    table.upsert(staged_batch)
    assert_same_rows(snapshot_df, [(1, "a", 1)])
    assert_same_rows(table.read(), [(1, "a", 2)])


def test_unused_folders_are_listed_but_not_deleted(spark, table):
    batches = [
        table.stage(make_df(spark, SCHEMA, [(1, "a", value)])) for value in (1, 2)
    ]
    first_version, _ = map(table.replace, batches)
    staged_paths = {f"{table.path}/data/{batch.folder}" for batch in batches}
    unused_paths = set(table.unused_folders(keep_versions=1))
    assert set(table.unused_folders(keep_versions=2)) == staged_paths
    assert unused_paths == staged_paths | {
        f"{table.path}/data/{partition.folder}"
        for partition in first_version.partitions
    }
    assert all(Path(path).exists() for path in unused_paths)


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_json("versions/1.json", {"writer": 1})
    with pytest.raises(FileExistsError):
        folder.create_json("versions/1.json", {"writer": 2})
    assert folder.read_json("versions/1.json") == {"writer": 1}
    assert folder.names("versions") == ["1.json"]
