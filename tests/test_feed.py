"""Test the delimited feed format at the byte level. Edge-case values and malformed records are synthetic."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from feedwright.environment import Feed
from feedwright.errors import CorruptFeedError
from feedwright.loads.archive import rebuild_target
from feedwright.sinks.feed import (
    is_write_complete,
    read_feed,
    read_verified,
    write_feed,
    write_manifest,
)
from feedwright.sinks.staging import replace_table
from tests.support import assert_same_rows, parse_timestamp, make_df

TRIM_CHARACTERS = "".join(map(chr, range(0x21)))


def test_feed_file_matches_expected_bytes(spark, tmp_path):
    values = [None, "", " \ts ", "a|b", 'x"y', '"x"', "a\nb", "a\\b", "é🐾"]
    write_feed(
        make_df(spark, "Id int, Text string", enumerate(values)).coalesce(1),
        str(tmp_path / "feed"),
    )
    (file,) = (tmp_path / "feed").glob("*.csv")
    expected = (
        'Id|Text\n0|\n1|\n2|s\n3|"a|b"\n4|x"y\n5|"\\"x\\""\n6|"a\nb"\n7|a\\b\n8|é🐾\n'
    )
    assert file.read_bytes() == expected.encode()


def test_special_characters_round_trip(spark, tmp_path):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product('a"\\|\n\r #', repeat=length)
    ]
    values += ["\ufeffx", "\xa0a\xa0", "a\u2028b", "long|" * 50_000]
    df = make_df(
        spark,
        "id int, inner string, last string",
        [(n, value, value) for n, value in enumerate(values)],
    )
    write_feed(df, str(tmp_path / "feed"))
    trimmed = [value.strip(TRIM_CHARACTERS) or None for value in values]
    actual_df = read_verified(spark, df.schema, str(tmp_path / "feed"), len(values))
    assert_same_rows(actual_df, [(n, value, value) for n, value in enumerate(trimmed)])


def test_split_feed_has_manifest_and_rerun_removes_stale_files(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    df = spark.range(0, 25, numPartitions=1)
    write_feed(df, str(feed_dir), rows_per_file=10)
    manifest = dict(write_manifest(spark, df.schema, str(feed_dir)).collect())
    assert manifest == {
        file.name: len(file.read_text().splitlines()) - 1
        for file in feed_dir.glob("*.csv")
    }
    assert sorted(manifest.values()) == [5, 10, 10]

    write_feed(spark.range(0, 8, numPartitions=4), str(feed_dir), single_file=True)
    assert len(list(feed_dir.rglob("*.csv"))) == 1


def test_staging_replaces_rows_and_schema(spark, tmp_path):
    path = str(tmp_path / "staging")
    replace_table(make_df(spark, "old int, day int", [(1, 1), (2, 2)]), path, ["day"])
    replace_table(make_df(spark, "new string", [("a",)]), path)
    assert [
        row.asDict()
        for row in spark.read.option("mergeSchema", "true").parquet(path).collect()
    ] == [{"new": "a"}]


@pytest.mark.parametrize("write", [write_feed, replace_table])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, write):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_read_rejects_incomplete_feed(spark, tmp_path):
    path = str(tmp_path / "feed")
    df = spark.range(0, 4, numPartitions=1)
    write_feed(df, path)
    with pytest.raises(Exception, match="interrupted"):
        write_feed(
            df.selectExpr("IF(id = 3, raise_error('interrupted'), id) AS id"), path
        )
    assert not is_write_complete(spark, path)
    with pytest.raises(CorruptFeedError):
        read_feed(spark, df.schema, path)


def test_read_rejects_header_or_row_count_mismatch(spark, tmp_path):
    path = str(tmp_path / "feed")
    df = make_df(spark, "a int, b int", [(1, 2)])
    write_feed(df, path)
    with pytest.raises(Exception, match="header"):
        read_feed(spark, StructType.fromDDL("b int, a int"), path).collect()
    with pytest.raises(CorruptFeedError):
        read_verified(spark, df.schema, path, 2)


def test_rebuild_quarantines_malformed_records(spark, environment):
    feed = Feed("job", "things", "Things", ("id",))
    for timestamp, records in {
        "2021-04-01": "1|10\n2|20\n|5\n3|x\n",
        "2021-05-01": "1|11\n1|11\n|5\n2|21|9\n4\n",
    }.items():
        feed_dir = Path(environment.feed_path(feed, parse_timestamp(timestamp)))
        feed_dir.mkdir(parents=True)
        (feed_dir / "part.csv").write_text(f"id|amount\n{records}")
        (feed_dir / "_SUCCESS").touch()

    rebuild_target(spark, environment, feed, StructType.fromDDL("id int, amount int"))

    april = "2021-04-01 00:00:00"
    may = "2021-05-01 00:00:00"
    expected = [
        (1, 11, may),
        (1, 11, may),
        (2, 20, april),
        (None, 5, april),
        (None, 5, may),
    ]
    assert_same_rows(environment.target(spark, feed).read(), expected)
    quarantined_df = spark.read.parquet(environment.path("quarantine", "things_feeds"))
    assert sorted(row.unparsed_record.strip() for row in quarantined_df.collect()) == [
        "2|21|9",
        "3|x",
        "4",
    ]
