"""Test that the Bloom filter keeps rows that cannot match out of the shuffle without losing any rows."""

import pytest

from feedwright.environment import Feed
from feedwright.extracts.batches import preview_upsert
from feedwright.operators import sieve
from feedwright.operators.sieve import KeyBloomFilter
from feedwright.operators.upsert import upsert
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    make_df,
    session_settings,
    shuffled_rows,
)


@pytest.mark.parametrize(
    ("words", "kind"), [(1, "bigint"), (2**19, "bigint"), (2**19, "int")]
)
def test_split_preserves_all_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, kind
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    df = make_df(
        spark,
        "id bigint, code string",
        [(n, code) for n in [None, *range(50)] for code in ("a", None)] * 2,
    )
    keys_df = make_df(spark, f"id {kind}, code string", [(n, "a") for n in range(20)])
    unmatched_rows, candidate_rows = (
        split_df.collect()
        for split_df in KeyBloomFilter.of(keys_df, ["id", "code"], like=df).split(df)
    )
    assert_same_rows([*unmatched_rows, *candidate_rows], df)
    assert unmatched_rows and set(unmatched_rows).isdisjoint(keys_df.collect())


def test_dry_run_shuffles_only_keys_of_unchanged_rows(spark, monkeypatch):
    monkeypatch.setattr(sieve, "SIFTED_BYTES", 0)
    target_df = spark.range(20_000).selectExpr(
        "nullif(id % 19998, 5) AS id", "'old' AS text"
    )
    batch_df = make_df(
        spark,
        "id int, text string, n int",
        [(key, "new", 1) for key in (0, 2, 3, 3, -1, -1, None)],
    )
    with session_settings(spark, LARGE_TABLE_CONF), shuffled_rows(
        spark
    ) as shuffle_counts:
        result = preview_upsert(
            Feed("job", "table", "Folder", ("id",)), target_df, batch_df
        ).collect()
    assert_same_rows(result, upsert(target_df, batch_df, ["id"]).rows())
    assert 19_000 < sum(shuffle_counts) < 21_000
