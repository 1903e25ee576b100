"""Test the generic operators against brute-force results on small datasets with nulls, ties and duplicates."""

import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, groupby, product

import pytest
from pyspark.sql.functions import col, expr

from feedwright.operators import timeline, versions
from feedwright.operators.components import connected_components
from feedwright.operators.cooccurrence import find_frequent_pairs
from feedwright.operators.ranking import with_quantile_scores
from feedwright.operators.skew import has_hot_key
from feedwright.operators.spelling import find_one_edit_pairs
from tests.support import assert_same_rows, parse_timestamp, final_plan, make_df

VERSIONED_ROWS = [
    ("plain", 1, "old"),
    ("plain", 2, "new"),
    ("copied", 1, "old"),
    ("copied", 2, "new"),
    ("copied", 2, "new"),
    ("tied", 2, "one"),
    ("tied", 2, "other"),
    ("undated", None, "only"),
    ("half dated", None, "old"),
    ("half dated", None, "old"),
    ("half dated", 1, "new"),
    (None, 1, "old"),
    (None, 2, "new"),
]
LATEST_WITHOUT_TIES = [
    ("plain", 2, "new"),
    ("undated", None, "only"),
    ("half dated", 1, "new"),
]
LATEST_WITH_TIES = [
    *LATEST_WITHOUT_TIES,
    ("copied", 2, "new"),
    ("tied", 2, "one"),
    ("tied", 2, "other"),
    (None, 2, "new"),
]


@pytest.mark.parametrize(
    ("choose", "expected"),
    [
        (versions.newest_if_unique, LATEST_WITHOUT_TIES),
        (versions.newest_distinct, LATEST_WITH_TIES),
        (
            versions.drop_superseded,
            [*LATEST_WITH_TIES, ("copied", 2, "new"), (None, 1, "old")],
        ),
    ],
)
def test_latest_version_selection(spark, choose, expected):
    assert_same_rows(
        choose(
            make_df(spark, "id string, stamp int, value string", VERSIONED_ROWS),
            ["id"],
            "stamp",
        ),
        expected,
    )


@pytest.mark.parametrize("hot", [False, True])
def test_newest_distinct_is_unaffected_by_skew(spark, hot):
    same_key_rows = [
        ("crowd", n % 2, f"value {n % 7}") for n in range(30_000 if hot else 30)
    ]
    df = make_df(
        spark, "id string, stamp int, value string", VERSIONED_ROWS + same_key_rows
    )
    expected = LATEST_WITH_TIES + [("crowd", 1, f"value {n}") for n in range(7)]
    assert has_hot_key(df, ["id"]) == hot
    assert_same_rows(versions.newest_distinct(df, ["id"], "stamp"), expected)


def timelines(values):
    """Generate sorted (timestamp, value) events per key, from a single event to many per hour, crossing midnight."""
    rng = random.Random(1)
    start = parse_timestamp("2021-03-13 23:30:00")
    spans = [(1, 60), (2, 60), (9, 400_000), (40, 180_000), (300, 180_000)]
    return {
        key: [
            (start + timedelta(seconds=s), rng.choice(values))
            for s in sorted(rng.sample(range(span), count))
        ]
        for key, (count, span) in enumerate(spans)
    }


def make_timeline_df(spark, events):
    return make_df(
        spark,
        "id int, time timestamp_ntz, value int",
        [(k, *e) for k in events for e in events[k]],
    )


def test_state_periods_span_hour_boundaries(spark):
    events = timelines([0, 0, 0, 0, 1, 2])
    expected = []
    for key, key_events in events.items():
        starts = [
            (None, None),
            *(next(run) for _, run in groupby(key_events, key=lambda event: event[1])),
            (None, None),
        ]
        expected += [
            (key, *starts[n], n, starts[n - 1][1], starts[n + 1][0])
            for n in range(1, len(starts) - 1)
        ]
    assert_same_rows(
        timeline.build_state_periods(
            make_timeline_df(spark, events), ["id"], "time", "value"
        ),
        expected,
    )


def test_min_over_later_rows_spans_hour_boundaries(spark):
    events = timelines([None, *range(30)])
    expected = [
        (
            key,
            time,
            min(
                (
                    value
                    for other_time, value in key_events
                    if other_time > time and value is not None
                ),
                default=None,
            ),
        )
        for key, key_events in events.items()
        for time, _ in key_events
    ]
    assert_same_rows(
        timeline.min_over_later_rows(
            make_timeline_df(spark, events), ["id"], "time", ["value"]
        ),
        expected,
    )


def test_quantile_scores_are_exact(spark):
    rng = random.Random(2)
    cents = [
        rng.choice([0, rng.randint(-500, 500), 10**21 + rng.randint(0, 9)])
        for _ in range(203)
    ]
    amounts = [Decimal(amount) / 100 for amount in cents]
    scored_df = with_quantile_scores(
        make_df(spark, "x decimal(22,2)", zip(amounts)), {"score": col("x")}, levels=5
    )
    assert_same_rows(
        scored_df,
        [(x, 1 + 5 * sum(y < x for y in amounts) // len(amounts)) for x in amounts],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(-50, 50)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2**62, leaf) for leaf in range(2000, 2200)]
    edges += [tuple(rng.sample(range(3000, 3200), 2)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    degenerate_edges = [(7, 7), (9999, 9999), (1, 0), (None, 5)]
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges + degenerate_edges)
    )
    assert_same_rows(
        result_df, [(node, min(component)) for node, component in components.items()]
    )


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(make_df(spark, "a bigint, b bigint", [])).collect() == []
    )


@pytest.mark.parametrize(
    ("min_baskets", "small_basket"), [(3, 100), (3, 6), (2, 1), (1, 6)]
)
def test_frequent_pairs_are_exact_for_small_and_large_baskets(
    spark, min_baskets, small_basket
):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 20, 9, 7] + [1, 2, 3, 6] * 12
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    items_df = make_df(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert_same_rows(find_frequent_pairs(items_df, min_baskets, small_basket), expected)


def test_large_baskets_avoid_pair_explosion(spark):
    """Fully expanding two baskets of 200,000 items each would produce 40 billion pairs."""
    items_df = spark.range(200_000).selectExpr(
        "explode(array(-2, -1, id DIV 2)) AS basket", "id AS item"
    )
    assert_same_rows(
        find_frequent_pairs(items_df, 3).groupBy(expr("b - a"), "baskets").count(),
        [(1, 3, 100_000)],
    )


def test_finds_all_one_edit_pairs(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return len(longer) - len(shorter) == 1 and any(
            longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
        )

    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("ABÉ", repeat=length)
    ]
    groups = {
        1: words,
        2: ["AB", "BA", "AB" * 900, "AB" * 900 + "A", "AB" * 450 + "BB" + "AB" * 449],
        3: ["AA"],
    }
    df = make_df(
        spark,
        "owner int, word string",
        [(1, None), *((g, word) for g in groups for word in groups[g])],
    )
    expected = [
        (g, a, b)
        for g in groups
        for a, b in combinations(sorted(groups[g]), 2)
        if is_one_edit_apart(a, b)
    ]
    assert_same_rows(
        find_one_edit_pairs(df, ["owner"], "word").select("owner", "a.word", "b.word"),
        expected,
    )


def test_one_edit_join_avoids_broadcast_even_for_small_files(spark, tmp_path):
    make_df(
        spark, "owner int, name string", [(1, "BELLA"), (1, "BELA"), (1, "DELLA")]
    ).write.parquet(f"{tmp_path}/names")
    pairs_df = find_one_edit_pairs(
        spark.read.parquet(f"{tmp_path}/names"), ["owner"], "name"
    ).select("a.name", "b.name")
    assert "Broadcast" not in final_plan(pairs_df)
    assert_same_rows(pairs_df, [("BELA", "BELLA"), ("BELLA", "DELLA")])
