import random
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import col

from feedwright.llm import urls
from feedwright.llm.boosting import train_boosted_trees
from feedwright.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_lexical_features,
    train_url_filter,
)
from feedwright.operators.joins import join_dimension
from tests.llm.support import SYLLABLES, uses_python_udf
from tests.support import assert_same_rows, make_df

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "a.test", "/"),
    UrlRule(BLOCK, "test", "/xy"),
]


def generate_urls(seed, count):
    """Generate labelled URLs. Spam has a random host, many query parameters, or a domain detectable only by its statistics."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        kind = rng.choice(["clean", "clean", "clean", "host", "parameters", "domain"])
        subdomain = (
            f"{rng.getrandbits(60):x}"
            if kind == "host"
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        domain = (
            "evil.test"
            if kind == "domain"
            else rng.choice(["live.test", "veil.test", "example.org"])
        )
        num_params = rng.randint(5, 9) if kind == "parameters" else rng.randint(0, 2)
        query = "&".join(f"k{n}=v" for n in range(num_params))
        rows.append(
            (
                f"https://{subdomain}.{domain}/news/{rng.randrange(10**4)}?{query}",
                kind != "clean",
            )
        )
    return rows


@pytest.fixture(scope="module")
def url_filter(spark):
    return train_url_filter(
        make_df(
            spark,
            LABELLED_URL_SCHEMA,
            [*generate_urls(1, 1200), (None, False), ("x", None)],
        ),
        trees=5,
    )


def test_trees_classify_held_out_urls(spark, url_filter):
    predictions_df = url_filter.judge(
        make_df(spark, LABELLED_URL_SCHEMA, generate_urls(2, 500))
    )
    assert (
        sum((row.verdict == BLOCK) == row.blocked for row in predictions_df.collect())
        >= 490
    )
    assert not uses_python_udf(predictions_df)


def test_smallest_domain_keeps_statistics_at_high_cardinality(spark, monkeypatch):
    # Only the suffix statistics matter here, so skip feature extraction and training on the four million synthetic URLs.
    monkeypatch.setattr(urls, "materialize", lambda df, purpose: df)
    monkeypatch.setattr(urls, "train_boosted_trees", lambda *args: None)
    domain_ids_df = spark.range(200_001 * urls.MIN_SUFFIX_URLS).selectExpr(
        "id % 200001 AS n"
    )
    labelled_df = domain_ids_df.selectExpr(
        "concat('h://', if(n = 0, 'z', string(n)), '.test') AS url", "n = 0 AS blocked"
    )
    suffix_stats_df = train_url_filter(labelled_df).suffixes.filter("suffix = 'z.test'")
    assert_same_rows(suffix_stats_df, [("domain", "z.test", urls.MIN_SUFFIX_URLS, 1.0)])


def test_verdicts_are_unchanged_when_suffix_table_exceeds_broadcast_limit(
    spark, url_filter, monkeypatch
):
    urls_df = make_df(spark, LABELLED_URL_SCHEMA, generate_urls(3, 50))
    expected = url_filter.judge(urls_df).collect()
    monkeypatch.setattr(urls, "join_dimension", partial(join_dimension, limit=0))
    predictions_df = replace(
        url_filter, suffixes=url_filter.suffixes.hint("merge")
    ).judge(urls_df)
    assert (
        "Broadcast"
        not in predictions_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(predictions_df, expected)


def test_parses_host_and_path_and_applies_rules(spark, url_filter):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/A?x=/b#c",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("x://org/a\nb://c", "org", "/a\nb://c", "org/", ALLOW),
        ("http://a.test/xyz", "a.test", "/xyz", "test/xy", BLOCK),
        ("http://a.test/xyz", "a.test", "/xyz", "test/xy", BLOCK),
        (
            f"http://a.test/{'p' * 200_000}",
            "a.test",
            f"/{'p' * 200_000}",
            "a.test/",
            ALLOW,
        ),
        ("http://example.org?/es/", "example.org", "", None, None),
        ("http://Ü.example.org:80/es/", "Ü.example.org:80", "/es/", None, None),
        ("example.org/es/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    rows = [(url, "kept", None, 1) for url, *_ in cases]
    urls_df = make_df(spark, "url string, length string, chosen int, host int", rows)
    predictions = url_filter.judge(urls_df, RULES).collect()
    assert_same_rows(
        [(r.url, r.host, r.path, r.rule, r.rule and r.verdict) for r in predictions],
        cases,
    )
    assert {(row.length, row.chosen) for row in predictions} == {("kept", None)}
    assert all(
        row.verdict == (BLOCK if row.block_score > 0.5 else ALLOW)
        for row in predictions
        if row.rule is None
    )


def test_lexical_features_match_hand_computed_values(spark):
    features = extract_lexical_features(col("url"))
    row = (
        make_df(spark, "url string", [("h://a-1.a-1./x/2?k=v&l#z",)])
        .withColumns(features)
        .first()
    )
    expected = {
        "length": 24,
        "host_length": 8,
        "path_length": 4,
        "query_length": 5,
        "host_depth": 2,
        "path_depth": 2,
    }
    expected |= {
        "host_hyphens": 2,
        "digit_ratio": 0.125,
        "host_digit_ratio": 0.25,
        "host_entropy": 2,
        "parameters": 2,
    }
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_stump_leaf_values_equal_newton_step(spark):
    rows = [
        (1.0, None, False),
        (1.0, 1.0, False),
        (1.0, 2.0, False),
        (1.0, 2.0, False),
        (1.0, 5.0, None),
    ]
    rows += [(1.0, value, True) for value in (3.0, 4.0, 4.0, 9.0)]
    train_df = make_df(spark, "noise double, x double, label boolean", rows)
    (stump,) = train_boosted_trees(
        train_df, ["noise", "x"], "label", trees=1, depth=1, learning_rate=1
    ).trees
    assert (stump.features, stump.thresholds, stump.leaves) == (
        (1,),
        (2.0,),
        (-1.0, 1.0),
    )


def test_empty_tables(spark, url_filter):
    empty_df = make_df(spark, LABELLED_URL_SCHEMA, [])
    assert url_filter.judge(empty_df, RULES).collect() == []
    prediction = (
        train_url_filter(empty_df, trees=1)
        .judge(make_df(spark, "url string", [("http://a.b/",)]))
        .first()
    )
    assert (prediction.block_score, prediction.verdict) == (0.5, ALLOW)
