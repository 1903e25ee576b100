import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from feedwright.llm import jobs, mixing
from feedwright.llm.mixing import (
    MarginalTarget,
    fit_mixture,
    rake,
    with_tokens_and_topic,
)
from tests.llm.support import DOCUMENT_SCHEMA
from tests.support import assert_same_rows, make_df

MIXING_SCHEMA = (
    "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
)
TARGETS = {
    "source": MarginalTarget(exponent=0),
    "lang": MarginalTarget({"en": 0.4, None: 0.1}),
    "topic": MarginalTarget({"law": 0.25, "absent": 0.5}),
}
EXPECTED_SHARES = {
    "source": {"hot": 0.25, "a": 0.25, "b": 0.25, None: 0.25},
    "lang": {"en": 0.4, "de": 0.5, None: 0.1},
    "topic": {"law": 0.5, "art": 0.5},
}


def test_sampled_tokens_match_all_target_marginals(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(30_000):
        source = rng.choice(["hot", "hot", "hot", "a", "b", None])
        lang = (
            "en"
            if source == "hot" and rng.random() < 0.5
            else rng.choice(["en", "de", "de", None])
        )
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choice(["law", "art", "art"]),
                rng.randint(1, 100),
            )
        )
    documents_df = make_df(spark, MIXING_SCHEMA, rows)
    mixture = fit_mixture(documents_df, TARGETS, budget=0.3)
    sampled_rows = mixture.draw(documents_df).filter("selected").collect()
    total_tokens = sum(row.n_tokens for row in sampled_rows)
    assert total_tokens == pytest.approx(0.3 * sum(row[-1] for row in rows), rel=0.03)
    for column, shares in EXPECTED_SHARES.items():
        assert mixture.expected_shares(column) == pytest.approx(shares)
        actual = {
            value: sum(row.n_tokens for row in sampled_rows if row[column] == value)
            / total_tokens
            for value in shares
        }
        assert actual == pytest.approx(shares, abs=0.02)
    assert_same_rows(
        mixture.draw(documents_df.repartition(5)).filter("selected"), sampled_rows
    )


def test_raking_preserves_odds_ratio():
    cell_totals = np.array([40.0, 10, 20, 20])
    rows = np.array([0, 0, 1, 1])
    columns = np.array([0, 1, 0, 1])
    raked = cell_totals * rake(
        cell_totals, [(rows, np.array([6.0, 6])), (columns, np.array([6.0, 6]))], 0.5
    )
    assert raked == pytest.approx([4, 2, 2, 4])


def test_underrepresented_value_is_fully_sampled_and_edge_cases_use_cell_probability(
    spark,
):
    rows = [
        (1, "big", 990),
        (2, "small", 5),
        (2, "small", 5),
        (None, "small", None),
        (4, "banned", 1000),
    ]
    rows.append((5, "big", -7))
    documents_df = make_df(spark, "doc_id bigint, source string, n_tokens bigint", rows)
    mixture = fit_mixture(
        documents_df,
        {"source": MarginalTarget({"banned": 0}, exponent=0)},
        budget=0.099,
    )
    extended_df = documents_df.union(
        make_df(spark, "doc_id bigint, source string, n_tokens bigint", [(6, "new", 1)])
    )
    result = mixture.draw(
        extended_df.withColumns({"cell": lit("kept"), "probability": lit("old")})
    ).collect()
    assert [row.probability for row in result] == pytest.approx(
        [0.1, 1, 1, 1, 0, 0.1, 0]
    )
    assert all(
        row.cell == "kept" and row.selected == bool(row.probability)
        for row in result[1:5]
    )


def test_adds_token_counts_and_topics(spark):
    texts = [
        None,
        "",
        "All Rights\treserved. ALL RIGHTS RESERVED",
        "x = 1",
        "write to me@example.org",
        "w " * 300_000,
    ]
    annotated_df = with_tokens_and_topic(
        make_df(
            spark, f"{DOCUMENT_SCHEMA}, topic int", [(1, text, 0) for text in texts]
        )
    )
    expected = [
        (0, "general"),
        (0, "general"),
        (6, "legal"),
        (3, "technical"),
        (3, "contact"),
        (300_000, "general"),
    ]
    assert_same_rows(annotated_df.select("n_tokens", "topic"), expected)


def test_production_mix_meets_token_budget_and_english_share_in_expectation(
    spark, corpus
):
    mixed_df = jobs.mixed_sample(spark, corpus.folder).withColumn(
        "drawn", expr("n_tokens * probability")
    )
    metric_exprs = (
        "sum(drawn) / sum(n_tokens)",
        "sum(int(lang = 'en') * drawn) / sum(drawn)",
        "count(*)",
    )
    assert mixed_df.selectExpr(*metric_exprs).first() == pytest.approx((0.5, 0.5, 1000))


def test_empty_table(spark):
    documents_df = make_df(spark, MIXING_SCHEMA, [])
    assert fit_mixture(documents_df, TARGETS, 0.5).draw(documents_df).collect() == []


def test_rejects_invalid_arguments(spark, monkeypatch):
    documents_df = make_df(
        spark,
        MIXING_SCHEMA,
        [(doc_id, f"s{doc_id}", "en", "law", 1) for doc_id in range(3)],
    )
    with pytest.raises(ValueError, match="more than 1"):
        MarginalTarget({"a": 0.7, "b": 0.7})
    with pytest.raises(ValueError, match="budget"):
        fit_mixture(documents_df, TARGETS, 0)
    monkeypatch.setattr(mixing, "MAX_CELLS", 2)
    with pytest.raises(ValueError, match="combinations"):
        fit_mixture(documents_df, TARGETS, 0.5)
