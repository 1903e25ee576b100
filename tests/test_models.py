"""Test the models for row coverage, holdout accuracy and data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest

from feedwright.marketing.sql import RFM_METRICS
from feedwright.models import sql
from feedwright.models.lapses import customer_lapse_model
from feedwright.models.logistic import LogisticModel
from feedwright.models.no_shows import no_show_model
from feedwright.models.recommendations import product_recommendations
from feedwright.models.segments import SegmentationModel, customer_segments
from feedwright.models.store import load_model
from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    make_df,
    make_sources,
    run_sql,
)


def area_under_roc(scores, label):
    positives = scores[label].sum()
    rank_sum = scores.probability.rank()[scores[label] == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scores) - positives)
    )


@pytest.mark.parametrize(
    ("train", "name", "label", "outcomes", "least_area"),
    [
        (no_show_model, "no_shows", "no_show", sql.NO_SHOW_OUTCOMES, 0.62),
        (customer_lapse_model, "lapses", "lapsed", sql.LAPSE_OUTCOMES, 0.68),
    ],
    ids=["no_shows", "lapses"],
)
def test_classifier_meets_min_auc_on_holdout_period(
    spark, environment, train, name, label, outcomes, least_area
):
    folder = get_data_dir("sf0.1")
    result_df = train(spark, folder, environment=environment)
    scores = result_df.toPandas()
    artifact = load_model(spark, environment, name)

    assert_matches_sql(result_df.drop("probability"), folder, outcomes)
    assert scores.probability.between(0, 1).all()
    assert area_under_roc(scores, label) >= least_area
    assert scores.probability.mean() == pytest.approx(scores[label].mean(), abs=0.05)
    assert artifact["quality"]["area_under_roc"] == pytest.approx(
        area_under_roc(scores, label), abs=0.005
    )
    assert LogisticModel(**artifact["model"]).weights


def test_no_show_model_has_no_target_leakage(spark, messy_folder, tmp_path):
    original_df = no_show_model(spark, messy_folder)
    assert_matches_sql(
        original_df.drop("probability"), messy_folder, sql.NO_SHOW_OUTCOMES
    )
    scored_ids = {row.appointment_id for row in original_df.collect()}
    tables = generate_messy_tables(seed=1)
    tables["svcs_appointment"] = [
        (
            row | {"status": "Canceled", "last_modified_date": None}
            if row["appointment_id"] in scored_ids
            else row
        )
        for row in tables["svcs_appointment"]
    ]
    sorted_appointments = sorted(
        tables["svcs_appointment"], key=lambda row: row["svcs_update_tstmp"]
    )
    work_orders = {
        row["appointment_id"]: row["work_order_id"]
        for row in sorted_appointments
        if row["appointment_id"] in scored_ids
    }
    tables["svcs_work_order"] = [
        (
            row | {"cancellation_reason": "No-Show"}
            if row["work_order_id"] in work_orders.values()
            else row
        )
        for row in tables["svcs_work_order"]
    ]
    modified_df = no_show_model(spark, make_sources(spark, tmp_path, **tables).location)
    assert_same_rows(modified_df.drop("no_show"), original_df.drop("no_show"))


def test_future_purchases_do_not_affect_lapse_probabilities(
    spark, messy_folder, tmp_path
):
    original_df = customer_lapse_model(spark, messy_folder)
    assert_matches_sql(
        original_df.drop("probability"), messy_folder, sql.LAPSE_OUTCOMES
    )
    sales_rows = [
        row | {"customer_eid": None} if row["day_dt"] >= date(2021, 3, 1) else row
        for row in generate_messy_tables(seed=1)["sales_trans_sku"]
    ]
    modified_df = customer_lapse_model(
        spark, make_sources(spark, tmp_path, sales_trans_sku=sales_rows).location
    )
    assert_same_rows(modified_df.drop("lapsed"), original_df.drop("lapsed"))


def test_single_class_training_gives_smoothed_constant_probability(spark):
    train_df = make_df(spark, "x double, y int", [(1.0, 0), (2.0, 0)])
    assert train_df.select(
        LogisticModel.fit(train_df, ["x"], "y").probability()
    ).first()[0] == pytest.approx(0.25)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, environment, scale
):
    result_df = customer_segments(spark, get_data_dir(scale), environment=environment)
    buyers = result_df.toPandas()
    features = np.log1p(
        buyers[["recency_days", "frequency", "monetary"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    saved_model = SegmentationModel(
        **load_model(spark, environment, "segments")["model"]
    )

    assert_matches_sql(result_df.drop("segment"), get_data_dir(scale), RFM_METRICS)
    assert set(buyers.segment) == set(range(5))
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(buyers)), buyers.segment].sum()
        <= 0.35 * (features**2).sum()
    )
    assert_same_rows(result_df.withColumn("segment", saved_model.segment()), result_df)


@pytest.mark.parametrize("different", [1, 5, 6])
def test_segments_are_populated_with_few_distinct_feature_vectors(
    spark, tmp_path, different
):
    template = generate_messy_tables(seed=1)["sales_trans_sku"][0] | {"product_id": 1}
    sales_rows = [
        template
        | {
            "sales_instance_id": n,
            "customer_eid": n,
            "day_dt": date(2021, 4, min(n, different)),
        }
        for n in range(1, 300)
    ]
    result_df = customer_segments(
        spark, make_sources(spark, tmp_path, sales_trans_sku=sales_rows).location
    )
    assert {row.segment for row in result_df.collect()} == set(range(min(different, 5)))


def get_validated_recommendations(spark, folder, environment):
    """Return each customer's past purchases, new holdout purchases and recommendations, after validating the latter."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, is_historical in run_sql(folder, sql.FIRST_PURCHASES)[1]:
        (history if is_historical else holdout)[customer].add(product)
    result_df = product_recommendations(spark, folder, environment=environment)
    for customer, position, product in sorted(result_df.collect()):
        recommendations[customer].append(product)
        assert position == len(recommendations[customer])

    catalog = set().union(*history.values())
    assert result_df.dtypes == [
        ("customer_eid", "bigint"),
        ("position", "int"),
        ("product_id", "bigint"),
    ]
    assert recommendations.keys() <= history.keys()
    for customer, purchased in history.items():
        assert (
            len(set(recommendations[customer]))
            == len(recommendations[customer])
            == min(10, len(catalog) - len(purchased))
        )
        assert purchased.isdisjoint(recommendations[customer]) and catalog.issuperset(
            recommendations[customer]
        )
    return (
        history,
        {
            customer: new_products
            for customer, new_products in holdout.items()
            if customer in history
        },
        recommendations,
    )


def test_recommends_all_unpurchased_products_in_small_catalog(
    spark, messy_folder, environment
):
    get_validated_recommendations(spark, messy_folder, environment)


def test_recommendations_outperform_best_seller_baseline(spark, environment):
    history, holdout, recommendations = get_validated_recommendations(
        spark, get_data_dir("sf0.1"), environment
    )
    ranked_products = [
        product
        for product, _ in Counter(
            p for purchased in history.values() for p in purchased
        ).most_common()
    ]
    best_sellers = {
        c: list(islice((p for p in ranked_products if p not in history[c]), 10))
        for c in holdout
    }
    hit_rate, baseline = (
        np.mean(
            [
                not new_products.isdisjoint(predictions[customer])
                for customer, new_products in holdout.items()
            ]
        )
        for predictions in (recommendations, best_sellers)
    )
    metrics = load_model(spark, environment, "recommendations")["quality"]

    assert hit_rate > 2 * baseline
    assert metrics["hit_rate"] == pytest.approx(hit_rate)
    assert metrics["best_seller_hit_rate"] == pytest.approx(baseline, abs=0.005)


@pytest.mark.parametrize(
    "train",
    [no_show_model, customer_lapse_model, customer_segments, product_recommendations],
)
def test_empty_sources_return_no_rows(spark, tmp_path, train):
    assert train(spark, make_sources(spark, tmp_path).location).collect() == []
