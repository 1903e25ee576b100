"""Tests for the quality, toxicity and language classifiers: held-out accuracy, numerical correctness and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from feedwright.llm import jobs, language, toxicity
from feedwright.llm.quality import fit_isotonic_regression, train_quality_model
from feedwright.llm.recurrent import ForwardPass, init_weights
from feedwright.llm.samples import LabelledSample, draw_labelled_sample
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_key,
    create_documents_df,
    generate_text,
    mutate_text,
)
from tests.support import make_df

# Nonsense words used as placeholders for insults.
INSULTS = ["zorquaxed", "zorquaxing", "vumblewick"]
OTHER_SYLLABLES = "жо ши ты вя эк юл".split()


def create_labels_df(spark, label_col, values):
    return make_df(spark, f"doc_id bigint, {label_col} int", enumerate(values))


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(1)
    # Make every third text low quality by uppercasing it and adding exclamation marks.
    texts = [
        (
            generate_text(rng, 150)
            if n % 3
            else generate_text(rng, 150).upper().replace(" ", "!! ")
        )
        for n in range(90)
    ]
    labels = create_labels_df(
        spark, "quality", [int(n % 3 > 0) for n in range(90)] + [1, 0, None]
    )
    return train_quality_model(
        create_documents_df(spark, texts + EDGE_CASE_TEXTS), labels
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(2)
    insertions = [rng.choice(INSULTS) if n % 4 == 0 else "" for n in range(160)]
    texts = [
        f"{generate_text(rng, rng.randint(0, 90))} {insult} {generate_text(rng, 20)}"
        for insult in insertions
    ]
    labels = create_labels_df(
        spark, "toxic", [int(bool(insult)) for insult in insertions] + [1, 0, 1, None]
    )
    return toxicity.train_toxicity_model(
        create_documents_df(spark, texts + EDGE_CASE_TEXTS), labels
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(3)
    rows = [
        (
            (generate_text(rng, 40), "aa")
            if n % 2
            else (generate_text(rng, 40, OTHER_SYLLABLES), "bb")
        )
        for n in range(40)
    ]
    rows += [(None, "cc"), ("123", "dd"), (generate_text(rng, 9), None)]
    documents = make_df(
        spark,
        f"{DOCUMENT_SCHEMA}, lang string",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    return language.train_language_id_model(documents)


@pytest.fixture(params=["quality_model", "toxicity_model", "language_model"])
def classify(request):
    model = request.getfixturevalue(request.param)
    return model.predict if request.param == "language_model" else model.score


def held_out_recall(predictions, labels, label_col):
    """Return the per-class recall on held-out documents."""
    eval_df = predictions.filter("held_out").join(labels, "doc_id")
    return dict(
        eval_df.groupBy(label_col)
        .agg(avg((col("predicted") == col(label_col)).cast("int")))
        .collect()
    )


def test_quality_recall_on_held_out_documents(spark, large_corpus):
    recall = held_out_recall(
        jobs.quality_scores(spark, large_corpus.folder),
        large_corpus.labels(),
        "quality",
    )
    assert recall[1] > 0.98 and recall[0] > 0.9


def test_toxicity_recall_on_held_out_documents(spark, large_corpus):
    recall = held_out_recall(
        jobs.toxicity_scores(spark, large_corpus.folder), large_corpus.labels(), "toxic"
    )
    assert recall[0] > 0.97 and recall[1] > 0.9


def test_language_accuracy_on_held_out_documents(spark, corpus):
    eval_df = (
        jobs.document_languages(spark, corpus.folder)
        .filter("held_out")
        .join(corpus.documents(), "doc_id")
    )
    assert eval_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98


def test_handles_edge_cases_and_column_name_collisions(spark, classify):
    texts = [*EDGE_CASE_TEXTS, "ka" * 600_000, generate_text(random.Random(4), 250_000)]
    rows = [(n, text, "old", n) for n, text in enumerate(texts)] + [
        (None, "Two Words", None, None)
    ] * 2
    result = classify(
        make_df(spark, f"{DOCUMENT_SCHEMA}, score string, fields int", rows)
    ).collect()
    assert [(row.doc_id, row.text, row.fields) for row in result] == [
        (n, text, extra) for n, text, _, extra in rows
    ]
    assert all(0 <= row.score <= 1 for row in result)
    assert result[0].score == result[1].score == 0
    assert result[-1].score == pytest.approx(
        result[len(EDGE_CASE_TEXTS) - 1].score, abs=1e-5
    )


def test_empty_table(spark, classify):
    assert classify(create_documents_df(spark, [])).collect() == []


def test_score_filter_evaluates_udf_once(spark, corpus, quality_model):
    filtered_df = quality_model.score(corpus.documents()).filter("score >= 0.3")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    ("labels", "good", "toxic"),
    [([], True, False), ([0, 0], False, False), ([1, 1], True, True)],
)
def test_predictions_are_constant_with_fewer_than_two_classes(
    spark, labels, good, toxic
):
    documents = create_documents_df(spark, ["some words", "other words"])
    quality_df = train_quality_model(
        documents, create_labels_df(spark, "quality", labels)
    ).score(documents)
    assert {row.score >= jobs.GOOD_FROM for row in quality_df.collect()} == {good}
    toxicity_df = toxicity.train_toxicity_model(
        documents, create_labels_df(spark, "toxic", labels)
    ).score(documents)
    assert {row.score >= jobs.TOXIC_FROM for row in toxicity_df.collect()} == {toxic}


def test_trains_with_one_example_per_class(spark):
    documents = create_documents_df(spark, ["a", "B!"])
    models = (
        train_quality_model(documents, create_labels_df(spark, "quality", [1, 0])),
        toxicity.train_toxicity_model(
            documents, create_labels_df(spark, "toxic", [1, 0]), steps=3
        ),
    )
    assert all(
        0 <= row.score <= 1
        for model in models
        for row in model.score(documents).collect()
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots, probs = fit_isotonic_regression(
        np.array([0.0, 0.1, 0.2, 0.3]), np.array([0, 1, 0, 1]), np.array([1.0, 3, 1, 1])
    )
    assert np.interp([-9, 0.1, 0.2, 9], knots, probs) == pytest.approx(
        [0, 0.75, 0.75, 1], abs=0.01
    )


def test_detects_single_insult_anywhere_in_long_text(spark, toxicity_model):
    words = generate_text(random.Random(5), 20_000).split()
    positions = [
        0,
        toxicity.STRIDE,
        toxicity.WINDOW - 1,
        toxicity.STRIDE * toxicity.WINDOWS_PER_BATCH,
        len(words),
    ]
    texts = [
        " ".join([*words[:position], "Vumblewick!", *words[position:]])
        for position in positions
    ]
    unseen_form = f"{generate_text(random.Random(6), 50)} zorquaxes"
    documents = create_documents_df(spark, [" ".join(words), *texts, unseen_form])
    scores = [row.score for row in toxicity_model.score(documents).collect()]
    assert scores[0] < 0.5 < min(scores[1:])


@pytest.mark.parametrize("length", [1, 31, 32, 33, 56, 57, 1000])
def test_windows_cover_every_word_and_overlap(length):
    batch = toxicity.TokenizedBatch(
        pa.array([" ".join(f"w{n}" for n in range(length))])
    )
    word_ids, mask = batch.windows(slice(None))
    assert set(word_ids[mask]) == set(range(length))
    assert (np.diff(batch.starts) <= toxicity.STRIDE).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    grad_logits = np.array([1.0, -2.0])
    grad_weights, grad_inputs = ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(grad_logits)
    for values, gradient in [
        (inputs, grad_inputs),
        *((weights[name], grad_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = ForwardPass(weights, inputs, mask).logits @ grad_logits
            values[index] += 1e-7
            after = ForwardPass(weights, inputs, mask).logits @ grad_logits
            values[index] -= 1e-7
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-5)


def test_language_outputs_match_kernel_ridge_regression_on_ngram_sets():
    def kernel(left_texts, right_texts):
        def extract_ngrams(text):
            padded = f" {text.lower()} "
            return {
                padded[start : start + n]
                for n in language.NGRAM_ORDERS
                for start in range(len(padded) - n + 1)
            }

        left_ngrams = list(map(extract_ngrams, left_texts))
        right_ngrams = list(map(extract_ngrams, right_texts))
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
                for a in left_ngrams
            ]
        )

    train_texts = ["the cat sat", "der Hund", "a cat ran", "die Hütte"]
    test_texts = ["The rat", "der Hut", "zz"]
    sample = LabelledSample(
        pa.array(train_texts), np.array(["en", "de", "en", "de"], object), {}
    )
    model = language.fit_language_id_model(sample, landmarks=4, ridge=0.1)
    dual_coef = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.1 * np.eye(4), np.eye(2)[[1, 0, 1, 0]]
    )
    assert model.outputs(pa.array(test_texts)) == pytest.approx(
        kernel(test_texts, train_texts) @ dual_coef, abs=1e-5
    )


def test_language_is_undetermined_without_letters_or_training_data(
    spark, language_model
):
    documents = create_documents_df(
        spark, [None, "", "12 !?", "kalo miren", "7 " * 200_000 + "ЖОШИ тывя"]
    )
    assert language_model.languages == ("aa", "bb")
    assert [row.lang_pred for row in language_model.predict(documents).collect()] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
    ]
    untrained = language.train_language_id_model(
        make_df(spark, f"{DOCUMENT_SCHEMA}, lang string", [])
    )
    assert {
        (row.lang_pred, row.score)
        for row in collect_by_key(untrained.predict(documents)).values()
    } == {("und", 0)}


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rng = random.Random(7)
    base_text = generate_text(rng, 200)
    texts = [generate_text(rng, 200) for _ in range(300)] + [
        mutate_text(rng, base_text, 1) for _ in range(100)
    ]
    documents = create_documents_df(spark, texts)
    labels = create_labels_df(spark, "toxic", [int(n < 20) for n in range(400)])

    def draw_sample(df, **limits):
        return draw_labelled_sample(
            df, labels, "toxic", key="doc_id", text="text", **limits
        )

    full = draw_sample(documents, max_rows=400, max_bytes=10**7)
    capped = draw_sample(documents, max_rows=50, max_bytes=10**7)
    assert full.population == {0: 380, 1: 20} and len(full.texts) < 310
    assert len(capped.texts) <= 50 and capped.labels.sum() >= 15
    assert (
        capped.texts
        == draw_sample(documents.repartition(3), max_rows=50, max_bytes=10**7).texts
    )
    assert (
        90_000
        < sum(
            map(
                len,
                draw_sample(documents, max_rows=400, max_bytes=10**5).texts.to_pylist(),
            )
        )
        <= 10**5
    )
