import math
import random
from collections import Counter
from dataclasses import replace

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from feedwright.llm import arrays, jobs, maxent, sql
from feedwright.llm.maxent import SoftmaxBatch, TokenBatch, train_maxent_model
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    split_ascii_words,
    collect_by_key,
    create_documents_df,
    generate_text,
)
from tests.support import make_df

RNG = random.Random(1)
# Synthetic pattern that can only be learned by a skip-gram feature that ignores the middle word.
BRACKETED_TEXTS = [
    f"{generate_text(RNG, 20)} open{n % 2} filler{n} close{n % 2}" for n in range(400)
]
TEXTS = [*BRACKETED_TEXTS, *EDGE_CASE_TEXTS, "z" * 500]


@pytest.fixture(scope="module")
def model(spark):
    return train_maxent_model(
        create_documents_df(spark, TEXTS).coalesce(2), classed_words=60
    )


def test_counts_and_baseline_match_sql_and_model_beats_baseline(spark, corpus):
    result = collect_by_key(jobs.language_model_scores(spark, corpus.folder))
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{corpus.folder}/documents.parquet'"
        )
        expected = conn.sql(sql.UNIGRAM_BASE_SCORES).fetchall()
    assert len(expected) == len(result)
    for *exact_fields, base_score in expected:
        row = result[exact_fields[0]]
        assert list(row[:5]) == exact_fields and row.base_score == pytest.approx(
            base_score, rel=1e-10
        )
    held_out = [row for row in result.values() if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_edge_cases_and_rare_words_match_brute_force(spark, model):
    counts = Counter(
        token for text in TEXTS for token in [*split_ascii_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    texts = [*TEXTS[-20:], "never seen FILLER7 filler7", generate_text(RNG, 200_000)]
    rows = [(n, text, n, "kept", "old") for n, text in enumerate(texts)] + [
        (None, texts[0], 0, None, None)
    ] * 2
    result = model.score(
        make_df(spark, f"{DOCUMENT_SCHEMA}, row int, part string, score string", rows)
    ).collect()
    assert Counter(row[:3] for row in result) == Counter(
        (key, n, part) for key, _, n, part, _ in rows
    )
    for row in result:
        tokens = [*split_ascii_words(texts[row.row]), None]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
        )
        assert -math.inf < row.score < 0


def probability_at(network, text, positions):
    batch = SoftmaxBatch(
        network, TokenBatch(pa.array([text]), network.classes), np.array(positions)
    )
    return batch.chances.take(batch.chosen).astype(float).prod()


def test_next_token_probabilities_sum_to_one(model):
    next_words = [*model.network.classes.words.to_pylist(), "rareword"]
    assert sum(
        probability_at(model.network, f"open1 the {word}", [2]) for word in next_words
    ) == pytest.approx(1, abs=1e-5)


def test_score_is_log_product_of_softmax_probabilities(spark, model):
    text = "the open0 a close0"
    expected = math.log10(probability_at(model.network, text, range(5)))
    assert model.score(
        create_documents_df(spark, [text])
    ).first().score == pytest.approx(expected, abs=1e-4)


def test_skip_gram_features_span_unknown_word(spark, model):
    matching, mismatched = sorted(
        model.score(
            create_documents_df(spark, ["open1 qq close1", "open1 qq close0"])
        ).collect()
    )
    assert matching.base_score == pytest.approx(mismatched.base_score)
    assert matching.score > mismatched.score + 0.5


def test_rare_words_are_distinguished_as_context_and_target(spark):
    # Synthetic pairs of equally frequent words, all outside the frequent-word shortlist.
    texts = [f"the the the key{n % 4} lock{n % 4} filler{n}" for n in range(400)]
    trained_model = train_maxent_model(
        create_documents_df(spark, texts).coalesce(2), classed_words=1
    )
    eval_texts = [
        f"the the the {pair} new" for pair in ("key1 lock1", "key2 lock1", "key1 lock2")
    ]
    matching, *mismatched = sorted(
        trained_model.score(create_documents_df(spark, eval_texts)).collect()
    )
    for row in mismatched:
        assert matching.base_score == pytest.approx(row.base_score)
        assert matching.score > row.score + 0.5


def test_known_and_unseen_word_probabilities_sum_to_one(model):
    counts = Counter(
        token for text in TEXTS for token in [*split_ascii_words(text), ""]
    )
    shortlist = model.network.classes.words.to_pylist()
    smoothed_counts = {
        word: count + 0.5 for word, count in counts.items() if word not in shortlist
    }
    evaluations = model.network.evaluate(
        pa.array([f"open1 the {word}" for word in smoothed_counts])
    ).to_pylist()
    gains = [evaluation["rare_words"][-1]["gain"] for evaluation in evaluations]
    rare_conditional_mass = (
        sum(count * 10**gain for count, gain in zip(smoothed_counts.values(), gains))
        + 0.5
    ) / (sum(smoothed_counts.values()) + 0.5)
    shortlist_mass = sum(
        probability_at(model.network, f"open1 the {word}", [2]) for word in shortlist
    )
    assert np.std(gains) > 0.01
    assert shortlist_mass + rare_conditional_mass * probability_at(
        model.network, "open1 the rareword", [2]
    ) == pytest.approx(1, abs=1e-5)


def test_model_size_grows_with_corpus(spark, model):
    extra_text = " ".join(f"word{n}" for n in range(6399))
    larger_model = train_maxent_model(
        create_documents_df(spark, [*TEXTS, extra_text]).coalesce(2),
        classed_words=60,
        phases=1,
    )
    assert len(larger_model.network.weights) > len(model.network.weights)
    assert larger_model.network.stretch == model.network.stretch + 100
    assert larger_model.network.subclasses >= model.network.subclasses + 6399 // 7


def test_sharded_model_scores_match_broadcast_model(spark, model):
    sharded_model = train_maxent_model(
        create_documents_df(spark, TEXTS).coalesce(2),
        classed_words=60,
        broadcast_bytes=0,
    )
    assert sharded_model.network.weights is None
    documents_df = create_documents_df(spark, [*TEXTS, "never seen"])
    expected = {
        key: pytest.approx(tuple(row))
        for key, row in collect_by_key(model.score(documents_df)).items()
    }
    assert collect_by_key(sharded_model.score(documents_df)) == expected
    assert sharded_model.score(create_documents_df(spark, [])).collect() == []


@pytest.fixture(scope="module")
def blocked(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(maxent, "UPPER_SUBCLASSES", 1)
        return train_maxent_model(
            create_documents_df(spark, TEXTS).coalesce(2),
            classed_words=60,
            block_rows=2**14,
        )


def test_multi_block_model_matches_counts_and_learns_skip_grams(spark, model, blocked):
    assert blocked.network.weights is None and blocked.sharded.blocks.value.count == 3
    assert 3 * blocked.network.stretch >= model.network.stretch
    documents_df = create_documents_df(
        spark, ["open1 qq close1", "open1 qq close0", *TEXTS]
    )
    expected, result = (
        collect_by_key(trained_model.score(documents_df))
        for trained_model in (model, blocked)
    )
    assert {key: row[:-1] for key, row in result.items()} == {
        k: pytest.approx(r[:-1]) for k, r in expected.items()
    }
    assert result[0].score > result[1].score + 0.5


def test_shuffle_payload_is_under_24_bytes_per_token(blocked):
    text = generate_text(RNG, 50_000)
    payloads = blocked.sharded.blocks.value.token_parcels(
        pa.record_batch({"number": [0], "text": [text]})
    )
    assert set(payloads["block"].to_pylist()) == {0, 1, 2}
    assert payloads.nbytes < 24 * len(split_ascii_words(text))


def test_lower_branches_and_skewed_blocks_do_not_change_scores(
    spark, model, monkeypatch
):
    for name, value in {
        "UPPER_SUBCLASSES": 1,
        "TOKENS_PER_TASK": 1500,
        "SAMPLED_SHARE": 1.0,
    }.items():
        monkeypatch.setattr(maxent, name, value)
    documents_df = create_documents_df(spark, TEXTS)
    sharded_model = train_maxent_model(
        documents_df.coalesce(2), classed_words=60, broadcast_bytes=0
    )
    assert (
        sharded_model.sharded.lanes(documents_df.fillna(""), maxent.SCORING_WAVES)[0]
        > 1
    )
    expected = {
        key: pytest.approx(tuple(row))
        for key, row in collect_by_key(model.score(documents_df)).items()
    }
    assert collect_by_key(sharded_model.score(documents_df)) == expected


def test_sharded_model_scores_rare_and_unseen_words_without_explode(
    spark, model, monkeypatch
):
    monkeypatch.setattr(maxent, "UPPER_SUBCLASSES", 1)
    sharded_model = train_maxent_model(
        create_documents_df(spark, TEXTS).coalesce(2),
        classed_words=60,
        broadcast_bytes=0,
    )
    # Synthetic text with enough rare words to overflow a 16-bit rank; every other word is unseen.
    mixed_text = " ".join(f"filler{n % 400} unseen{n}" for n in range(35_000))
    documents_df = create_documents_df(
        spark,
        [mixed_text, "never seen", "open1 filler7 close1 never", *EDGE_CASE_TEXTS],
    )
    scored_df = sharded_model.score(documents_df)
    plan = scored_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and plan.count("Join") == 1
    assert collect_by_key(scored_df) == {
        key: pytest.approx(tuple(row))
        for key, row in collect_by_key(model.score(documents_df)).items()
    }


def test_null_and_blank_texts_are_counted_and_scored(spark, blocked):
    blank_df = create_documents_df(spark, [None, "", " \t"])
    assert train_maxent_model(blank_df, phases=1).counts.collect() == [("", 3)]
    assert [
        (row.n_tokens, row.n_known) for row in blocked.score(blank_df).collect()
    ] == [(1, 1)] * 3


def test_weight_update_with_repeated_rows_matches_sequential_updates():
    rng = np.random.default_rng(1)
    rows = rng.zipf(1.3, 500) % 200
    update_counts = rng.integers(0, 99, 200, np.uint32)
    weights, errors = (
        rng.standard_normal((num_rows, maxent.CLASS_SIZE), np.float32)
        for num_rows in (200, 500)
    )
    batch_counts = np.bincount(rows, minlength=200)
    expected_weights = weights.astype(float)
    expected_counts = update_counts + batch_counts
    inverse_step_sizes = (
        np.sqrt(expected_counts + maxent.PRIOR_VISITS) / maxent.LEARNING_RATE
        + maxent.DAMPING * batch_counts
    )
    for row, error in zip(rows, errors):
        expected_weights[row] -= error / inverse_step_sizes[row]
    maxent._update_weights(weights, update_counts, rows, weights[rows], errors)
    assert (
        update_counts.tolist() == expected_counts.tolist()
        and weights == pytest.approx(expected_weights, abs=1e-5)
    )


@pytest.mark.parametrize("size", [1, 16, 4096, 4097, 10_023])
def test_token_runs_are_assigned_to_steps_round_robin(model, size):
    tokens = TokenBatch(pa.array(["a " * (size - 1)]), model.network.classes)
    tokens.identities = np.arange(size, dtype=np.uint64)
    interleaved = maxent.InterleavedBatch(tokens)
    num_steps = math.ceil(size / maxent.TOKENS_PER_STEP)
    expected = [
        [n for n in range(size) if n // maxent.RUN_LENGTH % num_steps == step]
        for step in range(num_steps)
    ]
    assert [
        interleaved.identities[positions].tolist() for positions in interleaved.steps
    ] == expected


def test_precomputed_factors_match_weights_and_are_disabled_when_clipping_is_needed(
    model,
):
    network = model.network
    tokens = TokenBatch(pa.array(BRACKETED_TEXTS), model.network.classes)
    assert network.finished().factors is not None
    for factor_gains, weight_gains in zip(
        network.finished().gains(tokens), network.gains(tokens)
    ):
        assert factor_gains == pytest.approx(weight_gains, abs=1e-5)
    assert replace(network, weights=network.weights * 1000).finished().factors is None


@pytest.mark.parametrize(
    "divisor", [1, 3, 49, 123_970, 2**18 - 1, 2**18, 2**18 + 1, 2**40 + 7]
)
def test_mod_uint64_is_exact(divisor):
    rng = random.Random(divisor)
    multiples = [rng.randrange(1, 2**64 // divisor) * divisor for _ in range(5000)]
    values = [
        0,
        2**64 - 1,
        *(
            value + offset
            for value in multiples
            for offset in (-1, 0, rng.randrange(divisor))
        ),
    ]
    high_bits, low_bits = np.array(
        [divmod(value, 2**32) for value in values], np.uint32
    ).T
    assert arrays.mod_uint64(high_bits, low_bits, divisor).tolist() == [
        value % divisor for value in values
    ]


def test_empty_tables(spark, model):
    assert model.score(create_documents_df(spark, [])).collect() == []
    untrained_model = train_maxent_model(create_documents_df(spark, []))
    assert untrained_model.train_tokens == 0
    assert untrained_model.score(
        create_documents_df(spark, ["a b"])
    ).first() == pytest.approx((0, 3, 0, 0, 0), abs=1e-6)
