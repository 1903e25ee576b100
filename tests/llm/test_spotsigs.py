import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import size

from feedwright.llm.spotsigs import (
    SpotSigs,
    fingerprint,
    jaccard,
    cluster_by_similarity,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_connected_components,
    create_documents_df,
    generate_text,
    uses_python_udf,
    mutate_text,
)
from tests.support import assert_same_rows, make_df


def reference_signatures(spots, text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    signatures = set()
    excluded_words = {*spots.anchors, *spots.stop_words}
    for position, word in enumerate(words):
        if word in spots.anchors:
            content_words = [
                token
                for token in words[position : position + 200]
                if token not in excluded_words
            ]
            if chain := content_words[spots.distance - 1 :: spots.distance][
                : spots.chain
            ]:
                signatures.add((word, *chain))
    return signatures or {text or ""}


def reference_clusters(sets, threshold):
    edges = (
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    )
    return reference_connected_components(sets, edges)


@pytest.mark.parametrize(
    "spots",
    [SpotSigs(), SpotSigs(distance=2, chain=3)],
    ids=["adjacent", "every other"],
)
def test_jaccard_similarity_matches_brute_force(spark, spots):
    rng = random.Random(1)
    texts = [generate_text(rng, num_words) for num_words in (3, 30, 300, 60_000)]
    pairs = [(text, mutate_text(rng, text, 3)) for text in texts] + list(
        combinations([*EDGE_CASE_TEXTS, "x", "the"], 2)
    )
    pairs.append(("Menu | Login. The cat, sat on a mat", "Home. the CAT sat by a mat!"))
    left = spots.signatures("left")
    right = spots.signatures("right")
    pairs_df = make_df(spark, "left string, right string", pairs).repartition(2)
    result_df = pairs_df.select(
        size(left), jaccard(left, right), fingerprint(left) == fingerprint(right)
    )
    signature_pairs = [
        (reference_signatures(spots, a), reference_signatures(spots, b))
        for a, b in pairs
    ]
    assert_same_rows(
        result_df,
        [(len(a), len(a & b) / len(a | b), a == b) for a, b in signature_pairs],
    )
    assert signature_pairs[-1][0] == signature_pairs[-1][1] and not uses_python_udf(
        result_df
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_sample_and_edge_case_clusters_match_brute_force(spark, corpus, threshold):
    spots = SpotSigs()
    texts = [*EDGE_CASE_TEXTS, *(row.text for row in corpus.documents().collect())]
    expected = reference_clusters(
        {key: reference_signatures(spots, text) for key, text in enumerate(texts)},
        threshold,
    )
    rows = [
        (key, text, "clash") for key, text in [*enumerate(texts), (1, ""), (None, "x")]
    ]
    clusters_df = spots.classes(
        make_df(spark, f"{DOCUMENT_SCHEMA}, class_id string", rows), threshold=threshold
    )
    assert_same_rows(clusters_df, [*expected.items(), (1, 0), (None, None)])


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_pruning_preserves_clusters_of_heavily_overlapping_sets(spark, threshold):
    rng = random.Random(2)
    sets = [set(range(1000, 1004)), set(range(1000, 1005))]
    sets += [set(rng.sample(range(60), rng.randint(1, 25))) for _ in range(60)]
    while len(sets) < 400:
        sets.append(
            rng.choice(sets[2:]) ^ set(rng.sample(range(60), rng.randint(0, 5))) or {0}
        )
    signatures_df = make_df(
        spark, "key bigint, signatures array<bigint>", enumerate(map(sorted, sets))
    )
    assert_same_rows(
        cluster_by_similarity(signatures_df, threshold),
        reference_clusters(dict(enumerate(sets)), threshold).items(),
    )


def shingle_similarity(pair):
    left, right = (
        set(zip(*(text.lower().split()[start:] for start in range(5)))) for text in pair
    )
    return len(left & right) / len(left | right)


def test_clusters_sample_texts_above_80_percent_shingle_similarity(large_corpus):
    documents_df = (
        large_corpus.documents()
        .filter("doc_id IN (3, 3666, 7040, 7909)")
        .select("doc_id", "text")
    )
    texts = dict(documents_df.collect())
    assert all(
        0.8 <= shingle_similarity([texts[a], texts[b]]) < 0.9
        for a, b in [(3, 3666), (7040, 7909)]
    )
    assert_same_rows(
        SpotSigs().classes(documents_df),
        [(3, 3), (3666, 3), (7040, 7040), (7909, 7040)],
    )


@pytest.mark.xfail(
    strict=True,
    reason="texts this short have only about a dozen signatures; 186 of 200 are linked",
)
def test_clusters_short_texts_just_above_80_percent_shingle_similarity(spark):
    rng, texts = random.Random(3), []
    # Synthetic texts, each followed by a mutated near-duplicate.
    while len(texts) < 400:
        text = generate_text(rng, 100)
        pair = text, mutate_text(rng, text, 2)
        if 0.8 <= shingle_similarity(pair) < 0.85:
            texts += pair
    cluster_ids = dict(SpotSigs().classes(create_documents_df(spark, texts)).collect())
    assert sum(cluster_ids[key + 1] == key for key in range(0, 400, 2)) >= 196
    assert all(cluster_ids[key] == key for key in range(0, 400, 2))


def test_empty_table(spark):
    assert SpotSigs().classes(create_documents_df(spark, [])).collect() == []
