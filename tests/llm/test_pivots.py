import numpy as np
import pytest

from feedwright.llm import jobs
from feedwright.llm.pivots import (
    IndexSettings,
    find_embedding_components,
    measure_link_recall,
)
from tests.llm.support import collect_by_key, reference_connected_components
from tests.support import assert_same_rows, make_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_clusters(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (key, int(adjacency[key].sum()), component_ids[key], key == component_ids[key])
        for key in component_ids
    ]


def generate_vectors_at_cosine(rng, vectors, cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + (
        1 - cosine**2
    ) ** 0.5 * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_sample_matches_brute_force(spark, corpus):
    vectors = np.array(
        [row.embedding for row in corpus.embeddings().orderBy("vec_id").collect()]
    )
    assert_same_rows(
        jobs.embedding_duplicates(spark, corpus.folder), brute_force_clusters(vectors)
    )


@pytest.mark.parametrize("offset", [0, 1], ids=["all directions", "narrow cone"])
def test_high_recall_and_no_false_positives_near_threshold(spark, offset):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(offset, size=(1500, 64))
    vectors = np.concatenate(
        [
            base_vectors,
            generate_vectors_at_cosine(rng, base_vectors[:1000], 0.901),
            generate_vectors_at_cosine(rng, base_vectors[1000:], 0.899),
        ]
    )
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    components_df = find_embedding_components(embeddings_df)
    expected = brute_force_clusters(vectors)
    actual = collect_by_key(components_df)
    assert all(actual[key].n_links <= n_links for key, n_links, _, _ in expected)
    recall = sum(row.n_links for row in actual.values()) / sum(
        n_links for _, n_links, _, _ in expected
    )
    assert recall > 0.97
    assert measure_link_recall(
        embeddings_df, components_df, every=1, queries_at_once=2000
    ) == pytest.approx(recall)


def test_dense_duplicate_cluster_is_counted_exactly_across_tiles(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(200, 32))
    near_duplicates = generate_vectors_at_cosine(rng, base_vectors[[0] * 150], 0.99)
    vectors = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                near_duplicates,
                near_duplicates[[0] * 30],
                5 * base_vectors[1:9],
            ]
        )
    )
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    components_df = find_embedding_components(
        embeddings_df, settings=IndexSettings(tile_size=16)
    )
    assert_same_rows(components_df, brute_force_clusters(vectors))


def test_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    isolated_vectors = [
        None,
        [],
        [nan, 1.0],
        [3.0, 4.0, 0.0],
        *2 * [[0.0, 0.0], [1.0, None], [inf, 1.0]],
    ]
    collinear_rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3e-300, 4e-300]),
        (None, [3.0, 4.0]),
    ]
    rows = [
        (key, vector, "clash")
        for key, vector in [*enumerate(isolated_vectors), *collinear_rows]
    ]
    expected = [(key, 0, key, True) for key in range(len(isolated_vectors))]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
        (None, 0, None, True),
    ]
    assert_same_rows(
        find_embedding_components(
            make_df(spark, f"{EMBEDDING_SCHEMA}, n_links string", rows)
        ),
        expected,
    )


def test_empty_table(spark):
    assert (
        find_embedding_components(make_df(spark, EMBEDDING_SCHEMA, [])).collect() == []
    )
