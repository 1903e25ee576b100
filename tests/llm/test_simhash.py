import random
from itertools import combinations

import pytest
import xxhash

from feedwright.llm import jobs, simhash
from feedwright.llm.simhash import (
    find_edges_within_radius,
    drop_near_duplicates,
    build_sharding_masks,
    find_simhash_components,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    split_ascii_words,
    reference_connected_components,
    create_documents_df,
    generate_text,
    mutate_text,
)
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    final_plan,
    make_df,
    session_settings,
)


def plain_fingerprint(text):
    words = split_ascii_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "1" if 2 * column.count("1") > len(bit_strings) else "0"
            for column in zip(*bit_strings)
        ),
        2,
    )


def reference_components(fingerprints, radius=3):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_sample_matches_brute_force(spark, corpus):
    fingerprints = {
        row.doc_id: plain_fingerprint(row.text) for row in corpus.documents().collect()
    }
    expected = [
        (key, f"{fingerprints[key]:016x}", component_id)
        for key, component_id in reference_components(fingerprints).items()
    ]
    assert_same_rows(jobs.simhash_duplicates(spark, corpus.folder), expected)


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    base_text = generate_text(rng, 600)
    texts = [*EDGE_CASE_TEXTS, "a b c d", "spam " * 70_000, "TWO\twords"]
    texts += [mutate_text(rng, base_text, n % 4) for n in range(30)]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = [
        (key, to_signed_int64(fingerprints[key]), component_id)
        for key, component_id in reference_components(fingerprints).items()
    ]
    rows = [
        (key, text, "clash")
        for key, text in [*enumerate(texts), (3, texts[3]), (None, "")]
    ]
    components_df = find_simhash_components(
        make_df(spark, f"{DOCUMENT_SCHEMA}, fingerprint string", rows)
    )
    assert_same_rows(components_df, [*expected, expected[3], (None, 0, None)])


@pytest.mark.parametrize(
    "radius, shard_size, tile_size",
    [(3, 2**14, 2**11), (3, 40, 4), (1, 10**6, 9), (6, 5, 3)],
)
def test_sharding_and_tiling_preserve_connected_components(
    spark, radius, shard_size, tile_size
):
    rng = random.Random(2)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    while len(values) < 600:
        parent = values[2] if rng.random() < 0.3 else rng.choice(values)
        values.append(
            parent
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(radius, radius + 1))
            )
        )
    fingerprints = dict(enumerate(set(values)))
    nodes_df = make_df(
        spark,
        "node bigint, fingerprint bigint",
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
    )
    edges = find_edges_within_radius(
        nodes_df, len(fingerprints), radius, shard_size, tile_size
    ).collect()
    assert reference_connected_components(fingerprints, edges) == reference_components(
        fingerprints, radius
    )


@pytest.mark.parametrize("shards", [1, 2**16, 2**20, 2**30])
def test_any_three_bit_flips_leave_at_least_one_shard_key_unchanged(shards):
    masks = [mask % 2**64 for mask in build_sharding_masks(3, shards)]
    assert min(2 ** mask.bit_count() for mask in masks) >= shards
    flip_masks = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert all(any(not mask & flip_mask for mask in masks) for flip_mask in flip_masks)


def test_keeps_one_document_per_component(spark):
    rows = [
        (5, "a b c", 1),
        (2, "A  b c", 2),
        (2, "A  b c", 2),
        (7, None, 3),
        (8, "", 4),
        (9, "other", 5),
    ]
    rows.append((None, "a b c", 6))
    deduplicated_df = drop_near_duplicates(
        make_df(spark, f"{DOCUMENT_SCHEMA}, rank int", rows)
    )
    assert_same_rows(
        deduplicated_df,
        [(2, "A  b c", 2), (7, None, 3), (9, "other", 5), (None, "a b c", 6)],
    )


@pytest.mark.parametrize("list_bytes", [0, simhash.KEY_LIST_BYTES])
def test_broadcast_and_shuffle_joins_keep_same_rows(spark, monkeypatch, list_bytes):
    monkeypatch.setattr(simhash, "KEY_LIST_BYTES", list_bytes)
    rows = [
        ("b", 1),
        ("a", 1),
        ("b", 2),
        ("b", 2),
        ("c", 3),
        ("c", 4),
        ("c", None),
        ("c", None),
    ]
    documents_df = make_df(spark, "text string, doc_id bigint", rows).selectExpr(
        "*", "0 AS leads", "0 AS count"
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        deduplicated_df = drop_near_duplicates(documents_df)
        assert_same_rows(
            deduplicated_df,
            [("a", 1, 0, 0), ("c", 3, 0, 0), ("c", None, 0, 0), ("c", None, 0, 0)],
        )
        assert ("Broadcast" in final_plan(deduplicated_df)) == bool(list_bytes)


def test_small_key_list_avoids_shuffling_documents(corpus):
    assert "hashpartitioning" not in final_plan(
        drop_near_duplicates(corpus.documents())
    )


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
