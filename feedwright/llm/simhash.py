"""Near-duplicate detection using 64-bit SimHash fingerprints and an exact, tiled Hamming distance search.

A tile holds fingerprints with the same popcount. Each pair of tiles is compared with a vectorized XOR and bit count,
or pruned if their popcounts differ by more than the radius.

Popcount pruning alone is still quadratic, so fingerprints are also hashed into shards of a fixed target size using
several bit masks. At least one mask puts any pair within the radius in the same shard, so no edges are lost and the
work scales linearly with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    transform,
    xxhash64,
)

from feedwright.llm.arrays import lengths_to_offsets
from feedwright.llm.columns import (
    WORD_PATTERN,
    ascii_lower,
    let_bind,
    unique_column_name,
    text_or_empty,
)
from feedwright.llm.links import compute_spanning_edges
from feedwright.llm.workers import map_batches, prepare_workers
from feedwright.operators.components import connected_components, with_component_root
from feedwright.operators.joins import join_dimension, join_aggregate
from feedwright.operators.skew import get_shuffle_partitions
from feedwright.scratch import materialize, materialize_measured

FINGERPRINT_BITS = 64
SHARD_SIZE, TILE_SIZE = 2**14, 2**11
HASHES_AT_ONCE, ROWS_AT_ONCE = 2**15, 64
KEY_LIST_BYTES = 8 * 2**20


def with_fingerprints(
    documents: DataFrame, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a bigint ``fingerprint`` column: the bitwise strict majority of the text's shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are hashed with XXH64 (seed 42), and repeated
    shingles count each time. Text with too few words forms one shingle; null or blank text gets fingerprint 0.
    """
    prepare_workers(documents.sparkSession)
    # Exploding a one-element array forces hashing into a separate step; Spark cannot plan it as a Python UDF argument.
    hashed = documents.withColumn(
        "fingerprint", explode(array(hash_shingles(text_or_empty(text), shingle_words)))
    )
    return hashed.withColumn(
        "fingerprint", arrow_udf(majority_bits, "bigint")("fingerprint")
    )


def hash_shingles(text: Column, length: int) -> Column:
    def compute_hashes(words: Column) -> Column:
        start_words = F.slice(words, 1, greatest(size(words) - length + 1, lit(1)))
        return transform(
            start_words,
            lambda word, i: xxhash64(
                concat_ws(" ", word, *(get(words, i + k) for k in range(1, length)))
            ),
        )

    return let_bind(
        regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0), compute_hashes
    )


def majority_bits(hash_lists: pa.Array) -> pa.Array:
    lengths = hash_lists.value_lengths().to_numpy()
    hash_bytes = hash_lists.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    offsets = lengths_to_offsets(lengths)
    bit_counts = np.zeros((len(lengths), FINGERPRINT_BITS), np.int64)
    for row, (row_start, row_end) in enumerate(zip(offsets, offsets[1:])):
        for start in range(row_start, row_end, HASHES_AT_ONCE):
            bits = np.unpackbits(
                hash_bytes[start : min(start + HASHES_AT_ONCE, row_end)]
            ).reshape(-1, FINGERPRINT_BITS)
            bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
    return pa.array(np.packbits(2 * bit_counts > lengths[:, None]).view(np.int64))


def find_simhash_components(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    radius: int = 3,
    shard_size: int = SHARD_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each document's integer key, ``fingerprint`` and ``component_id`` (the minimum key in its component).

    Documents are connected if their fingerprints differ in at most ``radius`` bits; fingerprint 0 is not special-cased.
    Rows with a null key have no edges and a null component. Rows with the same key share a component.
    """
    texts = documents.select(col(key).alias("key"), col(text).alias("text"))
    fingerprinted = with_fingerprints(texts, "text", shingle_words)
    fingerprints = materialize(fingerprinted.drop("text"), "fingerprints")
    # Deduplicate fingerprints so each is compared once, using its minimum key as the node ID.
    distinct_fingerprints = (
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("key").cast("bigint").alias("node"))
    )
    nodes, metrics = materialize_measured(distinct_fingerprints, "fingerprints")

    near_edges = materialize(
        find_edges_within_radius(nodes, metrics["rows"], radius, shard_size, tile_size),
        "links",
    )
    exact_edges = fingerprints.join(nodes, "fingerprint").select("key", "node")
    components = with_component_root(
        fingerprints,
        connected_components(near_edges.union(exact_edges)),
        "key",
        "component_id",
    )
    return components.select(col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Keep the document with the minimum key per component; ``options`` are passed to :func:`find_simhash_components`.

    Ties on the key keep the row whose text sorts first. Rows with a null key are always kept. Keys with rows to drop
    are materialized first and broadcast if they fit in ``KEY_LIST_BYTES``; only above that is the corpus shuffled.
    """
    components = find_simhash_components(documents, key, text, **options).dropna()
    key_counts = components.groupBy(
        key, (col(key) == col("component_id")).alias("leads")
    ).count()
    duplicate_keys, metrics = materialize_measured(
        key_counts.filter("count > 1 OR NOT leads"),
        "duplicates",
        leaders=count_if("leads"),
    )

    def filter_by_keys(keys_df: DataFrame, how: str) -> DataFrame:
        return join_dimension(documents, keys_df, key, how, KEY_LIST_BYTES).to(
            documents.schema
        )

    unique_docs = filter_by_keys(duplicate_keys, "left_anti")
    if not metrics["leaders"]:
        return unique_docs
    rank_col = unique_column_name(documents, "rank")
    tied_docs = filter_by_keys(duplicate_keys.filter("leads"), "left_semi")
    ranked = tied_docs.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(text))
    )
    return unique_docs.union(ranked.filter(col(rank_col) == 1).drop(rank_col))


def find_edges_within_radius(
    nodes: DataFrame, count: int, radius: int, shard_size: int, tile_size: int
) -> DataFrame:
    """Return edges (a, b) connecting nodes within Hamming distance ``radius``. ``count`` is the number of nodes."""
    num_shards = max(1, -(-count // shard_size))
    masks = array(
        *(lit(mask).cast("bigint") for mask in build_sharding_masks(radius, num_shards))
    )
    sharded = nodes.select(
        "node", "fingerprint", posexplode(masks).alias("way", "mask")
    ).selectExpr(
        "node",
        "fingerprint",
        f"way * {num_shards}L + pmod(xxhash64(fingerprint & mask), {num_shards}) AS shard",
        "bit_count(fingerprint) AS ones",
    )
    # A skewed shard just splits into more tiles, and the tile pairs are distributed across all tasks.
    tile_counts = materialize(
        sharded.groupBy("shard", "ones").agg(
            ceil(F.count("*") / tile_size).alias("tiles")
        ),
        "tiles",
    )
    tiled = join_aggregate(sharded, tile_counts, ["shard", "ones"]).withColumn(
        "tile", expr("pmod(xxhash64(node), tiles)")
    )
    grouped = tiled.groupBy("shard", "ones", "tile").agg(
        expr("collect_list(struct(node, fingerprint)) AS right")
    )
    tiles = materialize(grouped, "tiles")

    probe_tiles = tiles.selectExpr(
        "shard",
        "ones AS own_ones",
        "tile AS own_tile",
        "right AS left",
        f"explode(sequence(ones, ones + {radius})) AS ones",
    )
    tile_pairs = (
        probe_tiles.join(tile_counts, ["shard", "ones"])
        .withColumn("tile", expr("explode(sequence(0L, tiles - 1))"))
        .filter("ones > own_ones OR tile >= own_tile")
        .repartition(get_shuffle_partitions(nodes), "shard", "ones", "tile")
        .join(tiles, ["shard", "ones", "tile"])
    )
    return map_batches(
        tile_pairs.select("left", "right"),
        partial(_compare_tiles, radius),
        "a bigint, b bigint",
    )


def build_sharding_masks(radius: int, num_shards: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` bits agree under at least one mask.

    The 64 bits are split into blocks, and each mask excludes ``radius`` of them. Uses the fewest blocks that leave
    enough bits to address every shard.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"the radius must be from 0 to {FINGERPRINT_BITS // 2 - 1}, got {radius}"
        )
    num_blocks = radius + 1
    while 2 ** (FINGERPRINT_BITS * (num_blocks - radius) // num_blocks) < num_shards:
        num_blocks += 1
    bits = np.int64(1) << np.arange(FINGERPRINT_BITS)
    block_ids = np.arange(FINGERPRINT_BITS) % num_blocks
    return [
        int(bits[~np.isin(block_ids, excluded)].sum())
        for excluded in combinations(range(num_blocks), radius)
    ]


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["left"], batch["right"]):
            left, right = (
                tile.values.field("fingerprint").to_numpy().view(np.uint64)
                for tile in pair
            )
            chunks = np.split(left, range(ROWS_AT_ONCE, len(left), ROWS_AT_ONCE))
            within_radius = np.concatenate(
                [np.bitwise_count(chunk[:, None] ^ right) <= radius for chunk in chunks]
            )
            match_indices = np.divmod(np.flatnonzero(within_radius), len(right))
            nodes, roots = compute_spanning_edges(
                *(
                    tile.values.field("node").to_numpy()[idx]
                    for tile, idx in zip(pair, match_indices)
                )
            )
            if (is_edge := nodes != roots).any():
                yield pa.record_batch({"a": nodes[is_edge], "b": roots[is_edge]})
