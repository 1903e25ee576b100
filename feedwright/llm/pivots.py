"""Near-duplicate detection among embeddings with a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots, a fixed set of reference points (Amato and Savino,
"Approximate similarity search in metric spaces using inverted files", 2008). Each vector is added to the posting
lists of its first few pivots. Two vectors in the same list are a candidate pair if their signatures share enough
pivots, and cosine similarity is computed only for candidates. There are no false positives, but a few links near
the threshold may be missed.

Long posting lists are split into tiles, and tile pairs are distributed across tasks. Tasks do not emit all vector
pairs, only each vector's link count and enough edges to preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from feedwright.llm.arrays import (
    to_list_array,
    lengths_to_segment_ids,
    lengths_to_positions,
)
from feedwright.llm.columns import hash_to_uniform
from feedwright.llm.links import compute_spanning_edges
from feedwright.llm.workers import map_batches, make_model_udf
from feedwright.operators.components import connected_components, with_component_root
from feedwright.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    estimate_size_bytes,
    join_aggregate,
)
from feedwright.operators.skew import get_shuffle_partitions
from feedwright.scratch import materialize, materialize_measured

# Nearly identical pivots would be ranked by noise, scattering a cluster of near-duplicates across their posting lists.
MAX_PIVOT_COSINE = 0.8
CELLS_PER_BATCH = 2**20


@dataclass(frozen=True)
class IndexSettings:
    """Index size parameters, which trade compute cost against recall.

    The pivot count is ``pivots_per_root`` times the square root of the vector count, clamped between ``min_pivots``
    and ``max_pivots``. The pivots are broadcast and are the only sample used to fit the index. A signature has
    ``described`` pivots, and the vector is indexed under the first ``listed``. Candidate pairs must share at least
    ``min_shared`` pivots.
    """

    described: int = 32
    listed: int = 8
    min_shared: int = 8
    pivots_per_root: float = 8.0
    min_pivots: int = 256
    max_pivots: int = 2**15
    tile_size: int = 512

    def pivots_for(self, vectors: int) -> int:
        return max(
            self.described,
            self.min_pivots,
            min(self.max_pivots, int(self.pivots_per_root * vectors**0.5)),
        )


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivot vectors and the number of pivots per signature."""

    points: np.ndarray
    described: int

    @classmethod
    def among(cls, sample: pa.Array, num_pivots: int, signature_length: int) -> Pivots:
        """Select pivots from a sample, skipping those too similar to an earlier vector. Pad with random directions."""
        dim = int(np.median(sample.value_lengths().to_numpy())) if len(sample) else 1
        points = _l2_normalize(_to_matrix(sample, dim)).astype(np.float32)
        selected = [
            row
            for row, point in enumerate(points)
            if (points[:row] @ point).max(initial=0) < MAX_PIVOT_COSINE
        ]
        padding = _l2_normalize(
            np.random.default_rng(0).normal(size=(num_pivots - len(selected), dim))
        ).astype(np.float32)
        return cls(np.concatenate([points[selected], padding]), signature_length)

    def describe(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's signature: the indices of its nearest pivots, nearest first."""
        points = _l2_normalize(_to_matrix(vectors, self.points.shape[1])).astype(
            np.float32
        )
        signatures = np.zeros((len(points), self.described), np.int32)
        batch_size = max(1, CELLS_PER_BATCH // len(self.points))
        for start in range(0, len(points), batch_size):
            distances = -(points[start : start + batch_size] @ self.points.T)
            top_k = np.argpartition(distances, self.described - 1, axis=1)[
                :, : self.described
            ]
            order = np.take_along_axis(distances, top_k, axis=1).argsort(
                axis=1, kind="stable"
            )
            signatures[start : start + batch_size] = np.take_along_axis(
                top_k, order, axis=1
            )
        return to_list_array(signatures.ravel(), np.full(len(points), self.described))


def find_embedding_components(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    *,
    threshold: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster near-duplicates, returning each vector's integer key, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows found with a double-precision cosine similarity of at least ``threshold``,
    including identical vectors and duplicate rows. ``component_id`` is the minimum key in the connected component,
    and the row with that key is kept. Vectors that are null, empty or zero, or contain a null or non-finite element,
    have no links. Vectors of different dimensions are never linked. Rows with a null key have no links or component
    and are kept.
    """
    vectors_df = embeddings.select(
        col(key).cast("bigint").alias("key"), col(vector).alias("vector")
    )
    is_valid = col("key").isNotNull() & _is_finite_nonzero(col("vector"))
    # Index identical vectors once, under their minimum key. Keys may be duplicated, so also assign a unique ID.
    deduped_df = (
        vectors_df.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("key").alias("node"), count("*").alias("copies"))
    )
    nodes_df, metrics = materialize_measured(
        deduped_df.withColumn("number", monotonically_increasing_id()), "vectors"
    )
    members_df = materialize(
        vectors_df.filter(is_valid).join(nodes_df, "vector").drop("vector"), "vectors"
    )

    links_df = materialize(
        _search_neighbors(nodes_df, metrics["rows"], threshold, settings),
        "vector-links",
    )
    roots_df = connected_components(
        links_df.selectExpr("node AS a", "least AS b").union(
            members_df.select("key", "node")
        )
    )
    degrees_df = links_df.groupBy("number").agg(F.sum("partners").alias("partners"))
    n_links_expr = "copies - 1 + coalesce(partners, 0) AS n_links"
    link_counts_df = join_aggregate(
        members_df, degrees_df, ["number"], "left"
    ).selectExpr("key", n_links_expr)
    invalid_df = vectors_df.filter(~is_valid).selectExpr(
        "key", "0L AS n_links", "key AS component_id"
    )
    result_df = with_component_root(
        link_counts_df, roots_df, "key", "component_id"
    ).union(invalid_df)
    is_canonical = col("key").eqNullSafe(col("component_id"))
    return result_df.select(
        col("key").alias(key), "n_links", "component_id", is_canonical.alias("kept")
    )


def measure_link_recall(
    embeddings: DataFrame,
    components: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    *,
    threshold: float = 0.9,
    every: int = 100,
    queries_at_once: int = 4096,
) -> float:
    """Return the link recall of ``components`` on the rows whose key is divisible by ``every``.

    Ground truth is computed by brute force: the query rows are broadcast in blocks and compared with all rows.
    """
    vectors_df = embeddings.select(col(key).alias("key"), col(vector).alias("vector"))
    vectors_df = vectors_df.filter(
        col("key").isNotNull() & _is_finite_nonzero(col("vector"))
    )
    queries_df = vectors_df.filter(col("key") % every == 0)
    num_queries = queries_df.count()
    num_blocks = -(-num_queries // queries_at_once)
    true_links = -num_queries
    for i in range(num_blocks):
        block = (
            queries_df.filter(pmod(xxhash64("key"), lit(num_blocks)) == i)
            .toArrow()["vector"]
            .combine_chunks()
        )
        count_udf = make_model_udf(
            vectors_df.sparkSession, _count_matches, (block, threshold), "bigint"
        )
        true_links += (
            vectors_df.select(count_udf("vector").alias("matches"))
            .agg(F.sum("matches"))
            .first()[0]
        )
    found_links = (
        components.filter(col(key) % every == 0).agg(F.sum("n_links")).first()[0]
    )
    return found_links / true_links if true_links else 1.0


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _search_neighbors(
    nodes_df: DataFrame, num_nodes: int, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return the neighbor row count and minimum reachable node for each linked vector in each tile pair."""
    num_pivots = settings.pivots_for(num_nodes)
    draws_df = nodes_df.select(
        (hash_to_uniform(0, "vector") * num_nodes).alias("draw"), "vector"
    )
    sample = (
        draws_df.filter(col("draw") < 2 * num_pivots)
        .orderBy("draw")
        .limit(num_pivots)
        .toArrow()
    )
    pivots = Pivots.among(
        sample.sort_by("draw")["vector"].combine_chunks(),
        num_pivots,
        settings.described,
    )
    signature_udf = make_model_udf(
        nodes_df.sparkSession, Pivots.describe, pivots, "array<int>"
    )
    signatures_df = materialize(
        nodes_df.withColumn("nearest", signature_udf("vector")), "descriptions"
    )

    postings_df = signatures_df.select(
        struct("number", "node", "copies", "nearest", "vector").alias("entry"),
        size("vector").alias("width"),
        explode(F.slice("nearest", 1, settings.listed)).alias("pivot"),
    )
    tile_counts_df = postings_df.groupBy("width", "pivot").agg(
        ceil(count("*") / settings.tile_size).alias("tiles")
    )
    # Materialize the layout to get its size, and broadcast it if it fits, to avoid shuffling the postings twice.
    layout_df = materialize(tile_counts_df, "tiles")
    layout_df = (
        broadcast(layout_df)
        if estimate_size_bytes(layout_df) <= BROADCAST_THRESHOLD_BYTES
        else layout_df
    )
    # Replicate each posting to every tile pair that includes its tile. Most lists have one tile, and thus one pair.
    replicated_df = postings_df.join(layout_df, ["width", "pivot"]).selectExpr(
        "*",
        "pmod(xxhash64(entry.number), tiles) AS tile",
        "explode(sequence(0L, tiles - 1)) AS other",
    )
    pair_keys = ["width", "pivot", "low", "high"]
    tile_pairs_df = (
        replicated_df.selectExpr(
            "*", "least(tile, other) AS low", "greatest(tile, other) AS high"
        )
        .repartition(get_shuffle_partitions(nodes_df), *pair_keys)
        .groupBy(*pair_keys)
        .agg(
            expr("collect_list(IF(tile = low, entry, NULL)) AS left"),
            expr("collect_list(IF(tile > low, entry, NULL)) AS right"),
        )
    )
    compare = partial(_compare_tiles, threshold, settings)
    return map_batches(
        tile_pairs_df,
        compare,
        "number bigint, node bigint, least bigint, partners bigint",
    )


class _Tile:
    def __init__(self, entries: pa.StructArray) -> None:
        self.number, self.node, self.copies = (
            entries.field(name).to_numpy() for name in ("number", "node", "copies")
        )
        self.nearest = (
            entries.field("nearest").flatten().to_numpy().reshape(len(entries), -1)
        )
        self.vectors = (
            entries.field("vector").flatten().to_numpy().reshape(len(entries), -1)
        )


def _compare_tiles(
    threshold: float, settings: IndexSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair_keys = (batch[name].to_pylist() for name in ("pivot", "low", "high"))
        for pivot, low, high, left_entries, right_entries in zip(
            *pair_keys, batch["left"], batch["right"]
        ):
            if not len(left_entries) or (low < high and not len(right_entries)):
                continue
            left = _Tile(left_entries.values)
            right = _Tile(right_entries.values) if low < high else left
            rows, columns = _find_similar_pairs(pivot, left, right, threshold, settings)
            if len(rows):
                yield _summarize_matches(left, right, rows, columns)


def _find_similar_pairs(
    pivot: int, left: _Tile, right: _Tile, threshold: float, settings: IndexSettings
) -> tuple[np.ndarray, ...]:
    """Return the indices of similar pairs. A pair in several posting lists is checked only under the lowest pivot."""
    candidates = (
        _count_shared_pivots(left.nearest, right.nearest) >= settings.min_shared
    )
    if left is right:
        candidates = np.triu(candidates, 1)
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    prefixes = left.nearest[rows, : settings.listed]
    is_duplicate = (
        _count_shared_pivots(
            np.where(prefixes < pivot, prefixes, -1),
            right.nearest[columns, : settings.listed],
        )
        > 0
    )
    candidates = candidates[np.ix_(rows, columns)] & ~is_duplicate
    if candidates.any():
        candidates &= (
            _cosine_similarities(left.vectors[rows], right.vectors[columns])
            >= threshold
        )
    matches = np.nonzero(candidates)
    return rows[matches[0]], columns[matches[1]]


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count shared pivots for all signature pairs using an inverted index of ``right``. -1 matches nothing."""
    pivots, inverse = np.unique(right, return_inverse=True)
    pivot_to_row = np.zeros(
        max(left.max(initial=0), right.max(initial=0)) + 2, np.int32
    )
    pivot_to_row[pivots] = np.arange(1, len(pivots) + 1)
    incidence = np.zeros(
        (len(pivots) + 1, len(right)), np.min_scalar_type(left.shape[1])
    )
    incidence[inverse.reshape(right.shape) + 1, np.arange(len(right))[:, None]] = 1
    return incidence.take(pivot_to_row[left.T], axis=0).sum(
        axis=0, dtype=incidence.dtype
    )


def _summarize_matches(
    left: _Tile, right: _Tile, rows: np.ndarray, columns: np.ndarray
) -> pa.RecordBatch:
    vector_ids = np.concatenate([left.number, right.number])
    nodes = np.concatenate([left.node, right.node])
    endpoints = np.concatenate([rows, columns + len(left.node)])
    weights = np.concatenate([right.copies[columns], left.copies[rows]])
    degrees = np.bincount(endpoints, weights, len(nodes)).astype(np.int64)
    linked_nodes, linked_roots = compute_spanning_edges(
        left.node[rows], right.node[columns]
    )
    mask = degrees > 0
    roots = linked_roots[np.searchsorted(linked_nodes, nodes[mask])]
    return pa.record_batch(
        {
            "number": vector_ids[mask],
            "node": nodes[mask],
            "least": roots,
            "partners": degrees[mask],
        }
    )


def _count_matches(search: tuple[pa.Array, float], vectors: pa.Array) -> pa.Array:
    queries, threshold = search
    dims = vectors.value_lengths().to_numpy()
    counts = np.zeros(len(vectors), np.int64)
    for dim in np.unique(dims):
        query_matrix = _to_matrix(
            queries.filter(queries.value_lengths().to_numpy() == dim), dim
        )
        same_dim_rows = np.flatnonzero(dims == dim)
        for rows in np.array_split(
            same_dim_rows, 1 + len(same_dim_rows) * len(query_matrix) // CELLS_PER_BATCH
        ):
            counts[rows] = (
                _cosine_similarities(_to_matrix(vectors.take(rows), dim), query_matrix)
                >= threshold
            ).sum(axis=1)
    return pa.array(counts)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows. For pivot ranking, shorter vectors are zero-padded and longer ones wrap around."""
    lengths = vectors.value_lengths().to_numpy()
    flat_indices = (
        lengths_to_segment_ids(lengths).astype(np.int64) * dim
        + lengths_to_positions(lengths) % dim
    )
    return np.bincount(
        flat_indices, vectors.flatten().to_numpy(), len(lengths) * dim
    ).reshape(-1, dim)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which is exact and prevents overflow when squaring."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = _rescale(left), _rescale(right)
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )
