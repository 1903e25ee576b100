"""SpotSigs fingerprints and near-duplicate clustering (Theobald, Siddharth and Paepcke, 2008), without UDFs.

A spot signature is a common word (the anchor) plus a chain of the content words that follow it. Common words are
frequent in prose and rare in menus and banners, so a page's signature set captures its main content and ignores
boilerplate. Sets are compared by Jaccard similarity.

The similarity join is exact but prunes most pairs. Sets are partitioned by size, since sets of very different sizes
cannot be similar (length filter). Within a partition, two sets are candidates only if they share one of their rarest
signatures (prefix filter) and enough signatures remain after it to reach the threshold (positional filter).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from feedwright.llm.columns import let_bind, text_or_empty
from feedwright.llm.storage import materialize_and_cleanup, materialize_with_metrics
from feedwright.operators.components import connected_components, with_component_root
from feedwright.operators.joins import semi_join, join_aggregate

# Articles and forms of 'to be' and 'to have' in English, German, French and Spanish.
ANCHORS = tuple("""
    a an the is are was were be been has have had
    der die das den dem des ein eine einen ist sind war hat
    le la les un une du est sont été ont
    el los las una es son fue han
    """.split())
# Prepositions, conjunctions and pronouns of the same languages. Like anchors, they are skipped in a chain.
STOP_WORDS = tuple("""
    and as at but by for from in it not of on or that this to with
    als auf für im mit nicht oder sich und von zu
    au avec dans de en et par pas pour que qui sur
    al con del lo no para por se su y
    """.split())

# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_EPSILON = 1e-9
_BUCKET_KEYS = ["signature", "partition"]


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor that chains up to ``chain`` content words after each anchor, in steps of ``distance``."""

    anchors: Sequence[str] = ANCHORS
    stop_words: Sequence[str] = STOP_WORDS
    distance: int = 1
    chain: int = 3

    def signatures(self, text: str) -> Column:
        """Return the text's sorted, distinct 64-bit signature hashes. Words are lowercased runs of letters and digits.

        Text with no signatures, such as an empty string, falls back to a single hash of the full text, so it only
        matches exact duplicates. Null is treated as an empty string.
        """
        text_col = text_or_empty(text)
        common_words = [*self.anchors, *self.stop_words]

        def hash_chains(words: Column, content_words: Column) -> Column:
            # The k-th common word, at index pos, is preceded by pos - k content words.
            def hash_chain(pos: Column, k: Column) -> Column:
                chain_words = [
                    get(content_words, pos - k + step * self.distance - 1)
                    for step in range(1, self.chain + 1)
                ]
                return when(
                    words[pos].isin(*self.anchors) & chain_words[0].isNotNull(),
                    xxhash64(words[pos], *chain_words),
                )

            positions = array_compact(
                transform(words, lambda word, pos: when(word.isin(*common_words), pos))
            )
            return array_compact(transform(positions, hash_chain))

        chain_hashes = let_bind(
            regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0),
            lambda words: let_bind(
                F.filter(words, lambda word: ~word.isin(*common_words)),
                lambda content_words: hash_chains(words, content_words),
            ),
        )
        fallback = array(xxhash64(text_col))
        return sort_array(
            let_bind(
                chain_hashes,
                lambda hashes: when(size(hashes) > 0, array_distinct(hashes)).otherwise(
                    fallback
                ),
            )
        )

    def classes(
        self,
        documents: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        threshold: float = 0.6,
    ) -> DataFrame:
        """Return each document's integer key and ``class_id`` (the minimum key in its near-duplicate cluster).

        Rows with a null key have no edges and a null ``class_id``. Rows with the same key share a cluster.

        Signatures are a sparse sample of the text, so their similarity is a noisy estimate of full shingle similarity.
        The default ``threshold`` allows for this: it matches nearly all pairs with a five-word shingle similarity >= 0.8.
        """
        signatures_df = documents.select(
            col(key).cast("bigint").alias("key"),
            self.signatures(text).alias("signatures"),
        )
        return cluster_by_similarity(signatures_df, threshold).withColumnRenamed(
            "key", key
        )


def fingerprint(signatures: Column) -> Column:
    """Return the MD5 digest of a sorted signature set as 32 hex digits."""
    return md5(signatures.cast("string"))


def jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two non-empty sets, short-circuiting to 0 if their sizes rule out ``threshold``."""
    sizes = size(left), size(right)
    similarity = let_bind(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    return when(least(*sizes) / greatest(*sizes) >= threshold, similarity).otherwise(
        0.0
    )


def cluster_by_similarity(signatures_df: DataFrame, threshold: float) -> DataFrame:
    """Return each ``key`` with its ``class_id``. The ``signatures`` column must hold sorted, non-empty sets.

    Runs in two passes to avoid comparing sets that are already in the same cluster. The first compares each set with
    the representatives of its buckets, which resolves large groups of near-duplicates in linear time. The second
    compares only the sets outside a bucket's largest cluster with the other members of that bucket.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be above 0 and up to 1, got {threshold}")
    with_ids = signatures_df.withColumns(
        {"set": monotonically_increasing_id(), "digest": fingerprint(col("signatures"))}
    )
    all_sets = materialize_and_cleanup(with_ids, "signatures")
    keyed_sets = all_sets.filter(col("key").isNotNull())
    canonical_sets = keyed_sets.groupBy("digest").agg(
        min_by("set", "key").alias("first"), F.min("key").alias("least")
    )
    with_canonical = join_aggregate(
        keyed_sets.select("digest", "set", "key"), canonical_sets, ["digest"]
    )
    duplicates = materialize_and_cleanup(
        with_canonical.filter("set <> first").select("set", "key", "least"),
        "signatures",
    )
    exact_edges = duplicates.selectExpr("key AS a", "least AS b")

    prefix_index = materialize_and_cleanup(
        _build_prefix_index(keyed_sets.join(duplicates, "set", "left_anti"), threshold),
        "signature-index",
    )
    indexed_sets = materialize_and_cleanup(
        semi_join(keyed_sets.select("set", "key", "signatures"), prefix_index, ["set"]),
        "signatures",
    )
    representative = max_by(
        struct("set", "size", "rest"), expr("struct(rest / size, -set)")
    ).alias("other")
    with_representatives = join_aggregate(
        prefix_index,
        prefix_index.groupBy(*_BUCKET_KEYS).agg(representative),
        _BUCKET_KEYS,
    )
    roots = connected_components(
        _verify_candidates(with_representatives, indexed_sets, threshold).union(
            exact_edges
        )
    )

    clustered = materialize_and_cleanup(
        with_component_root(prefix_index, roots, "key", "class_id"), "signature-index"
    )
    cluster_sizes = clustered.groupBy(*_BUCKET_KEYS, "class_id").count()
    largest_clusters = cluster_sizes.groupBy(*_BUCKET_KEYS).agg(
        expr("max(struct(count, class_id)).class_id AS largest")
    )
    outside_largest = join_aggregate(clustered, largest_clusters, _BUCKET_KEYS).filter(
        "class_id <> largest"
    )
    probes = outside_largest.select(
        *_BUCKET_KEYS,
        struct("set", "size", "rest", "class_id", "visiting").alias("other"),
    )
    cross_cluster_pairs = clustered.join(probes, _BUCKET_KEYS).filter(
        "class_id <> other.class_id AND NOT (visiting AND other.visiting)"
    )
    cross_cluster_edges, metrics = materialize_with_metrics(
        _verify_candidates(cross_cluster_pairs, indexed_sets, threshold), "links"
    )
    if metrics["rows"]:
        roots = connected_components(cross_cluster_edges.union(roots))
    return with_component_root(all_sets.select("key"), roots, "key", "class_id")


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per set and bucket, with the set's ``size`` and its suffix length from that signature (``rest``).

    With signatures ordered rarest first, two similar sets must share one within the first (1 - threshold) of each.
    Signatures unique to a set sort first and need no index entry, so most sets are not indexed. Similar sets fall in
    the same or adjacent length partitions, so each entry is also replicated to the next partition (``visiting``).
    """
    postings = sets.select("set", explode("signatures").alias("signature"))
    frequencies = (
        postings.groupBy("signature")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_postings = join_aggregate(postings, frequencies, ["signature"])
    frequency_window = Window.partitionBy("set").orderBy(
        desc("holders"), desc("signature")
    )
    ranked = shared_postings.withColumn("rest", row_number().over(frequency_window))
    with_sizes = ranked.join(
        sets.select("set", "key", size("signatures").alias("size")), "set"
    )
    length_partition = floor(log("size") / -math.log(threshold - _EPSILON))
    return (
        with_sizes.filter(col("rest") >= (threshold - _EPSILON) * col("size"))
        .withColumn("visiting", explode(array(lit(False), lit(True))))
        .withColumn("partition", length_partition + col("visiting").cast("int"))
        .select(*_BUCKET_KEYS, "visiting", "set", "key", "size", "rest")
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges (a, b) between the keys of candidate pairs whose Jaccard similarity meets ``threshold``."""
    min_overlap = (threshold / (1 + threshold) - _EPSILON) * (
        col("size") + col("other.size")
    )
    filtered = candidates.filter(
        (least("rest", "other.rest") >= min_overlap) & (col("set") != col("other.set"))
    )
    pairs = filtered.selectExpr(
        "least(set, other.set) AS low", "greatest(set, other.set) AS high"
    ).distinct()
    with_signatures = pairs.join(sets.toDF("low", "a", "left"), "low").join(
        sets.toDF("high", "b", "right"), "high"
    )
    return with_signatures.filter(
        jaccard(col("left"), col("right"), threshold) >= threshold
    ).select("a", "b")
