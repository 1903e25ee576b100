"""Size-limited samples of labelled texts for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    create_map,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from feedwright.llm.columns import WORD_PATTERN, let_bind, hash_to_uniform
from feedwright.scratch import materialize

MAX_LABELS = 1000
# Maximum fraction of a sample's byte budget that a single text may use.
MAX_SHARE = 0.02


@dataclass(frozen=True)
class LabelledSample:
    """Full texts in a deterministic shuffled order, their labels, and the row count per label before sampling."""

    texts: pa.Array
    labels: np.ndarray
    population: dict[Any, int]


def draw_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    *,
    key: str,
    text: str,
    max_rows: int,
    max_bytes: int,
) -> LabelledSample:
    """Draw a stratified sample of at most ``max_rows`` texts and ``max_bytes``, with an equal row quota per label.

    Keys are sampled first, so only sampled texts are shuffled. Rows with a null key, a null label or no text are
    excluded. Exact duplicates and most near-duplicates are removed so that a repeated page cannot dominate a model.
    """
    labels_df = labels.select(col(key).alias("key"), col(label).alias("label")).dropna()
    label_counts = dict(
        labels_df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS} different values")
    if not label_counts:
        return LabelledSample(pa.array([], pa.string()), np.array([]), {})

    # A uniform draw multiplied by the label's frequency approximates the row's rank within that label.
    frequency = create_map(
        *(lit(value) for entry in label_counts.items() for value in entry)
    )[col("label")]
    ranked_df = labels_df.withColumn("rank", hash_to_uniform(0, "key") * frequency)
    keys_df = (
        ranked_df.filter(col("rank") < 2 * max_rows)
        .orderBy("rank", "key")
        .limit(max_rows)
    )
    texts_df = documents.select(
        col(key).alias("key"), col(text).cast("string").alias("text")
    )
    valid_df = texts_df.join(broadcast(keys_df), "key").filter(
        octet_length("text").between(1, max_bytes * MAX_SHARE)
    )
    min_rank_df = valid_df.groupBy("label", _min_shingle_hash(col("text"))).agg(
        F.min(struct("rank", "text")).alias("first")
    )
    deduped_df = materialize(min_rank_df.select("label", "first.*"), "labelled-sample")

    sizes = (
        deduped_df.select("rank", octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("rank")
    )
    over_budget_ranks = sizes["rank"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy(), dtype=np.int64) > max_bytes
    ]
    sample_df = deduped_df.filter(
        col("rank") < over_budget_ranks.min(initial=np.inf).item()
    )
    sample = (
        sample_df.select("label", "text", xxhash64("label", "text").alias("order"))
        .toArrow()
        .sort_by("order")
    )
    return LabelledSample(
        sample["text"].cast(pa.string()).combine_chunks(),
        sample["label"].to_numpy(),
        label_counts,
    )


def _min_shingle_hash(text: Column) -> Column:
    """Return the MinHash of the text's three-word shingles, which near-duplicates tend to share."""

    def compute_min_hash(words: Column) -> Column:
        hashes = transform(
            words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
        )
        return array_min(hashes)

    return let_bind(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_min_hash)
