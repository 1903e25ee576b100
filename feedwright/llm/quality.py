"""A compression-based text quality classifier using two zstandard dictionaries.

One dictionary is trained on good texts and one on bad. A text's margin is the difference between its two compressed
sizes, per byte of text. Isotonic regression on held-out labelled texts calibrates the margin to a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from feedwright.llm.columns import text_or_empty
from feedwright.llm.samples import LabelledSample, draw_labelled_sample
from feedwright.llm.workers import make_model_udf

DICTIONARY_BYTES = 2 * 2**20
COMPRESSION_LEVEL = 5
# A compressor soon relies more on the text itself than on its dictionary. Compressing blocks independently
# weights all parts of a text equally and keeps margins comparable between long and short texts.
BLOCK_BYTES = 512
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """The two compression dictionaries and a monotonically increasing calibration curve of (margins, probabilities)."""

    good: bytes
    bad: bytes
    curve: tuple[np.ndarray, np.ndarray]

    def score(
        self, documents: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add the probability that each document is good, based on its full text. Null or empty text scores 0."""
        score_udf = make_model_udf(
            documents.sparkSession, QualityModel.probabilities, self, "double"
        )
        return documents.withColumn(output, score_udf(text_or_empty(text)))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.binary()).to_pylist()
        scores = np.interp(
            compute_compression_margins(contents, self.good, self.bad), *self.curve
        )
        return pa.array(np.where([bool(content) for content in contents], scores, 0.0))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = 4000,
    max_bytes: int = 16 * 2**20,
) -> QualityModel:
    """Train on a sample of at most ``max_rows`` texts and ``max_bytes``, labelled 1 for good and 0 for bad.

    If either class is missing, the model predicts the fraction of good labels, or 0.5 if there are no labels.
    """
    sample = draw_labelled_sample(
        documents,
        labels,
        label,
        key=key,
        text=text,
        max_rows=max_rows,
        max_bytes=max_bytes,
    )
    return fit_quality_model(sample)


def fit_quality_model(sample: LabelledSample) -> QualityModel:
    """Train both dictionaries and fit the calibration curve on out-of-fold margins."""
    contents = sample.texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    is_good = sample.labels == 1
    good_prior = (sample.population.get(1, 0) + 0.5) / (
        sum(sample.population.values()) + 1
    )
    if is_good.all() or not is_good.any():
        return QualityModel(b"", b"", (np.zeros(1), np.full(1, good_prior)))

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        return _train_dictionary(contents[train_mask & is_good]), _train_dictionary(
            contents[train_mask & ~is_good]
        )

    folds = (
        np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % CALIBRATION_FOLDS
    )
    oof_margins = np.zeros(len(contents))
    for fold in range(CALIBRATION_FOLDS):
        oof_margins[folds == fold] = compute_compression_margins(
            contents[folds == fold], *train_dictionaries(folds != fold)
        )
    # The sample gives both classes an equal quota; reweight to restore the population's class proportions.
    weights = np.where(
        is_good, good_prior / is_good.mean(), (1 - good_prior) / (~is_good).mean()
    )
    return QualityModel(
        *train_dictionaries(folds >= 0),
        fit_isotonic_regression(oof_margins, is_good, weights),
    )


def compute_compression_margins(
    contents: Sequence[bytes], good_dict: bytes, bad_dict: bytes
) -> np.ndarray:
    """Return the bytes saved by the good dictionary relative to the bad one, per byte of each text."""
    bytes_saved = _compressed_sizes(contents, bad_dict) - _compressed_sizes(
        contents, good_dict
    )
    return bytes_saved / np.maximum([len(content) for content in contents], 1)


def fit_isotonic_regression(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm and return each pool's endpoints with its positive rate.

    Margins are long-tailed for bad texts, which would flatten a logistic curve at the decision boundary.
    """
    unique_values, inverse = np.unique(values, return_inverse=True)
    pools: list[tuple[float, float, float, float]] = []
    for value, positives, total in zip(
        unique_values,
        np.bincount(inverse, weights * labels),
        np.bincount(inverse, weights),
    ):
        lower_bound = value
        while pools and pools[-1][2] / pools[-1][3] >= positives / total:
            lower_bound, _, prev_positives, prev_total = pools.pop()
            positives = positives + prev_positives
            total = total + prev_total
        pools.append((lower_bound, value, positives, total))
    table = np.array(pools)
    endpoints = table[:, :2].ravel()
    positive_rates = np.repeat(table[:, 2] / table[:, 3], 2)
    # A small tanh term preserves margin order within a pool and keeps probabilities away from exactly 0 or 1.
    return endpoints, 0.99 * positive_rates + 0.005 * (1 + np.tanh(endpoints))


def _split_blocks(content: bytes) -> list[bytes]:
    return [
        content[start : start + BLOCK_BYTES]
        for start in range(0, len(content), BLOCK_BYTES)
    ]


def _compressed_sizes(contents: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [
            sum(len(compress(block)) for block in _split_blocks(content))
            for content in contents
        ],
        np.int64,
    )


def _train_dictionary(contents: Sequence[bytes]) -> bytes:
    blocks = [block for content in contents for block in _split_blocks(content)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, blocks, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few blocks. Fall back to using them as a raw content dictionary.
        return b"".join(blocks)[:DICTIONARY_BYTES]
