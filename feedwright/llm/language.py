"""Language identification using kernel ridge regression with a string kernel.

Uses the blended spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the number of distinct character
n-grams shared by two texts, across all ``NGRAM_ORDERS``, normalized so that self-similarity is 1.
Each language has a one-vs-rest regression, expressed through the Nystroem approximation as a weighted sum of kernel
values against a few hundred landmark texts. That sum is linear in a text's n-grams, so the dual coefficients are
converted to primal weights after training. Scoring a batch is then one product of its presence matrix and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwright.llm.arrays import (
    to_code_points,
    hash_ngrams,
    lengths_to_segment_ids,
    lengths_to_positions,
    iter_bounded_batches,
    sorted_distinct,
)
from feedwright.llm.columns import text_or_empty, with_struct_fields
from feedwright.llm.samples import LabelledSample, draw_labelled_sample
from feedwright.llm.workers import make_model_udf

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
# The n-gram hash bucket and the text's row index within its batch are packed into 32 bits.
BUCKET_BITS, ROW_BITS = 20, 12
CHARS_PER_BATCH = 2**16
COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class PresenceMatrix:
    """A sparse matrix with one row per text, stored as column-sorted coordinates and one shared value per row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> PresenceMatrix:
        """Build L2-normalized rows from the hashed n-grams of the lowercased texts."""
        code_points, lengths = to_code_points(pc.utf8_lower(texts))
        segment_ids = lengths_to_segment_ids(lengths).astype(np.uint32)
        entry_batches = []
        for start in range(0, len(code_points), CHARS_PER_BATCH):
            batch_slice = slice(start, start + CHARS_PER_BATCH + max(NGRAM_ORDERS) - 1)
            hashes, ngram_segment_ids = hash_ngrams(
                code_points[batch_slice], segment_ids[batch_slice], NGRAM_ORDERS
            )
            entry_batches.append(
                sorted_distinct(hashes >> ROW_BITS << ROW_BITS | ngram_segment_ids)
            )
        entries = sorted_distinct(np.concatenate(entry_batches))
        rows = entries & (2**ROW_BITS - 1)
        return cls(
            rows, entries >> ROW_BITS, np.bincount(rows, minlength=len(texts)) ** -0.5
        )

    def restricted_to(self, bucket_to_column: np.ndarray) -> PresenceMatrix:
        """Map buckets to columns, dropping those absent from the landmarks, which add nothing to the kernel."""
        columns = bucket_to_column[self.columns]
        return PresenceMatrix(
            self.rows[columns >= 0], columns[columns >= 0], self.values
        )

    def blocks(self, num_columns: int) -> Iterator[np.ndarray]:
        """Yield dense binary blocks in column order."""
        for start in range(0, num_columns, COLUMNS_PER_BATCH):
            block = np.zeros(
                (len(self.values), min(COLUMNS_PER_BATCH, num_columns - start)),
                np.float32,
                order="F",
            )
            entry_slice = slice(
                *np.searchsorted(
                    self.columns, np.array([start, start + COLUMNS_PER_BATCH], np.int32)
                )
            )
            block[self.rows[entry_slice], self.columns[entry_slice] - start] = 1
            yield block

    def times(self, weights: np.ndarray) -> np.ndarray:
        weight_blocks = np.split(
            weights, range(COLUMNS_PER_BATCH, len(weights), COLUMNS_PER_BATCH)
        )
        return self.values[:, None] * sum(
            block @ weight_block
            for block, weight_block in zip(self.blocks(len(weights)), weight_blocks)
        )

    def kernel(self, other: PresenceMatrix, num_columns: int) -> np.ndarray:
        shared_counts = sum(
            block @ other_block.T
            for block, other_block in zip(
                self.blocks(num_columns), other.blocks(num_columns)
            )
        )
        return shared_counts * np.outer(self.values, other.values)


@dataclass(frozen=True)
class LanguageIdModel:
    """A linear language classifier over hashed character n-grams.

    ``weights`` has one column per language. ``column_of`` maps each n-gram bucket to its weight row, or -1 if absent.
    """

    languages: tuple[str, ...]
    column_of: np.ndarray
    weights: np.ndarray

    def predict(self, documents_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, the predicted language's share of the positive regression outputs.

        Returns 'und' with score 0 if the text is null or has no letters, or if the model had no training data.
        Ties are broken alphabetically by language.
        """
        result_type = "struct<lang_pred: string, score: double>"
        identify_udf = make_model_udf(
            documents_df.sparkSession, LanguageIdModel.identify, self, result_type
        )
        return with_struct_fields(documents_df, identify_udf(text_or_empty(text_col)))

    def identify(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if self.languages and has_letter.any():
            outputs = self.outputs(texts.filter(has_letter))
            clipped_outputs = np.maximum(outputs, 1e-9)
            predictions[has_letter] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[has_letter] = clipped_outputs.max(axis=1) / clipped_outputs.sum(
                axis=1
            )
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the raw regression output per language. The target is 1 for texts in that language, else 0."""
        batches = (
            PresenceMatrix.of(batch).restricted_to(self.column_of)
            for batch in iter_bounded_batches(texts, max_rows=128)
        )
        return np.concatenate([batch.times(self.weights) for batch in batches])


def train_language_id_model(
    documents_df: DataFrame,
    label_col: str = "lang",
    *,
    key_col: str = "doc_id",
    text_col: str = "text",
    landmarks: int = 384,
    ridge: float = 0.01,
    max_rows: int = 4000,
    max_bytes: int = 16 * 2**20,
) -> LanguageIdModel:
    """Train on a stratified sample capped at ``max_rows`` and ``max_bytes``, with an equal quota per language."""
    sample = draw_labelled_sample(
        documents_df,
        documents_df,
        label_col,
        key=key_col,
        text=text_col,
        max_rows=max_rows,
        max_bytes=max_bytes,
    )
    return fit_language_id_model(sample, landmarks, ridge)


def fit_language_id_model(
    sample: LabelledSample, landmarks: int, ridge: float
) -> LanguageIdModel:
    """Solve (K'K + ridge * L) A = K'Y, where K is the text-landmark kernel matrix and L the landmark Gram matrix."""
    if not 0 < landmarks <= 2**ROW_BITS:
        raise ValueError(
            f"landmarks must be between 1 and {2**ROW_BITS}, got {landmarks}"
        )
    has_letter = _has_letter(sample.texts)
    texts = sample.texts.filter(has_letter)
    bucket_to_column = np.full(2**BUCKET_BITS, -1, np.int32)
    if not len(texts):
        return LanguageIdModel((), bucket_to_column, np.zeros((0, 0), np.float32))
    languages, labels, counts = np.unique(
        sample.labels[has_letter], return_inverse=True, return_counts=True
    )

    round_robin_indices = np.argsort(labels, kind="stable")[
        np.argsort(lengths_to_positions(counts), kind="stable")
    ]
    landmark_matrix = PresenceMatrix.of(texts.take(round_robin_indices[:landmarks]))
    buckets = sorted_distinct(landmark_matrix.columns)
    num_columns, bucket_to_column[buckets] = len(buckets), np.arange(len(buckets))
    landmark_matrix = landmark_matrix.restricted_to(bucket_to_column)

    batches = (
        PresenceMatrix.of(batch).restricted_to(bucket_to_column)
        for batch in iter_bounded_batches(texts)
    )
    kernel_matrix = np.concatenate(
        [batch.kernel(landmark_matrix, num_columns) for batch in batches]
    )
    normal_matrix = kernel_matrix.T @ kernel_matrix + ridge * landmark_matrix.kernel(
        landmark_matrix, num_columns
    )
    dual_coefs = np.linalg.lstsq(
        normal_matrix, kernel_matrix.T @ np.eye(len(languages))[labels], rcond=None
    )[0]
    scaled_coefs = (dual_coefs * landmark_matrix.values[:, None]).astype(np.float32)
    weights = np.concatenate(
        [block.T @ scaled_coefs for block in landmark_matrix.blocks(num_columns)]
    )
    return LanguageIdModel(tuple(languages.tolist()), bucket_to_column, weights)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
