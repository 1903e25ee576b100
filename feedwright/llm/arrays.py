"""Utilities for text batches stored as ragged arrays: flat NumPy values plus one segment length per text."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_LINE_BYTES = 64


def iter_bounded_batches(
    texts: pa.Array, max_bytes: int = 2**20, max_rows: int = 1024
) -> Iterator[pa.Array]:
    """Yield consecutive slices within both limits. A text over ``max_bytes`` gets its own batch, untruncated."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        rows_within_limit = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        batch_size = min(max(rows_within_limit, 1), max_rows)
        yield texts.slice(start, batch_size)
        start += batch_size


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def lengths_to_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(~is_nonempty)
    counts = np.diff(offsets - np.searchsorted(empty_indices, offsets))
    return (words.filter(is_nonempty) if len(empty_indices) else words).cast(
        pa.string()
    ), counts


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad non-null texts with a space on each side and return the flattened code points and padded lengths."""
    padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    joined = pc.binary_join(to_list_array(padded, np.array([len(padded)])), "")[
        0
    ].as_py()
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(padded).to_numpy(),
    )


def mix32(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 32-bit hash mix: multiply by 2**32 over the golden ratio, then xorshift."""
    mixed = values * np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(15)
    return mixed


def mod_uint64(high: np.ndarray, low: np.ndarray, divisor: int) -> np.ndarray:
    """Return the exact remainders of 64-bit values given as unsigned high and low 32-bit words."""
    if divisor > 2**18:
        return (
            (high.astype(np.uint64) << np.uint64(32) | low) % np.uint64(divisor)
        ).view(np.int64)
    # float64 is several times faster than 64-bit integers. This partial reduction keeps values below 2**50, where
    # multiplying by the rounded-up reciprocal always gives the correct quotient.
    reduced = high.astype(np.float64)
    scratch = low.astype(np.float64)
    reduced *= 2**32 % divisor
    reduced += scratch
    np.floor(
        np.multiply(reduced, math.nextafter(1 / divisor, 2), out=scratch), out=scratch
    )
    scratch *= divisor
    reduced -= scratch
    return reduced.astype(np.int64)


def concat_aligned(matrices: Sequence[np.ndarray], dtype: type) -> np.ndarray:
    """Concatenate matrices into a cache-aligned buffer so that a short row does not span two cache lines."""
    num_bytes = sum(matrix.size for matrix in matrices) * np.dtype(dtype).itemsize
    buffer = np.empty(num_bytes + CACHE_LINE_BYTES, np.uint8)
    aligned = buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][:num_bytes].view(dtype)
    return np.concatenate(matrices, out=aligned.reshape(-1, matrices[0].shape[1]))


def hash_ngrams(
    code_points: np.ndarray, segment_ids: np.ndarray, orders: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes and segment IDs for n-grams of the given orders, excluding those that span segments."""
    hashes, ngram_segment_ids = [], []
    running_hashes = np.ones(len(code_points) + 1, np.uint32)
    for order in range(1, max(orders) + 1):
        running_hashes = mix32(running_hashes[:-1] + code_points[order - 1 :])
        if order in orders:
            start_segment_ids = segment_ids[: len(running_hashes)]
            within_segment = start_segment_ids == segment_ids[order - 1 :]
            hashes.append(running_hashes[within_segment])
            ngram_segment_ids.append(start_segment_ids[within_segment])
    return np.concatenate(hashes), np.concatenate(ngram_segment_ids)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Many times faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
