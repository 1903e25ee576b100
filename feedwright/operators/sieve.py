"""Bloom filtering to avoid shuffling rows that cannot match in a join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from feedwright.operators.joins import estimate_size_bytes
from feedwright.scratch import materialize

SIEVE_WORDS = 2**19
# Below this size, shuffling the data is faster than building a Bloom filter.
SIFTED_BYTES = 4 * 2**20
# Equal values of these types have equal hashes.
_HASHED_TYPES = {
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "string",
    "date",
    "timestamp",
    "timestamp_ntz",
}


def should_bloom_filter(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) > SIFTED_BYTES


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter stored as a table of 64-bit ``words``, small enough to broadcast for any number of keys."""

    words: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(
        cls, build_df: DataFrame, keys: Sequence[str], like: DataFrame
    ) -> KeyBloomFilter:
        """Build a filter from the keys in ``build_df``, to be probed by rows with the column types of ``like``.

        Key columns with mismatched or unsupported types are ignored.
        """
        key_types = zip(
            keys,
            *(
                df.select(*(f"`{key}`" for key in keys)).dtypes
                for df in (build_df, like)
            ),
        )
        hash_keys = [
            key
            for key, (_, build_type), (_, probe_type) in key_types
            if build_type == probe_type and build_type in _HASHED_TYPES
        ]
        word_index, mask = _hash_to_word_and_mask(hash_keys)
        words = build_df.groupBy(word_index.alias("_sieve_word")).agg(
            bit_or(mask).alias("_sieve_bits")
        )
        return cls(materialize(words, "sieve"), hash_keys)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into definite non-matches and possible matches, which need an exact join. Each takes one scan."""
        word_index, mask = _hash_to_word_and_mask(self.keys)
        joined_df = rows.join(
            broadcast(self.words), word_index == col("_sieve_word"), "left"
        )
        might_match = col("_sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
        return tuple(
            joined_df.filter(condition).drop(*self.words.columns)
            for condition in (~might_match, might_match)
        )


def _hash_to_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Hash the key columns to a word index and a mask of three bit positions within that word."""
    hash_expr = f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return expr(f"pmod({hash_expr}, {SIEVE_WORDS})"), expr(" | ".join(bit_exprs))
