"""Fuzzy matching of words at edit distance 1, without an all-pairs comparison within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct


def find_one_edit_pairs(
    df: DataFrame, group_cols: Sequence[str], word_col: str
) -> DataFrame:
    """Find all pairs of distinct words in a group that differ by one insertion, deletion or substitution.

    Returns the group columns and the two rows as structs ``a`` and ``b``, where ``a`` has the word that sorts first.

    Each word is indexed by its single-character deletion variants. Two words differ by a substitution if they
    share a variant at the same position, and by an insertion if one equals a variant of the other. Only true
    matches are therefore joined, and the matches per variant are bounded by the alphabet size. Variants are
    shuffled as hashes, which keeps long words cheap; the final comparison is exact.

    None of the joins may be broadcast. Spark estimates the variants to be smaller than the source files, even
    though there is one per character, and would collect them all in a single process.
    """

    def build_hash_expr(word_expr: str) -> str:
        return f"xxhash64({', '.join(group_cols)}, {word_expr})"

    hashed_df = df.filter(f"{word_col} IS NOT NULL").withColumn(
        "_id", expr(build_hash_expr(word_col))
    )
    positions = hashed_df.filter(f"{word_col} <> ''").selectExpr(
        "*", f"explode(sequence(1, length({word_col}))) AS _place"
    )
    deletion_expr = f"overlay({word_col} PLACING '' FROM _place FOR 1)"
    variants = positions.selectExpr(
        "_id", "_place", f"{build_hash_expr(deletion_expr)} AS _cut"
    )
    other_variants = variants.withColumnRenamed("_id", "_other").hint("merge")
    substitutions = variants.join(other_variants, ["_cut", "_place"]).filter(
        "_id < _other"
    )
    candidates = substitutions.select("_id", "_other").union(
        variants.select("_id", "_cut")
    )

    payload = struct(*(name for name in df.columns if name not in group_cols))
    left_df = hashed_df.select(
        "_id", struct(*group_cols).alias("_group"), payload.alias("_one")
    )
    right_df = left_df.toDF("_other", "_other_group", "_two")
    pairs = (
        candidates.join(right_df.hint("merge"), "_other")
        .distinct()
        .join(left_df.hint("merge"), "_id")
    )
    matches = pairs.filter(
        f"_group = _other_group AND levenshtein(_one.{word_col}, _two.{word_col}, 1) = 1"
    )
    is_ordered = f"_one.{word_col} < _two.{word_col}"
    return matches.selectExpr(
        "_group.*",
        f"IF({is_ordered}, _one, _two) AS a",
        f"IF({is_ordered}, _two, _one) AS b",
    )
