"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Token counts are aggregated per cell, i.e. per combination of those columns. Iterative proportional fitting, or
raking (Deming and Stephan, 1940), then rescales the cells to match each column's marginal targets in turn until
convergence. The sampling probability of a document is its cell's fitted token count divided by the actual count.
Sampling is without replacement, so a cell can contribute at most the tokens it contains.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    regexp_count,
    struct,
    when,
)

from feedwright.llm.columns import (
    WORD_PATTERN,
    let_bind,
    unique_column_name,
    text_or_empty,
    hash_to_uniform,
)

MAX_CELLS = 1_000_000
MAX_SWEEPS, TOLERANCE = 1000, 1e-9

# Keyword phrases that assign coarse topics to an unlabelled corpus. The first matching topic is used.
TOPIC_PHRASES = {
    "legal": ("licensed", "copyright", "rights reserved", "privacy policy"),
    "technical": (" = ", "://", "();"),
    "contact": ("@", "+1 (", "phone"),
}
GENERAL_TOPIC = "general"


@dataclass(frozen=True)
class MarginalTarget:
    """Target token distribution for one column. ``shares`` maps values to fixed shares; use None for null.

    Unlisted values split the remainder in proportion to their token counts raised to ``exponent``: 1 preserves their
    proportions and 0 makes them uniform. The share of a value with no tokens is redistributed to all other values.
    """

    shares: Mapping[Hashable, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + TOLERANCE
        ):
            raise ValueError("shares must not be negative or add up to more than 1")

    def resolve(self, values: Sequence[Hashable], tokens: np.ndarray) -> np.ndarray:
        """Return the target share of each value, given its token count."""
        fixed_shares = np.array([self.shares.get(value, 0.0) for value in values]) * (
            tokens > 0
        )
        weights = (
            np.array([value not in self.shares for value in values])
            * (tokens > 0)
            * tokens**self.exponent
        )
        return _to_proportions(
            fixed_shares
            + _to_proportions(weights) * max(1 - sum(self.shares.values()), 0)
        )


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: up to ``MAX_CELLS`` cells with their token counts and sampling probabilities."""

    cells: pa.StructArray
    tokens: np.ndarray
    probabilities: np.ndarray

    def expected_shares(self, column: str) -> dict[Hashable, float]:
        """Return each value's expected share of sampled tokens, which misses the target if tokens are insufficient."""
        values, codes = _dictionary_encode(self.cells.field(column))
        return dict(
            zip(
                values,
                _to_proportions(
                    np.bincount(codes, self.tokens * self.probabilities)
                ).tolist(),
            )
        )

    def draw(
        self, documents: DataFrame, key: str = "doc_id", seed: int = 1
    ) -> DataFrame:
        """Add the sampling ``probability`` and a ``selected`` flag to each document, without a shuffle.

        The random draw depends only on the key and seed, so it is identical across runs and for duplicate or null keys.
        Documents in cells not seen during fitting get probability 0.
        """
        cell_col = unique_column_name(documents, "cell")
        columns = self.cells.type.names
        schema = documents.select(
            struct(*columns).alias(cell_col), lit(0.0).alias("probability")
        ).schema
        table = pa.table({cell_col: self.cells, "probability": self.probabilities})
        lookup_df = documents.sparkSession.createDataFrame(table, schema)
        keyed_df = documents.withColumn(cell_col, struct(*columns)).drop("probability")
        joined_df = keyed_df.join(broadcast(lookup_df), cell_col, "left")
        probability_df = joined_df.drop(cell_col).fillna({"probability": 0.0})
        return probability_df.withColumn(
            "selected", hash_to_uniform(seed, key) < col("probability")
        )


def fit_mixture(
    documents: DataFrame,
    targets: Mapping[str, MarginalTarget],
    budget: float,
    tokens: str = "n_tokens",
) -> Mixture:
    """Fit sampling probabilities to the per-column ``targets``. ``budget`` is the fraction of all tokens to sample.

    Null is treated as its own category, and null or negative token counts are treated as 0. Targets that conflict or
    exceed the available tokens are approximated as closely as possible, with priority given to the last one.
    """
    if not targets or not 0 < budget <= 1:
        raise ValueError(
            "a mixture needs at least one target and a budget above 0 and up to 1"
        )
    totals_df = documents.groupBy(*targets).agg(
        F.sum(greatest(col(tokens), lit(0))).cast("double")
    )
    table = (
        totals_df.limit(MAX_CELLS + 1)
        .toArrow()
        .sort_by([(column, "ascending") for column in targets])
    )
    if len(table) > MAX_CELLS:
        raise ValueError(
            f"{', '.join(targets)} have more than {MAX_CELLS} combinations; group their rare values"
        )
    cells = [table[column].combine_chunks() for column in targets]
    cell_tokens = table.columns[-1].to_numpy()
    marginals = []
    for column, target in zip(cells, targets.values()):
        values, codes = _dictionary_encode(column)
        marginals.append(
            (
                codes,
                target.resolve(values, np.bincount(codes, cell_tokens))
                * budget
                * cell_tokens.sum(),
            )
        )
    return Mixture(
        pa.StructArray.from_arrays(cells, list(targets)),
        cell_tokens,
        rake(cell_tokens, marginals, budget),
    )


def rake(
    cell_tokens: np.ndarray,
    marginals: Sequence[tuple[np.ndarray, np.ndarray]],
    start: float,
) -> np.ndarray:
    """Compute a sampling probability per cell by iterative proportional fitting.

    Each marginal is a pair of (category code per cell, target token count per category). A cell's rate is the
    product of one factor per marginal, and its probability is that rate capped at 1.
    """
    rates = np.full(len(cell_tokens), start)
    for _ in range(MAX_SWEEPS):
        prev_probabilities = np.minimum(rates, 1)
        for codes, targets in marginals:
            expected = np.bincount(
                codes, cell_tokens * np.minimum(rates, 1), len(targets)
            )
            factors = np.divide(
                targets, expected, out=np.ones(len(targets)), where=expected > 0
            )
            # Cap the rates, which would otherwise grow without bound for a category with too few tokens.
            rates = np.minimum(rates * factors[codes], 1 / TOLERANCE)
        if np.allclose(
            prev_probabilities, np.minimum(rates, 1), rtol=TOLERANCE, atol=0
        ):
            break
    return np.minimum(rates, 1)


def with_tokens_and_topic(
    documents: DataFrame,
    text: str = "text",
    topics: Mapping[str, Sequence[str]] = TOPIC_PHRASES,
) -> DataFrame:
    """Add the columns needed for mixing: ``n_tokens`` (word count) and ``topic`` (matched on lowercase phrases)."""

    def assign_topic(lower_text: Column) -> Column:
        matches = (
            when(reduce(or_, map(lower_text.contains, phrases)), name)
            for name, phrases in topics.items()
        )
        return coalesce(*matches, lit(GENERAL_TOPIC))

    content = text_or_empty(text)
    word_count = regexp_count(content, lit(WORD_PATTERN)).cast("bigint")
    return documents.withColumns(
        {"n_tokens": word_count, "topic": let_bind(lower(content), assign_topic)}
    )


def _dictionary_encode(column: pa.Array) -> tuple[list[Hashable], np.ndarray]:
    encoded = pc.dictionary_encode(column, null_encoding="encode")
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()


def _to_proportions(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum() if weights.any() else weights
