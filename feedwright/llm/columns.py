"""Column expression helpers shared across operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    shiftrightunsigned,
    transform,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested lists and dictionaries as a single literal, regardless of their size."""
    return from_json(lit(json.dumps(value)), data_type)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(array(value), body)[0]


def hash_to_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_cols = {name.lower() for name in df.columns}
    while candidate in existing_cols:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    temp_col = unique_column_name(df, "fields")
    with_struct_df = df.withColumn(temp_col, struct)
    return with_struct_df.withColumns(
        {
            field: with_struct_df[temp_col][field]
            for field in with_struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
