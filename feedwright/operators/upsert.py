"""Keyed upserts implemented as joins.

* Batch rows with a new key are all inserted, including duplicates. A key containing a null is always new.
* If exactly one batch row matches an existing key, it overwrites every target row with that key.
* If multiple batch rows match an existing key, they are rejected and the target rows are unchanged.
* The whole batch is rejected if any value cannot be cast losslessly to its target column's type.

Both sides are first aggregated to counts per key, so duplicate keys never cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from feedwright.errors import SchemaMismatchError
from feedwright.operators.joins import join_aggregate
from feedwright.operators.sieve import KeyBloomFilter


def find_missing_fields(
    schema: StructType, other_schema: StructType
) -> list[StructField]:
    """Return the fields of ``schema`` that are missing from ``other_schema``, matching names case-insensitively."""
    other_names = {name.lower() for name in other_schema.names}
    return [field for field in schema if field.name.lower() not in other_names]


def merge_schemas(
    target: StructType, batch: StructType, keys: Sequence[str], *, evolve: bool
) -> StructType:
    """Return the target schema after an upsert.

    With ``evolve``, new batch columns are appended and only the key columns are required. Otherwise,
    extra batch columns are ignored and all target columns are required.
    """
    key_names = {key.lower() for key in keys}
    missing_cols = [
        f.name
        for f in find_missing_fields(target, batch)
        if not evolve or f.name.lower() in key_names
    ]
    if missing_cols:
        raise SchemaMismatchError(
            f"the batch lacks the column(s) {', '.join(missing_cols)}"
        )
    return (
        StructType([*target, *find_missing_fields(batch, target)]) if evolve else target
    )


def cast_losslessly(batch: DataFrame, schema: StructType) -> DataFrame:
    """Cast the batch to the schema's types, raising if a value fails a round-trip cast (e.g. 2.9 to an integer).

    Only columns whose types differ are scanned.
    """
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    for name, source_type in batch.dtypes:
        target_type = target_types.get(name.lower(), source_type)
        column = col(f"`{name}`")
        if target_type == source_type:
            continue
        mismatch_error = SchemaMismatchError(
            f"the column {name} holds {source_type} values that {target_type} cannot store"
        )
        try:
            if (
                source_type != "void"
                and not batch.filter(
                    ~column.try_cast(target_type)
                    .try_cast(source_type)
                    .eqNullSafe(column)
                ).isEmpty()
            ):
                raise mismatch_error
        except AnalysisException as cast_error:
            raise mismatch_error from cast_error
        batch = batch.withColumn(name, column.cast(target_type))
    return batch


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, with its name casing and types. Missing columns are filled with null."""
    missing_cols = {field.name for field in find_missing_fields(schema, df.schema)}
    exprs = ["NULL" if name in missing_cols else f"`{name}`" for name in schema.names]
    return df.selectExpr(
        *(
            f"CAST({expr} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for expr, f in zip(exprs, schema)
        )
    )


def find_matched_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys present on both sides with their ``target_rows`` and ``batch_rows`` counts, in one shuffle."""
    quoted_keys = [f"`{key}`" for key in keys]
    combined_df = target.selectExpr(*quoted_keys, "false AS _incoming").union(
        batch.selectExpr(*quoted_keys, "true")
    )
    return (
        combined_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in quoted_keys))
        .groupBy(*quoted_keys)
        .agg(
            F.expr("count_if(NOT _incoming) AS target_rows"),
            F.expr("count_if(_incoming) AS batch_rows"),
        )
        .filter("target_rows > 0 AND batch_rows > 0")
    )


@dataclass(frozen=True)
class Upsert:
    """The result of upserting a batch into a target, as lazy DataFrames."""

    target: DataFrame
    batch: DataFrame
    keys: Sequence[str]
    schema: StructType
    shared: DataFrame

    def _keys_where(self, condition: str) -> DataFrame:
        return self.shared.filter(condition).select(*self.keys)

    def kept(self) -> DataFrame:
        updated_keys = self._keys_where("batch_rows = 1")
        return conform_to_schema(
            join_aggregate(self.target, updated_keys, self.keys, "left_anti"),
            self.schema,
        )

    def updated(self) -> DataFrame:
        """Return one row per updated target row. Columns missing from the batch keep their existing values."""
        updates = join_aggregate(
            self.batch, self._keys_where("batch_rows = 1"), self.keys, "left_semi"
        )
        target_only_cols = [
            field.name
            for field in find_missing_fields(self.target.schema, self.batch.schema)
        ]
        return conform_to_schema(
            join_aggregate(
                self.target.select(*self.keys, *target_only_cols), updates, self.keys
            ),
            self.schema,
        )

    def inserted(self) -> DataFrame:
        matched_keys = self.shared.select(*self.keys)
        return conform_to_schema(
            join_aggregate(self.batch, matched_keys, self.keys, "left_anti"),
            self.schema,
        )

    def rejected(self) -> DataFrame:
        duplicate_keys = self._keys_where("batch_rows > 1")
        return conform_to_schema(
            join_aggregate(self.batch, duplicate_keys, self.keys, "left_semi"),
            self.batch.schema,
        )

    def rows(self) -> DataFrame:
        """Return all target rows after the upsert."""
        return self.kept().union(self.updated()).union(self.inserted())

    def sifted(self) -> tuple[DataFrame, DataFrame, Upsert]:
        """Use a Bloom filter to split into unchanged target rows, new batch rows and an upsert of the possible matches.

        Only that upsert needs a shuffle. Both sides and ``shared`` are read several times and should be materialized.
        """
        bloom_filter = KeyBloomFilter.of(self.shared, self.keys, like=self.target)
        (unchanged_df, target), (new_df, batch) = bloom_filter.split(
            self.target
        ), bloom_filter.split(self.batch)
        return (
            conform_to_schema(unchanged_df, self.schema),
            conform_to_schema(new_df, self.schema),
            replace(self, target=target, batch=batch),
        )


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], *, evolve: bool = True
) -> Upsert:
    """Plan an upsert between two DataFrames. Use ``KeyedTable.upsert`` to apply one to a stored table."""
    schema = merge_schemas(target.schema, batch.schema, keys, evolve=evolve)
    batch = cast_losslessly(batch, schema)
    return Upsert(target, batch, keys, schema, find_matched_keys(target, batch, keys))
