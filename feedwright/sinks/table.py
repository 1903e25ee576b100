"""A versioned table that supports upserts and deletes by key.

The table is range-partitioned on one key column, so a batch's keys determine which partitions it affects. Those are
rewritten; the others are neither read nor rewritten. Unchanged rows in large files are copied without a shuffle.
All other rows are rebalanced into evenly sized files, which also compacts small files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit, to_json, when
from pyspark.sql.types import StructType

from feedwright.errors import AmbiguousMatchError, SchemaMismatchError
from feedwright.operators.joins import estimate_size_bytes, semi_join, anti_join
from feedwright.operators.sieve import KeyBloomFilter, should_bloom_filter
from feedwright.operators.upsert import (
    Upsert,
    conform_to_schema,
    merge_schemas,
    cast_losslessly,
    find_matched_keys,
)
from feedwright.parallel import run_in_parallel
from feedwright.scratch import materialize_measured
from feedwright.sinks.ranges import range_number, is_range_boundary, values_per_range
from feedwright.sinks.staging import replace_table
from feedwright.sinks.versioned import (
    COMPRESSION,
    Partition,
    StagedBatch,
    Version,
    VersionedTable,
)

# Partitions whose average file size is below this threshold are compacted on their next write.
SMALL_FILE_BYTES = 2**19
_RANGE_COLUMN = "key_range"


@dataclass(frozen=True)
class _ChangeScope:
    """The affected and unaffected partitions for a change, and the resulting range boundaries."""

    touched: list[Partition]
    untouched: list[Partition]
    starts: list[Any]


class KeyedTable(VersionedTable):
    """A keyed table stored at ``path``. With ``evolve``, an upsert may add columns; otherwise the schema is fixed.

    ``range_key`` is the key column to partition by and defaults to the first key. A key that increases over time works
    best, as it colocates recent rows. ``admit`` filters each batch as it is staged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        evolve: bool = True,
        range_key: str | None = None,
        name: str | None = None,
        admit: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        super().__init__(spark, path, name)
        self.keys = list(keys)
        self.evolve = evolve
        self.range_key = range_key or self.keys[0]
        self.admit = admit
        if self.range_key not in self.keys:
            raise ValueError(
                f"{self.range_key} is not among the keys, so an update could move a row out of reach"
            )

    def stage(self, rows: DataFrame) -> StagedBatch:
        return super().stage(self.admit(rows) if self.admit else rows)

    def near(self, keys: DataFrame) -> DataFrame:
        """Read only the partitions that can contain the ``range_key`` values in ``keys`` (partition pruning)."""
        current = self._loaded()
        return self._scan(current, self._reach(current.partitions, keys).touched)

    def replace(
        self, batch: DataFrame | StagedBatch, run_id: str | None = None
    ) -> Version:
        """Create the table, or overwrite its data and schema."""
        current = self.latest()
        if current and current.made_by(run_id):
            return current
        staged = self._staged(batch)
        rows = self.read(staged)
        partitions = self._write(self._reach((), rows, staged.rows), rows)
        return self._publish(
            current, staged.schema, partitions, run_id, inserted=staged.rows
        )

    def upsert(
        self,
        batch: DataFrame | StagedBatch,
        run_id: str | None = None,
        rejects: str | None = None,
    ) -> Version:
        """Upsert a batch following :mod:`feedwright.operators.upsert`, creating the table if it does not exist.

        Rejected rows are written to a table at ``rejects``. If no path is given, they fail the whole upsert.
        """
        current = self.latest()
        if current is None or current.made_by(run_id):
            return current or self.replace(batch, run_id)
        batch_schema = (
            batch.schema
            if isinstance(batch, DataFrame)
            else StructType.fromJson(batch.schema)
        )
        schema = merge_schemas(
            StructType.fromJson(current.schema),
            batch_schema,
            self.keys,
            evolve=self.evolve,
        )
        staged = self._staged(batch)
        incoming = cast_losslessly(self.read(staged), schema)
        scope = self._reach(current.partitions, incoming, staged.rows)
        target = self._scan(current, scope.touched)
        matched_keys, counts = materialize_measured(
            find_matched_keys(target, incoming, self.keys),
            "shared-keys",
            updated=expr("count_if(batch_rows = 1)"),
            rejected=expr("coalesce(sum(IF(batch_rows > 1, batch_rows, 0)), 0)"),
            repeated=expr("count_if(batch_rows > 1 OR target_rows > 1)"),
        )
        updated = counts["updated"]
        rejected = counts["rejected"]
        if rejected and rejects is None:
            raise AmbiguousMatchError(
                f"{rejected} batch rows compete for stored keys ({', '.join(self.keys)})"
            )

        merge = Upsert(target, incoming, self.keys, schema, matched_keys)
        passthrough, inserts, merge = (
            merge.sifted() if should_bloom_filter(target) else (None, None, merge)
        )
        if not counts["repeated"] and incoming.columns == schema.names:
            merged = merge.kept().union(incoming)
        else:
            merged = merge.rows() if inserts is None else merge.rows().union(inserts)
        writes = [
            partial(self._write, scope, merged, passthrough, _has_small_files(target))
        ]
        if rejected:
            writes.append(partial(replace_table, merge.rejected(), rejects))
        metrics = {
            "inserted": staged.rows - updated - rejected,
            "updated": updated,
            "rejected": rejected,
        }
        return self._publish(
            current,
            schema.jsonValue(),
            run_in_parallel(self.spark, writes)[0],
            run_id,
            **metrics,
        )

    def delete(self, keys: DataFrame, run_id: str | None = None) -> Version:
        """Delete all rows that match the given keys."""
        current = self._loaded()
        if current.made_by(run_id):
            return current
        return self._publish(
            current, current.schema, self._without(current, keys, self.keys), run_id
        )

    def erase(self, rows: DataFrame, column: str) -> Version:
        """Delete rows that match ``rows`` on ``column``, and expire all earlier versions, which may contain them.

        ``rows`` only needs ``column`` and ``range_key``, but must cover every stored row with those ``column`` values.
        """
        current = self._loaded()
        partitions = self._without(current, rows, [column])
        return self._publish(
            current, current.schema, partitions, None, oldest=current.number + 1
        )

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame | StagedBatch, run_id: str | None = None
    ) -> Version:
        """Delete all rows matching ``keys`` and insert ``rows`` in one commit. ``rows`` must fit the table's schema."""
        current = self.latest()
        if current is None or current.made_by(run_id):
            return current or self.replace(rows, run_id)
        staged = self._staged(rows)
        if unknown_cols := _column_signatures(staged) - _column_signatures(current):
            raise SchemaMismatchError(
                f"the table has no column {', '.join(sorted(unknown_cols))}"
            )
        inserts = conform_to_schema(
            self.read(staged), StructType.fromJson(current.schema)
        )
        affected_keys = inserts.select(self.range_key).union(
            conform_to_schema(keys, inserts.select(self.range_key).schema)
        )
        scope = self._reach(current.partitions, affected_keys, staged.rows)
        target = self._scan(current, scope.touched)
        passthrough, candidates = self._sifted(target, keys)
        merged = inserts.unionByName(anti_join(candidates, keys, self.keys))
        partitions = self._write(scope, merged, passthrough, _has_small_files(target))
        return self._publish(current, current.schema, partitions, run_id)

    def fold(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        run_id: str | None = None,
    ) -> Version:
        """For each key in ``rows``, apply ``combine`` to the union of its existing and new rows and store the result.

        ``rows`` is evaluated more than once, so it should be materialized or cached.
        """
        current = self.latest()
        if current and current.made_by(run_id):
            return current
        scope = self._reach(current.partitions if current else (), rows, rows.count())
        if current is None:
            merged = combine(rows)
            partitions = self._write(scope, merged)
        else:
            target = self._scan(current, scope.touched)
            passthrough, candidates = self._sifted(target, rows)
            combined = combine(semi_join(candidates, rows, self.keys).unionByName(rows))
            merged = conform_to_schema(combined, target.schema).unionByName(
                anti_join(candidates, rows, self.keys)
            )
            partitions = self._write(
                scope, merged, passthrough, _has_small_files(target)
            )
        return self._publish(current, merged.schema.jsonValue(), partitions, run_id)

    def _sifted(
        self, target: DataFrame, keys: DataFrame
    ) -> tuple[DataFrame | None, DataFrame]:
        """Split ``target`` into definite non-matches and candidate matches using a Bloom filter on ``keys``.

        Return ``(None, target)`` if the filter is not worth building.
        """
        return (
            KeyBloomFilter.of(keys, self.keys, like=target).split(target)
            if should_bloom_filter(target)
            else (None, target)
        )

    def _without(
        self, version: Version, rows: DataFrame, join_keys: Sequence[str]
    ) -> list[Partition]:
        scope = self._reach(
            version.partitions,
            conform_to_schema(rows, StructType.fromJson(version.schema)),
        )
        target = self._scan(version, scope.touched)
        return self._write(
            scope, anti_join(target, rows, join_keys).select(*target.columns)
        )

    def _reach(
        self, partitions: Sequence[Partition], rows: DataFrame, new_row_count: int = 0
    ) -> _ChangeScope:
        """Find the affected partitions in one pass over the range key. Only a change that adds rows can add ranges."""
        boundaries = [
            partition.start for partition in partitions if partition.start is not None
        ]
        is_boundary = is_range_boundary(
            self.range_key, values_per_range(len(partitions), new_row_count)
        ) & lit(new_row_count > 0)
        new_boundary = when(is_boundary, to_json(array(self.range_key)))
        matched_ranges = (
            rows.select(range_number(rows, self.range_key, boundaries), new_boundary)
            .distinct()
            .collect()
        )
        affected_starts = {
            boundaries[range_index - 1] if range_index else None
            for range_index, _ in matched_ranges
        }
        return _ChangeScope(
            [
                partition
                for partition in partitions
                if partition.start in affected_starts
            ],
            [
                partition
                for partition in partitions
                if partition.start not in affected_starts
            ],
            sorted(
                {
                    *boundaries,
                    *(json.loads(start)[0] for _, start in matched_ranges if start),
                }
            ),
        )

    def _write(
        self,
        scope: _ChangeScope,
        rows: DataFrame,
        passthrough: DataFrame | None = None,
        compact: bool = False,
    ) -> list[Partition]:
        """Write replacements for the affected partitions, and return all of the table's partitions in range order.

        ``passthrough`` holds unchanged rows from those partitions, which are shuffled only if ``compact`` is set.
        """
        output_dir = uuid.uuid4().hex
        range_index = range_number(rows, self.range_key, scope.starts)
        if passthrough is not None and compact:
            rows = rows.unionByName(passthrough)
            passthrough = None
        output = rows.withColumn(_RANGE_COLUMN, range_index).hint(
            "rebalance", _RANGE_COLUMN
        )
        if passthrough is not None:
            output = output.unionByName(
                passthrough.withColumn(_RANGE_COLUMN, range_index)
            )
        output.write.partitionBy(_RANGE_COLUMN).parquet(
            self._data(output_dir), compression=COMPRESSION
        )
        starts = [None, *scope.starts]
        partitions = {partition.start: partition for partition in scope.untouched}
        for name in self._folder.names(f"data/{output_dir}"):
            start = starts[int(name.partition("=")[2])]
            partitions[start] = Partition(
                start, f"{output_dir}/{name}", len(rows.columns)
            )
        return [partitions[start] for start in starts if start in partitions]


def _has_small_files(df: DataFrame) -> bool:
    return estimate_size_bytes(df) < SMALL_FILE_BYTES * len(df.inputFiles())


def _column_signatures(state: Version | StagedBatch) -> set[str]:
    return {field.simpleString().lower() for field in StructType.fromJson(state.schema)}
