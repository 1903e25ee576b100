"""Utilities for a row-sharded matrix stored as a DataFrame: averaging row updates and routing messages to blocks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, pmod, sequence

from feedwright.llm.arrays import lengths_to_offsets
from feedwright.llm.columns import nested_literal
from feedwright.llm.storage import materialize_and_cleanup
from feedwright.llm.workers import map_batches

SHARD_ROWS = 2**14
SHARD_SCHEMA = "shard bigint, data binary"
MESSAGE_SCHEMA = "block bigint, kind bigint, place bigint, data binary"
BlockMessage = tuple[int, int, int, bytes]


def make_update_dtype(value_type: type, dim: int) -> np.dtype:
    """Return the dtype of one task's update: the ``row`` within a shard, its averaging ``weight`` and its ``value``."""
    return np.dtype(
        [("row", np.uint16), ("weight", np.float32), ("value", value_type, dim)]
    )


def iter_shard_slices(rows: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each shard ID with its slice of ``rows``, which must be row indices in ascending order."""
    start = 0
    while start < len(rows):
        shard = int(rows[start]) // SHARD_ROWS
        end = int(np.searchsorted(rows, (shard + 1) * SHARD_ROWS))
        yield shard, slice(start, end)
        start = end


def encode_updates(
    shard: int,
    rows: np.ndarray,
    weights: np.ndarray,
    values: np.ndarray,
    dtype: np.dtype,
) -> pa.RecordBatch:
    updates = np.empty(len(rows), dtype)
    updates["row"], updates["weight"], updates["value"] = (
        rows % SHARD_ROWS,
        weights,
        values,
    )
    return _make_shard_batch(shard, updates)


def average_updates(updates_df: DataFrame, dtype: np.dtype) -> DataFrame:
    """Return the weighted row means of each shard with :func:`encode_updates` output. Rows with no updates are zero."""

    def average_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((SHARD_ROWS, *dtype["value"].shape))
        totals = np.zeros((SHARD_ROWS, 1))
        for batch in batches:
            shard = batch["shard"][0].as_py()
            for data in batch["data"].to_pylist():
                updates = np.frombuffer(data, dtype)
                rows = updates["row"].astype(np.intp)
                weights = updates["weight"].astype(np.float64)[:, None]
                sums[rows] = sums.take(rows, axis=0) + weights * updates["value"]
                totals[rows] += weights
        yield _make_shard_batch(
            shard,
            np.divide(sums, totals, out=sums, where=totals > 0).astype(
                dtype["value"].base
            ),
        )

    return materialize_and_cleanup(
        updates_df.groupBy("shard").applyInArrow(average_shard, SHARD_SCHEMA),
        "shard-means",
    )


def apply_deltas(values: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Add ``deltas`` to ``values``. Changed values are rounded to the delta dtype so they can be sent in that dtype."""
    return np.where(deltas == 0, values, (values + deltas).astype(deltas.dtype))


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order. Keys must be non-negative."""
    if len(keys):
        # NumPy sorts short integers in linear time.
        keys = keys.astype(np.min_scalar_type(keys.max()))
        order = np.argsort(keys, kind="stable")
        for indices in np.split(
            order, np.flatnonzero(np.diff(keys.take(order)) != 0) + 1
        ):
            yield int(keys[indices[0]]), indices


def pack_arrays(*arrays: np.ndarray | pa.Array) -> bytes:
    """Serialize arrays into one zstd-compressed payload, far smaller than shuffle compression would achieve."""
    serialized = pickle.dumps(arrays, pickle.HIGHEST_PROTOCOL)
    return len(serialized).to_bytes(8, "little") + pa.compress(
        serialized, "zstd", asbytes=True
    )


def unpacked(data: bytes) -> tuple[Any, ...]:
    return pickle.loads(
        pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    )


def messages_to_batch(messages: list[BlockMessage]) -> pa.RecordBatch:
    types = {
        "block": pa.int64(),
        "kind": pa.int64(),
        "place": pa.int64(),
        "data": pa.binary(),
    }
    return pa.record_batch(
        [[message[i] for message in messages] for i in range(len(types))],
        schema=pa.schema(types),
    )


def map_blocks(
    state_df: DataFrame,
    messages_df: DataFrame,
    tasks_per_block: np.ndarray,
    process_messages: Callable[[Iterator[BlockMessage]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each block's messages through ``process_messages``, ordered by ``kind`` and ``place``.

    ``tasks_per_block`` sets each block's parallelism. A block's ``state_df`` rows are replicated to all of its
    tasks, while its ``messages_df`` rows are hash-partitioned across them.
    """
    task_offsets = nested_literal(
        lengths_to_offsets(tasks_per_block).tolist(), "array<int>"
    )
    start_task, end_task = (
        get(task_offsets, (col("block") + step).cast("int")) for step in (0, 1)
    )
    replicated_df = state_df.withColumn(
        "task", explode(sequence(start_task, end_task - 1))
    )
    routed_df = messages_df.withColumn(
        "task", start_task + pmod(F.hash("place"), end_task - start_task)
    )
    sorted_df = (
        replicated_df.unionByName(routed_df)
        .repartitionById(int(tasks_per_block.sum()), "task")
        .sortWithinPartitions("kind", "place")
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return process_messages(
            message for batch in batches for message in zip(*batch.to_pydict().values())
        )

    return map_batches(
        sorted_df.select("block", "kind", "place", "data"), process_partition, schema
    )


def _make_shard_batch(shard: int, data: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"shard": [shard], "data": [data.tobytes()]})
