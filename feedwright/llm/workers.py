"""Running NumPy and Arrow code on the executors."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

Model = TypeVar("Model")

# Spark counts a batch in rows, and ten thousand documents can be any size.
BATCH_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])


def prepare_workers(spark: SparkSession) -> None:
    """Bound the bytes in a batch, unless the session does, and let workers import the package from a checkout."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    # A task has one core, but the tokenizers library would start a thread for every core of the machine.
    environment.setdefault("TOKENIZERS_PARALLELISM", "false")
    paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), _IMPORT_ROOT]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def make_model_udf(
    spark: SparkSession,
    method: Callable[[Model, pa.Array], pa.Array],
    model: Model,
    result_type: str,
) -> Callable[[Column], Column]:
    """A column function that calls ``method(model, batch)``. The model is broadcast, so its size must be bounded."""
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    def apply(values: pa.Array) -> pa.Array:
        return method(shared.value, values)

    apply.__name__ = method.__name__
    # Otherwise the optimizer would copy the call into a filter on its result, and every row would be scored twice.
    return arrow_udf(apply, result_type).asNondeterministic()


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(function, schema)
