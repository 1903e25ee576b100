"""Scratch storage in the cluster's shared checkpoint directory.

Data written here survives executor loss. It is never cleaned up, because the returned
DataFrames read from it lazily; set a retention policy on the directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from feedwright.parallel import run_in_parallel


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedwright-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/feedwright/{purpose}-{uuid.uuid4().hex}"


def observe_metrics(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count (``rows``) and the ``figures`` metrics on the next write."""
    observation = Observation()
    metrics = [metric.alias(name) for name, metric in figures.items()]
    return rows.observe(observation, expr("count(*) AS rows"), *metrics), observation


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they can be reused without recomputation.

    This truncates the lineage and gives Spark accurate size statistics for choosing join strategies.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_each(dfs: Sequence[DataFrame], purpose: str) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return run_in_parallel(
        dfs[0].sparkSession, [partial(materialize, df, purpose) for df in dfs]
    )


def materialize_measured(
    rows: DataFrame, purpose: str, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the row count and the ``figures`` metrics without a second pass."""
    observed, observation = observe_metrics(rows, **figures)
    return materialize(observed, purpose), observation.get
