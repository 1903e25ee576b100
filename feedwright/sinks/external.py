"""In-place upserts into a partitioned table created by another tool, preserving its name and location for readers.

Plain Parquet has no transactions, so affected partitions are replaced with ``INSERT OVERWRITE``, and a reader may
see some of them updated before the others. The new data is staged in a work directory first. If the upsert is
interrupted, retrying with the same directory writes the same data again, so nothing is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from feedwright.operators.filing import filed_by
from feedwright.operators.joins import semi_join, anti_join, prefilter_for_join
from feedwright.operators.upsert import (
    Upsert,
    merge_schemas,
    cast_losslessly,
    find_matched_keys,
)
from feedwright.parallel import run_in_parallel
from feedwright.scratch import materialize
from feedwright.sinks.files import Folder


@dataclass(frozen=True)
class RewritePlan:
    """The paths of an upsert's staged ``rows`` and ``rejects``, and the partitions it changes or empties."""

    rows: str
    rejects: str
    changed: list[str | None]
    emptied: list[str | None]


def upsert_in_place(
    table: str, batch: DataFrame, keys: Sequence[str], work_dir: str
) -> RewritePlan:
    """Upsert a batch into a catalog table with one partition column, following :mod:`feedwright.operators.upsert`.

    The table's schema and the files of unaffected partitions are unchanged. ``work_dir`` must be unique to this
    batch: once the upsert has finished, calling it again with the same directory is a no-op.
    """
    spark = batch.sparkSession
    partition_cols = [
        column for column in spark.catalog.listColumns(table) if column.isPartition
    ]
    if len(partition_cols) != 1:
        raise ValueError(
            f"{table} must have one partition column, or all of it would have to be rewritten"
        )
    partition_col = partition_cols[0].name
    checkpoint = Folder(spark, work_dir)
    if not checkpoint.has("planned.json"):
        checkpoint.create_json(
            "planned.json",
            asdict(
                _plan_rewrite(spark.table(table), batch, keys, partition_col, work_dir)
            ),
        )
    plan = RewritePlan(**checkpoint.read_json("planned.json"))
    if checkpoint.has("finished.json"):
        return plan

    staged = spark.read.schema(spark.table(table).schema).parquet(plan.rows)
    # Use a separate session so that the overwrite mode does not affect other jobs' writes.
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    filed_by(
        session.read.schema(staged.schema).parquet(plan.rows), partition_col
    ).write.insertInto(table, overwrite=True)
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    nulls = ", ".join("NULL" for _ in staged.drop(partition_col).columns)
    for value in plan.emptied:
        partition_spec = (
            f"`{partition_col}` = {'NULL' if value is None else repr(value)}"
        )
        session.sql(
            f"INSERT OVERWRITE {table} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
        )
    spark.catalog.refreshTable(table)
    checkpoint.create_json("finished.json", {"table": table})
    return plan


def _plan_rewrite(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    work_dir: str,
) -> RewritePlan:
    """Stage the rewritten partitions and the rejected rows in ``work_dir``, and return the plan.

    A key can be in any partition, so all partitions are scanned, but only their key columns and without a shuffle.
    """
    schema = merge_schemas(target.schema, batch.schema, keys, evolve=False)
    incoming = cast_losslessly(materialize(batch, "batch"), schema)
    join_key = struct(*keys).alias("key")
    candidates = prefilter_for_join(
        target.select(join_key, *keys, col(partition_col).alias("partition")),
        incoming.select(join_key),
        "key",
    )
    matches = materialize(semi_join(candidates, incoming, keys).drop("key"), "matches")
    matched_keys = materialize(
        find_matched_keys(matches, incoming, keys), "shared-keys"
    )

    full_upsert = Upsert(target, incoming, keys, schema, matched_keys)
    old_partitions = semi_join(
        matches, matched_keys.filter("batch_rows = 1"), keys
    ).select("partition")
    new_partitions = anti_join(
        incoming, matched_keys.filter("batch_rows > 1"), keys
    ).select(partition_col)
    changed = _collect_partition_values(old_partitions.union(new_partitions))
    partition_type = schema[partition_col].dataType
    is_changed = col(partition_col).isin(
        [lit(value).cast(partition_type) for value in changed if value is not None]
    )
    affected_rows = target.filter(
        is_changed | (col(partition_col).isNull() & lit(None in changed))
    )

    spark = batch.sparkSession
    staging_dir = f"{work_dir}/{uuid.uuid4().hex}"
    results = {
        "rows": Upsert(affected_rows, incoming, keys, schema, matched_keys).rows(),
        "rejects": full_upsert.rejected(),
    }
    run_in_parallel(
        spark,
        [
            partial(df.write.parquet, f"{staging_dir}/{name}")
            for name, df in results.items()
        ],
    )
    non_empty = _collect_partition_values(
        spark.read.schema(schema).parquet(f"{staging_dir}/rows").select(partition_col)
    )
    return RewritePlan(
        f"{staging_dir}/rows",
        f"{staging_dir}/rejects",
        changed,
        [value for value in changed if value not in non_empty],
    )


def _collect_partition_values(partitions: DataFrame) -> list[str | None]:
    """Collect the distinct partition values as strings. The result is bounded by the table's partition count."""
    return [
        value
        for (value,) in partitions.select(partitions[0].cast("string"))
        .distinct()
        .collect()
    ]
