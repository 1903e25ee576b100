"""Helpers for comparing results with SQL and for building small source tables."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwright.sources import SCHEMAS, Sources
from feedwright.sources.schemas import get_schema_ddl

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}

# Simulate large tables on small data: disable auto-broadcast and treat partitions of a few kilobytes as skewed.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

parse_timestamp = datetime.fromisoformat


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.sql(query)
        dtypes = [str(dtype).lower() for dtype in result.types]
        return (
            list(
                zip(
                    result.columns,
                    (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in dtypes),
                )
            ),
            result.fetchall(),
        )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count occurrences of each row for unordered comparison, rounding floats to 12 significant digits."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{v:.12g}" if isinstance(v, float) else v for v in row)
        for row in collected_rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows: {unexpected[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )


class CollectedResult(list):
    """The collected rows of a DataFrame, with its column names and types."""

    def __init__(self, rows: DataFrame) -> None:
        super().__init__(rows.collect())
        self.dtypes = rows.dtypes


def assert_matches_sql(
    result: DataFrame | CollectedResult, data_dir: str, query: str
) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, query)
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(result, expected_rows)


def _to_arrow_table(schema: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(struct.names, row)) for row in rows]), struct
    )


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write source table rows to a single Parquet file, filling missing columns with nulls."""
    assert all(set(row) <= set(SCHEMAS[table]) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(get_schema_ddl(table), rows), path)


def make_sources(
    spark: SparkSession, data_dir: Path, **tables: Sequence[Mapping]
) -> Sources:
    """Create source tables from the given rows, leaving unspecified tables empty."""
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return Sources(spark, str(data_dir))


def make_pos_sources(
    spark: SparkSession, data_dir: Path, lines: Iterable[tuple[int, int, int, str]]
) -> Sources:
    """Create POS sources for customer 1 from (transaction, product, quantity, update date). Products 1 and 3 share SKU A."""
    base_row = {
        "day_dt": date(2021, 2, 1),
        "location_id": 1,
        "customer_eid": 1,
        "load_tstmp": parse_timestamp("2021-02-01"),
    }
    rows = [
        base_row
        | {
            "sales_instance_id": transaction_id,
            "product_id": product_id,
            "sales_qty": quantity,
            "update_tstmp": parse_timestamp(updated_at),
        }
        for transaction_id, product_id, quantity, updated_at in lines
    ]
    skus = [
        {"product_id": product_id, "sku_nbr": sku}
        for product_id, sku in enumerate("ABA", 1)
    ]
    return make_sources(
        spark,
        data_dir,
        sales_trans_sku=rows,
        sku_master=skus,
        site_master=[{"location_id": 1}],
    )


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write record count of each stage in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    counts = []
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield counts
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().nextJobId()),
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    counts += [
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    ]


def final_plan(rows: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
