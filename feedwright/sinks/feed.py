"""Delimited feeds: directories of pipe-delimited text files, each with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType, StructField, StructType

from feedwright.errors import CorruptFeedError
from feedwright.sinks.files import Folder

# The format agreed with the downstream consumer. Values are trimmed, and null and '' are both written as empty fields.
# A value is quoted only if it contains a delimiter or line break, or starts with a quote.
_CSV_OPTIONS = {"header": "true", "sep": "|", "lineSep": "\n", "encoding": "UTF-8"}
_WRITE_OPTIONS = {"escapeQuotes": "false", "emptyValue": ""}

# Timestamp output formats: lossless, or truncated to milliseconds with a UTC suffix.
EXACT, UTC_MILLIS = "exact", "utc-millis"
TIMESTAMP_FORMATS = {
    EXACT: "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    UTC_MILLIS: "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}
_READ_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]['Z']"

SUCCESS_MARKER = "_SUCCESS"
MANIFEST = "_manifest"
CORRUPT_RECORD_COLUMN = "unparsed_record"


def write_feed(
    rows: DataFrame,
    path: str,
    *,
    rows_per_file: int | None = None,
    single_file: bool = False,
    timestamp_form: str = EXACT,
) -> None:
    """Write ``rows`` as a delimited feed, overwriting the directory at ``path``.

    Each task writes its own files. Use ``single_file`` for consumers that require one file: the rows are
    still computed in parallel, but a single task writes them, so it is only suitable for small feeds.
    """
    if rows_per_file is not None and rows_per_file < 1:
        raise ValueError(f"rows_per_file must be positive, got {rows_per_file}")
    Folder(rows.sparkSession, path).require_replaceable()
    (
        (rows.repartition(1) if single_file else rows)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS, **_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file or 0)
        .option("timestampNTZFormat", TIMESTAMP_FORMATS[timestamp_form])
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .csv(path)
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return Folder(spark, path).has(SUCCESS_MARKER)


def _create_reader(
    spark: SparkSession, schema: StructType, paths: tuple[str, ...]
) -> DataFrameReader:
    incomplete_paths = [path for path in paths if not is_write_complete(spark, path)]
    if incomplete_paths:
        raise CorruptFeedError(f"missing or unfinished: {', '.join(incomplete_paths)}")
    # With enforceSchema disabled, Spark validates each file's header against the schema.
    read_options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "timestampNTZFormat": _READ_TIMESTAMP_FORMAT,
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **read_options)


def read_feed(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read fully written feed directories, failing on a header mismatch or a malformed record."""
    return (
        _create_reader(spark, schema, paths).option("mode", "FAILFAST").csv(list(paths))
    )


def read_feed_permissive(
    spark: SparkSession, schema: StructType, *paths: str
) -> DataFrame:
    """Like :func:`read_feed`, but keep the raw text of malformed records in ``unparsed_record``.

    The ``feed_file`` column contains each record's source file path.
    """
    read_schema = StructType(
        [*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    reader = _create_reader(spark, read_schema, paths).options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    )
    return reader.csv(list(paths)).withColumn("feed_file", col("_metadata.file_path"))


def read_verified(
    spark: SparkSession, schema: StructType, path: str, expected_rows: int
) -> DataFrame:
    """Read a feed, raising ``CorruptFeedError`` if its row count differs from ``expected_rows``."""
    records = read_feed(spark, schema, path)
    actual_rows = records.count()
    if actual_rows != expected_rows:
        raise CorruptFeedError(
            f"{path} holds {actual_rows} records instead of {expected_rows}"
        )
    return records


def write_manifest(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Write and return a manifest of the feed's files and their record counts (``records``).

    The manifest is stored inside the feed directory, so it cannot outlive the files it describes.
    """
    records = read_feed(spark, schema, path)
    manifest = records.groupBy(col("_metadata.file_name")).agg(
        count("*").alias("records")
    )
    write_feed(manifest, f"{path}/{MANIFEST}/files")
    return read_feed(spark, manifest.schema, f"{path}/{MANIFEST}/files")
