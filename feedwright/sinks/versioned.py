"""A versioned Parquet table with atomic commits.

Data directories are immutable. A write creates new ones and then commits a small JSON manifest that lists the
table's current directories, so readers always see a consistent snapshot. A table supports only one writer at a
time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwright.operators.upsert import conform_to_schema
from feedwright.scratch import observe_metrics
from feedwright.sinks.catalog import create_or_replace_view, parquet_source
from feedwright.sinks.files import Folder

COMPRESSION = "zstd"


class Partition(NamedTuple):
    """A key range from ``start`` to the next partition's start. Its files store the first ``columns`` columns."""

    start: Any
    folder: str
    columns: int


@dataclass(frozen=True)
class StagedBatch:
    """A batch written to the table's directory but not committed to any version."""

    schema: dict
    folder: str
    rows: int


@dataclass(frozen=True)
class Version:
    """A committed snapshot of the table, with the ID and row counts of the run that produced it.

    Versions below ``oldest`` contain erased rows and can no longer be read.
    """

    number: int
    schema: dict
    partitions: tuple[Partition, ...] = field(repr=False)
    run: str | None = None
    inserted: int = 0
    updated: int = 0
    rejected: int = 0
    oldest: int = 1

    def made_by(self, run_id: str | None) -> bool:
        return run_id is not None and run_id == self.run


class VersionedTable:
    """A versioned table at ``path``. If ``name`` is given, each commit updates a catalog view with that name.

    Writes accept an optional run ID for idempotency: the run that committed the current version is not reapplied.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None) -> None:
        self.spark = spark
        self.path = path
        self.name = name
        self._folder = Folder(spark, path)
        # Streams commit a version per batch, so list the manifests only once and then probe by version number.
        self._last_seen: Version | None = None

    def version(self, number: int) -> Version | None:
        manifest = self._folder.read_json(_version_file_path(number))
        return manifest and Version(
            **manifest
            | {"partitions": tuple(Partition(*p) for p in manifest["partitions"])}
        )

    def latest(self) -> Version | None:
        """Return the current version, or None before the first load."""
        version = self._last_seen
        if version is None and (filenames := self._folder.names("versions")):
            version = self.version(int(filenames[-1].partition(".")[0]))
        while version and (next_version := self.version(version.number + 1)):
            version = next_version
        self._last_seen = version
        return version

    def version_of(self, run_id: str, after: int = 0) -> Version | None:
        """Return the version committed by ``run_id``, searching only version numbers above ``after``."""
        version = self.version(after + 1)
        while version and not version.made_by(run_id):
            version = self.version(version.number + 1)
        return version

    def read(self, snapshot: Version | StagedBatch | None = None) -> DataFrame:
        """Read the given version or staged batch, defaulting to the current version."""
        if isinstance(snapshot, StagedBatch):
            return self.spark.read.schema(StructType.fromJson(snapshot.schema)).parquet(
                self._data(snapshot.folder)
            )
        current = self._loaded()
        version = snapshot or current
        if version.number < current.oldest:
            raise PermissionError(
                f"version {version.number} of {self.path} was withdrawn by an erasure"
            )
        return self._scan(version, version.partitions)

    def rewritten_by(self, version: Version) -> tuple[DataFrame, DataFrame]:
        """Read the partitions that a version removed and those it added. Unchanged rows in them appear in both."""
        previous = self.version(version.number - 1)
        before = set(previous.partitions if previous else ())
        after = set(version.partitions)
        return self._scan(version, before - after), self._scan(version, after - before)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List data directories unused by the latest readable versions. Clean up only while no load is unfinished."""
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        current = self._loaded()
        retained = range(
            max(current.oldest, current.number - keep_versions + 1), current.number + 1
        )
        referenced = {
            partition.folder
            for number in retained
            for partition in self.version(number).partitions
        }
        write_ids = self._folder.names("data")
        folders = (
            f"{write_id}/{name}"
            for write_id in write_ids
            for name in self._folder.names(f"data/{write_id}")
        )
        return [self._data(folder) for folder in folders if folder not in referenced]

    def stage(self, df: DataFrame) -> StagedBatch:
        """Write a batch to staging and count its rows in one pass, without committing it."""
        folder, (observed_df, observation) = (
            f"{uuid.uuid4().hex}/batch",
            observe_metrics(df),
        )
        observed_df.write.parquet(self._data(folder), compression=COMPRESSION)
        return StagedBatch(df.schema.jsonValue(), folder, observation.get["rows"])

    def register(self) -> None:
        """Point the view at the current version. Only a new session without a persistent catalog needs to call this."""
        if self.name and (version := self.latest()):
            create_or_replace_view(
                self.spark,
                self.name,
                self._query(version),
                self.path.rpartition("/")[0],
            )

    def _query(self, version: Version) -> str:
        fields = StructType.fromJson(version.schema).fields

        def build_select(num_cols: int, source: str) -> str:
            nulls = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in fields[num_cols:]
            )
            return f"SELECT {', '.join([*(f'`{field.name}`' for field in fields[:num_cols]), *nulls])} {source}"

        def build_scan_query(num_cols: int) -> str:
            folders = ",".join(
                partition.folder
                for partition in version.partitions
                if partition.columns == num_cols
            )
            return build_select(
                num_cols, "FROM " + parquet_source(self._data("{" + folders + "}"))
            )

        column_counts = sorted({partition.columns for partition in version.partitions})
        return " UNION ALL ".join(map(build_scan_query, column_counts)) or build_select(
            0, "WHERE false"
        )

    def _loaded(self) -> Version:
        current = self.latest()
        if current is None:
            raise FileNotFoundError(f"no table has been loaded at {self.path}")
        return current

    def _data(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _scan(self, version: Version, partitions: Iterable[Partition]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = [self._data(partition.folder) for partition in partitions]
        if not paths:
            return conform_to_schema(self.spark.range(1).select().limit(0), schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _staged(self, batch: DataFrame | StagedBatch) -> StagedBatch:
        return self.stage(batch) if isinstance(batch, DataFrame) else batch

    def _publish(
        self,
        base: Version | None,
        schema: dict,
        partitions: Sequence[Partition],
        run_id: str | None,
        **figures: int,
    ) -> Version:
        number, oldest = (base.number + 1, base.oldest) if base else (1, 1)
        version = Version(
            number, schema, tuple(partitions), run_id, **{"oldest": oldest} | figures
        )
        self._folder.create_json(_version_file_path(number), asdict(version))
        self._last_seen = version
        self.register()
        return version


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"
