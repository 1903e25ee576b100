"""Output paths and table names for the QA and production environments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators.joins import join_dimension
from feedwright.periods import format_folder_timestamp
from feedwright.scratch import new_scratch_path
from feedwright.sinks.table import KeyedTable

QA, PRODUCTION = "QA", "PROD"
CUSTOMER_KEY = "EID"


@dataclass(frozen=True)
class Feed:
    """Configuration for a target table and the feed files that deliver its changes downstream.

    ``keys``, ``evolve`` and ``range_key`` are passed to :class:`KeyedTable`.
    """

    job: str
    table: str
    folder_prefix: str
    keys: tuple[str, ...]
    evolve: bool = True
    range_key: str | None = None
    rows_per_file: int | None = None


@dataclass(frozen=True)
class Environment:
    """'QA' writes under ``<root>/qa``; any other name means production and writes under ``<root>/prod``.

    If ``in_catalog`` is set, tables are registered in the catalog: in the ``apps`` and ``work`` databases for
    production, and in ``qa_apps`` and ``qa_work`` for QA.
    """

    root: str
    name: str = QA
    in_catalog: bool = True

    def __post_init__(self) -> None:
        if not self.root.strip() or not self.name.strip():
            raise ValueError("an environment needs a root folder and a name")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Environment:
        """Create an empty QA environment in the shared scratch folder, for jobs run without an environment.

        Tables are registered only if the catalog is in-memory, to avoid name collisions with real QA tables.
        """
        is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        return cls(new_scratch_path(spark, "environment"), in_catalog=is_in_memory)

    def path(self, *parts: str) -> str:
        return "/".join(
            [self.root.rstrip("/"), "qa" if self.name == QA else "prod", *parts]
        )

    def database(self, name: str) -> str:
        return f"qa_{name}" if self.name == QA else name

    def table_name(self, feed: Feed) -> str:
        return f"{self.database('apps')}.{feed.table}"

    def target(self, spark: SparkSession, feed: Feed) -> KeyedTable:
        """Return the feed's target table, which filters out erased customers on write."""
        return KeyedTable(
            spark,
            self.path("tables", feed.table),
            feed.keys,
            evolve=feed.evolve,
            range_key=feed.range_key,
            name=self.table_name(feed) if self.in_catalog else None,
            admit=self.without_erased,
        )

    def erased_customers(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(
            spark, self.path("tables", "erased_customers"), [CUSTOMER_KEY]
        )

    def without_erased(self, df: DataFrame) -> DataFrame:
        erased_table = self.erased_customers(df.sparkSession)
        if CUSTOMER_KEY not in df.columns or erased_table.latest() is None:
            return df
        return join_dimension(
            df, erased_table.read(), CUSTOMER_KEY, "left_anti"
        ).select(*df.columns)

    def feed_path(self, feed: Feed, stamp: datetime) -> str:
        return self.path(
            "feeds",
            feed.table,
            f"{feed.folder_prefix}_{format_folder_timestamp(stamp)}",
        )

    def export_path(self, name: str, stamp: datetime) -> str:
        """Return the output path for a feed that has no target table, such as an audience export."""
        return self.path(
            "feeds", name.lower(), f"{name}_{format_folder_timestamp(stamp)}"
        )
