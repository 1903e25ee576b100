"""Steps shared by all loads: stage the batch, commit it to the target, and deliver the feed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, asdict, dataclass, field
from datetime import datetime
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession

from feedwright.environment import Environment, Feed
from feedwright.errors import ZERO_RECORDS, BatchRejectedError, EmptyBatchError
from feedwright.loads.watermarks import record_window
from feedwright.operators.joins import anti_join
from feedwright.parallel import run_in_parallel
from feedwright.periods import TimeWindow, parse_time, format_run_time
from feedwright.plans.layout import RUN_TIMESTAMP_COLUMN
from feedwright.sinks.feed import EXACT, TIMESTAMP_FORMATS, write_feed
from feedwright.sinks.files import Folder
from feedwright.sinks.table import KeyedTable
from feedwright.sinks.versioned import StagedBatch, Version

log = logging.getLogger(__name__)

LOADED = "loaded"


@dataclass(frozen=True)
class LoadReport:
    """The outcome of a load run. Inserted, updated and rejected row counts sum to ``batch_rows``.

    A run that had already finished is marked ``skipped`` and reports its original results.
    """

    job: str
    target_table: str
    feed_path: str
    run_stamp: str
    status: str
    batch_rows: int = 0
    inserted_rows: int = 0
    updated_rows: int = 0
    rejected_rows: int = 0
    skipped: bool = False


@dataclass
class LoadRun:
    """A resumable run of a load, identified by its feed and ``name``.

    The batch is computed once; the count, the upsert and the feed all use the staged copy. Progress is
    checkpointed to storage, so restarting the run in a new process resumes after the last completed step
    with the original run timestamp. A run whose batch was rejected restarts from the sources.

    ``window``: the time window to record as completed once the run has finished.
    ``newer``: a predicate for target rows that must not be overwritten; their keys are skipped in the commit and feed.
    ``replace``: overwrite the target with the batch instead of upserting.
    ``keep_rejects``: write conflicting rows for an existing key to a rejects table instead of failing the run.
    ``allow_empty``: finish with status 'Zero Records' instead of failing on an empty batch.
    ``again``: force a rerun from the sources even if the run has made progress or finished.
    ``own_stamp``: also rerun if the run finished with a different timestamp.
    ``single_file``, ``timestamp_form``: write options for the feed.
    """

    spark: SparkSession
    environment: Environment
    feed: Feed
    name: str
    stamp: datetime
    build: Callable[[], DataFrame]
    _: KW_ONLY
    window: TimeWindow | None = None
    newer: Column | None = None
    replace: bool = False
    keep_rejects: bool = False
    allow_empty: bool = False
    again: bool = False
    own_stamp: bool = False
    single_file: bool = False
    timestamp_form: str = EXACT
    _record: dict | None = field(default=None, init=False, repr=False)
    _committed: Version | None = field(default=None, init=False, repr=False)

    def __post_init__(self) -> None:
        if self.timestamp_form not in TIMESTAMP_FORMATS:
            raise ValueError(
                f"the timestamp form is one of {', '.join(TIMESTAMP_FORMATS)}, got {self.timestamp_form!r}"
            )

    @cached_property
    def target(self) -> KeyedTable:
        return self.environment.target(self.spark, self.feed)

    @cached_property
    def attempt(self) -> str:
        """The ID of the attempt to resume, or of a new attempt."""
        runs_folder = Folder(self.spark, self.environment.path("runs", self.feed.table))
        attempt_number = len(runs_folder.names(self.name))
        saved_report = runs_folder.read_json(
            f"{self.name}/attempt-{attempt_number}/finished.json"
        )
        timestamp_changed = (
            self.own_stamp
            and saved_report
            and saved_report["run_stamp"] != format_run_time(self.stamp)
        )
        if (
            not attempt_number
            or self.again
            or timestamp_changed
            or runs_folder.has(f"{self.name}/attempt-{attempt_number}/refused.json")
        ):
            attempt_number += 1
        return f"{self.name}/attempt-{attempt_number}"

    @property
    def rejects_path(self) -> str:
        return self.environment.path("rejects", self.feed.table, self.attempt)

    @cached_property
    def _progress(self) -> Folder:
        return Folder(
            self.spark, self.environment.path("runs", self.feed.table, self.attempt)
        )

    def is_staged(self) -> bool:
        return bool(self._record or self._progress.names("staged"))

    def stage(self) -> StagedBatch:
        """Compute and stage the batch if it is not already staged."""
        if not self.is_staged():
            latest_version = self.target.latest()
            self._store(
                self.build(), after=latest_version.number if latest_version else 0
            )
        return StagedBatch(**self._staging()["batch"])

    def commit(self) -> Version | None:
        """Apply the batch exactly once, using the target's version history to detect an earlier commit.

        Nothing is applied if the run has finished, or if the batch is empty and ``allow_empty`` is set.
        """
        if self._committed or self._progress.has("finished.json"):
            return self._committed
        self.stage()
        self._committed = self.target.version_of(self.attempt, self._staging()["after"])
        batch = self._up_to_date()
        if self._committed:
            self.target.register()
        elif batch.rows or not self.allow_empty:
            try:
                self._committed = self._apply(batch)
            except BatchRejectedError as error:
                if not self._progress.has("refused.json"):
                    self._progress.create_json("refused.json", {"reason": str(error)})
                raise
        return self._committed

    def finish(self) -> LoadReport:
        """Run any remaining steps and return the load report."""
        if saved_report := self._progress.read_json("finished.json"):
            report = LoadReport(**saved_report | {"skipped": True})
            log.warning(
                "%s: skipped, as run %s finished with stamp %s",
                report.job,
                self.name,
                report.run_stamp,
            )
            self.target.register()
        else:
            report = self._deliver()
        if self.window:
            record_window(self.spark, self.environment, self.feed, self.window)
        return report

    def report(self, status: str, *counts: int) -> LoadReport:
        table = self.environment.table_name(self.feed)
        path = self.environment.feed_path(self.feed, self.stamp)
        return LoadReport(
            self.feed.job, table, path, format_run_time(self.stamp), status, *counts
        )

    def loaded_target(self) -> DataFrame:
        """Finish the run and read the target."""
        self.finish()
        return self.target.read()

    def _staging(self) -> dict:
        """Return the latest staging checkpoint and restore the run timestamp from it.

        The checkpoint holds the batch metadata and the target and erasure list versions at staging time.
        """
        self._record = self._record or self._progress.read_json(
            f"staged/{self._progress.names('staged')[-1]}"
        )
        self.stamp = parse_time(self._record["stamp"])
        return self._record

    def _store(self, rows: DataFrame, after: int) -> StagedBatch:
        checkpoint = {
            "stamp": format_run_time(self.stamp),
            "after": after,
            "erasures": self._erasures(),
        }
        batch = self.target.stage(rows)
        checkpoint["batch"] = asdict(batch)
        self._progress.create_json(
            f"staged/{len(self._progress.names('staged')) + 1:04d}.json", checkpoint
        )
        self._record = checkpoint
        return batch

    def _erasures(self) -> int:
        latest_version = self.environment.erased_customers(self.spark).latest()
        return latest_version.number if latest_version else 0

    def _up_to_date(self) -> StagedBatch:
        """Return the batch, excluding customers erased since staging and keys with newer rows in the target."""
        checkpoint = self._staging()
        batch = StagedBatch(**checkpoint["batch"])
        if checkpoint["erasures"] != self._erasures():
            batch = self._store(self.target.read(batch), checkpoint["after"])
        if self.newer is not None and not self._committed and self.target.latest():
            batch_df = self.target.read(batch)
            newer_df = self.target.near(batch_df).filter(self.newer)
            if not newer_df.isEmpty():
                batch = self._store(
                    anti_join(batch_df, newer_df, self.feed.keys).select(
                        *batch_df.columns
                    ),
                    checkpoint["after"],
                )
        return batch

    def _deliver(self) -> LoadReport:
        if version := self.commit():
            batch = self.stage()
            report = self.report(
                LOADED, batch.rows, version.inserted, version.updated, version.rejected
            )
            write_feed(
                self.target.read(batch).drop(RUN_TIMESTAMP_COLUMN),
                report.feed_path,
                rows_per_file=self.feed.rows_per_file,
                single_file=self.single_file,
                timestamp_form=self.timestamp_form,
            )
        else:
            report = self.report(ZERO_RECORDS)
        self._progress.create_json("finished.json", asdict(report))
        log.info(
            "%s: %s, %d rows in the batch",
            report.target_table,
            report.status,
            report.batch_rows,
        )
        return report

    def _apply(self, batch: StagedBatch) -> Version:
        if not batch.rows:
            raise EmptyBatchError()
        if self.replace:
            return self.target.replace(batch, self.attempt)
        return self.target.upsert(
            batch, self.attempt, self.rejects_path if self.keep_rejects else None
        )


def run_in_order(runs: Sequence[LoadRun]) -> list[LoadReport]:
    """Finish consecutive runs of one load, committing them in order.

    Only the commits depend on each other, so all batches are staged in parallel and each feed is written
    while the next batch is being committed.
    """
    if not runs:
        return []
    spark = runs[0].spark
    run_in_parallel(spark, [run.stage for run in runs])
    runs[0].commit()
    reports = [
        run_in_parallel(spark, [run.finish, next_run.commit])[0]
        for run, next_run in pairwise(runs)
    ]
    return [*reports, runs[-1].finish()]
