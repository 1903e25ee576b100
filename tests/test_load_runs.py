"""Test load output and the handling of rejected, interrupted and repeated runs."""

import dataclasses
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from feedwright.environment import Environment, Feed
from feedwright.errors import AmbiguousMatchError, EmptyBatchError
from feedwright.loads import run as run_steps
from feedwright.loads.run import LoadRun
from feedwright.periods import (
    LAST_NIGHTLY_RUN,
    PERIOD_END,
)
from feedwright.plans.transactions import build_transaction_batch
from feedwright.sinks.feed import is_write_complete, write_feed
from tests.support import assert_same_rows, parse_timestamp, make_df

SAMPLE_FEED = Feed("things_load", "things", "Things", ("id",))


class SimulatedFailure(Exception):
    pass


def run_sample_load(
    spark, environment, run_name, rows, stamp=LAST_NIGHTLY_RUN, **options
):
    """Create a small LoadRun. With rows=None it has no source data and must rely on persisted state."""
    return LoadRun(
        spark,
        environment,
        SAMPLE_FEED,
        run_name,
        stamp,
        lambda: make_df(spark, "id int, n int", rows),
        **options,
    )


def list_feed_folders(environment, feed):
    return sorted(
        path.name for path in Path(environment.path("feeds", feed.table)).glob("*")
    )


def inject_feed_failure(monkeypatch, stamp):
    def failing_write_feed(df, path, **options):
        if path.endswith(stamp):
            raise SimulatedFailure
        write_feed(df, path, **options)

    monkeypatch.setattr(run_steps, "write_feed", failing_write_feed)


@pytest.mark.parametrize("replace", [False, True])
def test_empty_batch_fails_without_modifying_target_or_feed(
    spark, environment, replace
):
    report = run_sample_load(spark, environment, "first", [(1, 1)]).finish()
    feed_files = sorted(Path(report.feed_path).iterdir())
    with pytest.raises(EmptyBatchError, match="^Zero Records$"):
        run_sample_load(spark, environment, "second", [], replace=replace).finish()
    assert_same_rows(environment.target(spark, SAMPLE_FEED).read(), [(1, 1)])
    assert sorted(Path(report.feed_path).iterdir()) == feed_files


def test_rejected_run_restarts_from_corrected_sources(spark, environment):
    run_sample_load(spark, environment, "first", [(1, 1)]).finish()
    with pytest.raises(AmbiguousMatchError):
        run_sample_load(
            spark, environment, "second", [(1, 2), (1, 3)], PERIOD_END
        ).finish()
    assert list_feed_folders(environment, SAMPLE_FEED) == ["Things_20210430020000"]
    assert_same_rows(
        run_sample_load(
            spark, environment, "second", [(1, 3)], PERIOD_END
        ).loaded_target(),
        [(1, 3)],
    )


def test_restart_needs_no_sources_and_keeps_original_timestamp(
    spark, environment, monkeypatch
):
    run_sample_load(spark, environment, "first", [(1, 1)]).finish()
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        inject_feed_failure(patch, "20210501000000")
        run_sample_load(
            spark, environment, "second", [(1, 2), (None, 2)], PERIOD_END
        ).finish()
    run_sample_load(
        spark, environment, "third", [(1, 3)], parse_timestamp("2021-05-02")
    ).finish()

    report = run_sample_load(
        spark, environment, "second", None, parse_timestamp("2021-05-03")
    ).finish()

    assert (report.run_stamp, report.inserted_rows, report.updated_rows) == (
        "2021-05-01 00:00:00",
        1,
        1,
    )
    assert is_write_complete(spark, report.feed_path)
    assert_same_rows(environment.target(spark, SAMPLE_FEED).read(), [(1, 3), (None, 2)])


def test_completed_run_is_skipped_unless_forced(spark, environment):
    first_report = run_sample_load(spark, environment, "night", [(1, 1)]).finish()
    assert run_sample_load(
        spark, environment, "night", None
    ).finish() == dataclasses.replace(first_report, skipped=True)
    assert not first_report.skipped
    assert_same_rows(
        run_sample_load(
            spark, environment, "night", [(1, 2)], again=True
        ).loaded_target(),
        [(1, 2)],
    )


def test_completed_runs_are_not_reapplied_to_recovered_table(spark, environment):
    first_run = run_sample_load(spark, environment, "first", [(None, 1)])
    first_run.finish()
    # Simulate the version history of a table that was lost and then rebuilt from its feeds.
    (version_file,) = Path(first_run.target.path, "versions").glob("*.json")
    version_file.write_text(
        version_file.read_text().replace(first_run.attempt, "rebuild")
    )
    version_file.with_name(f".{version_file.name}.crc").unlink(missing_ok=True)

    runs = [
        run_sample_load(spark, environment, "first", None),
        run_sample_load(spark, environment, "next", [(2, 2)], PERIOD_END),
    ]
    assert [report.batch_rows for report in run_steps.run_in_order(runs)] == [1, 1]
    assert_same_rows(environment.target(spark, SAMPLE_FEED).read(), [(None, 1), (2, 2)])


def test_environments_have_separate_roots_and_databases():
    qa = Environment("/crm")
    production = Environment("/crm", "qa")
    assert (qa.table_name(SAMPLE_FEED), qa.path("staging")) == (
        "qa_apps.things",
        "/crm/qa/staging",
    )
    assert (production.table_name(SAMPLE_FEED), production.path("staging")) == (
        "apps.things",
        "/crm/prod/staging",
    )


def test_newer_row_check_scans_only_affected_partitions(spark, tmp_path):
    environment = Environment(str(tmp_path), in_catalog=False)
    table = environment.target(spark, SAMPLE_FEED)
    _, *other_partitions = table.replace(
        spark.range(50_000).selectExpr("int(id) AS id", "IF(id = 0, 9, 0) AS n")
    ).partitions
    for partition in other_partitions:
        for file in Path(table.path, "data", partition.folder).glob("part-*"):
            file.write_text("deliberately damaged, so that reading it would fail")

    report = run_sample_load(
        spark, environment, "gap", [(0, 1), (1, 1)], newer=col("n") > 1
    ).finish()

    assert other_partitions and (report.batch_rows, report.updated_rows) == (1, 1)
    assert_same_rows(
        table.near(make_df(spark, "id int", [(0,)])).filter("id < 3"),
        [(0, 9), (1, 1), (2, 0)],
    )
