"""Test the CLI and the handling of source and scratch locations."""

import json
from types import SimpleNamespace

import pytest

from feedwright import cli
from feedwright.plans.sql import APRIL_TRANSACTIONS
from feedwright.scratch import get_scratch_root
from feedwright.sinks.versioned import VersionedTable
from feedwright.streaming.sql import ACTIVE_PET_COUNTS, STORE_DAY_TOTALS
from tests.messy import generate_messy_tables
from tests.support import assert_matches_sql, make_sources, write_rows

APRIL_WINDOW = ["2021-04-01 00:00:00", "2021-05-01 00:00:00"]
TIME_ARGS = [
    "--run-time",
    "2021-04-30 02:00:00",
    "--booking-window",
    *APRIL_WINDOW,
    "--sales-window",
    *APRIL_WINDOW,
]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_qa_load_writes_only_under_qa_root(messy_folder, tmp_path, capsys):
    assert (
        cli.main(
            [
                "load",
                "--sources",
                messy_folder,
                "--root",
                str(tmp_path),
                "--single-file",
                *TIME_ARGS,
            ]
        )
        == 0
    )
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [report["job"] for report in reports if report["batch_rows"]] == list(
        cli.LOADS
    )
    assert [path.name for path in tmp_path.iterdir()] == ["qa"]
    assert len(list(tmp_path.rglob("*.csv"))) == 4


@pytest.mark.parametrize(
    "arguments",
    [
        [*TIME_ARGS, "--stamp", "today"],
        [*TIME_ARGS, "--booking-window", *reversed(APRIL_WINDOW)],
        [*TIME_ARGS, "--env", " "],
        TIME_ARGS[2:],
    ],
)
def test_invalid_arguments_are_rejected_before_any_write(
    messy_folder, tmp_path, arguments
):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            ["load", "--sources", messy_folder, "--root", str(tmp_path), *arguments]
        )
    assert not list(tmp_path.iterdir())


def test_job_accepts_parameters_as_cli_options(spark, messy_folder, tmp_path):
    output_path = str(tmp_path / "top")
    assert (
        cli.main(
            [
                "store_top_skus",
                "--sources",
                messy_folder,
                "--count",
                "2",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert {row.position for row in spark.read.parquet(output_path).collect()} == {1, 2}


def test_job_requires_time_arguments(messy_folder, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["booking_change_feed", "--sources", messy_folder])
    assert (
        cli.main(
            [
                "booking_change_feed",
                "--sources",
                messy_folder,
                "--window",
                *APRIL_WINDOW,
            ]
        )
        == 0
    )
    assert "new_status" in capsys.readouterr().out


def test_stream_command(spark, messy_folder, tmp_path):
    write_rows(
        tmp_path / "in/cdm_customer_pet/0.parquet",
        "cdm_customer_pet",
        generate_messy_tables(seed=1)["cdm_customer_pet"],
    )
    path_args = [
        "--sources",
        messy_folder,
        "--root",
        str(tmp_path),
        "--landing",
        str(tmp_path / "in"),
    ]
    assert cli.main(["stream", "pet_links", *path_args]) == 0
    target = VersionedTable(spark, str(tmp_path / "qa/streams/pet_links/target"))
    assert_matches_sql(target.read(), messy_folder, ACTIVE_PET_COUNTS)


def test_stream_continues_from_backfill(spark, messy_folder, tmp_path):
    lines = generate_messy_tables(seed=1)["sales_trans_sku"]
    source_dir = make_sources(
        spark, tmp_path / "stored", sales_trans_sku=lines[:1000]
    ).location
    write_rows(
        tmp_path / "in/sales_trans_sku/0.parquet", "sales_trans_sku", lines[900:]
    )
    path_args = [
        "--sources",
        source_dir,
        "--root",
        str(tmp_path),
        "--landing",
        str(tmp_path / "in"),
    ]
    for _ in range(2):
        assert cli.main(["stream", "store_sales", "--backfill", *path_args]) == 0
    target = VersionedTable(spark, str(tmp_path / "qa/streams/store_sales/target"))
    assert target.latest().number == 4
    assert_matches_sql(target.read(), messy_folder, STORE_DAY_TOTALS)


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_includes_docstring(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__, "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_scratch_root(
            SimpleNamespace(
                sparkContext=cluster_context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=cluster_context, conf={}))
