from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedwright.environment import Environment
from feedwright.session import build_session
from tests.messy import generate_messy_tables
from tests.support import CollectedResult, get_data_dir, make_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, which are fastest with only the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("feedwright-tests", "local[*]", spark_conf)


@pytest.fixture(scope="session")
def messy_folder(spark, tmp_path_factory):
    return make_sources(
        spark, tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    ).location


@pytest.fixture(scope="session", params=["sample", "messy"])
def folder(request):
    """Return the directory of the sample tables, or of small synthetic ones with many nulls, ties and duplicates."""
    return (
        get_data_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue("messy_folder")
    )


@pytest.fixture(scope="module")
def result_of(spark, folder, request):
    """Run each ``job`` of the module's selected tests and return a function that looks up its result.

    Small jobs spend most of their time waiting, so several run concurrently.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    jobs = dict.fromkeys(
        test.callspec.params["job"]
        for test in tests
        if "result_of" in test.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        futures = {
            job: pool.submit(lambda job: CollectedResult(job(spark, folder)), job)
            for job in jobs
        }
    return lambda job: futures[job].result()


@pytest.fixture
def environment(tmp_path):
    return Environment(str(tmp_path / "out"))
