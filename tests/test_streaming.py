"""Tests that streaming results match the reference SQL regardless of arrival order or interruptions."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from feedwright.sinks.table import KeyedTable
from feedwright.sources import Sources
from feedwright.streaming import customers, sales, sql
from tests.support import assert_matches_sql, parse_timestamp


def test_invalid_transaction_lines_are_quarantined_once(spark, messy_folder):
    job = sales.TransactionStream(Sources(spark, messy_folder))
    job.replay()
    invalid_lines_sql = """
        SELECT line.* FROM sales_trans_sku line LEFT JOIN sku_master USING (product_id)
        LEFT JOIN site_master site USING (location_id)
        WHERE sales_instance_id IS NULL OR sku_nbr IS NULL OR site.location_id IS NULL
    """
    assert job.target.latest().number == 3
    assert_matches_sql(
        spark.read.parquet(job.path("quarantine", "*")).drop("reason"),
        messy_folder,
        invalid_lines_sql,
    )


def test_replays_partitioned_table_in_place(spark, messy_folder, tmp_path):
    partitioned_sources = Sources(spark, str(tmp_path))
    Sources(spark, messy_folder).sales().write.partitionBy("day_dt").parquet(
        partitioned_sources.path("sales_trans_sku")
    )
    assert_matches_sql(
        sales.StoreSalesStream(partitioned_sources).replay(),
        messy_folder,
        sql.STORE_DAY_TOTALS,
    )


def test_replays_catalog_table(spark, messy_folder):
    spark.sql("CREATE DATABASE link_sources")
    spark.catalog.createTable(
        "link_sources.cdm_customer_pet", f"{messy_folder}/cdm_customer_pet.parquet"
    )
    assert_matches_sql(
        customers.replay_pet_link_stream(spark, "catalog:link_sources"),
        messy_folder,
        sql.ACTIVE_PET_COUNTS,
    )


def test_replay_resumes_after_interruption(
    spark, messy_folder, environment, monkeypatch
):
    job = sales.StoreSalesStream(Sources(spark, messy_folder), environment)

    def fail_after_first_fold(*args):
        assert job.target.latest() is None, "stopped on purpose"
        return KeyedTable.fold(job.target, *args)

    monkeypatch.setattr(job.target, "fold", fail_after_first_fold)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.replay()
    assert_matches_sql(
        sales.store_sales_stream(spark, messy_folder, environment),
        messy_folder,
        sql.STORE_DAY_TOTALS,
    )
    assert job.target.latest().number == 3
