"""Test the physical plan properties that let jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql.functions import expr

from feedwright.operators.joins import semi_join, join_dimension, with_group_count
from feedwright.operators.upsert import upsert
from feedwright.operators.versions import drop_superseded, newest_distinct
from feedwright.periods import ALL_BOOKINGS, BOOKING_DELTA, LAST_MONTH, LAST_NIGHTLY_RUN
from feedwright.plans import bookings, loyalty, pets, transactions
from feedwright.sources import SCHEMAS, Sources
from tests.support import LARGE_TABLE_CONF, get_data_dir, final_plan, session_settings

UNSCALABLE_PLAN_PATTERN = (
    "SinglePartition|Cartesian|NestedLoop|Python|rangepartitioning"
)


@pytest.fixture
def sources(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield Sources(spark, get_data_dir("sf0.001"))


def test_transaction_batch_avoids_shuffle_and_pushes_down_filters(sources):
    plan = final_plan(transactions.build_transaction_batch(sources, LAST_MONTH))
    assert plan.count("BroadcastHashJoin") == 2
    assert "hashpartitioning" not in plan
    assert "GreaterThanOrEqual(day_dt,2021-01-31)" in plan
    assert "LessThan(update_tstmp," in plan


def test_loyalty_batch_prunes_unused_pet_columns(sources):
    plan = final_plan(loyalty.build_loyalty_batch(sources, LAST_NIGHTLY_RUN))
    assert (
        "ReadSchema: struct<pet_eid:bigint,pet_name:string,species:string,breed_description:string>"
        in plan
    )
    assert "EqualTo(update_dt_tm," in final_plan(
        loyalty.get_changed_card_holders(sources, LAST_NIGHTLY_RUN)
    )


def find_unpruned_shuffle_sources(plan):
    """Return the sources shuffled before a semi join prunes them, named by record_type filter or else by table."""
    unpruned, ancestors = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [(level, node) for level, node in ancestors if level < depth]
        if scan := re.search(
            r"FileScan.*/(\w+)\.parquet\].*PushedFilters: (.*), ReadSchema", line
        ):
            matches = (
                re.search("LeftSemi|BroadcastExchange|Exchange hash", node)
                for _, node in reversed(ancestors)
            )
            if next(match[0] for match in matches if match) == "Exchange hash":
                unpruned += re.findall(r"EqualTo\(record_type,(\w+)", scan[2]) or [
                    scan[1]
                ]
        ancestors.append((depth, line))
    return sorted(unpruned)


def test_nightly_batches_prune_large_tables_before_shuffle(spark, sources):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        loyalty_plan = final_plan(
            loyalty.build_loyalty_batch(sources, LAST_NIGHTLY_RUN)
        )
        booking_plan = final_plan(bookings.build_booking_batch(sources, BOOKING_DELTA))
    assert (
        find_unpruned_shuffle_sources(loyalty_plan),
        loyalty_plan.count("Exchange hashpartitioning"),
    ) == ([], 8)
    # The service and groomer dimensions need no pruning because they do not grow with booking volume.
    assert (
        find_unpruned_shuffle_sources(booking_plan),
        booking_plan.count("Exchange hashpartitioning"),
    ) == (["product", "resource"], 18)


def test_appointments_join_work_orders_and_items_only_after_final_shuffle(
    spark, sources
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        execution = bookings.build_booking_batch(
            sources, ALL_BOOKINGS
        )._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    marker_columns = ("appointment_number#", "work_order_number#", "unit_price#")
    assert (
        max(
            sum(marker in columns for marker in marker_columns)
            for columns in shuffle_inputs
        )
        == 1
    )


def test_house_account_triggers_skew_join(spark, tmp_path):
    sample_sources = Sources(spark, get_data_dir("sf0.01"))
    skewed_sources = Sources(spark, str(tmp_path))
    house_account_id = bookings.get_accounts(sample_sources).first().account_id
    for table in SCHEMAS:
        df = sample_sources.table(table)
        if table == "svcs_appointment":
            df = df.withColumn(
                "account_id",
                expr(
                    f"IF(hash(appointment_id) % 3 = 0, '{house_account_id}', account_id)"
                ),
            )
        df.repartition(8).write.parquet(skewed_sources.path(table))
    with session_settings(spark, LARGE_TABLE_CONF):
        plan = final_plan(bookings.build_booking_batch(skewed_sources, BOOKING_DELTA))
    assert re.search(r"Join\(skew=true\) \[account_id", plan)


def test_batches_stay_distributed_and_in_the_jvm(sources):
    batches = [
        loyalty.build_full_loyalty_batch(sources, LAST_NIGHTLY_RUN),
        pets.build_pet_batch(sources, LAST_NIGHTLY_RUN),
        bookings.build_booking_batch(sources, BOOKING_DELTA),
    ]
    for plan in map(final_plan, batches):
        assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)
        assert re.search("WindowGroupLimit .* Partial", plan)


def test_current_lines_and_transaction_aggregation_share_one_shuffle(sources):
    plan = final_plan(
        transactions.current_lines(sources.sales()).groupBy("sales_instance_id").count()
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)


def test_dimension_is_broadcast_only_below_threshold(spark, sources):
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "BroadcastHashJoin" in final_plan(
            join_dimension(sources.sales(), sources.skus(), "product_id")
        )
        assert "Broadcast" not in final_plan(
            join_dimension(sources.sales(), sources.skus(), "product_id", limit=1000)
        )


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(lambda df: with_group_count(df, ["key"], "n"), id="group count"),
        pytest.param(lambda df: drop_superseded(df, ["key"], "value"), id="superseded"),
        pytest.param(
            lambda df: drop_superseded(df, ["key"], "value").distinct(),
            id="grouped after the join",
        ),
        pytest.param(
            lambda df: newest_distinct(df, ["key"], "value"), id="newest distinct"
        ),
        pytest.param(
            lambda df: semi_join(df, df.filter("value > 0"), ["key"]), id="semi join"
        ),
        pytest.param(
            lambda df: upsert(df, df.dropDuplicates(["key"]), ["key"]).rows(),
            id="upsert",
        ),
    ],
)
def test_hot_key_triggers_skew_join(spark, operator):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in final_plan(operator(skewed_df))
