"""Tests for the generic operators: correctness against brute-force results, and scalability properties."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from ovenbird.operators.joins import skew_safe_join
from ovenbird.operators.running import seq_block_id, running_by_seq, total
from ovenbird.plans import inventory, orders, sales
from tests.support.compare import assert_same_rows
from tests.support.sequential import expected_households
from tests.support.tables import read_tables


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "seq", ["id", "shiftleft(id, 21)", "IF(id < 9000, id, id * id * id * id)"]
)
def test_seq_blocks_are_balanced_regardless_of_sequence_gaps(spark, monkeypatch, seq):
    monkeypatch.setattr("ovenbird.operators.running.ARRIVAL_BLOCK_ROWS", 1000)
    df = spark.range(10_000).selectExpr("id", f"{seq} AS seq")
    block_sizes = [size for _, size in df.groupBy(seq_block_id(df)).count().collect()]
    assert len(block_sizes) == 10 and max(block_sizes) <= 1010
    assert (
        running_by_seq(df, [], place=total(lit(1))).filter("place = id + 1").count()
        == 10_000
    )


def test_join_to_aggregate_splits_skewed_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        }
    )
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "id", "CASE WHEN id % 4 > 0 THEN 0 WHEN id > 0 THEN id END AS key"
    )
    result_df = skew_safe_join(df, df.groupBy("key").count(), "key").agg(
        count("count"), F.max("id")
    )
    assert "skew=true" in get_executed_plan(result_df)
    assert tuple(result_df.first()) == (29_999, 29_999)


@pytest.mark.parametrize("data_set", ["sample", "messy", "empty"])
def test_households_match_reference_implementation(spark, data_sets, data_set):
    data_dir = data_sets[data_set]
    assert_same_rows(
        orders.customer_households(spark, data_dir),
        expected_households(read_tables(data_dir)["ordenes"]),
    )


def test_order_tickets_use_single_scan(spark, data_sets):
    assert (
        orders.order_tickets(spark, data_sets["messy"])
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .size()
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_sets, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    assert "pizza_ingredients" not in get_executed_plan(
        sales.daily_kpis(spark, data_sets["messy"])
    )
    plan = get_executed_plan(orders.normalize_order_lines(spark, data_sets["messy"]))
    assert "EqualTo(operacion,order.create)" in plan
    assert plan.count("from_json") == 1


def test_movement_history_applies_limit_before_shuffle(spark, data_sets, monkeypatch):
    monkeypatch.setattr("ovenbird.operators.ledger.materialize", lambda df: df)
    plan = get_executed_plan(inventory.movement_history(spark, data_sets["messy"]))
    assert "50, Partial" in plan
