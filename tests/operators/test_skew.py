"""Tests for correctness and partition balance under data skew, where one key has a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.operators.cleaning import fill_nulls_by_key, find_fill_candidates
from tallyloom.operators.joins import null_safe_join
from tallyloom.operators.panel import with_group_total, with_running_total
from tallyloom.operators.skew import HotKeys, salted_join
from tests.support.compare import assert_same_rows
from tests.support.execution import get_final_plan, get_max_partition_fraction


@pytest.fixture(scope="module")
def panel(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', nullif(string(id % 1000), '1')) AS place",
        "date_add(DATE '2021-01-01', nullif(int(id % 401), 7)) AS day",
        "if(id % 401 < 9 OR id % 4 = 0, NULL, id % 13 - 3) AS doses",
    )


@pytest.fixture
def as_on_a_cluster(configure):
    """Lower Spark's thresholds so that the test tables are too large to broadcast or process in a single task."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def collect_totals_by_id(df):
    return dict(df.select("id", "total").collect())


def test_detects_only_the_hot_key(panel):
    hot_keys = HotKeys.find(panel, ["place"])
    routed_df = hot_keys.route(
        panel, ordinary=lambda df: df.limit(0), hot=lambda df: df
    )
    assert routed_df.groupBy("place").count().collect() == [("hot", 20_000)]
    assert not HotKeys.find(panel, ["id"]).hashes


def test_group_total(panel, as_on_a_cluster):
    totals_df = with_group_total(panel, ["place"], F.col("doses"), "total")
    expected_df = panel.withColumn(
        "total", F.sum("doses").over(Window.partitionBy("place"))
    )
    assert collect_totals_by_id(totals_df) == collect_totals_by_id(expected_df)
    assert get_max_partition_fraction(totals_df) < 0.15


def test_running_total(panel, as_on_a_cluster):
    totals_df = with_running_total(panel, ["place"], "day", F.col("doses"), "total")
    expected_df = panel.withColumn(
        "total", F.sum("doses").over(Window.partitionBy("place").orderBy("day"))
    )
    assert collect_totals_by_id(totals_df) == collect_totals_by_id(expected_df)
    assert get_max_partition_fraction(totals_df) < 0.15


def test_running_total_splits_single_hot_day_across_partitions(panel, as_on_a_cluster):
    hot_day_df = panel.withColumn("day", F.when(F.col("place") != "hot", F.col("day")))
    assert (
        get_max_partition_fraction(
            with_running_total(hot_day_df, ["place"], "day", F.col("doses"), "total")
        )
        < 0.15
    )


def test_salted_join_distributes_hot_keys_on_both_sides(spark, as_on_a_cluster):
    def make_skewed_df(hot_key, value_col):
        df = spark.range(0, 60_000, 1, 16)
        return df.selectExpr(
            f"if(id % 3 = 0, {hot_key}, nullif(id, 4)) AS key",
            f"key * 2 AS {value_col}",
        )

    left_df = make_skewed_df(1, "a")
    right_df = make_skewed_df(2, "b")
    joined_df = salted_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    hot_rows_per_task_df = (
        joined_df.filter("key <= 2").groupBy("key", F.input_file_name()).count()
    )
    assert hot_rows_per_task_df.agg(F.max("count")).first()[0] < 10_000


def test_null_safe_join_with_aggregate_triggers_aqe_skew_join(panel, as_on_a_cluster):
    assert "skew=true" in get_final_plan(
        null_safe_join(panel, panel.groupBy("place").count(), ["place"])
    )


def test_fill_nulls_distributes_hot_key_without_aqe(panel, as_on_a_cluster, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        get_max_partition_fraction(
            fill_nulls_by_key(panel, "place", "doses", "id", flag="filled").filter(
                "filled"
            )
        )
        < 0.2
    )


def test_fill_candidates_distribute_key_with_high_join_fanout(spark, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    single_key_df = spark.range(0, 400, 1, 1).selectExpr(
        "id", "string(id DIV 400) AS key", "if(id < 200, id, NULL) AS value"
    )
    candidates_df = find_fill_candidates(single_key_df, "key", "value")
    assert candidates_df.count() == 200 * 201
    assert get_max_partition_fraction(candidates_df) < 0.25
