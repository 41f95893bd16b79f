"""Tests that skew-aware operators match standard Spark results and keep partitions balanced."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from groveline.operators.distribution import join_lookup, repartition_if_needed
from groveline.operators.ordering import (
    with_row_number,
    with_running_sums,
    with_running_vector_sums,
)
from groveline.plans import exploration, learning, messaging, preparation, quality
from groveline.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, setting


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows where half share one key, a quarter have a null key and most times are tied."""
    return spark.range(0, 20_000, numPartitions=3).selectExpr(
        "id * id AS id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 997) END AS key",
        "if(id % 5 = 0, id % 7, 3) AS time",
        "id % 11 - 3 AS amount",
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("group", [[], ["key"]])
@pytest.mark.parametrize("n_partitions", ["8", "37"])
def test_running_sums_match_window_function(spark, skewed, group, n_partitions):
    window = Window.partitionBy(*group)
    expected_df = skewed.withColumns(
        {
            "amount": F.sum("amount").over(window.orderBy("time", "id")),
            "total": F.sum("amount").over(window),
        }
    )
    with setting(spark, "spark.sql.shuffle.partitions", n_partitions):
        actual_df = with_running_sums(
            skewed, ["amount"], ["time", "id"], group, {"total": "amount"}
        )
        assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_running_vector_sums_match_elementwise_window_function(spark, skewed):
    window = Window.orderBy("time", "id")
    expected_df = skewed.select(
        "id", F.array(F.sum("amount").over(window), F.sum("id").over(window))
    )
    vectors_df = skewed.withColumn("vector", F.array("amount", "id"))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "700"):
        actual_df = with_running_vector_sums(vectors_df, "vector", ["time", "id"])
        assert sorted(actual_df.select("id", "vector").collect()) == sorted(
            expected_df.collect()
        )
    assert largest_task_share(actual_df) < 0.25


@pytest.mark.parametrize("group", [[], ["key"]])
def test_row_numbering_distributes_hot_group_across_partitions(skewed, group):
    assert (
        largest_task_share(with_row_number(skewed, "number", ["time", "id"], group))
        < 0.25
    )


@pytest.mark.parametrize(("row_group_size", "is_shuffled"), [(1000, True), (1, False)])
def test_repartitions_only_scans_with_few_row_groups(
    spark, tmp_path, row_group_size, is_shuffled
):
    path = str(tmp_path / "numbers.parquet")
    pq.write_table(
        pa.table({"number": range(1000)}), path, row_group_size=row_group_size
    )
    assert (
        "Exchange" in get_physical_plan(repartition_if_needed(spark.read.parquet(path)))
    ) == is_shuffled


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_is_broadcast_only_below_size_limit(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), (None, 2), ("5", 3)], "key STRING, found INT"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        broadcast_df = join_lookup(skewed, lookup_df, ["key"], "id", how)
        salted_df = join_lookup(
            skewed, lookup_df, ["key"], "id", how, broadcast_limit=0
        )
        assert "Broadcast" in get_physical_plan(
            broadcast_df
        ) and "Broadcast" not in get_physical_plan(salted_df)
        assert_same_rows(salted_df.collect(), broadcast_df.collect())
    assert broadcast_df.filter("found IN (1, 2)").count() == 15_000


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = skewed.select("key").distinct().withColumn("found", F.length("key"))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = join_lookup(skewed, lookup_df, ["key"], "id", broadcast_limit=0)
        assert largest_task_share(joined_df) < 0.4


@pytest.mark.parametrize(
    "query",
    [
        preparation.stratified_split,
        preparation.stratified_split_approx,
        preparation.scaler_transform,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("query", [quality.worst_messages, learning.misclassified_rows])
def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, query):
    assert ", Partial" in get_physical_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    ("query", "unneeded"),
    [
        (exploration.class_histogram, "elevation"),
        (messaging.batch_assign, "elevation"),
        (messaging.consumer_backlog, "payload"),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, query, unneeded):
    assert unneeded not in get_physical_plan(query(spark, small_dir))


def assert_no_samples_are_shuffled(plan: str) -> None:
    exchanges = re.findall(r"\) Exchange\nInput.*", plan)
    assert exchanges and not re.search(
        "payload|features|staged|scores", "".join(exchanges)
    )


@pytest.mark.parametrize(
    "query", [quality.feature_shift_by_producer, quality.staged_model_quality]
)
def test_samples_are_aggregated_before_message_deduplication(spark, small_dir, query):
    assert_no_samples_are_shuffled(get_physical_plan(query(spark, small_dir)))
