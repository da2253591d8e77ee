"""Data skew tests: no single Spark task should receive all rows for a hot key.

In the test data, one site, employee, task ID or duplicated record accounts for half of the rows.
"""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.operators import joins
from taskloom.operators.cleaning import distinct_records
from taskloom.operators.ordering import rank_rows
from taskloom.plans.selection import latest_tasks
from taskloom.plans.workforce import build_employee_profiles
from taskloom.streaming.sinks import UpsertTable
from tests.support import get_physical_plan, make_raw_task, override_spark_conf

ROW_COUNT = 60_000


@pytest.fixture(autouse=True)
def fixed_partitions(spark):
    """Disable adaptive query execution so that the operators' own partitioning is preserved."""
    with override_spark_conf(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        yield


def make_skewed_df(spark) -> DataFrame:
    """Return a DataFrame whose ``key`` is 0 for every other row and unique otherwise."""
    return spark.range(0, ROW_COUNT, numPartitions=4).withColumn(
        "key", F.col("id") * (F.col("id") % 2)
    )


def iter_shuffle_exchanges(node) -> Iterator:
    if node.nodeName() == "Exchange":
        yield node
    for index in range(node.children().size()):
        yield from iter_shuffle_exchanges(node.children().apply(index))


def max_shuffle_partition_rows(df: DataFrame) -> int:
    """Execute each shuffle in the physical plan and return the row count of the largest partition."""

    def get_partition_sizes(exchange) -> list[int]:
        return [len(rows) for rows in exchange.execute().toJavaRDD().glom().collect()]

    return max(
        max(get_partition_sizes(exchange))
        for exchange in iter_shuffle_exchanges(df._jdf.queryExecution().executedPlan())
    )


def make_skewed_tasks(spark, column: str) -> DataFrame:
    """Return prepared tasks, half of which share one site and one value of ``column``."""
    id_columns = {
        name: F.col("id").cast("string") for name in ("task_id", "assigned_employee_id")
    }
    numeric_columns = (
        "employee_workload",
        "actual_time_minutes",
        "is_delayed_binary",
        "cost_per_task",
        "delay_flag",
    )
    other_columns = {
        "department": F.lit("Billing"),
        "task_start_time": F.timestamp_seconds("id"),
        "site_id": F.col("key"),
    }
    columns = (
        id_columns
        | other_columns
        | dict.fromkeys(numeric_columns, F.col("id") % 7)
        | {column: F.col("key").cast("string")}
    )
    return make_skewed_df(spark).withColumns(columns).drop("id", "key")


def test_skew_metric_detects_repartition_by_hot_key(spark):
    assert (
        max_shuffle_partition_rows(make_skewed_df(spark).repartition("key"))
        >= ROW_COUNT / 2
    )


@pytest.mark.parametrize("column", ["site_id", "assigned_employee_id", "task_id"])
@pytest.mark.parametrize(
    "operator",
    [
        build_employee_profiles,
        pytest.param(lambda tasks: latest_tasks(tasks, 25), id="latest_tasks"),
        pytest.param(
            lambda tasks: rank_rows(tasks, ["site_id"], ["task_start_time"]),
            id="rank_rows",
        ),
    ],
)
def test_hot_key_is_distributed_or_preaggregated(spark, operator, column):
    assert (
        max_shuffle_partition_rows(operator(make_skewed_tasks(spark, column)))
        < ROW_COUNT / 6
    )


def test_deduplicates_and_prunes_columns_before_shuffle(spark):
    record = {
        name: F.lit(value).cast("string") for name, value in make_raw_task().items()
    }
    raw_df = (
        make_skewed_df(spark)
        .withColumns(record | {"remarks": F.col("key").cast("string")})
        .drop("id", "key")
    )
    departments_df = distinct_records(raw_df, ["department"])
    assert max_shuffle_partition_rows(departments_df) < ROW_COUNT / 20
    assert not [
        line
        for line in get_physical_plan(departments_df).splitlines()
        if "Exchange" in line and "remarks" in line
    ]


@pytest.mark.parametrize("hot_key", ["key", "nullif(key, 0)"])
def test_merge_on_read_avoids_skew_from_hot_or_null_key(
    spark, tmp_path, monkeypatch, hot_key
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = make_skewed_df(spark).withColumn("key", F.expr(hot_key))
    table = UpsertTable(spark, str(tmp_path), df.schema, ["key"])
    table.start_from(lambda: df)
    table.upsert(df.filter("key % 3 = 1"), 0)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert max_shuffle_partition_rows(merged_df := table.read()) < ROW_COUNT / 6
    assert merged_df.count() == ROW_COUNT


def test_small_batch_scans_only_matching_snapshot_buckets(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), make_skewed_df(spark).schema, ["id"])
    table.start_from(lambda: make_skewed_df(spark))
    matched_df = table.read(matching=spark.range(5, 7))
    assert sorted(matched_df.collect()) == [(5, 5), (6, 0)]
    leaves = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert 0 < leaves.apply(0).metrics().apply("numOutputRows").value() < ROW_COUNT / 8


def test_snapshot_is_written_without_shuffle_or_sort(spark, tmp_path, monkeypatch):
    table = UpsertTable(spark, str(tmp_path), make_skewed_df(spark).schema, ["id"])
    plans, original_write = [], table.snapshots.write

    def capture_plan_and_write(df, batch_id):
        plans.append(get_physical_plan(df))
        return original_write(df, batch_id)

    monkeypatch.setattr(table.snapshots, "write", capture_plan_and_write)
    monkeypatch.setattr("taskloom.streaming.sinks.RUN_BYTES", 1)
    table.start_from(lambda: make_skewed_df(spark))
    assert "Exchange" not in plans[0] and "Sort" not in plans[0]
    assert (
        table.read().toArrow().sort_by("id").to_pydict()
        == make_skewed_df(spark).toArrow().to_pydict()
    )
