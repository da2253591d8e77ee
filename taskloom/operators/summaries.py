"""Summary aggregations of delay, cost and workload. All functions take prepared tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskloom.functions.calendar import month_label
from taskloom.functions.columns import explode_rows
from taskloom.operators.ordering import rank_rows
from taskloom.schema import DELAYED, LABEL, ON_TIME
from taskloom.sources.workspace import materialize

# The headline KPIs. Despite its name, ``percent_delayed_tasks`` is a fraction from 0 to 1.
KPI_NAMES = (
    "average_cycle_time_minutes",
    "average_delay_minutes",
    "average_task_efficiency",
    "average_department_utilization_proxy",
    "total_operational_cost",
    "percent_delayed_tasks",
)
DELAY_DIMENSIONS = ("department", "priority_level", "task_type")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14


def dataset_counts(tasks: DataFrame) -> DataFrame:
    """Return exact counts of rows, distinct workflows and distinct employees."""
    return tasks.agg(
        F.count("*").alias("number_of_rows"),
        F.count_distinct("workflow_id").alias("number_of_unique_workflows"),
        F.count_distinct("assigned_employee_id").alias("number_of_employees"),
    )


def approx_monthly_counts(tasks: DataFrame) -> DataFrame:
    """Count rows and approximate distinct workflows and employees per month. The "All" row merges the HLL sketches."""
    sketches = tasks.groupBy(
        month_label(F.col("task_start_time")).alias("start_month")
    ).agg(
        F.count("*").alias("number_of_rows"),
        F.hll_sketch_agg("workflow_id", HLL_PRECISION).alias("workflows"),
        F.hll_sketch_agg("assigned_employee_id", HLL_PRECISION).alias("employees"),
    )
    monthly = materialize(sketches)
    overall = monthly.agg(
        F.lit("All"),
        F.coalesce(F.sum("number_of_rows"), F.lit(0)),
        F.hll_union_agg("workflows"),
        F.hll_union_agg("employees"),
    )
    return monthly.union(overall).select(
        "start_month",
        "number_of_rows",
        F.hll_sketch_estimate("workflows").alias("approx_workflows"),
        F.hll_sketch_estimate("employees").alias("approx_employees"),
    )


def delay_class_distribution(tasks: DataFrame) -> DataFrame:
    """Return the count and share of on-time and delayed tasks, including classes with no tasks."""
    counts = tasks.agg(
        F.count("*").alias("total"), F.count_if(F.col(LABEL) == 1).alias("delayed")
    )
    classes = explode_rows(
        {"status": ON_TIME, LABEL: 0, "task_count": F.col("total") - F.col("delayed")},
        {"status": DELAYED, LABEL: 1, "task_count": F.col("delayed")},
    )
    return (
        counts.select("total", classes)
        .withColumn("share", F.try_divide("task_count", "total"))
        .drop("total")
    )


def mean_times(tasks: DataFrame) -> DataFrame:
    """Return the mean estimated and mean actual minutes."""
    means = tasks.agg(
        F.avg("estimated_time_minutes").alias("Estimated Time"),
        F.avg("actual_time_minutes").alias("Actual Time"),
    )
    return means.unpivot([], None, "metric", "minutes")


def operations_kpis(tasks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the task count and the six KPIs as columns, per group or for the whole table.

    Utilization compares departments, so all metrics are pre-aggregated by department to compute them in one pass.
    """
    department_stats = tasks.groupBy(*by, "department").agg(
        F.count("*").alias("size"),
        F.sum("actual_time_minutes").alias("minutes"),
        F.sum("calculated_delay_minutes").alias("delay"),
        F.sum("task_efficiency").alias("efficiency"),
        F.count("task_efficiency").alias("timed"),
        F.avg("employee_workload").alias("workload"),
        F.sum("cost_per_task").alias("cost"),
        F.sum(LABEL).alias("delayed"),
    )
    task_count = F.sum("size")
    return department_stats.groupBy(*by).agg(
        task_count.alias("task_count"),
        (F.sum("minutes") / task_count).alias("average_cycle_time_minutes"),
        (F.sum("delay") / task_count).alias("average_delay_minutes"),
        F.try_divide(F.sum("efficiency"), F.sum("timed")).alias(
            "average_task_efficiency"
        ),
        F.try_divide(F.avg("workload"), F.max("workload")).alias(
            "average_department_utilization_proxy"
        ),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("total_operational_cost"),
        (F.sum("delayed") / task_count).alias("percent_delayed_tasks"),
    )


def headline_kpis(tasks: DataFrame) -> DataFrame:
    """Return the six overall KPIs, unpivoted into rows of ``metric`` and ``value``."""
    return operations_kpis(tasks).unpivot([], KPI_NAMES, "metric", "value")


def summarize_departments(tasks: DataFrame) -> DataFrame:
    """Return each department's task count, delay rate, mean actual time, total cost and mean workload."""
    return tasks.groupBy("department").agg(
        F.count("*").alias("task_count"),
        F.avg(LABEL).alias("delay_rate"),
        F.avg("actual_time_minutes").alias("average_actual_time"),
        F.sum("cost_per_task").alias("total_cost"),
        F.avg("employee_workload").alias("average_workload"),
    )


def utilization_by_department(tasks: DataFrame) -> DataFrame:
    """Return each department's mean workload and its ratio to the highest department mean."""
    means = tasks.groupBy("department").agg(
        F.avg("employee_workload").alias("average_workload")
    )
    max_workload = means.agg(F.max("average_workload")).scalar()
    return means.withColumn(
        "utilization_proxy", F.try_divide("average_workload", max_workload)
    )


def _rank_categories(
    categories: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return rank_rows(categories, keys, order_by).withColumn(
        "position", F.col("position").cast("int")
    )


def rank_department_costs(tasks: DataFrame) -> DataFrame:
    """Rank departments by total cost, compared to four decimals so that floating-point error does not break ties."""
    totals = tasks.groupBy("department").agg(F.sum("cost_per_task").alias("total_cost"))
    return _rank_categories(totals, [], [F.round("total_cost", 4).desc(), "department"])


def delay_rates(tasks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the task count and the fraction of delayed tasks per group."""
    return tasks.groupBy(*by).agg(
        F.count("*").alias("task_count"), F.avg(LABEL).alias("delay_rate")
    )


def rank_delay_rates(
    tasks: DataFrame, dimensions: Sequence[str] = DELAY_DIMENSIONS
) -> DataFrame:
    """Rank the categories of each string column in ``dimensions`` by delay rate, in one pass."""
    rates = delay_rates(
        tasks.unpivot(LABEL, list(dimensions), "dimension", "category"),
        ["dimension", "category"],
    )
    return _rank_categories(rates, ["dimension"], [F.desc("delay_rate"), "category"])


def _get_top_employees(
    tasks: DataFrame, metric_name: str, agg_expr: Column, count: int
) -> DataFrame:
    order_by = (F.desc(metric_name), "assigned_employee_id")
    top_employees = (
        tasks.groupBy("assigned_employee_id")
        .agg(agg_expr.alias(metric_name))
        .orderBy(*order_by)
        .limit(count)
    )
    return top_employees.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


def top_employees_by_workload(tasks: DataFrame, count: int = 15) -> DataFrame:
    """Return the employees with the highest mean workload."""
    return _get_top_employees(
        tasks, "average_workload", F.avg("employee_workload"), count
    )


def top_employees_by_delays(tasks: DataFrame, count: int = 10) -> DataFrame:
    """Return the employees with the most delayed tasks, excluding those with none."""
    return _get_top_employees(
        tasks.filter(F.col(LABEL) == 1), "delayed_tasks", F.count("*"), count
    )
