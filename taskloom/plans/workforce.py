"""Build per-site employee profiles from the task history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.columns import alias_columns
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.operators.ordering import rank_rows
from taskloom.operators.quantiles import compute_exact_quantiles
from taskloom.schema import LABEL
from taskloom.sources.workspace import materialize

# Maps each prepared input column to the profile column that holds its mean.
PROFILE_MEANS = {
    "employee_workload": "average_workload",
    "actual_time_minutes": "average_actual_task_time",
    LABEL: "employee_delay_rate",
    "cost_per_task": "average_cost_per_task",
}
PROFILE_INPUT_COLUMNS = (
    "site_id",
    "assigned_employee_id",
    "department",
    *PROFILE_MEANS,
)


def as_single_site(tasks: DataFrame) -> DataFrame:
    """Assign all tasks to site 0 for organisation-wide planning, keeping the original site as ``home_site_id``."""
    return tasks.withColumnRenamed("site_id", "home_site_id").withColumn(
        "site_id", F.lit(0).cast("bigint")
    )


def profiles_from_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build employee profiles from ``task_count`` and input column sums pre-aggregated by employee and department."""
    task_count = F.sum("task_count")
    profiles = totals.groupBy(*by, "assigned_employee_id").agg(
        task_count.alias("historical_task_count"),
        *(
            F.try_divide(F.sum(column), task_count).alias(name)
            for column, name in PROFILE_MEANS.items()
        ),
        F.min_by("department", F.struct(-F.col("task_count"), "department")).alias(
            "primary_department"
        ),
    )
    return profiles.withColumn(
        "current_load_minutes",
        F.col("average_workload") * F.col("average_actual_task_time"),
    )


def build_employee_profiles(tasks: DataFrame) -> DataFrame:
    """Compute the task count, ``PROFILE_MEANS``, most frequent department and load in minutes per site and employee.

    Tasks are partially aggregated before the shuffle, so a high-volume shared account does not cause partition skew.
    """
    sums = (F.sum(column).alias(column) for column in PROFILE_MEANS)
    totals = tasks.groupBy("site_id", "assigned_employee_id", "department").agg(
        F.count("*").alias("task_count"), *sums
    )
    return profiles_from_totals(totals, ["site_id"])


def typical_cost_rates(profiles: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute a fallback rate per site: median employee cost per task divided by median task minutes (at least 1).

    Only sites that need a fallback are returned, i.e. those with an employee whose mean task time is 0.
    """
    needs_fallback = F.bool_or(F.col("average_actual_task_time") == 0).alias("in_need")
    sites = profiles.groupBy("site_id").agg(needs_fallback)
    any_need_fallback, all_need_fallback = sites.agg(
        F.bool_or("in_need"), F.bool_and("in_need")
    ).head()
    if not any_need_fallback:
        return profiles.select("site_id", F.lit(0.0).alias("typical_rate")).limit(0)
    if not all_need_fallback:
        fallback_sites = SkewedJoinLookup(sites.filter("in_need"), ["site_id"])
        profiles, tasks = (
            fallback_sites.attach_to(df, "left_semi") for df in (profiles, tasks)
        )
    costs = profiles.select(
        "site_id", *alias_columns(is_cost=True, value=F.col("average_cost_per_task"))
    )
    minutes = tasks.select(
        "site_id", *alias_columns(is_cost=False, value=F.col("actual_time_minutes"))
    )
    medians = compute_exact_quantiles(
        costs.union(minutes), ["site_id", "is_cost"], {"median": 0.5}
    )
    median_cost = F.max_by("median", "is_cost")
    median_minutes = F.greatest(F.min_by("median", "is_cost"), F.lit(1.0))
    return medians.groupBy("site_id").agg(
        (median_cost / median_minutes).alias("typical_rate")
    )


def with_cost_rates(profiles: DataFrame) -> DataFrame:
    """Add ``average_cost_per_minute``, falling back to the joined ``typical_rate`` when the mean task time is 0."""
    employee_rate = F.try_divide("average_cost_per_task", "average_actual_task_time")
    return profiles.withColumn(
        "average_cost_per_minute", F.coalesce(employee_rate, "typical_rate")
    ).drop("typical_rate")


def build_site_workforce(tasks: DataFrame) -> DataFrame:
    """Build profiles with cost rates for all employees at every site."""
    profiles = materialize(build_employee_profiles(tasks))
    return with_cost_rates(
        SkewedJoinLookup(typical_cost_rates(profiles, tasks), ["site_id"]).attach_to(
            profiles, "left"
        )
    )


def task_count_order() -> list[Column | str]:
    """Return sort keys that order profiles by task count descending, then by delay rate and employee ID."""
    return [
        F.desc("historical_task_count"),
        "employee_delay_rate",
        "assigned_employee_id",
    ]


def rank_workforce(workforce: DataFrame) -> DataFrame:
    """Add each employee's ``position`` within their site, ranked by task count descending."""
    return rank_rows(workforce, ["site_id"], task_count_order())
