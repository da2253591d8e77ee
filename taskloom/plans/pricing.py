"""Compute site targets and capacities, and the risk and cost of assigning a task to an employee."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.arithmetic import clip, divide_or_zero
from taskloom.functions.columns import alias_columns
from taskloom.plans import rules
from taskloom.prediction.frame import DelayPredictor

RISK_COLUMN = "adjusted_predicted_delay_risk"
COST_COLUMN = "estimated_assignment_cost"

TARGET_COLUMNS = (
    "task_count",
    "candidate_count",
    "total_task_minutes",
    "target_total_workload",
    "balance_scale",
    "overload_threshold",
    "max_cost",
    "task_limit",
    "base_capacity_minutes",
    "load_scale",
)
CANDIDATE_COLUMNS = (
    "employee_id",
    "primary_department",
    "employee_delay_rate",
    "average_workload",
    "average_cost_per_minute",
    "current_load_minutes",
)


def select_candidate_columns(employees: DataFrame) -> DataFrame:
    """Select the columns used for planning from employee profiles with cost rates."""
    return employees.withColumnRenamed("assigned_employee_id", "employee_id").select(
        "site_id", *CANDIDATE_COLUMNS
    )


def demand_aggregates() -> list[Column]:
    """Return the task aggregates needed for a site's targets, except for the ``median`` minutes."""
    minutes = F.col("estimated_time_minutes")
    return alias_columns(
        task_count=F.count("*"),
        total_task_minutes=F.sum(minutes),
        shortest=F.min(minutes),
        longest=F.max(minutes),
    )


def supply_aggregates() -> list[Column]:
    """Return the candidate aggregates needed for a site's targets."""
    load = F.col("current_load_minutes")
    rate = F.col("average_cost_per_minute")
    return alias_columns(
        candidate_count=F.count("*"),
        mean_load=F.avg(load),
        highest_load=F.max(load),
        cheapest=F.min(rate),
        dearest=F.max(rate),
    )


def with_targets(sites: DataFrame, tasks_per_employee: int | None) -> DataFrame:
    """Add the target load, objective scale factors, task limit and base capacity to demand and supply aggregates.

    A pair's cost is rate times minutes, so the maximum cost follows from their extremes without a
    cross join. Either may be negative, so all four products are compared.
    """
    task_count = F.col("task_count")
    candidate_count = F.col("candidate_count")
    one = F.lit(1.0)
    minutes_per_candidate = F.col("total_task_minutes") / candidate_count
    target_load = F.col("mean_load") + minutes_per_candidate
    extreme_costs = (
        F.col(rate) * F.col(minutes)
        for rate in ("cheapest", "dearest")
        for minutes in ("shortest", "longest")
    )
    requested_limit = (
        task_count if tasks_per_employee is None else F.lit(tasks_per_employee)
    )
    return sites.withColumns(
        {
            "target_total_workload": target_load,
            "balance_scale": F.greatest(target_load, one),
            "overload_threshold": rules.OVERLOAD_FACTOR * target_load,
            "max_cost": F.greatest(*extreme_costs),
            "task_limit": F.greatest(
                requested_limit, F.ceil(task_count / candidate_count)
            ),
            "base_capacity_minutes": F.greatest(
                rules.CAPACITY_PER_EVEN_SHARE * minutes_per_candidate,
                rules.CAPACITY_PER_MEDIAN_TASK * F.greatest("median", one),
            ),
            "load_scale": F.greatest("highest_load", one),
        }
    )


def with_capacity(candidates: DataFrame) -> DataFrame:
    """Add the planning capacity in minutes and the normalised load to candidates joined to their site's targets."""
    bonus_rate = (
        rules.CAPACITY_BONUS_RATE
        - rules.CAPACITY_BONUS_PENALTY_PER_DELAY_RATE * F.col("employee_delay_rate")
    )
    return candidates.withColumns(
        {
            "planning_capacity_minutes": F.col("base_capacity_minutes")
            * (1 + F.greatest(bonus_rate, F.lit(0.0))),
            "current_load_normalized": F.col("current_load_minutes")
            / F.col("load_scale"),
        }
    )


def with_headroom(candidates: DataFrame) -> DataFrame:
    """Add the search state: remaining minutes (``room``), remaining task ``slots`` and load above target (``surplus``)."""
    return candidates.withColumns(
        {
            "room": F.col("planning_capacity_minutes"),
            "slots": F.col("task_limit"),
            "surplus": F.col("current_load_minutes") - F.col("target_total_workload"),
        }
    )


def with_cost(pairs: DataFrame) -> DataFrame:
    """Add ``department_match`` and the assignment cost to task-candidate pairs."""
    return pairs.withColumns(
        {
            "department_match": F.coalesce(
                F.col("department") == F.col("primary_department"), F.lit(False)
            ),
            COST_COLUMN: F.col("average_cost_per_minute")
            * F.col("estimated_time_minutes"),
        }
    )


def with_risk(pairs: DataFrame, predictor: DelayPredictor) -> DataFrame:
    """Add the delay risk to pairs returned by ``with_cost``.

    The predictor scores each task using the candidate's average workload and the pair's cost. The
    prediction is then adjusted for the candidate's delay rate, current load and department match.
    """
    feature_overrides = {
        "employee_workload": F.col("average_workload"),
        "cost_per_task": F.col(COST_COLUMN),
    }
    adjusted_risk = (
        F.col("delay_probability")
        + rules.RISK_PER_DELAY_RATE * F.col("employee_delay_rate")
        + rules.RISK_PER_RELATIVE_LOAD * F.col("current_load_normalized")
        + F.when(F.col("department_match"), 0.0).otherwise(
            rules.RISK_OUTSIDE_DEPARTMENT
        )
    )
    risk_columns = {
        "base_predicted_delay_risk": F.col("delay_probability"),
        RISK_COLUMN: clip(adjusted_risk, 0.0, 1.0),
    }
    return (
        predictor.score(pairs.withColumns(feature_overrides))
        .withColumns(risk_columns)
        .drop(*feature_overrides, "delay_probability")
    )


def pair_objective_term(weights: rules.ObjectiveWeights) -> Column:
    """Return a pair's weighted risk and cost contribution to the objective."""
    return weights.risk * F.col(RISK_COLUMN) + weights.cost * divide_or_zero(
        F.col(COST_COLUMN), F.col("max_cost")
    )


def imbalance_penalty_per_minute(weights: rules.ObjectiveWeights) -> Column:
    """Return the objective penalty for each minute that an employee's load deviates from the target."""
    return weights.balance / F.col("balance_scale")
