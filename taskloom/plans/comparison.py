"""Evaluate drafted or optimised plans against the original assignment.

*Assignments* are the rows of one or more plans for a study, each identified by its ``scenario``, so that
all are evaluated in one pass. A site with no rows in a scenario is treated as unplanned and gets no
metrics for it. A study caps the number of tasks and candidates per site, so grouping by site is safe here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskloom.functions.arithmetic import (
    exceeds_limit,
    divide_or_zero,
    zero_if_negligible,
)
from taskloom.functions.columns import alias_columns, translate
from taskloom.operators.distributions import QUARTILES, compute_whiskers
from taskloom.operators.ordering import top_n_per_group
from taskloom.plans.pricing import (
    COST_COLUMN,
    RISK_COLUMN,
    imbalance_penalty_per_minute,
    pair_objective_term,
    with_risk,
)
from taskloom.plans.rules import AFTER, BEFORE, ObjectiveWeights
from taskloom.plans.study import Study, explode_candidates
from taskloom.prediction.frame import DelayPredictor

# Plan metrics and their display labels in reports.
METRIC_LABELS = {
    "average_workload": "Average Workload",
    "workload_standard_deviation": "Workload Standard Deviation",
    "average_predicted_delay_risk": "Average Predicted Delay Risk",
    "total_predicted_delay_risk": "Total Predicted Delay Risk",
    "total_cost": "Total Estimated Cost",
    "number_of_overloaded_employees": "Overloaded Employees",
}

_PLAN_KEYS = ("site_id", "scenario")


def value_for_scenario(scenario: str, column: str) -> Column:
    """Return an aggregate expression that selects a column's value from the given scenario's row."""
    return F.max(F.when(F.col("scenario") == scenario, F.col(column)))


def score_assignments(
    chosen_pairs: DataFrame, predictor: DelayPredictor | None = None
) -> DataFrame:
    """Return assignments with their minutes, adjusted risk and cost. The risk is null without a predictor."""
    if predictor is None:
        scored_pairs = chosen_pairs.withColumn(RISK_COLUMN, F.lit(None).cast("double"))
    else:
        scored_pairs = with_risk(chosen_pairs, predictor)
    metric_columns = alias_columns(
        assigned_minutes=F.col("estimated_time_minutes"),
        predicted_delay_risk=F.col(RISK_COLUMN),
        estimated_cost=F.col(COST_COLUMN),
    )
    return scored_pairs.select(*_PLAN_KEYS, "task_id", "employee_id", *metric_columns)


def compute_employee_loads(study: Study, assignments: DataFrame) -> DataFrame:
    """Compute assignment totals and ``total_workload`` per scenario and candidate, including idle candidates.

    The assignments are shuffled by site once. Both aggregations, the join and all downstream per-site reports
    reuse that partitioning.
    """
    employee_totals = F.struct(
        F.count("*").alias("held"),
        F.sum("assigned_minutes").alias("minutes"),
        F.sum("predicted_delay_risk").alias("risk"),
        F.sum("estimated_cost").alias("cost"),
    )
    plans = (
        assignments.repartition("site_id")
        .groupBy(*_PLAN_KEYS, "employee_id")
        .agg(employee_totals.alias("share"))
        .groupBy(*_PLAN_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("employee_id", "share"))).alias(
                "shares"
            )
        )
    )
    candidate_totals = F.try_element_at("shares", "employee_id")
    minutes = F.coalesce(candidate_totals["minutes"], F.lit(0.0))
    load_columns = {
        "held": F.coalesce(candidate_totals["held"], F.lit(0)),
        "assigned_minutes": minutes,
        "total_workload": F.col("current_load_minutes") + minutes,
        "risk": candidate_totals["risk"],
        "cost": candidate_totals["cost"],
    }
    return (
        explode_candidates(plans.join(study.sites.table.drop("tasks"), "site_id"))
        .withColumns(load_columns)
        .drop("shares")
    )


def compare_workloads(loads: DataFrame) -> DataFrame:
    """Return each candidate's capacity with their assigned minutes and total workload before and after the plan."""
    return loads.groupBy(
        "site_id", F.col("employee_id").alias("assigned_employee_id")
    ).agg(
        F.max("current_load_minutes").alias("current_load_minutes"),
        value_for_scenario(BEFORE, "assigned_minutes").alias("before_assigned_minutes"),
        value_for_scenario(AFTER, "assigned_minutes").alias("after_assigned_minutes"),
        value_for_scenario(BEFORE, "total_workload").alias("before_total_workload"),
        value_for_scenario(AFTER, "total_workload").alias("after_total_workload"),
        F.max("planning_capacity_minutes").alias("planning_capacity_minutes"),
    )


def top_loaded_after_plan(loads: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` candidates per site by total workload after the plan."""
    planned_workloads = compare_workloads(loads).dropna(subset="after_total_workload")
    top_candidates = top_n_per_group(
        planned_workloads,
        ["site_id"],
        [F.round("after_total_workload", 6).desc(), "assigned_employee_id"],
        n,
    )
    return top_candidates.select(
        "site_id",
        "assigned_employee_id",
        "position",
        "before_total_workload",
        "after_total_workload",
    )


def workload_spread(loads: DataFrame) -> DataFrame:
    """Compute box-plot statistics of the candidates' total workloads per site and scenario."""
    plan_window = Window.partitionBy(*_PLAN_KEYS)
    quartiles = {
        name: F.percentile("total_workload", fraction).over(plan_window)
        for name, fraction in QUARTILES.items()
    }
    return compute_whiskers(
        loads.select(
            *_PLAN_KEYS, *alias_columns(value=F.col("total_workload"), **quartiles)
        ),
        _PLAN_KEYS,
        "employee_count",
    )


def compute_plan_metrics(loads: DataFrame) -> DataFrame:
    """Compute the six workload, risk, cost and overload metrics per site and scenario."""
    load = F.col("total_workload")
    # With all tasks placed, the mean load equals the target. Use the target so rounding is not reported as a change.
    all_placed = F.sum("held") == F.max("task_count")
    return loads.groupBy(*_PLAN_KEYS).agg(
        F.when(all_placed, F.max("target_total_workload"))
        .otherwise(F.avg(load))
        .alias("average_workload"),
        F.when(F.min(load) == F.max(load), 0.0)
        .otherwise(F.stddev_pop(load))
        .alias("workload_standard_deviation"),
        (F.sum("risk") / F.sum("held")).alias("average_predicted_delay_risk"),
        F.sum("risk").alias("total_predicted_delay_risk"),
        F.sum("cost").alias("total_cost"),
        F.count_if(load > F.col("overload_threshold")).alias(
            "number_of_overloaded_employees"
        ),
    )


def compute_metric_changes(loads: DataFrame) -> DataFrame:
    """Return the before and after values and the improvement (before minus after) per site and metric."""
    before = value_for_scenario(BEFORE, "value")
    after = value_for_scenario(AFTER, "value")
    return (
        compute_plan_metrics(loads)
        .unpivot(_PLAN_KEYS, list(METRIC_LABELS), "metric", "value")
        .groupBy("site_id", "metric")
        .agg(
            *alias_columns(
                before=before,
                after=after,
                improvement=zero_if_negligible(before - after),
            )
        )
        .withColumn("metric_label", translate(F.col("metric"), METRIC_LABELS))
    )


def with_objective(totals: DataFrame, weights: ObjectiveWeights) -> DataFrame:
    """Add the objective and its terms from a plan's ``total_risk``, ``total_cost``, ``imbalance`` and scale factors."""
    terms = {
        "risk_term": zero_if_negligible(weights.risk * F.col("total_risk")),
        "cost_term": zero_if_negligible(
            divide_or_zero(weights.cost * F.col("total_cost"), F.col("max_cost"))
        ),
        "balance_term": zero_if_negligible(
            imbalance_penalty_per_minute(weights) * F.col("imbalance")
        ),
    }
    objective = F.col("risk_term") + F.col("cost_term") + F.col("balance_term")
    return (
        totals.withColumns(terms)
        .withColumn("objective", objective)
        .drop("max_cost", "balance_scale", "imbalance")
    )


def compute_plan_objectives(
    loads: DataFrame, weights: ObjectiveWeights = ObjectiveWeights()
) -> DataFrame:
    """Compute totals, the weighted objective (lower is better) and feasibility per site and scenario."""
    over_capacity = exceeds_limit(
        F.col("assigned_minutes"), F.col("planning_capacity_minutes")
    )
    totals = loads.groupBy(*_PLAN_KEYS, "max_cost", "balance_scale").agg(
        F.sum("held").alias("placed_tasks"),
        F.sum("risk").alias("total_risk"),
        F.sum("cost").alias("total_cost"),
        F.sum(F.abs(F.col("total_workload") - F.col("target_total_workload"))).alias(
            "imbalance"
        ),
        F.every(~over_capacity & (F.col("held") <= F.col("task_limit"))).alias(
            "feasible"
        ),
    )
    return with_objective(totals, weights)


def compute_objective_lower_bounds(
    study: Study,
    predictor: DelayPredictor,
    weights: ObjectiveWeights = ObjectiveWeights(),
) -> DataFrame:
    """Compute a lower bound on the objective and the number of unplaceable tasks per site.

    Each task costs at least as much as its cheapest allowed pair. Existing load above the target cannot decrease,
    and because deviations from the target sum to zero, each excess minute counts twice.
    """
    is_allowed = F.col("is_allowed")
    surplus = F.greatest(
        F.col("current_load_minutes") - F.col("target_total_workload"), F.lit(0.0)
    )
    over_capacity = exceeds_limit(
        F.col("estimated_time_minutes"), F.col("planning_capacity_minutes")
    )
    pairs = with_risk(study.pairs(allowed_only=False), predictor)
    task_bounds = pairs.groupBy("site_id", "task_id").agg(
        F.min(F.when(is_allowed, pair_objective_term(weights))).alias("cheapest"),
        F.sum(2 * imbalance_penalty_per_minute(weights) * surplus).alias(
            "site_imbalance"
        ),
        F.every(over_capacity | ~is_allowed).alias("fits_nobody"),
    )
    assignment_bound = F.sum("cheapest")
    balance_bound = F.max("site_imbalance")
    return task_bounds.groupBy("site_id").agg(
        assignment_bound.alias("assignment_bound"),
        balance_bound.alias("balance_bound"),
        (assignment_bound + balance_bound).alias("lower_bound"),
        F.count_if("fits_nobody").alias("unplaceable_tasks"),
    )


def build_reassignment_report(study: Study, assignments: DataFrame) -> DataFrame:
    """Return each selected task's attributes, original and new assignee, and change in risk and cost."""
    scenario_columns = (
        value_for_scenario(scenario, column).alias(f"{prefix}_{column}")
        for column in ("employee_id", "predicted_delay_risk", "estimated_cost")
        for scenario, prefix in ((BEFORE, "original"), (AFTER, "optimized"))
    )
    risk_improvement = F.col("original_predicted_delay_risk") - F.col(
        "optimized_predicted_delay_risk"
    )
    cost_change = F.col("optimized_estimated_cost") - F.col("original_estimated_cost")
    return (
        study.tasks.select(
            "site_id",
            "task_id",
            "department",
            "task_type",
            "priority_level",
            "estimated_time_minutes",
        )
        .join(
            assignments.groupBy("site_id", "task_id").agg(*scenario_columns),
            ["site_id", "task_id"],
        )
        .withColumns(
            {
                "risk_improvement": zero_if_negligible(risk_improvement),
                "cost_change": zero_if_negligible(cost_change),
            }
        )
    )


def organisation_totals(assignments: DataFrame) -> DataFrame:
    """Return the site count, task count, total risk and total cost per scenario."""
    return assignments.groupBy("scenario").agg(
        F.count_distinct("site_id").alias("site_count"),
        F.count("*").alias("task_count"),
        F.sum("predicted_delay_risk").alias("total_predicted_delay_risk"),
        F.sum("estimated_cost").alias("total_cost"),
    )


def build_comparison_reports(
    assignments: DataFrame, loads: DataFrame
) -> dict[str, DataFrame]:
    """Build a plan's before-and-after comparison tables, keyed by report name."""
    return {
        "before_vs_after": compute_metric_changes(loads),
        "employee_workload_comparison": compare_workloads(loads),
        "top_loaded_after": top_loaded_after_plan(loads),
        "scenario_totals": organisation_totals(assignments),
        "workload_box_stats": workload_spread(loads),
    }
