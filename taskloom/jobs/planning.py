"""Jobs that profile employees, build the reassignment study and evaluate planners' drafts.

Delay risks come from the production scorecard, or from the saved model at ``model_path`` if one is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.jobs.inputs import load_delay_predictor, load_prepared_tasks
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.plans import comparison, drafts, pricing, workforce
from taskloom.plans.rules import PlanningRules
from taskloom.plans.selection import STUDY_INPUT_COLUMNS, Selection, latest_tasks
from taskloom.plans.study import Study
from taskloom.sources.csv_files import write_reports
from taskloom.sources.tables import read_table
from taskloom.sources.workspace import (
    with_scratch_scope,
    materialize,
    materialize_with_cleanup,
    resolve_output_dir,
    shuffle_cleanup_scope,
)

_PROFILE_COLUMNS = (
    "assigned_employee_id",
    "historical_task_count",
    *workforce.PROFILE_MEANS.values(),
    "primary_department",
    "average_cost_per_minute",
    "current_load_minutes",
    "position",
)
_TASK_COLUMNS = (
    "task_start_time",
    "department",
    "task_type",
    "priority_level",
    "assigned_employee_id",
    "estimated_time_minutes",
)
_PAIR_KEY = ("site_id", "task_id", "employee_id")
_PAIR_COLUMNS = (
    *_PAIR_KEY,
    "department_match",
    pricing.COST_COLUMN,
    "current_load_normalized",
)


def build_site_study(
    spark: SparkSession, data_dir: str, rules: PlanningRules = PlanningRules()
) -> Study:
    """Build the reassignment study for every site in the task log, then remove the intermediate history from disk."""

    def build_sites_table() -> DataFrame:
        return Study.from_history(
            load_prepared_tasks(spark, data_dir, *STUDY_INPUT_COLUMNS), rules
        ).sites.table

    with shuffle_cleanup_scope(spark):
        return Study(
            SkewedJoinLookup(
                materialize_with_cleanup(spark, build_sites_table),
                ["site_id"],
                is_stored=True,
            )
        )


def employee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every employee's workload, speed, delays, cost rate and primary department across all sites."""
    tasks = workforce.as_single_site(
        load_prepared_tasks(spark, data_dir, *workforce.PROFILE_INPUT_COLUMNS)
    )
    return workforce.rank_workforce(workforce.build_site_workforce(tasks)).select(
        *_PROFILE_COLUMNS
    )


def site_employee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each site's employees from that site's history, as input for site-level planning."""
    tasks = load_prepared_tasks(spark, data_dir, *workforce.PROFILE_INPUT_COLUMNS)
    return workforce.rank_workforce(workforce.build_site_workforce(tasks)).select(
        "site_id", *_PROFILE_COLUMNS
    )


def recent_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each site's 25 latest tasks for the reassignment study."""
    tasks = load_prepared_tasks(spark, data_dir, "site_id", "task_id", *_TASK_COLUMNS)
    return latest_tasks(tasks, PlanningRules.task_count).select(
        "site_id", "task_id", "position", *_TASK_COLUMNS
    )


def eligible_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the employees eligible for each site's recent tasks, with the eligibility reason."""
    selection = Selection.from_history(
        load_prepared_tasks(spark, data_dir, *STUDY_INPUT_COLUMNS)
    )
    return selection.eligible.select(
        "site_id", "assigned_employee_id", "reason", "is_original"
    )


def candidate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist each site's most reliable eligible employees while keeping all original assignees."""
    history = load_prepared_tasks(spark, data_dir, *STUDY_INPUT_COLUMNS)
    selection = Selection.from_history(history)
    cost_rates = workforce.typical_cost_rates(selection.profiles, history)
    return workforce.with_cost_rates(
        selection.ranked_candidates().join(cost_rates, "site_id", "left")
    ).select(
        "site_id",
        "assigned_employee_id",
        "pool_position",
        "shortlisted",
        "is_original",
        "primary_department",
        "employee_delay_rate",
        "average_workload",
        "average_cost_per_minute",
        "current_load_minutes",
    )


def assignment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of every pair of a recent task and a candidate from the same site."""
    return build_site_study(spark, data_dir).pairs().select(*_PAIR_COLUMNS)


def compatible_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only same-department pairs, falling back to all pairs for sites that have none."""
    study = build_site_study(spark, data_dir, PlanningRules(within_departments=True))
    return study.pairs().select(*_PAIR_COLUMNS, "compatibility_enforced")


def pair_risk(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the delay risk of each task-candidate pair, adjusted for the candidate's history, load and department."""
    pairs = pricing.with_risk(
        build_site_study(spark, data_dir).pairs(),
        load_delay_predictor(spark, data_dir, model_path),
    )
    return pairs.select(
        *_PAIR_KEY,
        pricing.COST_COLUMN,
        "base_predicted_delay_risk",
        pricing.RISK_COLUMN
    )


def planning_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's capacity for new work, in minutes."""
    candidates = build_site_study(spark, data_dir).candidates
    employee_id = F.col("employee_id").alias("assigned_employee_id")
    return candidates.select(
        "site_id", employee_id, "base_capacity_minutes", "planning_capacity_minutes"
    )


def planning_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each site's target load, scaling factors, task limit and overload threshold."""
    return build_site_study(spark, data_dir).targets.drop(
        "base_capacity_minutes", "load_scale", "compatibility_enforced"
    )


def plan_lower_bound(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute a lower bound on each site's objective without running a search, and flag sites with unassignable tasks."""
    return comparison.compute_objective_lower_bounds(
        build_site_study(spark, data_dir),
        load_delay_predictor(spark, data_dir, model_path),
    )


def plan_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate planners' drafts against the assignment rules and list every violation."""
    return drafts.find_draft_violations(
        build_site_study(spark, data_dir),
        read_table(spark, data_dir, "draft_assignments"),
    )


def _build_scenario_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[Study, DataFrame]:
    """Return the study and the task-employee pairs of its original and draft assignments."""
    study = build_site_study(spark, data_dir)
    return study, study.chosen_pairs(
        drafts.get_latest_draft_changes(
            study, read_table(spark, data_dir, "draft_assignments")
        )
    )


def _score_scenarios(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> tuple[Study, DataFrame]:
    """Return the study and its original and draft assignments, scored for risk and cost."""
    study, pairs = _build_scenario_pairs(spark, data_dir)
    return study, comparison.score_assignments(
        pairs, load_delay_predictor(spark, data_dir, model_path)
    )


def _compute_scenario_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's load under the original and draft assignments. Does not require a scorecard."""
    study, pairs = _build_scenario_pairs(spark, data_dir)
    return comparison.compute_employee_loads(study, comparison.score_assignments(pairs))


def scenario_assignments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each recent task's employee, minutes, risk and cost under the original and draft assignments."""
    return _score_scenarios(spark, data_dir, model_path)[1]


def scenario_totals(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Aggregate the risk and cost of the original and draft assignments across the whole organisation."""
    return comparison.organisation_totals(
        scenario_assignments(spark, data_dir, model_path)
    )


def reassignment_report(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each recent task's original and draft assignee, and the change in its risk and cost."""
    return comparison.build_reassignment_report(
        *_score_scenarios(spark, data_dir, model_path)
    )


def plan_objective(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Evaluate the weighted objective of risk, cost and load balance for each site's original and draft assignments."""
    objectives = comparison.compute_plan_objectives(
        comparison.compute_employee_loads(
            *_score_scenarios(spark, data_dir, model_path)
        )
    )
    return objectives.select(
        "site_id",
        "scenario",
        "risk_term",
        "cost_term",
        "balance_term",
        "objective",
        "feasible",
    )


def scenario_metrics(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Summarise load, risk, cost and overload for each site's original and draft assignments."""
    return comparison.compute_plan_metrics(
        comparison.compute_employee_loads(
            *_score_scenarios(spark, data_dir, model_path)
        )
    )


def employee_workload_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every candidate's load before and after the draft reassignment."""
    return comparison.compare_workloads(_compute_scenario_workloads(spark, data_dir))


def top_loaded_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top 15 employees by load after the draft reassignment, with their original load."""
    return comparison.top_loaded_after_plan(
        _compute_scenario_workloads(spark, data_dir)
    )


def workload_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of employee loads before and after each site's draft reassignment."""
    return comparison.workload_spread(_compute_scenario_workloads(spark, data_dir))


@with_scratch_scope
def before_vs_after(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Evaluate every site's draft against the original on workload, risk and cost, and write the comparison."""
    study, scored = _score_scenarios(spark, data_dir, model_path)
    assignments = materialize(scored)
    reports = comparison.build_comparison_reports(
        assignments, materialize(comparison.compute_employee_loads(study, assignments))
    )
    return write_reports(
        resolve_output_dir(spark, output_dir, "before_vs_after"), reports
    )["before_vs_after"]
