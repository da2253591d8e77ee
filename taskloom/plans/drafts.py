"""Convert manually drafted reassignments into plans and validate them against the assignment rules."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.arithmetic import exceeds_limit
from taskloom.functions.columns import explode_rows, alias_columns
from taskloom.plans.study import Study
from taskloom.sources.workspace import materialize

_PAIR_KEYS = ("site_id", "task_id", "employee_id")
_VIOLATION_COLUMNS = (
    "site_id",
    "violation",
    "task_id",
    "employee_id",
    "observed",
    "allowed",
)


def _flag_permitted_lines(study: Study, draft_lines: DataFrame) -> DataFrame:
    """Filter draft lines to the study's sites and flag allowed task-employee pairs as ``permitted``."""

    def lookup_department(
        ids_column: str, departments_column: str, key_column: str
    ) -> Column:
        index = F.array_position(ids_column, F.col(key_column)).cast("int") - 1
        return F.get(departments_column, index)

    # Cleaned departments are never null, so null means that the line's task or employee is not in the study.
    task_department = lookup_department("tasks.task_id", "tasks.department", "task_id")
    employee_department = lookup_department(
        "candidates.employee_id", "candidates.primary_department", "employee_id"
    )
    departments_match = task_department == employee_department
    is_permitted = departments_match.isNotNull() & (
        departments_match | ~F.col("compatibility_enforced")
    )
    return study.sites.attach_to(draft_lines).select(
        *draft_lines.columns, is_permitted.alias("permitted")
    )


def get_latest_draft_changes(study: Study, draft_lines: DataFrame) -> DataFrame:
    """Return the employee from the latest permitted draft line for each task that has one."""
    latest_employee = F.max_by("employee_id", F.struct("drafted_at", "line_id"))
    return (
        _flag_permitted_lines(study, draft_lines)
        .filter("permitted")
        .groupBy("site_id", "task_id")
        .agg(latest_employee.alias("employee_id"))
    )


def _find_forbidden_pairs(flagged_lines: DataFrame) -> DataFrame:
    return (
        flagged_lines.filter(~F.col("permitted"))
        .dropna()
        .select(*_PAIR_KEYS, *alias_columns(violation="pair_not_allowed"))
    )


def _find_assignment_count_violations(
    study: Study, flagged_lines: DataFrame
) -> DataFrame:
    assignee_counts = (
        flagged_lines.filter("permitted").groupBy("site_id", "task_id").count()
    )
    tasks_to_validate = study.tasks.join(
        flagged_lines.select("site_id").distinct(), "site_id"
    )
    observed = F.coalesce("count", F.lit(0)).cast("double")
    violation = F.when(observed == 0, "task_unassigned").otherwise("task_repeated")
    return (
        tasks_to_validate.join(assignee_counts, ["site_id", "task_id"], "left")
        .filter(observed != 1)
        .select(
            "site_id",
            "task_id",
            *alias_columns(violation=violation, observed=observed, allowed=1.0)
        )
    )


def _find_limit_violations(study: Study, flagged_lines: DataFrame) -> DataFrame:
    loads = (
        flagged_lines.filter("permitted")
        .join(study.tasks, ["site_id", "task_id"])
        .groupBy("site_id", "employee_id")
        .agg(
            F.sum("estimated_time_minutes").alias("minutes"), F.count("*").alias("held")
        )
    )
    limits = explode_rows(
        {
            "violation": "over_capacity",
            "observed": F.col("minutes"),
            "allowed": F.col("planning_capacity_minutes"),
        },
        {
            "violation": "over_task_limit",
            "observed": F.col("held"),
            "allowed": F.col("task_limit"),
        },
    )
    limit_checks = loads.join(study.candidates, ["site_id", "employee_id"]).select(
        "site_id", "employee_id", limits
    )
    return limit_checks.filter(exceeds_limit(F.col("observed"), F.col("allowed")))


def find_draft_violations(study: Study, draft_lines: DataFrame) -> DataFrame:
    """Return all assignment rule violations in draft lines with ``site_id``, ``task_id`` and ``employee_id``.

    A draft must assign each selected task to exactly one candidate, within their capacity and the
    task limit. Sites without draft lines are not validated.
    """
    flagged_lines = materialize(
        _flag_permitted_lines(study, draft_lines.select(*_PAIR_KEYS).distinct())
    )
    violations = (
        _find_forbidden_pairs(flagged_lines),
        _find_assignment_count_violations(study, flagged_lines),
        _find_limit_violations(study, flagged_lines),
    )
    all_violations = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        violations,
    )
    return all_violations.select(*_VIOLATION_COLUMNS)
