"""DuckDB queries that define the optimization problems solved by the assignment jobs.

The search has no unique expected result. Instead, these queries list every task-employee pair with its
risk, cost and constraints, so that a plan can be validated against them and its objective bounded.
"""

from taskloom.jobs.loading_sql import WITH_PREPARED
from taskloom.jobs.planning_sql import (
    SINGLE_SITE_TASKS,
    PRICED_PAIRS,
    employee_profiles_sql,
    study_ctes_sql,
)

_OPTIONS = """
SELECT site_id, task_id, employee_id, r.department, department_match, r.estimated_time_minutes AS minutes,
       adjusted_predicted_delay_risk AS risk, estimated_assignment_cost AS cost, planning_capacity_minutes AS capacity,
       task_limit, current_load_minutes - target_total_workload AS surplus, balance_scale, max_cost,
       employee_id IS NOT DISTINCT FROM tasks.assigned_employee_id AS is_original
FROM risks r JOIN capacities USING (site_id, employee_id) JOIN tasks USING (site_id, task_id)"""

SITE_OPTIONS = study_ctes_sql("prepared") + _OPTIONS

ORGANISATION_OPTIONS = study_ctes_sql(SINGLE_SITE_TASKS) + _OPTIONS

BACKLOG_OPTIONS = f"""{WITH_PREPARED},
candidates AS MATERIALIZED ({employee_profiles_sql("prepared")}),
tasks AS (
    SELECT * REPLACE (IF(isfinite(estimated_time_minutes), estimated_time_minutes,
                         (SELECT m.estimated_time_minutes FROM medians m)) AS estimated_time_minutes),
           hour(task_start_time) AS start_hour, isodow(task_start_time) - 1 AS start_dayofweek,
           CAST(NULL AS VARCHAR) AS assigned_employee_id
    FROM open_tasks
), {PRICED_PAIRS} {_OPTIONS}"""
