"""DuckDB SQL equivalents of the planning jobs."""

from taskloom.jobs.loading_sql import WITH_PREPARED
from taskloom.jobs.scoring_sql import score_tasks_sql
from taskloom.plans.comparison import METRIC_LABELS


def employee_profiles_sql(table: str) -> str:
    """Return SQL that builds and ranks employee profiles per site from a table of prepared tasks."""
    return f"""
    WITH means AS (
        SELECT site_id, assigned_employee_id, count(*) AS historical_task_count,
               avg(employee_workload) AS average_workload, avg(actual_time_minutes) AS average_actual_task_time,
               sum(is_delayed_binary) / count(*) AS employee_delay_rate, avg(cost_per_task) AS average_cost_per_task,
               first(department ORDER BY uses DESC, department) AS primary_department
        FROM (SELECT *, count(*) OVER (PARTITION BY site_id, assigned_employee_id, department) AS uses FROM {table})
        GROUP BY site_id, assigned_employee_id
    ), typical AS (SELECT site_id, greatest(median(actual_time_minutes), 1) AS minutes FROM {table} GROUP BY site_id)
    SELECT means.*,
           IF(average_actual_task_time = 0, median(average_cost_per_task) OVER (PARTITION BY site_id) / minutes,
              average_cost_per_task / average_actual_task_time) AS average_cost_per_minute,
           average_workload * average_actual_task_time AS current_load_minutes,
           row_number() OVER (PARTITION BY site_id
               ORDER BY historical_task_count DESC, employee_delay_rate, assigned_employee_id) AS position
    FROM means JOIN typical USING (site_id)"""


# Defines the ``targets``, ``capacities``, ``pairs`` and ``risks`` CTEs. Requires ``tasks`` and ``candidates``.
PRICED_PAIRS = f"""
pairs AS MATERIALIZED (
    SELECT site_id, task_id, c.assigned_employee_id AS employee_id,
           coalesce(department = primary_department, false) AS department_match,
           average_cost_per_minute * estimated_time_minutes AS estimated_assignment_cost,
           current_load_minutes / greatest(1, max(current_load_minutes) OVER (PARTITION BY site_id))
               AS current_load_normalized,
           task_type, priority_level, department, approval_level, average_workload AS employee_workload,
           estimated_time_minutes, estimated_assignment_cost AS cost_per_task, start_hour, start_dayofweek,
           employee_delay_rate
    FROM tasks JOIN candidates c USING (site_id)
),
risks AS (
    SELECT *, delay_probability AS base_predicted_delay_risk,
           least(1, greatest(0, delay_probability + 0.20 * employee_delay_rate + 0.05 * current_load_normalized
                                + IF(department_match, 0, 0.05))) AS adjusted_predicted_delay_risk
    FROM ({score_tasks_sql("pairs")})
),
targets AS MATERIALIZED (
    SELECT site_id, n AS task_count, e AS candidate_count, s AS total_task_minutes, l + s / e AS target_total_workload,
           greatest(l + s / e, 1) AS balance_scale, 1.15 * (l + s / e) AS overload_threshold, max_cost,
           CAST(greatest(4, ceil(n / e)) AS BIGINT) AS task_limit,
           greatest(1.6 * s / e, 2.5 * greatest(m, 1)) AS base_capacity_minutes
    FROM (SELECT site_id, count(*) AS n, sum(estimated_time_minutes) AS s, median(estimated_time_minutes) AS m
          FROM tasks GROUP BY site_id)
    JOIN (SELECT site_id, count(*) AS e, avg(current_load_minutes) AS l
          FROM candidates GROUP BY site_id) USING (site_id)
    JOIN (SELECT site_id, max(estimated_assignment_cost) AS max_cost FROM pairs GROUP BY site_id) USING (site_id)
),
capacities AS (
    SELECT targets.*, assigned_employee_id AS employee_id, current_load_minutes,
           base_capacity_minutes * (1 + greatest(0, 0.15 - 0.10 * employee_delay_rate)) AS planning_capacity_minutes
    FROM candidates JOIN targets USING (site_id)
)"""


def study_ctes_sql(history_table: str) -> str:
    """Return the WITH clause that defines each site's assignment problem from a table of prepared tasks."""
    return f"""{WITH_PREPARED},
profiles AS MATERIALIZED ({employee_profiles_sql(history_table)}),
tasks AS MATERIALIZED (
    SELECT *, CAST(row_number() OVER (PARTITION BY site_id ORDER BY task_start_time DESC NULLS LAST, task_id DESC)
                   AS INT) AS position
    FROM (SELECT * FROM {history_table} WHERE task_id <> 'Unknown' QUALIFY count(*) OVER (PARTITION BY site_id, task_id) = 1)
    QUALIFY position <= 25
),
eligible AS (
    SELECT *, list_contains(originals, assigned_employee_id) AS is_original,
           CASE WHEN list_contains(departments, primary_department) THEN 'department'
                WHEN is_original THEN 'original' WHEN position <= 12 THEN 'busiest' END AS reason
    FROM profiles
    JOIN (SELECT site_id, list(DISTINCT assigned_employee_id) AS originals, list(department) AS departments
          FROM tasks GROUP BY site_id) USING (site_id)
    WHERE reason IS NOT NULL
),
candidates AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY employee_delay_rate, average_workload,
                  historical_task_count DESC, reason <> 'department', reason <> 'original', assigned_employee_id)
              AS pool_position,
           pool_position <= greatest(12, len(originals)) AS shortlisted
    FROM eligible QUALIFY shortlisted OR is_original
), {PRICED_PAIRS}"""


def _zero_if_negligible(expression: str) -> str:
    return f"IF(abs({expression}) < 1e-9, 0, {expression})"


SINGLE_SITE_TASKS = "(SELECT * REPLACE (0 AS site_id) FROM prepared)"
_WITH_STUDY = study_ctes_sql("prepared")
_WITH_SCENARIOS = f"""{_WITH_STUDY},
drafted AS (
    SELECT site_id, task_id, first(employee_id ORDER BY drafted_at DESC, line_id DESC) AS drafted_employee
    FROM draft_assignments SEMI JOIN pairs USING (site_id, task_id, employee_id) GROUP BY site_id, task_id
),
assignments AS MATERIALIZED (
    SELECT site_id, scenario, task_id, employee_id, estimated_time_minutes AS assigned_minutes,
           adjusted_predicted_delay_risk AS predicted_delay_risk, estimated_assignment_cost AS estimated_cost
    FROM (SELECT site_id, task_id, unnest(['Before', 'After']) AS scenario,
                 unnest([assigned_employee_id, coalesce(drafted_employee, assigned_employee_id)]) AS employee_id
          FROM tasks LEFT JOIN drafted USING (site_id, task_id))
    JOIN risks USING (site_id, task_id, employee_id)
),
loads AS MATERIALIZED (
    SELECT *, coalesce(given, 0) AS minutes, current_load_minutes + minutes AS total
    FROM (SELECT *, unnest(['Before', 'After']) AS scenario FROM capacities)
    LEFT JOIN (SELECT site_id, scenario, employee_id, sum(assigned_minutes) AS given, count(*) AS held
               FROM assignments GROUP BY ALL) USING (site_id, scenario, employee_id)
),
compared AS (
    SELECT site_id, employee_id AS assigned_employee_id, b.current_load_minutes, b.minutes AS before_assigned_minutes,
           a.minutes AS after_assigned_minutes, b.total AS before_total_workload, a.total AS after_total_workload,
           b.planning_capacity_minutes
    FROM loads b JOIN loads a USING (site_id, employee_id) WHERE b.scenario = 'Before' AND a.scenario = 'After'
),
metrics AS (
    SELECT site_id, scenario, avg(total) AS average_workload, stddev_pop(total) AS workload_standard_deviation,
           average_predicted_delay_risk, total_predicted_delay_risk, total_cost,
           count(*) FILTER (total > overload_threshold) AS number_of_overloaded_employees
    FROM loads JOIN (SELECT site_id, scenario, avg(predicted_delay_risk) AS average_predicted_delay_risk,
                            sum(predicted_delay_risk) AS total_predicted_delay_risk, sum(estimated_cost) AS total_cost
                     FROM assignments GROUP BY ALL) USING (site_id, scenario)
    GROUP BY ALL
)"""
_PAIR_COLUMNS = "site_id, task_id, employee_id, department_match, estimated_assignment_cost, current_load_normalized"

EMPLOYEE_SUMMARY = f"{WITH_PREPARED} SELECT * EXCLUDE (site_id) FROM ({employee_profiles_sql(SINGLE_SITE_TASKS)})"

SITE_EMPLOYEE_SUMMARY = f"{_WITH_STUDY} SELECT * FROM profiles"

RECENT_TASKS = f"""{_WITH_STUDY}
SELECT site_id, task_id, position, task_start_time, department, task_type, priority_level, assigned_employee_id,
       estimated_time_minutes
FROM tasks"""

ELIGIBLE_EMPLOYEES = f"{_WITH_STUDY} SELECT site_id, assigned_employee_id, reason, is_original FROM eligible"

CANDIDATE_EMPLOYEES = f"""{_WITH_STUDY}
SELECT site_id, assigned_employee_id, pool_position, shortlisted, is_original, primary_department,
       employee_delay_rate, average_workload, average_cost_per_minute, current_load_minutes
FROM candidates"""

ASSIGNMENT_PAIRS = f"{_WITH_STUDY} SELECT {_PAIR_COLUMNS} FROM pairs"

COMPATIBLE_PAIRS = f"""{_WITH_STUDY}
SELECT {_PAIR_COLUMNS}, bool_or(department_match) OVER (PARTITION BY site_id) AS compatibility_enforced
FROM pairs QUALIFY department_match OR NOT compatibility_enforced"""

PAIR_RISK = f"""{_WITH_STUDY}
SELECT site_id, task_id, employee_id, estimated_assignment_cost,
       base_predicted_delay_risk, adjusted_predicted_delay_risk
FROM risks"""

PLANNING_CAPACITY = f"""{_WITH_STUDY}
SELECT site_id, employee_id AS assigned_employee_id, base_capacity_minutes, planning_capacity_minutes FROM capacities"""

PLANNING_TARGETS = (
    f"{_WITH_STUDY} SELECT * EXCLUDE (base_capacity_minutes) FROM targets"
)

PLAN_LOWER_BOUND = f"""{_WITH_STUDY},
cheapest AS (
    SELECT site_id, task_id, estimated_time_minutes,
           min(0.60 * adjusted_predicted_delay_risk
               + coalesce(0.15 * estimated_assignment_cost / nullif(max_cost, 0), 0))
               AS price
    FROM risks JOIN targets USING (site_id) GROUP BY ALL
),
staff AS (
    SELECT site_id, max(planning_capacity_minutes) AS largest,
           0.5 * sum(greatest(0, current_load_minutes - target_total_workload)) / min(balance_scale) AS balance_bound
    FROM capacities GROUP BY site_id
)
SELECT site_id, sum(price) AS assignment_bound, balance_bound, sum(price) + balance_bound AS lower_bound,
       count(*) FILTER (estimated_time_minutes > largest + 1e-9) AS unplaceable_tasks
FROM cheapest JOIN staff USING (site_id) GROUP BY site_id, balance_bound"""

PLAN_VIOLATIONS = f"""{_WITH_STUDY},
draft AS (
    SELECT DISTINCT site_id, task_id, employee_id FROM draft_assignments SEMI JOIN tasks USING (site_id)
    WHERE task_id IS NOT NULL AND employee_id IS NOT NULL
),
sound AS (SELECT * FROM draft JOIN pairs USING (site_id, task_id, employee_id)),
held AS (
    SELECT site_id, employee_id, planning_capacity_minutes, task_limit,
           sum(estimated_time_minutes) AS minutes, count(*) AS n
    FROM sound JOIN capacities USING (site_id, employee_id) GROUP BY ALL
)
SELECT site_id, 'pair_not_allowed' AS violation, task_id, employee_id,
       CAST(NULL AS DOUBLE) AS observed, CAST(NULL AS DOUBLE) AS allowed
FROM draft ANTI JOIN pairs USING (site_id, task_id, employee_id)
UNION ALL
SELECT site_id, IF(count(employee_id) = 0, 'task_unassigned', 'task_repeated'), task_id, NULL, count(employee_id), 1
FROM tasks SEMI JOIN draft_assignments USING (site_id) LEFT JOIN sound USING (site_id, task_id)
GROUP BY site_id, task_id HAVING count(employee_id) <> 1
UNION ALL
SELECT site_id, 'over_capacity', NULL, employee_id, minutes, planning_capacity_minutes
FROM held WHERE minutes > planning_capacity_minutes + 1e-9
UNION ALL
SELECT site_id, 'over_task_limit', NULL, employee_id, n, task_limit FROM held WHERE n > task_limit"""

SCENARIO_ASSIGNMENTS = f"{_WITH_SCENARIOS} SELECT * FROM assignments"

SCENARIO_TOTALS = f"""{_WITH_SCENARIOS}
SELECT scenario, count(DISTINCT site_id) AS site_count, count(*) AS task_count,
       sum(predicted_delay_risk) AS total_predicted_delay_risk, sum(estimated_cost) AS total_cost
FROM assignments GROUP BY scenario"""

REASSIGNMENT_REPORT = f"""{_WITH_SCENARIOS}
SELECT site_id, task_id, department, task_type, priority_level, estimated_time_minutes,
       b.employee_id AS original_employee_id, a.employee_id AS optimized_employee_id,
       b.predicted_delay_risk AS original_predicted_delay_risk,
       a.predicted_delay_risk AS optimized_predicted_delay_risk,
       b.estimated_cost AS original_estimated_cost, a.estimated_cost AS optimized_estimated_cost,
       {_zero_if_negligible("b.predicted_delay_risk - a.predicted_delay_risk")} AS risk_improvement,
       {_zero_if_negligible("a.estimated_cost - b.estimated_cost")} AS cost_change
FROM tasks JOIN assignments b USING (site_id, task_id) JOIN assignments a USING (site_id, task_id)
WHERE b.scenario = 'Before' AND a.scenario = 'After'"""

PLAN_OBJECTIVE = f"""{_WITH_SCENARIOS},
balance AS (
    SELECT site_id, scenario, min(max_cost) AS max_cost,
           sum(abs(total - target_total_workload)) / min(balance_scale) AS imbalance,
           bool_and(minutes <= planning_capacity_minutes + 1e-9 AND coalesce(held, 0) <= task_limit) AS feasible
    FROM loads GROUP BY site_id, scenario
)
SELECT site_id, scenario, {_zero_if_negligible("0.60 * total_predicted_delay_risk")} AS risk_term,
       {_zero_if_negligible("coalesce(0.15 * total_cost / nullif(max_cost, 0), 0)")} AS cost_term,
       {_zero_if_negligible("0.25 * imbalance")} AS balance_term, risk_term + cost_term + balance_term AS objective, feasible
FROM metrics JOIN balance USING (site_id, scenario)"""

SCENARIO_METRICS = f"{_WITH_SCENARIOS} SELECT * FROM metrics"

WORKLOAD_COMPARISON = f"{_WITH_SCENARIOS} SELECT * FROM compared"

TOP_LOADED_AFTER = f"""{_WITH_SCENARIOS}
SELECT site_id, assigned_employee_id,
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY round(after_total_workload, 6) DESC, assigned_employee_id)
            AS INT) AS position, before_total_workload, after_total_workload
FROM compared QUALIFY position <= 15"""

WORKLOAD_BOX_STATS = f"""{_WITH_SCENARIOS}
SELECT site_id, scenario, len(totals) AS employee_count, q1, median, q3,
       least(q1, list_min([x FOR x IN totals IF x >= q1 - 1.5 * (q3 - q1)])) AS whisker_low,
       greatest(q3, list_max([x FOR x IN totals IF x <= q3 + 1.5 * (q3 - q1)])) AS whisker_high,
       len([x FOR x IN totals IF x < whisker_low OR x > whisker_high]) AS outlier_count
FROM (SELECT site_id, scenario, list(total) AS totals, quantile_cont(total, 0.25) AS q1, median(total) AS median,
             quantile_cont(total, 0.75) AS q3
      FROM loads GROUP BY site_id, scenario)"""

BEFORE_VS_AFTER = _WITH_SCENARIOS + " UNION ALL ".join(
    f"""SELECT site_id, '{name}' AS metric, CAST(b.{name} AS DOUBLE) AS before, CAST(a.{name} AS DOUBLE) AS after,
               {_zero_if_negligible(f"CAST(b.{name} - a.{name} AS DOUBLE)")} AS improvement, '{label}' AS metric_label
        FROM metrics b JOIN metrics a USING (site_id) WHERE b.scenario = 'Before' AND a.scenario = 'After'"""
    for name, label in METRIC_LABELS.items()
)
