"""DuckDB reference queries for the analysis jobs."""

from taskloom.jobs.analysis import MEASURES
from taskloom.jobs.loading_sql import WITH_PREPARED
from taskloom.operators.features import DERIVED_FEATURES
from taskloom.schema import TASK_COLUMNS

DEPARTMENT_MEASURES = """count(*) AS task_count, avg(is_delayed_binary) AS delay_rate,
    avg(actual_time_minutes) AS average_actual_time, sum(cost_per_task) AS total_cost,
    avg(employee_workload) AS average_workload"""

_KPIS = """avg(actual_time_minutes) AS average_cycle_time_minutes,
    avg(calculated_delay_minutes) AS average_delay_minutes,
    avg(task_efficiency) AS average_task_efficiency, any_value(utilization) AS average_department_utilization_proxy,
    coalesce(sum(cost_per_task), 0) AS total_operational_cost, avg(is_delayed_binary) AS percent_delayed_tasks"""

_UTILIZATION = """
SELECT department, avg(employee_workload) AS average_workload,
       average_workload / nullif(max(average_workload) OVER (), 0) AS utilization_proxy
FROM prepared GROUP BY department"""

_BOXES = """
SELECT department, count(*) AS task_count, q1, median, q3, whisker_low, whisker_high,
       count(*) FILTER (x < whisker_low OR x > whisker_high) AS outlier_count
FROM (
    SELECT *, least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)) OVER (PARTITION BY department)) AS whisker_low,
           greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)) OVER (PARTITION BY department)) AS whisker_high
    FROM (SELECT department, actual_time_minutes AS x FROM prepared)
    JOIN (SELECT department, quantile_cont(actual_time_minutes, 0.25) AS q1, median(actual_time_minutes) AS median,
                 quantile_cont(actual_time_minutes, 0.75) AS q3
          FROM prepared GROUP BY department) USING (department)
) GROUP BY ALL"""

DATASET_SUMMARY = f"""{WITH_PREPARED}
SELECT count(*) AS number_of_rows, count(DISTINCT workflow_id) AS number_of_unique_workflows,
       count(DISTINCT assigned_employee_id) AS number_of_employees
FROM prepared"""

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, typeof(min({name})) AS kind, count(*) - count({name}) AS null_count FROM prepared"
    for name in (*TASK_COLUMNS, "site_id", "remarks", *DERIVED_FEATURES)
)

COLUMN_PROFILE = f"""{WITH_PREPARED}
SELECT column_name, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                              WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(kind) END AS data_type,
       null_count, CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INT) AS position
FROM ({_NULL_COUNTS})"""

DELAY_DISTRIBUTION = f"""{WITH_PREPARED}
SELECT status, is_delayed_binary, count(task_id) AS task_count,
       task_count / nullif(sum(task_count) OVER (), 0) AS share
FROM (VALUES ('On Time', 0), ('Delayed', 1)) classes(status, is_delayed_binary)
LEFT JOIN prepared USING (is_delayed_binary) GROUP BY status, is_delayed_binary"""

DEPARTMENT_UTILIZATION = WITH_PREPARED + _UTILIZATION

DEPARTMENT_SUMMARY = f"{WITH_PREPARED} SELECT department, {DEPARTMENT_MEASURES} FROM prepared GROUP BY department"

MEAN_TIMES = f"""{WITH_PREPARED}
SELECT 'Estimated Time' AS metric, avg(estimated_time_minutes) AS minutes FROM prepared
UNION ALL SELECT 'Actual Time', avg(actual_time_minutes) FROM prepared"""

COST_BY_DEPARTMENT = f"""{WITH_PREPARED}
SELECT department, sum(cost_per_task) AS total_cost,
       CAST(row_number() OVER (ORDER BY round(total_cost, 4) DESC, department) AS INT) AS position
FROM prepared GROUP BY department"""

HEADLINE_KPIS = f"""{WITH_PREPARED},
kpis AS (
    SELECT {_KPIS} FROM (SELECT *, (SELECT avg(utilization_proxy) FROM ({_UTILIZATION})) AS utilization FROM prepared)
)
SELECT * FROM kpis UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))"""

SITE_MONTHLY_KPIS = f"""{WITH_PREPARED},
dated AS (SELECT *, coalesce(strftime(task_start_time, '%Y-%m'), 'Unknown') AS start_month FROM prepared),
shares AS (
    SELECT site_id, start_month, avg(employee_workload) AS mean,
           mean / nullif(max(mean) OVER (PARTITION BY site_id, start_month), 0) AS share
    FROM dated GROUP BY site_id, start_month, department
)
SELECT site_id, start_month, count(*) AS task_count, {_KPIS}
FROM dated JOIN (SELECT site_id, start_month, avg(share) AS utilization FROM shares GROUP BY ALL)
USING (site_id, start_month) GROUP BY site_id, start_month"""

DELAY_RATE_BREAKDOWN = f"""{WITH_PREPARED}
SELECT dimension, category, count(*) AS task_count, sum(is_delayed_binary) / count(*) AS delay_rate,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY delay_rate DESC, category) AS INT) AS position
FROM prepared UNPIVOT (category FOR dimension IN (department, priority_level, task_type))
GROUP BY dimension, category"""

DELAY_RATE_BY_WORKLOAD = f"""{WITH_PREPARED}
SELECT employee_workload, count(*) AS task_count, avg(is_delayed_binary) AS delay_rate FROM prepared GROUP BY ALL"""

TOP_WORKLOAD_EMPLOYEES = f"""{WITH_PREPARED}
SELECT assigned_employee_id, avg(employee_workload) AS average_workload,
       CAST(row_number() OVER (ORDER BY average_workload DESC, assigned_employee_id) AS INT) AS position
FROM prepared GROUP BY assigned_employee_id QUALIFY position <= 15"""

TOP_DELAYED_EMPLOYEES = f"""{WITH_PREPARED}
SELECT assigned_employee_id, count(*) AS delayed_tasks,
       CAST(row_number() OVER (ORDER BY delayed_tasks DESC, assigned_employee_id) AS INT) AS position
FROM prepared WHERE is_delayed_binary = 1 GROUP BY assigned_employee_id QUALIFY position <= 10"""

_MEASURES = ", ".join(f"CAST({name} AS DOUBLE)" for name in MEASURES)

CORRELATION_MATRIX = f"""{WITH_PREPARED},
vectors AS (SELECT [{_MEASURES}] AS measures FROM prepared UNION ALL SELECT []),
firsts AS (SELECT measures, unnest({list(MEASURES)}) AS column_a, unnest(measures) AS a FROM vectors),
both_sides AS (SELECT column_a, a, unnest({list(MEASURES)}) AS column_b, unnest(measures) AS b FROM firsts)
SELECT column_a, column_b, count(a + b) AS pair_count,
       CASE WHEN min(a + 0 * b) < max(a + 0 * b) AND min(b + 0 * a) < max(b + 0 * a) THEN corr(a, b) END AS correlation
FROM both_sides GROUP BY ALL"""

ESTIMATE_ACTUAL_DENSITY = f"""{WITH_PREPARED},
bounded AS (SELECT *, max(greatest(estimated_time_minutes, actual_time_minutes)) OVER () AS axis_max FROM prepared)
SELECT CAST(IF(axis_max > 0, least(24, greatest(0, floor(25 * estimated_time_minutes / axis_max))), 0) AS INT)
           AS estimated_bin,
       CAST(IF(axis_max > 0, least(24, greatest(0, floor(25 * actual_time_minutes / axis_max))), 0) AS INT)
           AS actual_bin,
       count(*) AS task_count, count(*) FILTER (actual_time_minutes > estimated_time_minutes) AS overrun_count, axis_max
FROM bounded GROUP BY ALL"""

DURATION_HISTOGRAM = f"""{WITH_PREPARED},
durations AS (SELECT coalesce(task_duration_from_timestamps, actual_time_minutes) AS x FROM prepared),
span AS (
    SELECT min(x) - IF(min(x) = max(x), 0.5, 0) AS lo, max(x) + IF(min(x) = max(x), 0.5, 0) AS hi
    FROM durations HAVING count(*) > 0
),
binned AS (
    SELECT x, least(24, floor(25 * (x - (SELECT lo FROM span)) / (SELECT hi - lo FROM span))) AS bin FROM durations
)
SELECT CAST(bin AS INT) AS bin, lo + bin * (hi - lo) / 25 AS lower_edge,
       lo + (bin + 1) * (hi - lo) / 25 AS upper_edge, count(x) AS task_count
FROM (SELECT lo, hi, unnest(range(25)) AS bin FROM span) LEFT JOIN binned USING (bin) GROUP BY ALL"""

ACTUAL_TIME_BOX_STATS = WITH_PREPARED + _BOXES

ACTUAL_TIME_OUTLIERS = f"""{WITH_PREPARED}
SELECT site_id, task_id, department, assigned_employee_id, actual_time_minutes,
       IF(actual_time_minutes < whisker_low, 'low', 'high') AS side,
       IF(side = 'low', whisker_low - actual_time_minutes, actual_time_minutes - whisker_high) AS minutes_beyond
FROM prepared JOIN ({_BOXES}) USING (department)
WHERE actual_time_minutes NOT BETWEEN whisker_low AND whisker_high"""
