"""DuckDB SQL equivalents of the streaming jobs' output tables after all input has been processed."""

from taskloom.jobs.analysis_sql import DEPARTMENT_MEASURES
from taskloom.jobs.loading_sql import (
    PARSED_REQUESTS,
    WITH_PREPARED,
    clean_tasks_sql,
    derive_features_sql,
    nullify_missing_sql,
    parse_numerics_sql,
)
from taskloom.jobs.planning_sql import employee_profiles_sql
from taskloom.jobs.scoring_sql import score_tasks_sql

_WITH_FEED = f"""{WITH_PREPARED},
delivered AS ({parse_numerics_sql(f"({nullify_missing_sql('(SELECT DISTINCT * FROM task_feed)')})")}),
messages AS MATERIALIZED ({clean_tasks_sql("delivered")}),
latest AS (
    SELECT * FROM messages
    QUALIFY task_id = 'Unknown'
         OR row_number() OVER (PARTITION BY site_id, task_id ORDER BY sent_at DESC, message_id DESC) = 1
),
merged AS (
    SELECT * FROM clean ANTI JOIN (SELECT * FROM latest WHERE task_id <> 'Unknown') USING (site_id, task_id)
    UNION ALL BY NAME SELECT * EXCLUDE (sent_at) FROM latest
)"""

REQUEST_PREDICTIONS = f"""
SELECT request_id, requested_at, task_id, delay_probability,
       CAST(round(delay_probability, 9) >= 0.5 AS INT) AS predicted_class
FROM ({score_tasks_sql(f"({PARSED_REQUESTS})")})
JOIN (SELECT DISTINCT request_id, requested_at FROM score_requests) USING (request_id)
WHERE is_valid"""

PREPARED_MESSAGES = _WITH_FEED + derive_features_sql("messages")

MERGED_TASKS = f"{_WITH_FEED} SELECT * FROM merged"

DAILY_DEPARTMENTS = f"""{_WITH_FEED}
SELECT coalesce(strftime(task_start_time, '%Y-%m-%d'), 'Unknown') AS start_day, department, {DEPARTMENT_MEASURES}
FROM ({derive_features_sql("latest")}) GROUP BY ALL"""

EMPLOYEE_PROFILES = f"""{_WITH_FEED},
together AS (SELECT * REPLACE (0 AS site_id) FROM ({derive_features_sql("merged")}))
SELECT * EXCLUDE (site_id, average_cost_per_minute, position) FROM ({employee_profiles_sql("together")})"""

WEEKLY_OUTCOMES = f"""{_WITH_FEED},
outcomes AS (
    SELECT CAST(sent_at AS DATE) - CAST(unnest(range(7)) AS INT) AS period_start, is_delayed_binary AS y,
           delay_probability, round(delay_probability, 9) > 0.5 AS warned
    FROM ({score_tasks_sql(f"({derive_features_sql('messages')})")})
)
SELECT period_start, count(*) AS message_count, count(*) FILTER (y = 1 AND warned) AS true_positives,
       count(*) FILTER (y = 0 AND warned) AS false_positives, count(*) FILTER (y = 1 AND NOT warned) AS false_negatives,
       count(*) FILTER (y = 0 AND NOT warned) AS true_negatives, avg(y) AS delay_rate,
       avg(delay_probability) AS mean_probability
FROM outcomes GROUP BY period_start"""
