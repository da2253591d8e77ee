"""Equivalent DuckDB SQL queries for the loading jobs, run against views named after the input tables."""

from taskloom.functions.parsing import DELAYED_WORDS, MISSING_MARKERS, ON_TIME_WORDS
from taskloom.schema import (
    CATEGORY_COLUMNS,
    NUMERIC_COLUMNS,
    TASK_COLUMNS,
    TIME_COLUMNS,
)
from taskloom.sources.requests import NUMBER_KEYS, TEXT_KEYS

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _transform_columns(columns, transform) -> str:
    return ", ".join(f"{transform(column)} AS {column}" for column in columns)


def _trim(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _null_if_missing(text: str) -> str:
    return f"CASE WHEN {text} IN {MISSING_MARKERS} THEN NULL ELSE {text} END"


def _parse_number(text: str) -> str:
    value = f"TRY_CAST({_trim(text)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({_trim(text)}, '{_NUMBER}') AND isfinite({value}) THEN {value} END"


def _parse_delay_flag(text: str) -> str:
    normalized = f"lower({_trim(text)})"
    return f"""CAST(CASE WHEN {normalized} IN {DELAYED_WORDS} THEN 1
        WHEN {normalized} IN {ON_TIME_WORDS} OR regexp_full_match({normalized}, '[+-]?nan|-inf|-infinity') THEN 0
        WHEN regexp_full_match({normalized}, '[+]?(inf|infinity)') THEN 1
        WHEN regexp_full_match({normalized}, '{_NUMBER}')
            THEN CAST(coalesce(TRY_CAST({normalized} AS DOUBLE) > 0, {normalized} NOT LIKE '-%') AS INT) END AS DOUBLE)"""


def _parse_time(text: str) -> str:
    time_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]"
    timestamp_pattern = rf"\d{{4}}-\d\d-\d\d([ T]{time_pattern}(:[0-5]\d(\.\d{{1,6}})?)?)?|\d\d/\d\d/\d{{4}} {time_pattern}"
    formats = [
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%d %H:%M:%S.%f",
        "%m/%d/%Y %H:%M",
    ]
    value = f"try_strptime(replace({_trim(text)}, 'T', ' '), {formats})"
    year_in_range = f"year({value}) BETWEEN 1678 AND 2261"
    return f"CASE WHEN regexp_full_match({_trim(text)}, '{timestamp_pattern}') AND {year_in_range} THEN {value} END"


def nullify_missing_sql(table: str) -> str:
    """Build a query that replaces the missing-value markers in a raw table with null."""
    return f"SELECT * REPLACE ({_transform_columns((*TASK_COLUMNS, 'remarks'), _null_if_missing)}) FROM {table}"


def parse_numerics_sql(table: str) -> str:
    """Build a query that parses the numeric columns of ``table``."""
    return f"SELECT * REPLACE ({_transform_columns(NUMERIC_COLUMNS, _parse_number)}) FROM {table}"


def clean_tasks_sql(table: str) -> str:
    """Build a query that cleans a table with parsed numeric columns, imputing from the single-row ``medians`` table."""
    numeric_exprs = _transform_columns(
        NUMERIC_COLUMNS,
        lambda column: f"coalesce({column}, (SELECT m.{column} FROM medians m))",
    )
    category_exprs = _transform_columns(
        CATEGORY_COLUMNS, lambda column: f"coalesce({column}, 'Unknown')"
    )
    flag_expr = f"coalesce({_parse_delay_flag('delay_flag')}, CAST(actual_time_minutes > estimated_time_minutes AS DOUBLE))"
    imputed_sql = f"SELECT * REPLACE ({numeric_exprs}, {category_exprs}, {_transform_columns(TIME_COLUMNS, _parse_time)}) FROM {table}"
    return f"SELECT * REPLACE ({flag_expr} AS delay_flag) FROM ({imputed_sql})"


def derive_features_sql(table: str) -> str:
    """Build a query that adds the derived features to a cleaned table."""
    return f"""
    SELECT *, actual_time_minutes - estimated_time_minutes AS calculated_delay_minutes,
           CAST(delay_flag > 0 AS INT) AS is_delayed_binary,
           CASE WHEN task_end_time >= task_start_time
                THEN (epoch_us(task_end_time) - epoch_us(task_start_time)) / 6e7 END AS task_duration_from_timestamps,
           CAST(hour(task_start_time) AS INT) AS start_hour,
           CAST(isodow(task_start_time) - 1 AS INT) AS start_dayofweek,
           dayname(task_start_time) AS start_day_name,
           estimated_time_minutes / nullif(actual_time_minutes, 0) AS task_efficiency,
           cost_per_task / nullif(actual_time_minutes, 0) AS cost_per_minute,
           greatest(actual_time_minutes - estimated_time_minutes, 0) AS positive_delay_minutes
    FROM {table}"""


_UNPARSABLE_VALUES = ", ".join(
    f"CASE WHEN {_parse_number(column)} IS NULL THEN {column} END"
    for column in NUMERIC_COLUMNS
)

# Shared WITH clause that defines the CTEs ``marked``, ``deduplicated``, ``medians``, ``clean`` and ``prepared``.
WITH_PREPARED = f"""
WITH marked AS ({nullify_missing_sql("task_log")}),
deduplicated AS MATERIALIZED (
    SELECT * EXCLUDE (junk)
    FROM (SELECT *, count(*) AS copies FROM ({parse_numerics_sql(f"(SELECT *, [{_UNPARSABLE_VALUES}] AS junk FROM marked)")}) GROUP BY ALL)
),
medians AS (SELECT {_transform_columns(NUMERIC_COLUMNS, lambda column: f"coalesce(median({column}), 0)")} FROM deduplicated),
clean AS MATERIALIZED (SELECT * EXCLUDE (copies) FROM ({clean_tasks_sql("deduplicated")})),
prepared AS MATERIALIZED ({derive_features_sql("clean")})
"""

_JSON_FIELDS = ", ".join(
    f"json_extract_string(body, '$.{key}') AS {key.lower()}"
    for key in (*TEXT_KEYS, *NUMBER_KEYS)
)

PARSED_REQUESTS = f"""
SELECT * REPLACE ({_transform_columns([key.lower() for key in NUMBER_KEYS], _parse_number)})
FROM (
    SELECT request_id, body IS NOT NULL AS is_valid, {_JSON_FIELDS}
    FROM (SELECT DISTINCT request_id,
                 CASE WHEN json_valid(payload) AND {_trim("payload")} LIKE '{{%' THEN payload END AS body
          FROM score_requests)
)"""

DISTINCT_ROWS = f"{WITH_PREPARED} SELECT * FROM deduplicated"

COMPLETE_ROWS = f"""{WITH_PREPARED}
SELECT * EXCLUDE (copies) FROM deduplicated
WHERE task_id IS NOT NULL AND estimated_time_minutes IS NOT NULL AND actual_time_minutes IS NOT NULL"""

NUMERIC_QUALITY = WITH_PREPARED + " UNION ALL ".join(
    f"""SELECT site_id, '{column}' AS column_name, count(value) AS parsed_count,
               count(*) FILTER (text IS NULL) AS missing_count,
               count(*) FILTER (text IS NOT NULL AND value IS NULL) AS junk_count,
               min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
        FROM (SELECT site_id, {column} AS text, {_parse_number(column)} AS value FROM marked) GROUP BY site_id"""
    for column in NUMERIC_COLUMNS
)

MEDIAN_FILLS = WITH_PREPARED + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count({column}) AS known_count, count(*) - count({column}) AS filled_count,
               coalesce(median({column}), 0) AS fill_value, (SELECT avg(c.{column}) FROM clean c) AS mean_after_fill
        FROM deduplicated"""
    for column in NUMERIC_COLUMNS
)

CATEGORY_FILLS = WITH_PREPARED + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count({column}) AS known_count, count(*) - count({column}) AS filled_count,
               filled_count / nullif(count(*), 0) AS filled_share
        FROM deduplicated"""
    for column in CATEGORY_COLUMNS
)

FLAG_SPELLINGS = f"""{WITH_PREPARED}
SELECT raw_flag, {_parse_delay_flag("raw_flag")} AS delay_flag, count(*) AS row_count
FROM (SELECT coalesce(delay_flag, '') AS raw_flag FROM marked) GROUP BY raw_flag"""

FLAG_SOURCES = f"""{WITH_PREPARED},
sourced AS (SELECT *, IF({_parse_delay_flag("delay_flag")} IS NULL, 'derived', 'stated') AS flag_source FROM deduplicated)
SELECT department, flag_source, CAST(delay_flag AS INT) AS delay_flag,
       actual_time_minutes > estimated_time_minutes AS overran, count(*) AS task_count
FROM ({clean_tasks_sql("sourced")}) GROUP BY ALL"""

PARSED_TIMES = f"SELECT site_id, task_id, {_transform_columns(TIME_COLUMNS, _parse_time)} FROM task_log"

CLEAN_TASKS = f"{WITH_PREPARED} SELECT * FROM clean"

PREPARED_TASKS = f"{WITH_PREPARED} SELECT * FROM prepared"

AMBIGUOUS_TASK_IDS = f"""{WITH_PREPARED}
SELECT site_id, task_id, count(*) AS row_count, count(DISTINCT assigned_employee_id) AS employee_count,
       min(actual_time_minutes) AS min_actual_minutes, max(actual_time_minutes) AS max_actual_minutes,
       count(DISTINCT delay_flag) = 2 AS flags_disagree
FROM clean GROUP BY site_id, task_id HAVING count(*) > 1 OR task_id = 'Unknown'"""
