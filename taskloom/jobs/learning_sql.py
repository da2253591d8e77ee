"""Equivalent DuckDB SQL queries for the jobs that prepare model input."""

from taskloom.jobs.loading_sql import PARSED_REQUESTS, WITH_PREPARED
from taskloom.schema import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

_CATEGORIES = f"""
SELECT unnest({list(TEXT_FEATURES)}) AS feature, unnest([{", ".join(TEXT_FEATURES)}]) AS category FROM prepared"""

_NUMBER_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, fill_number, avg(x) AS center, IF(min(x) = max(x), 1, stddev_pop(x)) AS scale
        FROM (SELECT coalesce(median({name}) OVER (), 0) AS fill_number, coalesce({name}, fill_number) AS x
              FROM prepared)
        GROUP BY fill_number"""
    for name in NUMERIC_FEATURES
)

MODEL_FRAME = f"{WITH_PREPARED} SELECT site_id, task_id, {', '.join(FEATURES)}, is_delayed_binary FROM prepared"

CLASS_WEIGHTS = f"""{WITH_PREPARED}
SELECT is_delayed_binary, count(*) AS class_count, (SELECT count(*) FROM prepared) / (2 * count(*)) AS class_weight
FROM prepared GROUP BY is_delayed_binary"""

FEATURE_STATISTICS = f"""{WITH_PREPARED}
SELECT feature, first(category ORDER BY uses DESC, category) AS fill_category, count(*) AS category_count
FROM (SELECT *, count(*) AS uses FROM ({_CATEGORIES}) GROUP BY ALL) GROUP BY feature
UNION ALL BY NAME ({_NUMBER_STATISTICS})"""

ENCODED_REQUESTS = f"""{WITH_PREPARED},
requests AS (SELECT * FROM ({PARSED_REQUESTS}) WHERE is_valid),
slots AS (
    SELECT *, CAST(row_number() OVER (ORDER BY list_position({list(FEATURES)}, feature), category) - 1 AS INT) AS slot
    FROM (SELECT DISTINCT * FROM ({_CATEGORIES}) UNION ALL SELECT unnest({list(NUMERIC_FEATURES)}), NULL)
),
modes AS (
    SELECT feature, first(category ORDER BY uses DESC, category) AS fill_category
    FROM (SELECT *, count(*) AS uses FROM ({_CATEGORIES}) GROUP BY ALL) GROUP BY feature
),
texts AS (
    SELECT request_id, feature, coalesce(x, fill_category) AS category
    FROM (SELECT request_id, unnest({list(TEXT_FEATURES)}) AS feature, unnest([{", ".join(TEXT_FEATURES)}]) AS x
          FROM requests)
    JOIN modes USING (feature)
)
SELECT request_id, slot, feature AS slot_name, (coalesce(x, fill_number) - center) / scale AS value
FROM (SELECT request_id, unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{", ".join(NUMERIC_FEATURES)}]) AS x
      FROM requests)
JOIN ({_NUMBER_STATISTICS}) USING (feature) JOIN slots USING (feature)
UNION ALL
SELECT request_id, slot, feature || '=' || category, 1 FROM texts JOIN slots USING (feature, category)"""
