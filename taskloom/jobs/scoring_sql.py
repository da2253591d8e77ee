"""DuckDB SQL equivalents of the scorecard jobs."""

from taskloom.jobs.loading_sql import WITH_PREPARED
from taskloom.schema import NUMERIC_FEATURES, TEXT_FEATURES

_TERMS = "list(struct_pack(feature, category, weight, fill_value) ORDER BY term_id)"
_FEATURE_CASES = " ".join(
    [
        *(
            f"WHEN '{name}' THEN coalesce({name}, term.fill_value)"
            for name in NUMERIC_FEATURES
        ),
        *(
            f"WHEN '{name}' THEN IF({name} IS NULL, term.fill_value, IF({name} = term.category, 1, 0))"
            for name in TEXT_FEATURES
        ),
    ]
)
_SUMMAND = f"term.weight * CASE term.feature WHEN 'intercept' THEN 1 {_FEATURE_CASES} ELSE 0 END"
_PROBABILITY = f"1 / (1 + exp(-coalesce(list_sum([{_SUMMAND} FOR term IN terms]), 0)))"


def score_tasks_sql(table: str) -> str:
    """Return SQL that adds the current scorecard's ``delay_probability`` to a feature table."""
    return f"""
    SELECT * EXCLUDE (terms), {_PROBABILITY} AS delay_probability
    FROM (SELECT *, (SELECT {_TERMS} FROM scorecards WHERE model_name = 'current') AS terms FROM {table})"""


def _divide_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


_WITH_SCORES = f"""{WITH_PREPARED},
models AS (SELECT model_name, {_TERMS} AS terms FROM scorecards GROUP BY model_name),
scores AS MATERIALIZED (
    SELECT model_name, department, is_delayed_binary AS y, round({_PROBABILITY}, 9) AS p
    FROM (SELECT *, unnest((SELECT list(model_name) FROM models)) AS model_name FROM prepared)
    RIGHT JOIN models USING (model_name)
),
counts AS (
    SELECT model_name, count(*) FILTER (y = 1 AND p > 0.5) AS tp, count(*) FILTER (y = 0 AND p > 0.5) AS fp,
           count(*) FILTER (y = 1 AND p <= 0.5) AS fn, count(*) FILTER (y = 0 AND p <= 0.5) AS tn, count(y) AS n
    FROM scores GROUP BY model_name
)"""


def _rank_sum_auc(group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(*) FILTER (y = 1) AS delayed_count, count(*) FILTER (y = 0) AS on_time_count,
           (sum(midrank) FILTER (y = 1) - delayed_count * (delayed_count + 1) / 2)
               / nullif(delayed_count * on_time_count, 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY p)
                    + (count(*) OVER (PARTITION BY {group_keys}, p) - 1) / 2 AS midrank FROM scores)
    GROUP BY {group_keys}"""


TASK_SCORES = f"""{WITH_PREPARED}
SELECT site_id, task_id, is_delayed_binary, delay_probability FROM ({score_tasks_sql("prepared")})"""

CONFUSION_MATRIX = f"""{_WITH_SCORES}
SELECT model_name, unnest(['Delayed', 'On Time', 'Delayed', 'On Time']) AS actual_label,
       unnest(['Delayed', 'Delayed', 'On Time', 'On Time']) AS predicted_label, unnest([tp, fp, fn, tn]) AS task_count
FROM counts"""

ROC_AUC = _WITH_SCORES + _rank_sum_auc("model_name")

DEPARTMENT_ROC_AUC = _WITH_SCORES + _rank_sum_auc("model_name, department")

CLASSIFICATION_METRICS = f"""{_WITH_SCORES}
SELECT model_name, {_divide_or_zero("tp + tn", "n")} AS accuracy, {_divide_or_zero("tp", "tp + fp")} AS "precision",
       {_divide_or_zero("tp", "tp + fn")} AS recall, {_divide_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1_score, roc_auc,
       CAST(row_number() OVER (ORDER BY f1_score DESC, recall DESC, roc_auc DESC NULLS LAST, model_name) AS INT)
           AS model_rank
FROM counts JOIN ({_rank_sum_auc("model_name")}) USING (model_name)"""

CLASSIFICATION_REPORT = f"""{_WITH_SCORES},
classes AS (
    SELECT model_name, line, {_divide_or_zero("hits", "said")} AS p, {_divide_or_zero("hits", "support")} AS r,
           {_divide_or_zero("2 * hits", "said + support")} AS f, support, n
    FROM (SELECT model_name, n, unnest(['On Time', 'Delayed']) AS line, unnest([tn, tp]) AS hits,
                 unnest([tn + fn, tp + fp]) AS said, unnest([tn + fp, tp + fn]) AS support FROM counts)
)
SELECT model_name, line, p AS "precision", r AS recall, f AS f1_score, support FROM classes
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, {_divide_or_zero("tp + tn", "n")}, n FROM counts
UNION ALL SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), n FROM classes GROUP BY model_name, n
UNION ALL SELECT model_name, 'weighted avg', {", ".join(_divide_or_zero(f"sum({metric} * support)", "n") for metric in "prf")}, n
FROM classes GROUP BY model_name, n"""

THRESHOLD_SWEEP = f"""{_WITH_SCORES},
swept AS (
    SELECT model_name, CAST(k AS INT) AS threshold_percent,
           count(*) FILTER (y = 1 AND p >= k / 100) AS tp, count(*) FILTER (y = 0 AND p >= k / 100) AS fp,
           count(*) FILTER (y = 1 AND p < k / 100) AS fn, count(*) FILTER (y = 0 AND p < k / 100) AS tn
    FROM (SELECT *, unnest(range(1, 100)) AS k FROM scores) GROUP BY ALL
)
SELECT model_name, threshold_percent, tp AS true_positives, fp AS false_positives, fn AS false_negatives,
       tn AS true_negatives, {_divide_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1_score,
       ({_divide_or_zero("tp", "tp + fn")} + {_divide_or_zero("tn", "tn + fp")}) / 2 AS balanced_accuracy,
       row_number() OVER (PARTITION BY model_name ORDER BY round(balanced_accuracy, 9) DESC, threshold_percent) = 1
           AS is_best
FROM swept"""
