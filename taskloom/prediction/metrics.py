"""Classification metrics for delay predictions, computed for many models or groups at once.

Functions that take ``predictions`` expect the label, ``delay_probability`` and the grouping columns.
Rows with a null label are excluded from all counts, but their group still appears in the result.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskloom.functions.arithmetic import divide_or_zero
from taskloom.functions.columns import explode_rows, alias_columns
from taskloom.operators.ordering import running_total
from taskloom.schema import DELAYED, LABEL, ON_TIME
from taskloom.sources.tables import create_small_table
from taskloom.sources.workspace import materialize

CONFUSION_COUNTS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)
CLASS_METRICS = ("precision", "recall", "f1_score")
QUALITY_METRICS = ("accuracy", *CLASS_METRICS, "roc_auc")
# Metrics used to rank models, in priority order.
RANKING_METRICS = ("f1_score", "recall", "roc_auc")

# Number of quantiles in each class's score sketch. Each has a relative rank error of at most 1/SKETCH_ACCURACY.
SKETCH_POINTS = 500
SKETCH_ACCURACY = 2000


def _probability_in_billionths() -> Column:
    return F.floor(F.col("delay_probability") * 1e9 + 0.5)


def rounded_probability() -> Column:
    """Round ``delay_probability`` to nine decimals to remove floating-point noise caused by summation order."""
    return _probability_in_billionths() / 1e9


def add_model_placeholder_rows(
    predictions: DataFrame, model_names: Iterable[str]
) -> DataFrame:
    """Add one unlabelled row per model so that models with no predictions are still reported."""
    placeholders = create_small_table(
        predictions.sparkSession, [(name,) for name in model_names], "model_name STRING"
    )
    return predictions.unionByName(placeholders, allowMissingColumns=True)


def _class_count_aggregates() -> list[Column]:
    return alias_columns(
        delayed=F.count_if(F.col(LABEL) == 1), on_time=F.count_if(F.col(LABEL) == 0)
    )


def _confusion_sums(
    predicted_delayed: Column, delayed: Column, on_time: Column
) -> list[Column]:
    """Return the four confusion count aggregates for rows weighted by ``delayed`` and ``on_time`` task counts."""
    cells = [
        (condition, count)
        for condition in (predicted_delayed, ~predicted_delayed)
        for count in (delayed, on_time)
    ]
    return [
        F.sum(F.when(*cell).otherwise(0)).alias(name)
        for cell, name in zip(cells, CONFUSION_COUNTS)
    ]


def confusion_aggregates(predicted_delayed: Column) -> list[Column]:
    """Return the four confusion count aggregates comparing a prediction with the label."""
    return _confusion_sums(predicted_delayed, F.col(LABEL), 1 - F.col(LABEL))


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1_score": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _delayed_class_metrics() -> dict[str, Column]:
    return _class_metrics(
        F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    )


def _on_time_class_metrics() -> dict[str, Column]:
    return _class_metrics(
        F.col("true_negatives"), F.col("false_negatives"), F.col("false_positives")
    )


def _accuracy() -> Column:
    correct = F.col("true_positives") + F.col("true_negatives")
    return divide_or_zero(
        correct, correct + F.col("false_positives") + F.col("false_negatives")
    )


def confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts per group at a 0.5 threshold. Cheaper than ``evaluate`` because it avoids a sort."""
    return predictions.groupBy(*by).agg(
        *confusion_aggregates(F.col("delay_probability") > 0.5)
    )


def evaluate(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts, confusion counts at a 0.5 threshold, derived metrics and exact ROC AUC per group.

    The AUC uses the Mann-Whitney U statistic: for each delayed row, count the on-time rows with a lower
    score, with ties counting as half. Rows are aggregated by score first, followed by a distributed running total.
    """
    score = F.col("delay_probability")
    delayed = F.col("delayed")
    on_time = F.col("on_time")
    score_counts = running_total(
        predictions.groupBy(*by, score).agg(*_class_count_aggregates()),
        by,
        [score],
        on_time,
        "on_time_so_far",
    )
    u_statistic = F.sum(delayed * (F.col("on_time_so_far") - on_time / 2))
    pair_count = F.sum(delayed).cast("double") * F.sum(on_time)
    totals = score_counts.groupBy(*by).agg(
        *alias_columns(
            delayed_count=F.sum(delayed),
            on_time_count=F.sum(on_time),
            roc_auc=F.try_divide(u_statistic, pair_count),
        ),
        *_confusion_sums(score > 0.5, delayed, on_time),
    )
    return totals.withColumns({"accuracy": _accuracy(), **_delayed_class_metrics()})


def rank_models(
    evaluation: DataFrame,
    ranking_metrics: Sequence[str] = RANKING_METRICS,
    tie_breaker: Column | str = "model_name",
) -> DataFrame:
    """Add ``model_rank`` to an evaluation DataFrame with one row per model."""
    rank_window = Window.orderBy(*map(F.desc_nulls_last, ranking_metrics), tie_breaker)
    return evaluation.withColumn("model_rank", F.row_number().over(rank_window))


def unpivot_confusion_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, one for each combination of actual and predicted label."""
    cells = explode_rows(
        {
            "actual_label": ON_TIME,
            "predicted_label": ON_TIME,
            "task_count": F.col("true_negatives"),
        },
        {
            "actual_label": ON_TIME,
            "predicted_label": DELAYED,
            "task_count": F.col("false_positives"),
        },
        {
            "actual_label": DELAYED,
            "predicted_label": ON_TIME,
            "task_count": F.col("false_negatives"),
        },
        {
            "actual_label": DELAYED,
            "predicted_label": DELAYED,
            "task_count": F.col("true_positives"),
        },
    )
    return counts.select(*by, cells)


def class_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall and F1, accuracy, and macro and weighted averages from confusion counts."""
    on_time_metrics = _on_time_class_metrics()
    on_time_support = F.col("true_negatives") + F.col("false_positives")
    delayed_metrics = _delayed_class_metrics()
    delayed_support = F.col("true_positives") + F.col("false_negatives")
    total_support = on_time_support + delayed_support
    macro_avg = {
        name: (on_time_metrics[name] + delayed_metrics[name]) / 2
        for name in CLASS_METRICS
    }
    weighted_avg = {
        name: divide_or_zero(
            on_time_metrics[name] * on_time_support
            + delayed_metrics[name] * delayed_support,
            total_support,
        )
        for name in CLASS_METRICS
    }
    report_rows = explode_rows(
        {"line": ON_TIME, **on_time_metrics, "support": on_time_support},
        {"line": DELAYED, **delayed_metrics, "support": delayed_support},
        {
            "line": "accuracy",
            "precision": None,
            "recall": None,
            "f1_score": _accuracy(),
            "support": total_support,
        },
        {"line": "macro avg", **macro_avg, "support": total_support},
        {"line": "weighted avg", **weighted_avg, "support": total_support},
    )
    return counts.select(*by, report_rows)


def sweep_thresholds(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts, F1 and balanced accuracy at every threshold from 1% to 99%.

    Scores are binned by whole percent first, so at most 101 rows per group are exploded by threshold. A
    row is predicted delayed at or above the threshold. ``is_best`` marks the lowest threshold with
    the highest balanced accuracy.
    """
    histogram = predictions.groupBy(
        *by, F.floor(_probability_in_billionths() / 10_000_000).alias("percent")
    ).agg(*_class_count_aggregates())
    predicted_delayed = F.col("percent") >= F.col("threshold_percent")
    delayed_metrics = _delayed_class_metrics()
    on_time_metrics = _on_time_class_metrics()
    rank_window = Window.partitionBy(*by).orderBy(
        F.round("balanced_accuracy", 9).desc(), "threshold_percent"
    )
    return (
        histogram.withColumn(
            "threshold_percent", F.explode(F.sequence(F.lit(1), F.lit(99)))
        )
        .groupBy(*by, "threshold_percent")
        .agg(*_confusion_sums(predicted_delayed, F.col("delayed"), F.col("on_time")))
        .withColumn("f1_score", delayed_metrics["f1_score"])
        .withColumn(
            "balanced_accuracy",
            (delayed_metrics["recall"] + on_time_metrics["recall"]) / 2,
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def sketched_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact class counts and an approximate ROC AUC per group, with an error of at most 0.003.

    Each class's scores are reduced to a quantile sketch before the shuffle, and the AUC is computed from evenly
    spaced quantiles. Unlike with fixed-width bins, the error does not grow when scores are tightly clustered.
    """
    quantile_levels = F.lit((np.arange(SKETCH_POINTS) + 0.5) / SKETCH_POINTS)
    sketches = predictions.groupBy(*by, LABEL).agg(
        *_class_count_aggregates(),
        F.percentile_approx(
            "delay_probability", quantile_levels, SKETCH_ACCURACY
        ).alias("quantiles"),
    )
    group_window = Window.partitionBy(*by)
    class_counts = {
        "delayed_rows": F.sum("delayed").over(group_window),
        "on_time_rows": F.sum("on_time").over(group_window),
    }
    quantile_points = materialize(sketches.withColumns(class_counts)).withColumn(
        "delay_probability", F.explode("quantiles")
    )
    return evaluate(quantile_points, [*by, *class_counts]).select(
        *by,
        *alias_columns(
            delayed_count=F.col("delayed_rows"),
            on_time_count=F.col("on_time_rows"),
            approx_auc=F.col("roc_auc"),
        ),
    )
