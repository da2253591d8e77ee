"""Jobs that score the task history with the stored scorecards and evaluate the predictions."""

from pyspark.sql import DataFrame, SparkSession

from taskloom.jobs.inputs import (
    load_current_scorecard,
    load_prepared_tasks,
    stored_scorecards,
)
from taskloom.prediction import metrics
from taskloom.prediction.scorecards import score_with_scorecards
from taskloom.schema import FEATURES, LABEL

_BY_MODEL = ["model_name"]


def _score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every task with every scorecard, rounding probabilities to nine decimal places."""
    scorecards = stored_scorecards(spark, data_dir)
    scored = score_with_scorecards(
        load_prepared_tasks(spark, data_dir, *FEATURES, LABEL), scorecards
    )
    rounded = scored.select(
        "model_name",
        "department",
        LABEL,
        metrics.rounded_probability().alias("delay_probability"),
    )
    return metrics.add_model_placeholder_rows(rounded, scorecards)


def score_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delay probability of every historical task with the current scorecard."""
    tasks = load_prepared_tasks(spark, data_dir, "site_id", "task_id", *FEATURES, LABEL)
    return (
        load_current_scorecard(spark, data_dir)
        .score(tasks)
        .select("site_id", "task_id", LABEL, "delay_probability")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each scorecard's delay predictions."""
    return metrics.unpivot_confusion_counts(
        metrics.confusion_counts(_score_history(spark, data_dir), _BY_MODEL), _BY_MODEL
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 per class, with their averages, for each scorecard."""
    return metrics.class_report(
        metrics.confusion_counts(_score_history(spark, data_dir), _BY_MODEL), _BY_MODEL
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the scorecards by F1, recall and ROC AUC."""
    ranked = metrics.rank_models(
        metrics.evaluate(_score_history(spark, data_dir), _BY_MODEL)
    )
    return ranked.select("model_name", *metrics.QUALITY_METRICS, "model_rank")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's exact ROC AUC, with delayed tasks as the positive class."""
    evaluation = metrics.evaluate(_score_history(spark, data_dir), _BY_MODEL)
    return evaluation.select("model_name", "delayed_count", "on_time_count", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorecard's ROC AUC per department, as a cheap way to find where it underperforms."""
    scored = _score_history(spark, data_dir).filter("department IS NOT NULL")
    return metrics.sketched_auc(scored, ["model_name", "department"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each scorecard's best decision threshold under class imbalance (most tasks are delayed)."""
    return metrics.sweep_thresholds(_score_history(spark, data_dir), _BY_MODEL)
