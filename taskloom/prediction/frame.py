"""Input DataFrame helpers for training and scoring delay models."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.operators.summaries import delay_class_distribution
from taskloom.schema import FEATURES, LABEL, TEXT_FEATURES


class DelayPredictor(Protocol):
    """Interface for predicting task delay probability, implemented by scorecards and trained models."""

    def score(self, tasks: DataFrame) -> DataFrame:
        """Return the tasks with a ``delay_probability`` column added."""


def add_missing_feature_columns(tasks: DataFrame) -> DataFrame:
    """Add any missing feature columns as typed nulls."""
    existing_columns = {name.lower() for name in tasks.columns}
    missing_columns = [name for name in FEATURES if name not in existing_columns]
    null_columns = {
        name: F.lit(None).cast("string" if name in TEXT_FEATURES else "double")
        for name in missing_columns
    }
    return tasks.withColumns(null_columns) if null_columns else tasks


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Return the row count and balanced class weight for each class present in the data."""
    classes = delay_class_distribution(df).filter("task_count > 0")
    return classes.select(
        LABEL,
        F.col("task_count").alias("class_count"),
        (0.5 / F.col("share")).alias("class_weight"),
    )


def require_both_classes(df: DataFrame) -> dict[int, int]:
    """Return the row count per class. Raises ``ValueError`` unless both on-time and delayed tasks are present."""
    counts = dict(df.groupBy(LABEL).count().collect())
    if len(counts) < 2:
        raise ValueError(
            "The label has only one class; a delay model needs both on-time and delayed tasks."
        )
    return counts
