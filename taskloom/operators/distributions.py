"""Aggregations for distribution charts: 1D and 2D histograms and box plots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.arithmetic import clip
from taskloom.functions.columns import quoted_column
from taskloom.operators.cleaning import exceeds_estimate
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.operators.quantiles import compute_exact_quantiles
from taskloom.schema import MINUTE_COLUMNS

DEFAULT_BINS = 25
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5
# The relative rank error of an approximate quartile is at most 1/QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 500


def _bin_index(offset: Column, range_width: float, bins: int) -> Column:
    """Map an offset to one of ``bins`` equal-width bins over ``range_width``, clipping out-of-range values."""
    return (
        clip(F.floor(bins * offset / range_width), 0, bins - 1).cast("int")
        if range_width > 0
        else F.lit(0)
    )


def compute_histogram(
    df: DataFrame, value: Column, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count an expression's values in equal-width bins between its minimum and maximum.

    Empty bins are included, the last bin includes the maximum, and a constant is given a range of 1.
    The result is empty if there are no non-null values.
    """
    values = df.select(value.cast("double").alias("value")).dropna()
    value_count, low, high = (
        values.agg(F.count("*"), F.min("value"), F.max("value")).fillna(0).head()
    )
    if low == high:
        low, high = low - 0.5, high + 0.5
    binned = values.select(
        _bin_index(F.col("value") - low, high - low, bins).alias("bin"),
        F.lit(1).alias("weight"),
    )
    all_bins = df.sparkSession.range(0, bins if value_count else 0, numPartitions=1)
    return (
        binned.union(all_bins.select(F.col("id").cast("int"), F.lit(0)))
        .groupBy("bin")
        .agg(
            (low + F.col("bin") * (high - low) / bins).alias("lower_edge"),
            (low + (F.col("bin") + 1) * (high - low) / bins).alias("upper_edge"),
            F.sum("weight").alias("task_count"),
        )
    )


def duration_bins(tasks: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Compute a histogram of timestamp-based durations, falling back to the recorded minutes where they are null."""
    return compute_histogram(
        tasks, F.coalesce("task_duration_from_timestamps", "actual_time_minutes"), bins
    )


def estimate_vs_actual_histogram(
    tasks: DataFrame, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a 2D histogram of actual versus estimated minutes on a square grid that starts at 0."""
    axis_max = tasks.agg(F.max(F.greatest(*MINUTE_COLUMNS))).head()[0] or 0.0
    bin_cols = {
        "estimated_bin": _bin_index(F.col("estimated_time_minutes"), axis_max, bins),
        "actual_bin": _bin_index(F.col("actual_time_minutes"), axis_max, bins),
    }
    return (
        tasks.withColumns(bin_cols)
        .groupBy(*bin_cols)
        .agg(
            F.count("*").alias("task_count"),
            F.count_if(exceeds_estimate()).alias("overrun_count"),
        )
        .withColumn("axis_max", F.lit(axis_max))
    )


def compute_whiskers(values: DataFrame, by: Sequence[str], count_col: str) -> DataFrame:
    """Compute box plot statistics from rows that contain a ``value`` and their group's quartiles."""
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    low_fence = q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    high_fence = q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    box_stats = values.groupBy(*by, *QUARTILES).agg(
        F.count(value).alias(count_col),
        F.least(F.min(F.when(value >= low_fence, value)), q1).alias("whisker_low"),
        F.greatest(F.max(F.when(value <= high_fence, value)), q3).alias("whisker_high"),
        F.count_if(~value.between(low_fence, high_fence)).alias("outlier_count"),
    )
    return box_stats.select(
        *by, count_col, *QUARTILES, "whisker_low", "whisker_high", "outlier_count"
    )


def compute_box_stats(tasks: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute a column's exact quartiles, whiskers and outlier count for groups of any size."""
    values = tasks.select(*by, F.col(column).alias("value"))
    return compute_whiskers(
        SkewedJoinLookup(compute_exact_quantiles(values, by, QUARTILES), by).attach_to(
            values
        ),
        by,
        "task_count",
    )


def find_outliers(tasks: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return the rows outside their group's whiskers, with added ``side`` and ``minutes_beyond`` columns."""
    value = F.col(column)
    low = F.col("whisker_low")
    high = F.col("whisker_high")
    bounds = SkewedJoinLookup(
        compute_box_stats(tasks, by, column).select(*by, low, high), by
    )
    return (
        bounds.attach_to(tasks)
        .filter(~value.between(low, high))
        .select(
            *map(quoted_column, tasks.columns),
            F.when(value < low, "low").otherwise("high").alias("side"),
            F.greatest(low - value, value - high).alias("minutes_beyond"),
        )
    )


def approx_quartiles(tasks: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute a column's exact minimum and maximum and approximate quartiles per group, in one pass."""
    quartiles = F.percentile_approx(column, list(QUARTILES.values()), QUARTILE_ACCURACY)
    return tasks.groupBy(*by).agg(
        F.count("*").alias("task_count"),
        F.min(column).alias("min_minutes"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max(column).alias("max_minutes"),
    )
