"""Running totals, row numbers and top-N rows for groups of any size.

A window function sorts each group in a single task. These operators give the same results without that bottleneck.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from taskloom.sources.workspace import materialize, is_input_within_size

# Inputs up to this file size are small enough to sort in a single task.
WINDOW_BYTES = 1024**2

SortOrder = Sequence[Column | str]


def _cumulative_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_block_offsets(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each block's offset within its group (``earlier``) and the group's ``total`` size.

    Expects ``block`` and ``size`` columns and only a few rows per group.
    """
    running_window = _cumulative_window(keys, ["block"])
    size_sum = F.sum("size")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return blocks.withColumns(
        {
            "earlier": size_sum.over(running_window) - F.col("size"),
            "total": size_sum.over(group_window),
        }
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` per group in ``order_by`` order, including the current row.

    The rows are range-partitioned evenly and materialized to fix the partition boundaries. Each *run*
    (a group's rows in one partition) is summed with a window, then offset by the group's preceding runs.
    """
    if is_input_within_size(df, WINDOW_BYTES):
        return df.withColumn(
            output_col, F.sum(amount).over(_cumulative_window(keys, order_by))
        )
    run_key = F.struct(*keys, F.spark_partition_id().alias("block"))
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn("_run", run_key)
    )
    run_totals = (
        partitioned.groupBy("_run")
        .agg(F.sum(amount).alias("size"))
        .select("*", "_run.*")
    )
    offsets = with_block_offsets(run_totals, keys).select(
        "_run", F.col("earlier").alias("_offset")
    )
    cumulative_sum = F.col("_offset") + F.sum(amount).over(
        _cumulative_window(["_run"], order_by)
    )
    return (
        partitioned.join(offsets, "_run")
        .withColumn(output_col, cumulative_sum)
        .drop("_run", "_offset")
    )


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties."""
    return running_total(df, keys, order_by, F.lit(1), output_col)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark limits every partition to ``n`` rows per group before the shuffle, so a large group does
    not end up in one task. This applies up to ``spark.sql.optimizer.windowGroupLimitThreshold`` rows;
    larger values of ``n`` fall back to ``rank_rows``.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rank_rows(df, keys, order_by)
    else:
        ranked = df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    return ranked.filter(F.col("position") <= n)
