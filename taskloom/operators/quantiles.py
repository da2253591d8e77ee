"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one aggregation buffer. For large groups, values
are instead counted in narrow, ordered bins (*blocks*). The counts identify the block containing a target position,
and only that block's distinct values are sorted. The input is scanned twice and never shuffled in full.
"""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.columns import alias_columns
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.operators.ordering import running_total, with_block_offsets
from taskloom.sources.workspace import materialize, is_input_within_size

# ``percentile`` is safe for groups up to this row count, and for any input up to this file size.
LARGE_GROUP_ROWS = 100_000
PERCENTILE_BYTES = 16 * 1024**2


def magnitude_block(value: Column, resolution: int = 16_384) -> Column:
    """Map a value to a non-decreasing, log-scale block number. Each block has a relative width of 1/``resolution``."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)


def contains_any_position(positions: Iterable[Column]) -> Column:
    """Return whether a block from ``with_block_offsets`` contains any of the zero-based ``positions``."""
    first = F.col("earlier")
    last = first + F.col("size") - 1
    return reduce(
        operator.or_, (position.between(first, last) for position in positions)
    )


def select_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    positions: Mapping[str, Column],
    block: Callable[[Column], Column] = magnitude_block,
) -> DataFrame:
    """Select each group's non-null ``value`` entries at the given positions in ascending order.

    ``positions`` maps output columns to zero-based positions, which may reference the column ``total``,
    the group's value count. ``block`` must be monotonically non-decreasing and produce narrow blocks.
    """
    binned = df.dropna(subset="value").withColumn("block", block(F.col("value")))
    blocks = with_block_offsets(
        binned.groupBy(*keys, "block").agg(F.count("*").alias("size")), keys
    )
    target_blocks = SkewedJoinLookup(
        blocks.filter(contains_any_position(positions.values())), [*keys, "block"]
    )
    value_counts = (
        target_blocks.attach_to(binned)
        .groupBy(*keys, F.col("earlier").alias("start"), "total", "value")
        .count()
    )
    cumulative_counts = running_total(
        materialize(value_counts), [*keys, "start"], ["value"], F.col("count"), "so_far"
    )
    max_rank = F.col("start") + F.col("so_far")
    order_stats = {
        name: F.min(F.when(max_rank > position, F.col("value")))
        for name, position in positions.items()
    }
    return cumulative_counts.groupBy(*keys, "total").agg(*alias_columns(**order_stats))


def _quantiles_in_one_buffer(
    df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    grouped = df.groupBy(*keys).agg(
        F.percentile("value", list(probabilities.values())).alias("quantiles")
    )
    return grouped.select(
        *keys,
        *(
            F.get("quantiles", index).alias(name)
            for index, name in enumerate(probabilities)
        ),
    )


def _quantiles_by_blocks(
    df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    positions, quantiles = {}, {}
    for name, probability in probabilities.items():
        position = probability * (F.col("total") - 1)
        positions |= {
            f"{name}_below": F.floor(position),
            f"{name}_above": F.ceil(position),
        }
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        weight = position % 1
        quantiles[name] = F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )
    return select_order_statistics(df, keys, positions).select(
        *keys, *alias_columns(**quantiles)
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value`` per group, one column per key of ``probabilities``.

    Groups with only nulls are omitted. Large groups use block counts; all others use ``percentile``.
    """
    non_null_df = df.dropna(subset="value")
    if is_input_within_size(non_null_df, PERCENTILE_BYTES):
        return _quantiles_in_one_buffer(non_null_df, keys, probabilities)
    large_groups = SkewedJoinLookup(
        non_null_df.groupBy(*keys).count().filter(F.col("count") > LARGE_GROUP_ROWS),
        keys,
    )
    flagged = large_groups.attach_to(non_null_df, "left")
    small_group_quantiles = _quantiles_in_one_buffer(
        flagged.filter(F.isnull("count")), keys, probabilities
    )
    return small_group_quantiles.union(
        _quantiles_by_blocks(
            flagged.filter(F.isnotnull("count")).drop("count"), keys, probabilities
        )
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each numeric column's non-null values, or 0 if there are none.

    One pass of block counts is enough when each middle block has a single distinct value, as with minutes and cents.
    """
    if is_input_within_size(df, PERCENTILE_BYTES):
        (medians,) = df.agg(*map(F.median, columns)).collect()
        return {column: median or 0.0 for column, median in zip(columns, medians)}
    values = df.select(F.posexplode(F.array(*columns)).alias("slot", "value")).dropna()
    blocks = values.groupBy("slot", magnitude_block(F.col("value")).alias("block")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    midpoint = (F.col("total") - 1) / 2
    middle_blocks = with_block_offsets(blocks, ["slot"]).filter(
        contains_any_position([F.floor(midpoint), F.ceil(midpoint)])
    )
    medians_by_index = dict(
        middle_blocks.groupBy("slot")
        .agg(F.when(F.every(F.col("low") == F.col("high")), F.avg("low")))
        .collect()
    )
    if unresolved_indices := [
        index for index, median in medians_by_index.items() if median is None
    ]:
        unresolved_values = values.filter(F.col("slot").isin(unresolved_indices))
        medians_by_index.update(
            _quantiles_by_blocks(unresolved_values, ["slot"], {"median": 0.5}).collect()
        )
    return {
        column: medians_by_index.get(index, 0.0) for index, column in enumerate(columns)
    }
