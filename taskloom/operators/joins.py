"""Skew-aware joins of per-group aggregates back to their source rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.sources.workspace import materialize, is_input_within_size

# Maximum Parquet file size at which the entire lookup table is broadcast.
BROADCAST_BYTES = 8 * 1024**2
# For larger lookups, only this many hot keys are broadcast. Any other key has at most 1/HOT_KEYS of the rows.
HOT_KEYS = 2000
# If even the hot-key entries exceed this size, fall back to Spark's adaptive skew join.
HOT_KEY_BROADCAST_BYTES = 64 * 1024**2


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if is_input_within_size(materialized, HOT_KEY_BROADCAST_BYTES)
        else materialized
    )


class SkewedJoinLookup:
    """A materialized lookup table with unique keys, for joining to a large, skewed table. Null keys never match."""

    def __init__(self, table: DataFrame, keys: Sequence[str], is_stored: bool = False):
        self.keys = list(keys)
        self.table = table if is_stored else materialize(table)
        self._fits_broadcast = is_input_within_size(self.table, BROADCAST_BYTES)

    def attach_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup without shuffling all rows of a hot key to one task.

        If the lookup is too large to broadcast, rows with a hot or null key are still broadcast-joined
        to just the hot-key entries. Only the remaining rows are shuffled.
        """
        if self._fits_broadcast:
            return rows.join(F.broadcast(self.table), self.keys, how)
        key_counts = rows.groupBy(self.keys).agg(F.count("*").alias("_uses"))
        hot_keys = _broadcast_if_small(
            key_counts.orderBy(F.desc("_uses")).limit(HOT_KEYS)
        )
        hot_entries = _broadcast_if_small(
            self.table.join(hot_keys, self.keys, "left_semi")
        )
        flagged = rows.join(hot_keys, self.keys, "left")
        is_hot_or_null = reduce(
            operator.or_, map(F.isnull, self.keys), F.isnotnull("_uses")
        )
        hot_joined = flagged.filter(is_hot_or_null).join(hot_entries, self.keys, how)
        cold_joined = flagged.filter(~is_hot_or_null).join(self.table, self.keys, how)
        return hot_joined.unionByName(cold_joined).drop("_uses")
