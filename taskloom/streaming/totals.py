"""Incremental per-group counts and sums that support adding and retracting rows.

With doubles, every retraction would leave rounding error, and one mistyped huge value would permanently
corrupt a group's sum. Values are therefore summed as decimals. The rare values too large for that go
into a separate overflow sum, which is reset when the last of them is retracted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_DECIMAL_MAGNITUDE = 1e15


@dataclass(frozen=True)
class TotalsSpec:
    """Defines an incremental aggregation of ``measures`` grouped by ``keys``."""

    keys: Sequence[str]
    measures: Sequence[str]

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        return df.select(*self.keys, *self.measures, F.lit(sign).alias("task_count"))

    def _contributions(self, signed_df: DataFrame) -> DataFrame:
        sign, delta_cols = F.col("task_count"), []
        for measure in self.measures:
            value = sign * F.col(measure).cast("double")
            is_overflow = F.abs(measure) >= _MAX_DECIMAL_MAGNITUDE
            delta_cols += [
                F.when(is_overflow, 0)
                .otherwise(value)
                .cast("decimal(28, 12)")
                .alias(f"{measure}_exact"),
                F.when(is_overflow, value).otherwise(0).alias(f"{measure}_huge"),
                F.when(is_overflow, sign).otherwise(0).alias(f"{measure}_huge_count"),
            ]
        return signed_df.select(*self.keys, sign, *delta_cols)

    def _add_up(self, contributions_df: DataFrame) -> DataFrame:
        sums = {
            column: F.sum(column)
            for column in contributions_df.columns
            if column not in self.keys
        }
        for measure in self.measures:
            sums[f"{measure}_huge"] = F.when(
                sums[f"{measure}_huge_count"] > 0, sums[f"{measure}_huge"]
            ).otherwise(0)
        return contributions_df.groupBy(*self.keys).agg(
            *(total.alias(column) for column, total in sums.items())
        )

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate a DataFrame into per-group totals."""
        return self._add_up(self._contributions(self._signed(df, 1)))

    def updated(
        self, totals_df: DataFrame, added: DataFrame, withdrawn: DataFrame
    ) -> DataFrame:
        """Apply added and retracted rows to existing totals. A group left empty has ``task_count`` 0."""
        deltas_df = self._contributions(
            self._signed(added, 1).union(self._signed(withdrawn, -1))
        )
        return self._add_up(deltas_df.union(totals_df.select(deltas_df.columns)))

    def with_sums(self, totals_df: DataFrame) -> DataFrame:
        """Add each measure's sum as a double column named after the measure."""
        return totals_df.withColumns(
            {
                name: F.col(f"{name}_exact") + F.col(f"{name}_huge")
                for name in self.measures
            }
        )
