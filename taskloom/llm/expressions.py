"""Column expression helpers for per-row array processing, built from native Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    A plain column is not enough: the optimizer may inline it into a lambda, where it is re-evaluated per element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that downstream filters and projections do not recompute it."""
    return F.explode(F.array(value))


def _prefix_sums_from(initial: Column, values: Column) -> Column:
    return F.aggregate(
        values,
        F.array(initial),
        lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
    )


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an array column.

    ``array_append`` copies the array, so sums are computed in small blocks, each offset by the preceding blocks' total.
    """
    zero = F.lit(0).cast("long")

    def split_into_blocks(arr: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(arr), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(starts, lambda start: F.slice(arr, start, _SCAN_BLOCK_SIZE))

    def compute_prefix_sums(blocks: Column) -> Column:
        def scan_blocks(offsets: Column) -> Column:
            return F.transform(
                blocks,
                lambda block, i: F.slice(
                    _prefix_sums_from(offsets[i], block), 2, _SCAN_BLOCK_SIZE
                ),
            )

        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, zero, lambda acc, x: acc + x)
        )
        return F.flatten(let(_prefix_sums_from(zero, block_totals), scan_blocks))

    return let(let(values, split_into_blocks), compute_prefix_sums)
