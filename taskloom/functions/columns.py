"""Helpers for quoting, aliasing and reshaping columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(**values: object) -> list[Column]:
    """Alias each column or literal to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [
        (value if isinstance(value, Column) else F.lit(value)).alias(name)
        for name, value in values.items()
    ]


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Explode each input row into ``rows``, each of which maps output names to columns or literals."""
    return F.inline(F.array(*(F.struct(*alias_columns(**row)) for row in rows)))


def translate(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is not found."""
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(lookup_map, key) if mapping else F.lit(None)
