"""Prepare the task history: cleaned tasks with derived features, the input to all downstream processing."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from taskloom.functions.columns import quoted_column
from taskloom.operators.cleaning import (
    normalize_headers,
    impute_missing_values,
    deduplicate_and_parse_history,
)
from taskloom.operators.features import DERIVED_FEATURES, derive_features
from taskloom.schema import MINUTE_COLUMNS, ROW_KEY


class History(NamedTuple):
    """Prepared tasks and the medians used to impute their missing numeric values."""

    tasks: DataFrame
    medians: dict[str, float]


def _required_raw_columns(columns: Sequence[str]) -> list[str]:
    """Return the raw columns needed to compute ``columns``. Imputing the delay flag also needs the minute columns."""
    inputs = [
        source
        for name in columns
        for source in (
            DERIVED_FEATURES[name].inputs if name in DERIVED_FEATURES else (name,)
        )
    ]
    if "delay_flag" in inputs:
        inputs += MINUTE_COLUMNS
    return list(dict.fromkeys(inputs))


def prepare_history(raw_df: DataFrame, columns: Sequence[str] | None = None) -> History:
    """Clean an export and derive its features.

    Passing ``columns`` changes no values, but prunes what is shuffled, parsed and materialized to the required columns.
    """
    if columns is None:
        parsed_df, medians = deduplicate_and_parse_history(raw_df)
        return History(
            derive_features(impute_missing_values(parsed_df, medians)), medians
        )
    parsed_df, medians = deduplicate_and_parse_history(
        raw_df, _required_raw_columns(columns)
    )
    tasks = derive_features(
        impute_missing_values(parsed_df, medians),
        [name for name in columns if name in DERIVED_FEATURES],
    )
    return History(tasks.select(*map(quoted_column, columns)), medians)


def prepare_keyed_history(raw_df: DataFrame) -> History:
    """Prepare all columns of an export and keep ``ROW_KEY``, which is used to split rows for training."""
    parsed_df, medians = deduplicate_and_parse_history(
        raw_df, [*normalize_headers(raw_df.columns), ROW_KEY]
    )
    return History(derive_features(impute_missing_values(parsed_df, medians)), medians)
