"""Delay, duration, calendar, efficiency and cost features derived from cleaned tasks."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.calendar import day_name, minutes_between
from taskloom.schema import LABEL, MINUTE_COLUMNS, TIME_COLUMNS


class DerivedFeature(NamedTuple):
    """A feature definition: its cleaned input columns and the function that computes it from them."""

    inputs: tuple[str, ...]
    compute: Callable[..., Column]


def _overrun(estimated: Column, actual: Column) -> Column:
    return actual - estimated


def _positive_overrun(estimated: Column, actual: Column) -> Column:
    return F.when(actual < estimated, 0.0).otherwise(actual - estimated)


def _label(flag: Column) -> Column:
    return F.when(flag > 0, 1).otherwise(0)


def _duration(start: Column, end: Column) -> Column:
    return F.when(end >= start, minutes_between(start, end))


_START_TIME_COLUMNS = ("task_start_time",)

DERIVED_FEATURES = {
    "calculated_delay_minutes": DerivedFeature(MINUTE_COLUMNS, _overrun),
    LABEL: DerivedFeature(("delay_flag",), _label),
    "task_duration_from_timestamps": DerivedFeature(TIME_COLUMNS, _duration),
    "start_hour": DerivedFeature(_START_TIME_COLUMNS, F.hour),
    "start_dayofweek": DerivedFeature(_START_TIME_COLUMNS, F.weekday),
    "start_day_name": DerivedFeature(_START_TIME_COLUMNS, day_name),
    "task_efficiency": DerivedFeature(MINUTE_COLUMNS, F.try_divide),
    "cost_per_minute": DerivedFeature(
        ("cost_per_task", "actual_time_minutes"), F.try_divide
    ),
    "positive_delay_minutes": DerivedFeature(MINUTE_COLUMNS, _positive_overrun),
}


def derive_features(
    tasks: DataFrame, names: Iterable[str] = tuple(DERIVED_FEATURES)
) -> DataFrame:
    """Add the named features (default: all nine) to a batch or streaming DataFrame of cleaned tasks."""
    features = {
        name: DERIVED_FEATURES[name].compute(*map(F.col, DERIVED_FEATURES[name].inputs))
        for name in names
    }
    return tasks.withColumns(features) if features else tasks
