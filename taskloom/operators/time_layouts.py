"""Parse timestamps in ambiguous layouts, such as day-first and month-first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.columns import explode_rows, alias_columns
from taskloom.functions.parsing import STANDARD_LAYOUTS, TimeLayout, null_if_missing
from taskloom.operators.cleaning import clean_history, normalize_columns
from taskloom.operators.features import derive_features
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.schema import TIME_COLUMNS

MISSING, UNREADABLE = "missing", "unreadable"
_PARSED_COLUMNS = {column: f"{column}_parsed" for column in TIME_COLUMNS}
_LAYOUT_COLUMNS = {column: f"{column}_layout" for column in TIME_COLUMNS}


def parse_time_columns(
    raw: DataFrame, extra_layouts: Sequence[TimeLayout] = ()
) -> DataFrame:
    """Add ``<column>_parsed`` and ``<column>_layout`` to the raw records for both time columns.

    If several layouts can parse a value, use the one that parses the most values at that site. Ties go to the
    layout listed first, and the two standard layouts precede ``extra_layouts``.
    """
    layouts = (*STANDARD_LAYOUTS, *extra_layouts)
    records = normalize_columns(raw)
    parse_counts = F.array(
        *(
            sum(F.count(layout.parse(F.col(column))) for column in TIME_COLUMNS)
            for layout in layouts
        )
    )
    site_parse_counts = SkewedJoinLookup(
        records.groupBy("site_id").agg(parse_counts.alias("_votes")), ["site_id"]
    )

    def select_best_parse(text: Column) -> Column:
        candidates = (
            F.struct(
                *alias_columns(
                    votes=F.col("_votes")[index],
                    early=-index,
                    layout=layout.name,
                    time=layout.parse(text),
                )
            )
            for index, layout in enumerate(layouts)
        )
        return F.array_max(
            F.filter(
                F.array(*candidates), lambda candidate: candidate["time"].isNotNull()
            )
        )

    new_columns = {}
    for column in TIME_COLUMNS:
        best_parse = select_best_parse(F.col(column))
        is_missing = null_if_missing(F.col(column)).isNull()
        new_columns[_PARSED_COLUMNS[column]] = best_parse["time"]
        new_columns[_LAYOUT_COLUMNS[column]] = F.coalesce(
            best_parse["layout"], F.when(is_missing, MISSING).otherwise(UNREADABLE)
        )
    return (
        site_parse_counts.attach_to(records, "left")
        .withColumns(new_columns)
        .drop("_votes")
    )


def _unpivot_time_columns(parsed_records: DataFrame) -> DataFrame:
    values = (
        {
            "column_name": name,
            "text": F.col(name),
            "layout": F.col(_LAYOUT_COLUMNS[name]),
            "time": F.col(_PARSED_COLUMNS[name]),
        }
        for name in TIME_COLUMNS
    )
    return parsed_records.select("site_id", explode_rows(*values))


def summarize_layout_usage(parsed_records: DataFrame) -> DataFrame:
    """Return the value count and time range per site, column and layout from ``parse_time_columns`` output."""
    aggregates = alias_columns(
        value_count=F.count("*"), earliest=F.min("time"), latest=F.max("time")
    )
    return (
        _unpivot_time_columns(parsed_records)
        .groupBy("site_id", "column_name", "layout")
        .agg(*aggregates)
    )


def count_unparseable_times(parsed_records: DataFrame) -> DataFrame:
    """Count the occurrences of each string that no layout can parse, per site and column."""
    unparseable = _unpivot_time_columns(parsed_records).filter(
        F.col("layout") == UNREADABLE
    )
    return unparseable.groupBy("site_id", "column_name", "text").agg(
        F.count("*").alias("value_count")
    )


def prepare_with_parsed_times(parsed_records: DataFrame) -> DataFrame:
    """Clean the task records and derive features using the timestamps from ``parse_time_columns``."""
    cleaned = clean_history(parsed_records.drop(*_LAYOUT_COLUMNS.values()))
    parsed_times = {
        column: F.col(parsed_column)
        for column, parsed_column in _PARSED_COLUMNS.items()
    }
    return derive_features(
        cleaned.withColumns(parsed_times).drop(*_PARSED_COLUMNS.values())
    )
