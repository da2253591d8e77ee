"""Clean raw task exports: parse types, deduplicate rows and impute missing values.

The conversion and imputation steps skip absent columns, so they also work on narrow projections.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.columns import quoted_column
from taskloom.functions.parsing import (
    null_if_missing,
    parse_delay_flag,
    parse_number,
    parse_time,
)
from taskloom.operators.quantiles import column_medians
from taskloom.schema import (
    CATEGORY_COLUMNS,
    NUMERIC_COLUMNS,
    ROW_KEY,
    TASK_COLUMNS,
    TIME_COLUMNS,
    UNKNOWN,
)
from taskloom.sources.workspace import materialize_in_buckets


@cache
def _cached_conversion(converter: Callable[[Column], Column], name: str) -> Column:
    """Apply ``converter`` to a column. Cached because expressions are immutable and take many JVM calls to build."""
    return converter(quoted_column(name))


def _convert_columns(
    df: DataFrame, names: Iterable[str], converter: Callable[[Column], Column]
) -> DataFrame:
    conversions = {
        name: _cached_conversion(converter, name)
        for name in names
        if name in df.columns
    }
    return df.withColumns(conversions) if conversions else df


def normalize_headers(headers: Sequence[str]) -> list[str]:
    """Map headers to task column names, ignoring case and surrounding whitespace and treating spaces as underscores.

    Other headers are only trimmed. Raises ``ValueError`` listing all missing or duplicate columns.
    """
    variants = [
        (header.strip(), header.strip().lower().replace(" ", "_")) for header in headers
    ]
    names = [
        normalized if normalized in TASK_COLUMNS else trimmed
        for trimmed, normalized in variants
    ]
    if missing := [column for column in TASK_COLUMNS if column not in names]:
        raise ValueError(f"Required task columns are missing: {', '.join(missing)}")
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"Several headers name the same column: {', '.join(duplicates)}"
        )
    return names


def normalize_columns(raw_df: DataFrame) -> DataFrame:
    """Rename the task columns to their canonical names and cast them to string, as in a raw export."""
    names = normalize_headers(raw_df.columns)
    renamed = raw_df if names == raw_df.columns else raw_df.toDF(*names)
    non_string_cols = [
        name
        for name, dtype in renamed.dtypes
        if name in TASK_COLUMNS and dtype != "string"
    ]
    return (
        renamed.withColumns(
            {name: F.col(name).cast("string") for name in non_string_cols}
        )
        if non_string_cols
        else renamed
    )


def nullify_missing_markers(raw_df: DataFrame) -> DataFrame:
    """Replace missing-value markers such as ``N/A`` with null in every string column."""
    return _convert_columns(
        raw_df,
        [name for name, dtype in raw_df.dtypes if dtype == "string"],
        null_if_missing,
    )


def parse_numbers(tasks: DataFrame) -> DataFrame:
    """Parse the minutes, workload and cost columns; invalid values become null."""
    return _convert_columns(tasks, NUMERIC_COLUMNS, parse_number)


def parse_times(tasks: DataFrame) -> DataFrame:
    """Parse the start and end timestamps; invalid values become null."""
    return _convert_columns(tasks, TIME_COLUMNS, parse_time)


def parse_flags(tasks: DataFrame) -> DataFrame:
    """Parse the delay flag to 0 or 1; unrecognized values become null."""
    return _convert_columns(tasks, ["delay_flag"], parse_delay_flag)


def exceeds_estimate() -> Column:
    """Return whether a task took longer than its estimate."""
    return F.col("actual_time_minutes") > F.col("estimated_time_minutes")


def impute_missing_values(
    parsed_df: DataFrame, medians: Mapping[str, float]
) -> DataFrame:
    """Impute numbers with their medians, ids and categories with "Unknown", and delay flags from the imputed minutes.

    An existing flag is kept even if it contradicts the minutes. Timestamps may remain null.
    """
    defaults = {**medians, **dict.fromkeys(CATEGORY_COLUMNS, UNKNOWN)}
    fill_values = {
        name: default for name, default in defaults.items() if name in parsed_df.columns
    }
    imputed = parsed_df.fillna(fill_values) if fill_values else parsed_df
    if "delay_flag" not in parsed_df.columns:
        return imputed
    return imputed.withColumn(
        "delay_flag", F.coalesce("delay_flag", exceeds_estimate().cast("double"))
    )


@cache
def _record_hashes(dtypes: tuple[tuple[str, str], ...]) -> dict[str, Column]:
    """Build two 64-bit hashes of a record with parsed numeric columns and their raw strings in ``_texts``.

    ``xxhash64`` skips nulls, so rows with the same values in different columns would collide.
    Every null is therefore hashed as a placeholder.
    """
    hash_inputs, empty_string = [], F.lit("")
    for name, dtype in dtypes:
        value = quoted_column(name)
        if name in NUMERIC_COLUMNS:
            hash_inputs += [
                value,
                F.when(value.isNull(), F.coalesce(f"_texts.{name}", empty_string)),
            ]
        elif dtype in ("string", "int", "bigint"):
            # Hash integers as strings so that a record gets the same key whether it is read from a table or from CSV.
            hash_inputs.append(F.coalesce(value.cast("string"), empty_string))
        elif dtype.startswith(("array", "map", "struct")):
            hash_inputs.append(F.coalesce(F.to_json(value), empty_string))
        else:
            hash_inputs += [value, value.isNull()]
    return {
        ROW_KEY: F.xxhash64(F.lit(1), *hash_inputs),
        "_row_check": F.xxhash64(F.lit(2), *hash_inputs),
    }


def distinct_records(
    raw_df: DataFrame, columns: Sequence[str] | None = None, count_col: str = "copies"
) -> DataFrame:
    """Deduplicate raw records, parsing numeric columns and adding each record's occurrence count as ``count_col``.

    Records are compared on all columns: parseable numbers by value, the rest as strings.
    Only ``columns`` (default: all; may include ``ROW_KEY``) are shuffled. A 128-bit hash of the full
    record replaces the others, so a narrow report never shuffles long free-text fields. Duplicates
    are aggregated map-side, so even a record that makes up a third of the table causes no skew.
    """
    records = normalize_columns(raw_df)
    parsed = parse_numbers(
        nullify_missing_markers(records).withColumn(
            "_texts", F.struct(*NUMERIC_COLUMNS)
        )
    )
    hashes = _record_hashes(tuple(records.dtypes))
    output_cols = records.columns if columns is None else columns
    temp_cols = [name for name in hashes if name not in output_cols]
    grouped = parsed.withColumns(hashes).groupBy(
        *map(quoted_column, output_cols), *temp_cols
    )
    return grouped.agg(F.count("*").alias(count_col)).drop(*temp_cols)


def filter_complete_records(records: DataFrame) -> DataFrame:
    """Keep the records with a non-null task id, estimated time and actual time."""
    return records.dropna(
        subset=["task_id", "estimated_time_minutes", "actual_time_minutes"]
    )


def deduplicate_and_parse_history(
    raw_df: DataFrame, columns: Sequence[str] | None = None
) -> tuple[DataFrame, dict[str, float]]:
    """Return the deduplicated, parsed records (before imputation) and the medians of their numeric columns.

    Medians need a separate pass, so the records are materialized if they include numeric columns. The export
    is then parsed and shuffled only once, however often the result is reused.
    """

    def deduplicate_and_parse(records: DataFrame) -> DataFrame:
        return parse_flags(
            parse_times(distinct_records(records, columns, "_copies").drop("_copies"))
        )

    numeric_cols = [
        column for column in NUMERIC_COLUMNS if columns is None or column in columns
    ]
    if not numeric_cols:
        return deduplicate_and_parse(raw_df), {}
    bucket_keys = [
        _cached_conversion(null_if_missing, name) for name in ("task_id", "workflow_id")
    ]
    materialized = materialize_in_buckets(
        normalize_columns(raw_df), bucket_keys, deduplicate_and_parse
    )
    return materialized, column_medians(materialized, numeric_cols)


def clean_history(raw_df: DataFrame) -> DataFrame:
    """Clean a full export: deduplicate, parse and impute missing values. Extra columns pass through."""
    return impute_missing_values(*deduplicate_and_parse_history(raw_df))


def clean_new_records(raw_df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Clean new batch or streaming records row by row, imputing with the historical medians."""
    records = nullify_missing_markers(normalize_columns(raw_df))
    return impute_missing_values(
        parse_flags(parse_times(parse_numbers(records))), medians
    )
