"""Jobs that load, validate and clean task records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from taskloom.functions.parsing import TimeLayout
from taskloom.jobs.inputs import (
    STORED_HISTORY,
    load_prepared_tasks,
    score_requests,
    task_log,
)
from taskloom.operators import cleaning, quality, time_layouts
from taskloom.schema import CATEGORY_COLUMNS, NUMERIC_COLUMNS, TIME_COLUMNS
from taskloom.sources import uploads
from taskloom.sources.csv_files import write_csv, write_reports
from taskloom.sources.stored_history import store_history
from taskloom.sources.tables import read_table, table_path
from taskloom.sources.workspace import (
    with_scratch_scope,
    materialize,
    resolve_output_dir,
    write_table,
)

# Timestamp layouts that sites are known to use in addition to the two standard ones.
EXTRA_TIME_LAYOUTS = (
    TimeLayout.of("day_first", "dd/MM/yyyy HH:mm"),
    TimeLayout.of("zoned", "yyyy-MM-ddTHH:mm:ssXXX"),
)


def validate_task_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header against the task schema and report the reason for any rejection."""
    ledger = uploads.build_upload_ledger(
        uploads.parse_uploads(read_table(spark, data_dir, "task_files"))
    )
    return ledger.select(
        "file_id",
        "status",
        "missing_columns",
        "extra_columns",
        "record_count",
        "overlong_count",
    )


@with_scratch_scope
def ingest_task_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploads with differing headers into one raw task table.

    Writes ``raw_tasks`` (including the values of extra columns), ``rejected_files`` and ``overlong_records``.
    """
    output_path = resolve_output_dir(spark, output_dir, "ingest_task_files")
    records = materialize(
        uploads.parse_uploads(read_table(spark, data_dir, "task_files"))
    )
    tables = {
        "raw_tasks": uploads.extract_task_rows(records),
        "rejected_files": uploads.rejected_files(records),
        "overlong_records": uploads.overlong_records(records),
    }
    return write_reports(output_path, tables, write_table)["raw_tasks"].drop(
        "extra_values"
    )


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the model's features from JSON scoring requests and flag invalid requests."""
    return score_requests(spark, data_dir).drop("requested_at", "payload")


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the task log and count the occurrences of each row."""
    return cleaning.distinct_records(task_log(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the distinct rows with a non-null id, estimate and actual time, for analysis without imputation."""
    return cleaning.filter_complete_records(
        drop_duplicate_rows(spark, data_dir).drop("copies")
    )


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed, missing and unparseable values in each numeric column per site."""
    return quality.numeric_quality(task_log(spark, data_dir))


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact medians used to impute missing numeric values, and their effect on each column."""
    return quality.median_fills(
        *cleaning.deduplicate_and_parse_history(
            task_log(spark, data_dir), NUMERIC_COLUMNS
        )
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the imputation medians in a single pass, without materializing intermediate data."""
    return quality.sketched_medians(
        cleaning.distinct_records(task_log(spark, data_dir), NUMERIC_COLUMNS)
    )


def fill_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing ids and categories that cleaning replaces with "Unknown"."""
    return quality.category_fills(
        cleaning.distinct_records(task_log(spark, data_dir), CATEGORY_COLUMNS)
    )


def normalize_delay_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw delay flag value to delayed, on time or unknown, and count its occurrences."""
    return quality.flag_spellings(task_log(spark, data_dir))


def backfill_delay_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delay labels derived from actual vs. estimated minutes, and the stated labels that contradict the minutes."""
    columns = (
        "department",
        "delay_flag",
        "estimated_time_minutes",
        "actual_time_minutes",
    )
    return quality.flag_sources(
        *cleaning.deduplicate_and_parse_history(task_log(spark, data_dir), columns)
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw row's start and end time, setting unparseable values to null."""
    records = cleaning.normalize_columns(task_log(spark, data_dir))
    return cleaning.parse_times(records.select("site_id", "task_id", *TIME_COLUMNS))


@with_scratch_scope
def parse_custom_time_layouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layouts: Sequence[TimeLayout] = EXTRA_TIME_LAYOUTS,
) -> DataFrame:
    """Parse timestamps with additional layouts, and report layout usage and unparseable values per site.

    Writes ``prepared_tasks`` (with the parsed timestamps), ``unreadable_times`` and ``layout_usage``.
    """
    parsed = materialize(
        time_layouts.parse_time_columns(task_log(spark, data_dir), layouts)
    )
    tables = {
        "layout_usage": time_layouts.summarize_layout_usage(parsed),
        "unreadable_times": time_layouts.count_unparseable_times(parsed),
        "prepared_tasks": time_layouts.prepare_with_parsed_times(parsed),
    }
    output_path = resolve_output_dir(spark, output_dir, "parse_custom_time_layouts")
    return write_reports(output_path, tables, write_table)["layout_usage"]


def clean_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw task log into a typed, deduplicated table with missing values imputed."""
    return cleaning.clean_history(task_log(spark, data_dir))


def repeated_task_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the task ids that cannot be planned because they are missing or have conflicting records."""
    columns = (
        "site_id",
        "task_id",
        "assigned_employee_id",
        "actual_time_minutes",
        "delay_flag",
    )
    return quality.ambiguous_task_ids(load_prepared_tasks(spark, data_dir, *columns))


@with_scratch_scope
def prepare_tasks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the task log, add the derived features and write the result as CSV to ``prepared_tasks``."""
    output_path = resolve_output_dir(spark, output_dir, "prepare_tasks")
    return write_csv(
        load_prepared_tasks(spark, data_dir), f"{output_path}/prepared_tasks"
    )


def store_prepared_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a prepared copy of the task log in ``data_dir``, which later jobs reuse until the log changes."""
    return store_history(
        spark, table_path(data_dir, "task_log"), f"{data_dir}/{STORED_HISTORY}"
    )
