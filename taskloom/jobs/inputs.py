"""Loaders for the inputs shared by most jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.operators.history import History, prepare_history
from taskloom.prediction.frame import DelayPredictor
from taskloom.prediction.models import DelayModel
from taskloom.prediction.scorecards import Scorecard, load_scorecards
from taskloom.schema import DEFAULT_SITE_ID
from taskloom.sources.csv_files import read_task_csv
from taskloom.sources.deliveries import deduplicate_deliveries
from taskloom.sources.requests import parse_requests
from taskloom.sources.stored_history import load_history
from taskloom.sources.tables import read_table, table_path
from taskloom.sources.workspace import glob_paths

# Name of the production scorecard.
CURRENT_SCORECARD = "current"
# Subdirectory of the data directory that optionally stores a prepared copy of the task log.
STORED_HISTORY = "prepared_history"


def _log_path(spark: SparkSession, data_dir: str) -> str:
    if str(data_dir).lower().endswith(".csv"):
        return str(data_dir)
    parquet_path = table_path(data_dir, "task_log")
    csv_path = f"{data_dir}/task_log.csv"
    return (
        csv_path
        if not glob_paths(spark, parquet_path) and glob_paths(spark, csv_path)
        else parquet_path
    )


def task_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw history from ``task_log.parquet`` or ``task_log.csv``. ``data_dir`` may also be a CSV file path."""
    if (path := _log_path(spark, data_dir)) == table_path(data_dir, "task_log"):
        return read_table(spark, data_dir, "task_log")
    csv_df = read_task_csv(spark, path)
    site_id = (
        F.col("site_id").try_cast("bigint")
        if "site_id" in map(str.lower, csv_df.columns)
        else F.lit(None)
    )
    return csv_df.withColumn(
        "site_id", F.coalesce(site_id, F.lit(DEFAULT_SITE_ID).cast("bigint"))
    )


def load_prepared_history(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> History:
    """Load the stored history if it is up to date, otherwise prepare the requested columns from the task log."""
    stored_history = load_history(
        spark, _log_path(spark, data_dir), f"{data_dir}/{STORED_HISTORY}", columns
    )
    return stored_history or prepare_history(task_log(spark, data_dir), columns)


def load_prepared_tasks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the given columns of the cleaned history and its derived features, or all columns if none are given."""
    return load_prepared_history(spark, data_dir, columns or None).tasks


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scoring requests, deduplicate them by ``request_id`` and parse features from their payloads."""
    return parse_requests(
        deduplicate_deliveries(
            read_table(spark, data_dir, "score_requests"), "request_id"
        )
    )


def stored_scorecards(spark: SparkSession, data_dir: str) -> dict[str, Scorecard]:
    """Load all manually defined scorecards, keyed by name."""
    return load_scorecards(read_table(spark, data_dir, "scorecards"))


def load_current_scorecard(spark: SparkSession, data_dir: str) -> Scorecard:
    """Load the production scorecard. If it has no terms, it scores every task as 0.5."""
    terms = read_table(spark, data_dir, "scorecards").filter(
        F.col("model_name") == CURRENT_SCORECARD
    )
    return load_scorecards(terms).get(CURRENT_SCORECARD, Scorecard(()))


def load_delay_predictor(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> DelayPredictor:
    """Load the model saved at ``model_path``, or the production scorecard if no path is given."""
    return (
        load_current_scorecard(spark, data_dir)
        if model_path is None
        else DelayModel.load(spark, model_path)
    )
