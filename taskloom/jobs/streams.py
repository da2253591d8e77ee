"""Streaming jobs that process all available input and return the persisted result.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and processes only new files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from taskloom.jobs.inputs import (
    load_current_scorecard,
    load_prepared_history,
    load_prepared_tasks,
)
from taskloom.jobs.learning import TRAINING_COLUMNS
from taskloom.operators.cleaning import clean_new_records
from taskloom.operators.history import History
from taskloom.plans import backlog, workforce
from taskloom.prediction.models import DelayModel
from taskloom.prediction.training import LOGISTIC, fit_models
from taskloom.schema import NUMERIC_COLUMNS
from taskloom.sources.tables import create_small_table, stream_table
from taskloom.sources.workspace import resolve_output_dir, write_if_incomplete
from taskloom.streaming import feed, intake
from taskloom.streaming.dispatch import Dispatcher
from taskloom.streaming.monitor import ModelMonitor
from taskloom.streaming.sinks import catch_up


@dataclass
class _StreamBaseline:
    """Historical data that initializes a streaming job: medians and the prepared ``columns`` (``None`` for all).

    Only the first run reads the task log. It persists the medians so that later runs impute the same values.
    """

    spark: SparkSession
    data_dir: str
    folder: str
    columns: Sequence[str] | None = ()

    @cached_property
    def _history(self) -> History:
        required_columns = (
            None
            if self.columns is None
            else list(dict.fromkeys([*self.columns, *NUMERIC_COLUMNS]))
        )
        return load_prepared_history(self.spark, self.data_dir, required_columns)

    def tasks(self) -> DataFrame:
        """Return the prepared historical tasks."""
        return self._history.tasks

    def medians(self) -> dict[str, float]:
        """Return the medians persisted by the job's first run."""

        def build_medians_df() -> DataFrame:
            return create_small_table(
                self.spark, self._history.medians.items(), "name STRING, median DOUBLE"
            )

        return dict(
            write_if_incomplete(
                self.spark, f"{self.folder}/medians", build_medians_df
            ).collect()
        )

    def cleaned_feed(self) -> DataFrame:
        """Return the cleaned stream of completed-task messages, imputed with the persisted medians."""
        return clean_new_records(
            stream_table(self.spark, self.data_dir, "task_feed"), self.medians()
        )


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming requests with the current scorecard and append each prediction exactly once."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_score_requests")
    requests = stream_table(spark, data_dir, "score_requests")
    scoring = intake.build_request_scoring(
        requests, load_current_scorecard(spark, data_dir), job_dir
    )
    catch_up(scoring.writer())
    return scoring.read("predictions")


def stream_classify_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score incoming requests with a trained model and append each prediction exactly once.

    Uses the model saved at ``model_path``. If no path is given, the first run trains and saves a
    logistic regression model on the task history, and later runs reuse it.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_classify_requests")
    default_model_path = f"{job_dir}/delay_model"
    if model_path is None and not DelayModel.is_saved(spark, default_model_path):
        (trained_model,) = fit_models(
            load_prepared_tasks(spark, data_dir, *TRAINING_COLUMNS), [LOGISTIC]
        )
        trained_model.save(spark, default_model_path)
    model = DelayModel.load(spark, model_path or default_model_path)
    scoring = intake.build_request_scoring(
        stream_table(spark, data_dir, "score_requests"), model, job_dir
    )
    catch_up(scoring.writer())
    return scoring.read("predictions")


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV exports as they are uploaded and record each file's load results in a ledger."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_ingest_files")
    ingestion = intake.build_upload_ingestion(
        stream_table(spark, data_dir, "task_files"), job_dir
    )
    catch_up(ingestion.writer())
    ledger = ingestion.read("ledger")
    return ledger.select(
        "file_id", "site_id", "status", "loaded_rows", "quarantined_rows", "loaded_cost"
    )


def stream_prepare_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean completed-task messages using historical medians, derive features and append each exactly once."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_prepare_feed")
    baseline = _StreamBaseline(spark, data_dir, job_dir)
    prepared = intake.PreparedMessages(baseline.cleaned_feed(), job_dir)
    catch_up(prepared.writer())
    return prepared.read()


def merge_task_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new tasks and corrections from the feed into the cleaned task table."""
    job_dir = resolve_output_dir(spark, output_dir, "merge_task_feed")
    baseline = _StreamBaseline(spark, data_dir, job_dir, columns=None)
    tasks = feed.CurrentTasks(baseline.cleaned_feed(), job_dir)
    tasks.start_from(baseline.tasks)
    catch_up(tasks.writer())
    return tasks.read()


def stream_department_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily department summary from completed tasks and their corrections."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_department_daily")
    baseline = _StreamBaseline(spark, data_dir, job_dir)
    daily_summary = feed.DailyDepartments(baseline.cleaned_feed(), job_dir)
    catch_up(daily_summary.writer())
    return daily_summary.read()


def stream_employee_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the employee profiles used for planning from completed tasks and their corrections."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_employee_history")
    baseline = _StreamBaseline(
        spark, data_dir, job_dir, feed.EmployeeProfiles.HISTORY_COLUMNS
    )
    profiles = feed.EmployeeProfiles(baseline.cleaned_feed(), job_dir)
    profiles.start_from(baseline.tasks)
    catch_up(profiles.writer())
    return profiles.read()


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the current scorecard's predictions against actual outcomes over a seven-day sliding window."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_model_monitor")
    baseline = _StreamBaseline(spark, data_dir, job_dir)
    monitor = ModelMonitor(
        baseline.cleaned_feed(), load_current_scorecard(spark, data_dir), job_dir
    )
    catch_up(monitor.writer())
    return monitor.read()


def stream_assign_tasks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each incoming open task to an employee at its site, tracking workloads across micro-batches."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_assign_tasks")
    baseline = _StreamBaseline(
        spark, data_dir, job_dir, workforce.PROFILE_INPUT_COLUMNS
    )
    employees = write_if_incomplete(
        spark,
        f"{job_dir}/workforce",
        lambda: workforce.build_site_workforce(baseline.tasks()),
    )
    tasks = backlog.prepare_open_tasks(
        stream_table(spark, data_dir, "open_tasks"),
        baseline.medians()["estimated_time_minutes"],
    )
    dispatcher = Dispatcher(
        tasks, employees, load_current_scorecard(spark, data_dir), job_dir
    )
    catch_up(dispatcher.writer())
    return dispatcher.read()
