"""Analysis jobs that report on task delays, cost and workload."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.functions.calendar import month_label
from taskloom.functions.columns import alias_columns
from taskloom.jobs.inputs import load_prepared_tasks
from taskloom.operators import distributions, quality, summaries
from taskloom.operators.correlation import correlations
from taskloom.operators.features import DERIVED_FEATURES
from taskloom.operators.history import prepare_history
from taskloom.parallel import map_concurrently, run_concurrently
from taskloom.schema import LABEL, NUMERIC_COLUMNS
from taskloom.sources import uploads
from taskloom.sources.csv_files import write_csv, write_reports
from taskloom.sources.tables import read_table
from taskloom.sources.workspace import (
    with_scratch_scope,
    materialize,
    resolve_output_dir,
    write_table,
)

MEASURES = (
    *NUMERIC_COLUMNS,
    "delay_flag",
    *(name for name in DERIVED_FEATURES if name != "start_day_name"),
)

# Maps each operations report name to the function that builds it from the prepared tasks.
OPERATIONS_REPORTS = {
    "correlation_matrix": partial(correlations, columns=MEASURES),
    "actual_time_box_stats": partial(
        distributions.compute_box_stats, by=["department"], column="actual_time_minutes"
    ),
    "duration_histogram": distributions.duration_bins,
    "estimate_actual_density": distributions.estimate_vs_actual_histogram,
    "column_profile": quality.null_profile,
    "kpis": summaries.headline_kpis,
    "dataset_summary": summaries.dataset_counts,
    "department_summary": summaries.summarize_departments,
    "delay_distribution": summaries.delay_class_distribution,
    "delay_rate_breakdown": summaries.rank_delay_rates,
    "delay_rate_by_workload": partial(summaries.delay_rates, by=["employee_workload"]),
    "estimated_vs_actual": summaries.mean_times,
    "top_workload_employees": summaries.top_employees_by_workload,
    "top_delayed_employees": summaries.top_employees_by_delays,
    "cost_by_department": summaries.rank_department_costs,
}


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tasks, workflows and employees in the cleaned history."""
    return summaries.dataset_counts(
        load_prepared_tasks(spark, data_dir, "workflow_id", "assigned_employee_id")
    )


def approx_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct workflow and employee counts per month and overall, avoiding another shuffle of their ids."""
    tasks = load_prepared_tasks(
        spark, data_dir, "task_start_time", "workflow_id", "assigned_employee_id"
    )
    return summaries.approx_monthly_counts(tasks)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prepared column's data type and null count, ranked by descending null count."""
    return quality.null_profile(load_prepared_tasks(spark, data_dir))


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of on-time and delayed tasks."""
    return summaries.delay_class_distribution(
        load_prepared_tasks(spark, data_dir, LABEL)
    )


def department_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's mean workload relative to the busiest department."""
    return summaries.utilization_by_department(
        load_prepared_tasks(spark, data_dir, "department", "employee_workload")
    )


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay rate, task duration and cost by department."""
    return summaries.summarize_departments(
        load_prepared_tasks(spark, data_dir, "department", LABEL, *NUMERIC_COLUMNS)
    )


def estimated_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean estimated task time with the mean actual time."""
    return summaries.mean_times(
        load_prepared_tasks(
            spark, data_dir, "estimated_time_minutes", "actual_time_minutes"
        )
    )


def cost_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by total operational cost."""
    return summaries.rank_department_costs(
        load_prepared_tasks(spark, data_dir, "department", "cost_per_task")
    )


def site_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six operations KPIs by site and month."""
    measures = (*NUMERIC_COLUMNS, LABEL, "calculated_delay_minutes", "task_efficiency")
    tasks = load_prepared_tasks(
        spark, data_dir, "site_id", "task_start_time", "department", *measures
    )
    tasks_with_month = tasks.withColumn(
        "start_month", month_label(F.col("task_start_time"))
    )
    return summaries.operations_kpis(tasks_with_month, ["site_id", "start_month"])


def delay_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments, priority levels and task types by delay rate."""
    return summaries.rank_delay_rates(
        load_prepared_tasks(spark, data_dir, *summaries.DELAY_DIMENSIONS, LABEL)
    )


def delay_rate_by_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate grouped by employee workload."""
    return summaries.delay_rates(
        load_prepared_tasks(spark, data_dir, "employee_workload", LABEL),
        ["employee_workload"],
    )


def top_workload_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 15 employees with the highest mean workload."""
    return summaries.top_employees_by_workload(
        load_prepared_tasks(
            spark, data_dir, "assigned_employee_id", "employee_workload"
        )
    )


def top_delayed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten employees with the most delayed tasks."""
    return summaries.top_employees_by_delays(
        load_prepared_tasks(spark, data_dir, "assigned_employee_id", LABEL)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric task measures."""
    return correlations(load_prepared_tasks(spark, data_dir, *MEASURES))


def estimate_actual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of actual versus estimated minutes."""
    return distributions.estimate_vs_actual_histogram(
        load_prepared_tasks(
            spark, data_dir, "estimated_time_minutes", "actual_time_minutes"
        )
    )


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of task durations with 25 equal-width bins."""
    tasks = load_prepared_tasks(
        spark, data_dir, "task_duration_from_timestamps", "actual_time_minutes"
    )
    return distributions.duration_bins(tasks)


def actual_time_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of actual task time by department."""
    tasks = load_prepared_tasks(spark, data_dir, "department", "actual_time_minutes")
    return distributions.compute_box_stats(tasks, ["department"], "actual_time_minutes")


def actual_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose actual time falls outside their department's box-plot whiskers."""
    columns = (
        "site_id",
        "task_id",
        "department",
        "assigned_employee_id",
        "actual_time_minutes",
    )
    return distributions.find_outliers(
        load_prepared_tasks(spark, data_dir, *columns),
        ["department"],
        "actual_time_minutes",
    )


def approx_site_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of actual task time by site and department."""
    tasks = load_prepared_tasks(
        spark, data_dir, "site_id", "department", "actual_time_minutes"
    )
    return distributions.approx_quartiles(
        tasks, ["site_id", "department"], "actual_time_minutes"
    )


def write_operations_reports(tasks: DataFrame, report_dir: str) -> dict[str, DataFrame]:
    """Write the KPIs, summaries and chart data as CSV, and return the DataFrames keyed by report name."""

    def write_report(name: str) -> tuple[str, DataFrame]:
        return name, write_csv(OPERATIONS_REPORTS[name](tasks), f"{report_dir}/{name}")

    return dict(map_concurrently(tasks.sparkSession, write_report, OPERATIONS_REPORTS))


@with_scratch_scope
def operations_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full operations analysis, write its report tables and return the six headline KPIs."""
    report_dir = resolve_output_dir(spark, output_dir, "operations_report")
    return write_operations_reports(load_prepared_tasks(spark, data_dir), report_dir)[
        "kpis"
    ]


@with_scratch_scope
def analyze_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Ingest raw CSV exports with differing headers, prepare the tasks and write their operations reports.

    Reads the file or directory at ``csv_path`` if given, otherwise the uploads in ``task_files``. Records are
    deduplicated across files. Writes ``prepared_tasks``, ``analysis``, ``rejected_files``, ``overlong_records`` and
    ``summary``, and returns the single-row summary of counts and KPIs.
    """
    files = (
        read_table(spark, data_dir, "task_files")
        if csv_path is None
        else uploads.read_uploads(spark, csv_path)
    )
    report_dir = resolve_output_dir(spark, output_dir, "analyze_csv_exports")
    records = materialize(uploads.parse_uploads(files))
    tasks = prepare_history(
        uploads.to_raw_log(uploads.extract_task_rows(records))
    ).tasks
    is_accepted = F.col("status") == "accepted"
    ingestion_aggs = alias_columns(
        accepted_files=F.count_if(is_accepted),
        rejected_files=F.count_if(~is_accepted),
        quarantined_rows=F.coalesce(F.sum("quarantined_rows"), F.lit(0)),
        loaded_rows=F.coalesce(F.sum("loaded_rows"), F.lit(0)),
    )
    output_tables = {
        "prepared_tasks": tasks,
        "rejected_files": uploads.rejected_files(records).join(
            files.select("file_id", "file_name"), "file_id"
        ),
        "overlong_records": uploads.overlong_records(records),
    }
    ingestion_stats, dataset_stats, _, _ = run_concurrently(
        spark,
        uploads.build_upload_ledger(records).agg(*ingestion_aggs).head,
        summaries.dataset_counts(tasks).head,
        lambda: write_reports(report_dir, output_tables),
        lambda: write_operations_reports(tasks, f"{report_dir}/analysis"),
    )
    counts = ingestion_stats.asDict()
    counts |= {
        "repeated_rows": counts.pop("loaded_rows") - dataset_stats.number_of_rows,
        **dataset_stats.asDict(),
    }
    count_cols = (
        F.lit(count).cast("bigint").alias(name) for name, count in counts.items()
    )
    return write_table(
        summaries.operations_kpis(tasks).select(*count_cols, *summaries.KPI_NAMES),
        f"{report_dir}/summary",
    )
