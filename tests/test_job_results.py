"""Check every job that has a SQL equivalent against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from taskloom.jobs import (
    analysis,
    analysis_sql,
    learning,
    learning_sql,
    loading,
    loading_sql,
    planning,
    planning_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_duckdb_sql

SQL_BY_JOB = {
    loading.parse_score_requests: loading_sql.PARSED_REQUESTS,
    loading.drop_duplicate_rows: loading_sql.DISTINCT_ROWS,
    loading.drop_incomplete: loading_sql.COMPLETE_ROWS,
    loading.coerce_numerics: loading_sql.NUMERIC_QUALITY,
    loading.impute_medians: loading_sql.MEDIAN_FILLS,
    loading.fill_categoricals: loading_sql.CATEGORY_FILLS,
    loading.normalize_delay_flag: loading_sql.FLAG_SPELLINGS,
    loading.backfill_delay_flag: loading_sql.FLAG_SOURCES,
    loading.parse_timestamps: loading_sql.PARSED_TIMES,
    loading.clean_tasks: loading_sql.CLEAN_TASKS,
    loading.repeated_task_ids: loading_sql.AMBIGUOUS_TASK_IDS,
    loading.prepare_tasks: loading_sql.PREPARED_TASKS,
    analysis.dataset_summary: analysis_sql.DATASET_SUMMARY,
    analysis.column_profile: analysis_sql.COLUMN_PROFILE,
    analysis.delay_distribution: analysis_sql.DELAY_DISTRIBUTION,
    analysis.department_utilization: analysis_sql.DEPARTMENT_UTILIZATION,
    analysis.department_summary: analysis_sql.DEPARTMENT_SUMMARY,
    analysis.estimated_vs_actual: analysis_sql.MEAN_TIMES,
    analysis.cost_by_department: analysis_sql.COST_BY_DEPARTMENT,
    analysis.site_monthly_kpis: analysis_sql.SITE_MONTHLY_KPIS,
    analysis.delay_rate_breakdown: analysis_sql.DELAY_RATE_BREAKDOWN,
    analysis.delay_rate_by_workload: analysis_sql.DELAY_RATE_BY_WORKLOAD,
    analysis.top_workload_employees: analysis_sql.TOP_WORKLOAD_EMPLOYEES,
    analysis.top_delayed_employees: analysis_sql.TOP_DELAYED_EMPLOYEES,
    analysis.correlation_matrix: analysis_sql.CORRELATION_MATRIX,
    analysis.estimate_actual_density: analysis_sql.ESTIMATE_ACTUAL_DENSITY,
    analysis.duration_histogram: analysis_sql.DURATION_HISTOGRAM,
    analysis.actual_time_box_stats: analysis_sql.ACTUAL_TIME_BOX_STATS,
    analysis.actual_time_outliers: analysis_sql.ACTUAL_TIME_OUTLIERS,
    analysis.operations_report: analysis_sql.HEADLINE_KPIS,
    scoring.score_tasks: scoring_sql.TASK_SCORES,
    scoring.confusion_matrix: scoring_sql.CONFUSION_MATRIX,
    scoring.classification_report: scoring_sql.CLASSIFICATION_REPORT,
    scoring.classification_metrics: scoring_sql.CLASSIFICATION_METRICS,
    scoring.roc_auc: scoring_sql.ROC_AUC,
    scoring.threshold_sweep: scoring_sql.THRESHOLD_SWEEP,
    learning.model_frame: learning_sql.MODEL_FRAME,
    learning.balanced_class_weights: learning_sql.CLASS_WEIGHTS,
    learning.fit_preprocessing: learning_sql.FEATURE_STATISTICS,
    learning.encode_features: learning_sql.ENCODED_REQUESTS,
    planning.employee_summary: planning_sql.EMPLOYEE_SUMMARY,
    planning.site_employee_summary: planning_sql.SITE_EMPLOYEE_SUMMARY,
    planning.recent_tasks: planning_sql.RECENT_TASKS,
    planning.eligible_employees: planning_sql.ELIGIBLE_EMPLOYEES,
    planning.candidate_employees: planning_sql.CANDIDATE_EMPLOYEES,
    planning.assignment_pairs: planning_sql.ASSIGNMENT_PAIRS,
    planning.compatible_pairs: planning_sql.COMPATIBLE_PAIRS,
    planning.pair_risk: planning_sql.PAIR_RISK,
    planning.planning_capacity: planning_sql.PLANNING_CAPACITY,
    planning.planning_targets: planning_sql.PLANNING_TARGETS,
    planning.plan_lower_bound: planning_sql.PLAN_LOWER_BOUND,
    planning.plan_violations: planning_sql.PLAN_VIOLATIONS,
    planning.scenario_assignments: planning_sql.SCENARIO_ASSIGNMENTS,
    planning.scenario_totals: planning_sql.SCENARIO_TOTALS,
    planning.reassignment_report: planning_sql.REASSIGNMENT_REPORT,
    planning.plan_objective: planning_sql.PLAN_OBJECTIVE,
    planning.scenario_metrics: planning_sql.SCENARIO_METRICS,
    planning.employee_workload_comparison: planning_sql.WORKLOAD_COMPARISON,
    planning.top_loaded_after: planning_sql.TOP_LOADED_AFTER,
    planning.workload_box_stats: planning_sql.WORKLOAD_BOX_STATS,
    planning.before_vs_after: planning_sql.BEFORE_VS_AFTER,
    streams.stream_score_requests: streams_sql.REQUEST_PREDICTIONS,
    streams.stream_prepare_feed: streams_sql.PREPARED_MESSAGES,
    streams.merge_task_feed: streams_sql.MERGED_TASKS,
    streams.stream_department_daily: streams_sql.DAILY_DEPARTMENTS,
    streams.stream_employee_history: streams_sql.EMPLOYEE_PROFILES,
    streams.stream_model_monitor: streams_sql.WEEKLY_OUTCOMES,
}
# Jobs that must return specific rows for empty input, plus one job per family that must return no rows.
EMPTY_INPUT_JOBS = (
    loading.impute_medians,
    loading.prepare_tasks,
    analysis.dataset_summary,
    analysis.column_profile,
    analysis.delay_distribution,
    analysis.estimated_vs_actual,
    analysis.correlation_matrix,
    analysis.duration_histogram,
    analysis.operations_report,
    scoring.confusion_matrix,
    scoring.classification_metrics,
    scoring.threshold_sweep,
    planning.scenario_metrics,
    streams.stream_prepare_feed,
    streams.stream_department_daily,
)
CASES = [(job, "awkward_tables") for job in SQL_BY_JOB] + [
    (job, "empty_tables") for job in EMPTY_INPUT_JOBS
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected case. Jobs on small tables mostly wait, so they run concurrently."""

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_matches_reference_sql(request, results, job, tables):
    assert_same_rows(
        results[job, tables].result(),
        run_duckdb_sql(request.getfixturevalue(tables), SQL_BY_JOB[job]),
    )
