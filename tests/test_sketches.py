"""Check that approximate jobs stay within their error bounds relative to exact results."""

import numpy as np
import pandas as pd
import pytest

from taskloom.jobs import analysis, loading, loading_sql, scoring, scoring_sql
from taskloom.prediction.metrics import evaluate, sketched_auc
from tests.support import run_duckdb_sql, get_sample_data_dir


@pytest.fixture(scope="module")
def data_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def tasks(data_dir) -> pd.DataFrame:
    return run_duckdb_sql(data_dir, loading_sql.PREPARED_TASKS).to_pandas()


def rank_error(values: pd.Series, value: float, target_rank: float) -> float:
    """Return the distance from ``target_rank`` to the nearest zero-based rank of ``value`` in ``values``."""
    return np.abs(np.flatnonzero(np.sort(values) == value) - target_rank).min()


def test_approx_distinct_counts_per_month(spark, data_dir, tasks):
    tasks_by_month = dict(
        list(
            tasks.groupby(tasks.task_start_time.dt.strftime("%Y-%m").fillna("Unknown"))
        )
    ) | {"All": tasks}
    rows = analysis.approx_monthly_summary(spark, data_dir).collect()
    assert sorted(row.start_month for row in rows) == sorted(tasks_by_month)
    for month, task_count, workflow_count, employee_count in rows:
        assert task_count == len(tasks_by_month[month])
        assert workflow_count == pytest.approx(
            tasks_by_month[month].workflow_id.nunique(), rel=0.05, abs=2
        )
        assert employee_count == pytest.approx(
            tasks_by_month[month].assigned_employee_id.nunique(), rel=0.05, abs=2
        )


def test_monthly_summary_returns_total_row_for_empty_input(spark, empty_tables):
    assert analysis.approx_monthly_summary(spark, empty_tables).collect() == [
        ("All", 0, 0, 0)
    ]


def test_approx_medians(spark, data_dir):
    records = run_duckdb_sql(data_dir, loading_sql.DISTINCT_ROWS).to_pandas()
    rows = loading.approx_medians(spark, data_dir).collect()
    assert len(rows) == 4
    for column, non_null_count, median in rows:
        assert non_null_count == records[column].count()
        assert (
            rank_error(records[column].dropna(), median, (non_null_count - 1) / 2)
            <= 0.001 * non_null_count + 1
        )


def test_approx_quartiles_per_site_and_department(spark, data_dir, tasks):
    groups = tasks.groupby(["site_id", "department"]).actual_time_minutes
    rows = analysis.approx_site_quartiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for site, department, task_count, min_value, *quartiles, max_value in rows:
        values = groups.get_group((site, department))
        assert (task_count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for fraction, value in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                rank_error(values, value, fraction * (task_count - 1))
                <= 0.01 * task_count + 1
            )


def test_approx_auc_per_department(spark, data_dir):
    exact = run_duckdb_sql(data_dir, scoring_sql.DEPARTMENT_ROC_AUC).to_pandas()
    merged = (
        scoring.approx_roc_auc(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(exact, how="outer")
    )
    assert len(merged) == len(exact)
    assert merged.approx_auc.isna().equals(merged.roc_auc.isna())
    assert (merged.approx_auc - merged.roc_auc).abs().max() <= 0.003


def test_approx_auc_is_accurate_for_tightly_clustered_scores(spark):
    scored_df = spark.range(60_000).selectExpr(
        "'m' AS model",
        "int(id % 3 = 0) AS is_delayed_binary",
        "0.9 + 1e-7 * (rand(1) + is_delayed_binary / 4) AS delay_probability",
    )
    exact = evaluate(scored_df, ["model"]).head().roc_auc
    assert sketched_auc(scored_df, ["model"]).head().approx_auc == pytest.approx(
        exact, abs=0.003
    )
