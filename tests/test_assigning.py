"""Tests that the assignment jobs satisfy all constraints and are provably close to the minimum objective."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from taskloom.jobs import assigning_sql, streams
from taskloom.jobs.inputs import task_log
from taskloom.operators.history import prepare_history
from taskloom.plans import backlog, workforce
from taskloom.plans.rules import PlanningRules, ObjectiveWeights
from taskloom.plans.study import Study
from taskloom.sources.tables import read_table
from tests.support import (
    RAW_SCHEMA,
    add_parquet_file,
    to_pandas_df,
    make_raw_df,
    make_raw_task,
    run_duckdb_sql,
    read_sample_table,
)

ASSIGNMENT_KEY = ["site_id", "task_id", "employee_id"]


def extract_new_assignments(report: pd.DataFrame) -> pd.DataFrame:
    """Strip the ``optimized_`` prefix from a reassignment report's employee, risk and cost columns."""
    return report.rename(columns=lambda name: name.removeprefix("optimized_"))


def assert_no_unassigned_task_fits(plan: pd.DataFrame, options: pd.DataFrame) -> None:
    workloads = (
        plan.groupby(["site_id", "employee_id"])
        .estimated_time_minutes.agg(["sum", "size"])
        .reset_index()
    )
    unassigned = options.merge(
        plan.loc[plan.employee_id.isna(), ASSIGNMENT_KEY[:2]]
    ).merge(workloads, how="left")
    unassigned = unassigned.fillna({"sum": 0, "size": 0})
    assert not (
        (unassigned["sum"] + unassigned.minutes <= unassigned.capacity)
        & (unassigned["size"] < unassigned.task_limit)
    ).any()


def assert_objectives_comparable(spark, output_dir) -> None:
    table_names = ("assignments", "scenario_totals", "plan_summary")
    assignments, totals, summary = (
        to_pandas_df(spark.read.parquet(str(output_dir / name))) for name in table_names
    )
    assigned = assignments[assignments.plan_found]
    totals = totals.set_index("scenario").loc[["Before", "After"]]
    costs = assigned[["original_estimated_cost", "optimized_estimated_cost"]].sum()
    assert totals.task_count.tolist() == [len(assigned)] * 2 and len(assigned) < len(
        assignments
    )
    np.testing.assert_allclose(totals.total_cost, costs)
    np.testing.assert_allclose(
        summary[["total_cost_before", "total_cost_after"]].sum(), costs
    )
    assert summary.unplaced_tasks.sum() == len(assignments) - len(assigned)
    assert summary.unplaced_minutes.sum() == pytest.approx(
        assignments.estimated_time_minutes[~assignments.plan_found].sum()
    )
    assert not (summary.lower_bound > summary.objective_after).any()


@pytest.fixture(scope="module")
def site_options(awkward_tables) -> pd.DataFrame:
    return run_duckdb_sql(awkward_tables, assigning_sql.SITE_OPTIONS).to_pandas()


def test_planning_rules_determine_study_size(spark):
    rows = (
        make_raw_task(task_id=f"T{n:02}", assigned_employee_id=f"E{n // 3}")
        for n in range(30)
    )
    rules = PlanningRules(task_count=6, shortlist_size=3, tasks_per_employee=None)
    study = Study.from_history(prepare_history(make_raw_df(spark, *rows)).tasks, rules)
    assert sorted(row.employee_id for row in study.candidates.collect()) == [
        "E0",
        "E1",
        "E2",
        "E8",
        "E9",
    ]
    assert study.targets.select("task_count", "task_limit").head() == (6, 6)


@pytest.mark.parametrize("sizes", [(0, 12), (25, -1), (5000, 12)])
def test_planning_rules_reject_invalid_sizes(sizes):
    with pytest.raises(ValueError):
        PlanningRules(*sizes)


def with_single_site(table: pa.Table) -> pa.Table:
    return table.set_column(
        table.column_names.index("site_id"), "site_id", pa.array([1] * len(table))
    )


def add_identical_employees(
    data_dir, n_employees: int, task_specs: list[tuple[str | None, float]]
) -> None:
    """Write input tables for one site with identical Sales employees and one open task per (department, minutes) pair."""
    shared_fields = {
        "department": "Sales",
        "employee_workload": "1",
        "actual_time_minutes": "60",
        "delay_flag": "No",
    }
    history = [
        make_raw_task(task_id=f"T{n}", assigned_employee_id=f"E{n}", **shared_fields)
        for n in range(n_employees)
    ]
    open_tasks = [
        {
            "task_id": f"O{n}",
            "site_id": 1,
            "department": department,
            "estimated_time_minutes": minutes,
        }
        for n, (department, minutes) in enumerate(task_specs)
    ]
    add_parquet_file(data_dir, "task_log", pa.Table.from_pylist(history, RAW_SCHEMA))
    add_parquet_file(
        data_dir,
        "open_tasks",
        pa.Table.from_pylist(open_tasks, read_sample_table("open_tasks").schema),
    )
    add_parquet_file(data_dir, "scorecards", read_sample_table("scorecards"))


def test_replanning_skips_sites_that_fit_in_one_cell(spark, tmp_path, monkeypatch):
    recorded_site_ids = []

    def record_site_ids(tasks_df, staff_df, assignments_df, *_):
        recorded_site_ids.extend(
            {row.site_id for row in df.select("site_id").collect()}
            for df in (tasks_df, staff_df, assignments_df)
        )
        return assignments_df

    monkeypatch.setattr(backlog, "_improve", record_site_ids)
    add_identical_employees(tmp_path, 100, [("Sales", 60.0)] * 150)
    for table_name in ("task_log", "open_tasks"):
        add_parquet_file(
            tmp_path,
            table_name,
            run_duckdb_sql(
                tmp_path,
                f"SELECT * REPLACE (-7::BIGINT AS site_id) FROM {table_name} LIMIT 5",
            ),
        )
    plan = to_pandas_df(
        streams.stream_assign_tasks(spark, str(tmp_path), tmp_path / "out")
    )
    assert plan.employee_id.count() == len(plan) == 155
    assert recorded_site_ids == [set(plan.site_id) - {-7}] * 3
