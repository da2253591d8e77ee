"""Tests for the peak disk usage of jobs. All tasks and requests are synthetic."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from taskloom.jobs import learning, planning
from taskloom.jobs.inputs import task_log
from taskloom.operators import cleaning
from taskloom.plans import selection
from taskloom.sources import workspace
from tests.support import RAW_SCHEMA, add_parquet_file, assert_same_rows, make_raw_task

STUB_MODEL = SimpleNamespace(
    name="By workload",
    score=lambda tasks: tasks.withColumn(
        "delay_probability", F.col("employee_workload") / 10
    ),
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tables")
    tasks = [
        make_raw_task(
            site_id=n % 8,
            task_id=f"T{n}",
            assigned_employee_id=f"E{n % 9}",
            employee_workload=str(n % 9),
        )
        | {
            "task_start_time": f"2025-01-{1 + n % 25:02} 09:00",
            "delay_flag": str(int(n % 9 > n % 7)),
        }
        for n in range(240)
    ]
    reformatted_duplicates = [
        task | {"cost_per_task": "180.0", "remarks": "N/A"} for task in tasks[:40]
    ]
    missing_id_tasks = [
        make_raw_task(task_id=marker, workflow_id=marker)
        for marker in (None, "", "N/A", "null", "NaN", "None")
    ]
    for records in (tasks, reformatted_duplicates + missing_id_tasks):
        add_parquet_file(
            data_dir, "task_log", pa.Table.from_pylist(records, RAW_SCHEMA)
        )
    payloads = ['{"Employee_Workload": 8}', '{"Employee_Workload": 8}', "{broken"]
    requests = {
        "request_id": [1, 1, 2],
        "requested_at": [datetime(2026, 1, 1)] * 3,
        "payload": payloads,
    }
    add_parquet_file(data_dir, "score_requests", pa.table(requests))
    return str(data_dir)


def spy_on_calls(monkeypatch, module, name: str, capture) -> list:
    """Patch a module's function and return a list that records ``capture(*args)`` for each call."""
    captured, original = [], getattr(module, name)

    def wrapper(*args, **kwargs):
        captured.append(capture(*args))
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, wrapper)
    return captured


def list_stored_tables(spark) -> set[Path]:
    return {
        file.parent
        for file in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")
    }


def test_large_log_is_shuffled_in_slices_that_colocate_duplicates(
    spark, tables, monkeypatch
):
    log_df = task_log(spark, tables).withColumnRenamed("task_id", " Task ID")
    expected = cleaning.clean_history(log_df).toArrow()
    monkeypatch.setattr(workspace, "UNSLICED_BYTES", 0, raising=False)
    slice_sizes = spy_on_calls(
        monkeypatch, cleaning, "distinct_records", lambda df, *_: df.count()
    )
    assert_same_rows(cleaning.clean_history(log_df), expected)
    assert len(expected) == 241 and sum(slice_sizes) == 286 and max(slice_sizes) < 100


def test_requests_are_materialized_after_model_loads_and_omit_valid_payloads(
    spark, tables, tmp_path, monkeypatch
):
    materialized_payloads = spy_on_calls(
        monkeypatch,
        learning,
        "materialize",
        lambda df: {row.payload for row in df.collect()},
    )
    with pytest.raises(FileNotFoundError):
        learning.classify_new_tasks(spark, tables, model_path=str(tmp_path / "absent"))
    assert not materialized_payloads

    monkeypatch.setattr(learning, "saved_model", lambda *args: STUB_MODEL)
    assert learning.classify_new_tasks(spark, tables, tmp_path).collect() == [
        (1, None, 0.8, 1)
    ]
    assert materialized_payloads == [{None, "{broken"}]
    assert spark.read.parquet(f"{tmp_path}/invalid_requests").collect() == [
        (2, datetime(2026, 1, 1), "{broken")
    ]


def test_large_study_selects_tasks_in_slices_and_retains_only_sites_table(
    spark, tables, monkeypatch
):
    expected = planning.build_site_study(spark, tables).sites.table
    existing_tables = list_stored_tables(spark)
    monkeypatch.setattr(workspace, "UNSLICED_BYTES", 0, raising=False)
    slice_sizes = spy_on_calls(
        monkeypatch, selection, "latest_tasks", lambda tasks, _: tasks.count()
    )
    assert_same_rows(planning.build_site_study(spark, tables).sites.table, expected)
    assert max(slice_sizes) < sum(slice_sizes) == 241
    assert len(list_stored_tables(spark) - existing_tables) == 1
