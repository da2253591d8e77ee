"""Small cases whose results were worked out by hand."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskloom.functions.parsing import TimeLayout
from taskloom.jobs import analysis, loading
from taskloom.operators import distributions, time_layouts
from taskloom.operators.history import prepare_history
from taskloom.plans.drafts import find_draft_violations
from taskloom.plans.rules import PlanningRules
from taskloom.plans.study import Study
from taskloom.prediction.metrics import sweep_thresholds
from taskloom.schema import LABEL, TASK_COLUMNS
from taskloom.sources.tables import create_small_table
from tests.support import make_raw_df, make_raw_task


class WorkloadPredictor:
    """A predictor that is easy to follow by hand."""

    def score(self, tasks):
        return tasks.withColumn(
            "delay_probability", 0.3 + 0.1 * F.col("employee_workload")
        )


def make_small_study(spark, **rules) -> Study:
    """The tasks T2 to T5, of 60, 40, 30 and 50 minutes, and the employees E1 to E3."""
    # Workload, minutes spent and cost give loads of 200, 100 and 120 minutes and rates of 2, 1.5 and 1.
    habits = {"E1": ("5", "40", "80"), "E2": ("2", "50", "75"), "E3": ("3", "40", "40")}
    tasks = [
        ("E2", "IT", "9", "1"),
        ("E2", "IT", "9", "0"),
        ("E1", "IT", "60", "1"),
        ("E1", "IT", "40", "1"),
    ]
    tasks += [("E3", "HR", "30", "0"), ("E3", "HR", "50", "0")]
    names = (
        "assigned_employee_id",
        "department",
        "estimated_time_minutes",
        "delay_flag",
    )
    names += ("employee_workload", "actual_time_minutes", "cost_per_task")
    log = (
        make_raw_task(
            task_id=f"T{n}",
            task_start_time=f"2025-01-1{n}",
            **dict(zip(names, task + habits[task[0]])),
        )
        for n, task in enumerate(tasks)
    )
    return Study.from_history(
        prepare_history(make_raw_df(spark, *log)).tasks,
        PlanningRules(task_count=4, **rules),
    )


def test_a_draft_that_breaks_every_rule(spark):
    pairs = [
        ("T2", "E1"),
        ("T2", "E1"),
        ("T3", "E1"),
        ("T4", "E1"),
        ("T4", "E2"),
        ("T5", "E9"),
        (None, "E2"),
    ]
    lines = create_small_table(
        spark,
        [(1, *pair) for pair in pairs],
        "site_id BIGINT, task_id STRING, employee_id STRING",
    )
    found = find_draft_violations(
        make_small_study(spark, tasks_per_employee=2), lines
    ).drop("site_id")
    assert sorted(found.collect()) == [
        ("over_capacity", None, "E1", 130, pytest.approx(118.125)),
        ("over_task_limit", None, "E1", 3, 2),
        ("pair_not_allowed", "T5", "E9", None, None),
        ("task_repeated", "T4", None, 2, 1),
        ("task_unassigned", "T5", None, 0, 1),
    ]


def test_a_score_at_the_threshold_is_delayed_and_the_lowest_of_equal_thresholds_wins(
    spark,
):
    # In floating point, 100 times 0.29 or 0.57 falls just short of the whole percent.
    scores = [("m", 0.1, 0), ("m", 0.29, 0), ("m", 0.29, 1), ("m", 0.57, 1)]
    scored = create_small_table(
        spark, scores, f"model STRING, delay_probability DOUBLE, {LABEL} INT"
    )
    sweep = {
        row.threshold_percent: row
        for row in sweep_thresholds(scored, ["model"]).collect()
    }
    f1_scores = [sweep[percent].f1_score for percent in (10, 11, 29, 30, 57, 58)]
    assert f1_scores == pytest.approx([2 / 3, 0.8, 0.8, 2 / 3, 2 / 3, 0])
    assert {
        percent for percent, row in sweep.items() if row.balanced_accuracy == 0.75
    } == set(range(11, 58))
    assert [percent for percent, row in sweep.items() if row.is_best] == [11]


def test_whiskers_end_at_the_furthest_value_within_reach(spark):
    values = create_small_table(
        spark,
        [("a", float(n)) for n in (-30, 1, 3, 4, 5, 6, 7, 13, 14)],
        "team STRING, x DOUBLE",
    )
    assert distributions.compute_box_stats(values, ["team"], "x").head() == (
        "a",
        9,
        3,
        5,
        7,
        1,
        13,
        2,
    )


def test_an_ambiguous_time_takes_the_layout_that_its_site_uses_most(spark):
    times = [
        (1, "03/04/2025 10:00", "25/04/2025 10:00"),
        (2, "03/04/2025 10:00", " 2025-06-01T08:00:00+02:00"),
    ]
    times += [(2, "N/A", "31/02/2025 10:00")]
    log = (
        make_raw_task(site_id=site, task_start_time=start, task_end_time=end)
        for site, start, end in times
    )
    read = time_layouts.parse_time_columns(
        make_raw_df(spark, *log), loading.EXTRA_TIME_LAYOUTS
    )
    assert sorted(
        (row.site_id, row.layout, row.earliest)
        for row in time_layouts.summarize_layout_usage(read).collect()
    ) == [
        (1, "day_first", datetime(2025, 4, 3, 10)),
        (1, "day_first", datetime(2025, 4, 25, 10)),
        (2, "missing", None),
        (2, "month_first", datetime(2025, 3, 4, 10)),
        (2, "unreadable", None),
        (2, "zoned", datetime(2025, 6, 1, 8)),
    ]
    assert (
        time_layouts.prepare_with_parsed_times(read)
        .filter("site_id = 1")
        .head()
        .task_duration_from_timestamps
        == 22 * 1440
    )
    with pytest.raises(ValueError, match="needs yyyy"):
        TimeLayout.of("clock", "HH:mm")


def test_exports_with_differing_headers_give_one_set_of_kpis(spark, tmp_path):
    def export(name: str, columns, *records: dict, tail: str = "") -> None:
        lines = [
            columns,
            *([record.get(column, "") for column in columns] for record in records),
        ]
        (tmp_path / "in" / name).write_text("\n".join(map(",".join, lines)) + tail)

    (tmp_path / "in").mkdir()
    early = make_raw_task(
        department="HR",
        actual_time_minutes="30",
        delay_flag="0",
        employee_workload="1",
        workflow_id="W2",
    )
    export(
        "a.csv", TASK_COLUMNS, make_raw_task(), early, make_raw_task(), tail=",surplus"
    )
    export("b.csv", (*reversed(TASK_COLUMNS), "note"), make_raw_task())
    export("c.csv", TASK_COLUMNS[2:], early)
    (summary,) = analysis.analyze_csv_exports(
        spark, "unused", tmp_path / "out", tmp_path / "in"
    ).collect()
    np.testing.assert_allclose(
        summary, (2, 1, 1, 1, 2, 2, 1, 60, 0, (2 / 3 + 2) / 2, 0.625, 360, 0.5)
    )
    rejected = spark.read.csv(str(tmp_path / "out/rejected_files"), header=True).head()
    assert (
        rejected.missing_columns == "workflow_id|process_name"
        and rejected.file_name.endswith("c.csv")
    )
    with pytest.raises(FileNotFoundError):
        analysis.analyze_csv_exports(spark, "unused", csv_path=tmp_path / "absent")
