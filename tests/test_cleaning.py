"""Tests for parsing, cleaning and derived features on small hand-verified inputs. All malformed data is synthetic."""

from datetime import datetime

import pytest

from taskloom.functions.parsing import parse_delay_flag, parse_number, parse_time
from taskloom.operators.cleaning import (
    clean_history,
    normalize_columns,
    distinct_records,
)
from taskloom.operators.features import DERIVED_FEATURES
from taskloom.operators.history import prepare_history, prepare_keyed_history
from taskloom.sources.tables import create_small_table
from tests.support import assert_same_rows, make_raw_df, make_raw_task

NUMBER_CASES = {
    "90.": 90,
    ".5": 0.5,
    " +1E2\t": 100,
    "-0": 0,
    "07": 7,
    "1e300": 1e300,
    "\x0b3\n": 3,
}
NUMBER_CASES |= dict.fromkeys(
    ["1d", "1f", "1,250", "0x1F", "inf", "NAN", "1e999", "４５"]
)
NUMBER_CASES |= dict.fromkeys([".", "1 2", "\xa01", "\x011", " ", None])
FLAG_CASES = dict.fromkeys(
    ["1", " YES ", "\tTrue", "y", "Delayed", "0.5", "2", "1e999", "+Infinity"], 1
)
FLAG_CASES |= dict.fromkeys(
    ["0", "No", "FALSE\t", "n", "On Time", "ontime", "-1", "0.0", "NAN", "-inf"], 0
)
FLAG_CASES |= dict.fromkeys(["on  time", "on-time", "late", "1d", "yes no", " ", None])
TIMESTAMP_CASES = {
    "2025-03-09": datetime(2025, 3, 9),
    " 2025-03-09T02:30\t": datetime(2025, 3, 9, 2, 30),
    "2024-02-29 23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
    "1678-01-01 00:00:00.000001": datetime(1678, 1, 1, 0, 0, 0, 1),
    " 03/04/2261 05:06 ": datetime(2261, 3, 4, 5, 6),
}
TIMESTAMP_CASES |= dict.fromkeys(
    [
        "2025",
        "09:30",
        "2025-1-5",
        "2025-02-29",
        "2025-01-01 24:00",
        "2025-01-01 10:00:60",
        "today",
    ]
)
TIMESTAMP_CASES |= dict.fromkeys(
    [
        "31/03/2025 14:00",
        "2025-01-01T10:00:00Z",
        "2025-01-01 10:00:00.1234567",
        "2262-01-01",
        None,
    ]
)


@pytest.mark.parametrize(
    "parse, expected",
    [
        (parse_number, NUMBER_CASES),
        (parse_delay_flag, FLAG_CASES),
        (parse_time, TIMESTAMP_CASES),
    ],
)
def test_parses_valid_strings_and_returns_null_otherwise(spark, parse, expected):
    texts_df = create_small_table(
        spark, [(text,) for text in expected], "text STRING"
    ).repartition(1)
    assert dict(texts_df.select("text", parse(texts_df.text)).collect()) == expected


def test_parse_time_accepts_only_years_1678_to_2261(spark):
    years_df = spark.range(10_000).selectExpr(
        "id", "lpad(id, 4, '0') || '-06-01' AS text"
    )
    assert [
        row.id
        for row in years_df.filter(parse_time(years_df.text).isNotNull()).collect()
    ] == list(range(1678, 2262))


def test_normalizes_header_case_and_whitespace(spark):
    raw_df = make_raw_df(spark, make_raw_task())
    headers = [f" {name.upper().replace('_', ' ')} " for name in raw_df.columns[:15]]
    renamed_df = raw_df.toDF(*headers, "site_id", " Clerk.`Note` ")
    assert clean_history(renamed_df).columns == [*raw_df.columns[:16], "Clerk.`Note`"]


def test_extra_columns_pass_through_unless_replaced_by_derived_features(spark):
    raw_df = make_raw_df(spark, make_raw_task(remarks="3")).withColumnsRenamed(
        {"remarks": "copies", "site_id": "Start_Hour"}
    )
    tasks_df = prepare_keyed_history(raw_df).tasks
    assert tasks_df.select("copies", "start_hour").collect() == [("3", 9)]


def test_errors_name_missing_and_duplicate_columns(spark):
    raw_df = make_raw_df(spark, make_raw_task())
    with pytest.raises(ValueError, match="missing: task_id, cost_per_task"):
        normalize_columns(raw_df.drop("task_id", "cost_per_task"))
    with pytest.raises(ValueError, match="same column: task_id"):
        normalize_columns(raw_df.withColumnRenamed("remarks", "Task ID"))


@pytest.mark.parametrize("columns", [None, ["site_id"]])
def test_deduplication_compares_numbers_by_value_and_other_fields_as_text(
    spark, columns
):
    cases = [
        ({"cost_per_task": "10"}, {"cost_per_task": " 1e1"}, True),
        ({"cost_per_task": "0"}, {"cost_per_task": "-0"}, True),
        ({"cost_per_task": "N/A", "remarks": ""}, {"cost_per_task": None}, True),
        ({"cost_per_task": "tbd"}, {"cost_per_task": "?"}, False),
        ({"cost_per_task": "tbd"}, {"cost_per_task": None}, False),
        ({"delay_flag": "yes"}, {"delay_flag": "1"}, False),
        ({"remarks": "a"}, {"remarks": "a "}, False),
        (
            {"task_id": "x", "task_type": None},
            {"task_id": None, "task_type": "x"},
            False,
        ),
        (
            {"employee_workload": "5", "cost_per_task": None},
            {"employee_workload": None, "cost_per_task": "5"},
            False,
        ),
    ]
    raw_df = make_raw_df(
        spark,
        *(
            make_raw_task(site_id=n, **overrides)
            for n, case in enumerate(cases)
            for overrides in case[:2]
        ),
    )
    copies_by_site = dict(
        distinct_records(raw_df, columns).select("site_id", "copies").collect()
    )
    assert copies_by_site == {
        n: 2 if is_duplicate else 1 for n, (_, _, is_duplicate) in enumerate(cases)
    }


@pytest.fixture(scope="module")
def small_export(spark):
    columns = (
        "task_id",
        "department",
        "task_start_time",
        "task_end_time",
        "estimated_time_minutes",
    )
    columns += (
        "actual_time_minutes",
        "delay_flag",
        "employee_workload",
        "cost_per_task",
    )
    rows = [
        (
            "T1",
            "IT",
            "2024-01-01 09:00:00",
            "2024-01-01 10:30:00",
            "60",
            "90",
            "Yes",
            "4",
            "180",
        ),
        (
            "T1",
            "IT",
            "2024-01-01 09:00:00",
            "2024-01-01 10:30:00",
            "60",
            "90",
            "Yes",
            "4",
            "180",
        ),
        (
            "T2",
            "",
            "2024-01-07 23:30:00",
            "2024-01-08 00:10:00",
            "abc",
            "40",
            None,
            "2",
            "100",
        ),
        (
            "T3",
            "HR",
            "not a date",
            "2024-01-02 12:00:00",
            "30",
            "0",
            "on time",
            None,
            "50",
        ),
        (
            None,
            "HR",
            "2024-01-03 14:00:00",
            "2024-01-03 13:00:00",
            "20",
            "N/A",
            "maybe",
            "8",
            None,
        ),
        (
            "T5",
            "IT",
            "2024-01-05 08:15:00",
            "2024-01-05 10:15:30",
            "100",
            "120",
            "-1",
            "6",
            "300",
        ),
    ]
    return make_raw_df(
        spark, *(make_raw_task(**dict(zip(columns, row))) for row in rows)
    )


def test_prepare_history_matches_hand_computed_values(small_export):
    history = prepare_history(small_export)
    assert list(history.medians.values()) == [45, 65, 5, 140]
    actual = {
        row[0]: row[1:]
        for row in history.tasks.select(
            "task_id", "department", *DERIVED_FEATURES
        ).collect()
    }
    assert actual == {
        "T1": ("IT", 30, 1, 90, 9, 0, "Monday", 60 / 90, 2, 30),
        "T2": ("Unknown", -5, 0, 40, 23, 6, "Sunday", 45 / 40, 2.5, 0),
        "T3": ("HR", -30, 0, None, None, None, None, None, None, 0),
        "T5": ("IT", 20, 0, 120.5, 8, 4, "Friday", 100 / 120, 2.5, 20),
        "Unknown": ("HR", 45, 1, None, 14, 2, "Wednesday", 20 / 65, 140 / 65, 45),
    }


def test_column_pruning_does_not_change_values(small_export):
    columns = ["is_delayed_binary", "cost_per_minute", "department"]
    pruned_df = prepare_history(small_export.repartition(5), columns).tasks
    assert_same_rows(pruned_df, prepare_history(small_export).tasks.select(columns))


def test_imputes_zero_when_column_has_no_numeric_values(spark):
    assert (
        clean_history(make_raw_df(spark, make_raw_task(cost_per_task="tbd")))
        .head()
        .cost_per_task
        == 0
    )
