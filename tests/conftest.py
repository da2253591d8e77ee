"""Shared fixtures for the Spark session and input table directories."""

from datetime import datetime

import pyarrow as pa
import pytest

from taskloom.session import build_session
from tests.support import RAW_SCHEMA, add_parquet_file, make_raw_task, read_sample_table

TABLES = (
    "task_log",
    "task_files",
    "task_feed",
    "score_requests",
    "open_tasks",
    "draft_assignments",
    "scorecards",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _make_edge_case_history() -> list[dict]:
    """Build synthetic task history in which each site covers one edge case."""

    def make_site_rows(site_id: int, num_rows: int, **overrides) -> list[dict]:
        defaults = {
            "task_id": lambda n: f"T{site_id}-{n}",
            "assigned_employee_id": lambda n: f"E{site_id}-{n % 3}",
        }
        return [
            make_raw_task(
                site_id=site_id,
                **{
                    k: v(n) if callable(v) else v
                    for k, v in (defaults | overrides).items()
                },
            )
            for n in range(num_rows)
        ]

    def get_department(n: int) -> str:
        return "Payroll" if n else "New ${unit}"

    dst_transition_times = {
        "task_start_time": "2025-03-09T02:30:00.000001",
        "task_end_time": "03/09/2025 03:30",
    }
    return [
        *make_site_rows(901, 9, cost_per_task="0"),
        *make_site_rows(
            902,
            30,
            task_start_time=None,
            estimated_time_minutes=lambda n: str(20 + 7 * n),
        ),
        *make_site_rows(
            903,
            6,
            actual_time_minutes=lambda n: "-0" if n % 3 == 0 else str(n),
            cost_per_task=lambda n: str(9 * n),
        ),
        *make_site_rows(904, 7, assigned_employee_id="solo", employee_workload="0"),
        *make_site_rows(905, 4, task_id="N/A", workflow_id=lambda n: f"W{n}"),
        *make_site_rows(
            906,
            8,
            estimated_time_minutes=lambda n: "5e3" if n == 0 else "-1",
            cost_per_task="-35.5",
        ),
        *make_site_rows(
            907,
            10,
            task_id=lambda n: "twice" if n else "once",
            department=get_department,
            workflow_id=str,
        ),
        *make_site_rows(908, 3, task_type="😀 'x' \\", **dst_transition_times),
        *make_site_rows(
            909,
            3,
            remarks=lambda n: (' "a",\r\nb\\', "\r", "# \n")[n],
            workflow_id="#1",
            task_type="～",
        ),
        *[make_raw_task(site_id=910)] * 600,
        dict.fromkeys(RAW_SCHEMA.names) | {"site_id": 911},
    ]


def _make_edge_case_rows() -> dict[str, list[dict]]:
    """Build the synthetic edge-case rows to append to the sample tables, keyed by table name."""
    noon = datetime(2026, 1, 15, 12)
    task_updates = [(907, "twice", "first"), (907, "twice", "second")]
    task_updates += [(905, None, "a"), (905, None, "a"), (910, "T1", "heir")]
    drafts = [
        (901, "T901-0", "E901-1"),
        (901, "T901-0", "E901-2"),
        (902, None, None),
        (999, "T1", "E1"),
    ]
    drafts += [(903, f"T903-{n}", "E903-0") for n in range(6)]
    terms = [
        ("current", "department", "New ${unit}"),
        ("current", "task_type", None),
        ("it's odd", "colour", "red"),
    ]
    return {
        "task_log": _make_edge_case_history(),
        "task_feed": [
            make_raw_task(
                message_id=-9 + n,
                sent_at=noon,
                site_id=site,
                task_id=task,
                assigned_employee_id=employee,
            )
            for n, (site, task, employee) in enumerate(task_updates)
        ]
        * 2,
        "score_requests": [{"request_id": -1, "requested_at": noon, "payload": "{}"}]
        * 3,
        "open_tasks": [
            {
                "task_id": f"open-{site}-{n}",
                "site_id": site,
                "estimated_time_minutes": minutes,
            }
            for site in (901, 904, 999)
            for n, minutes in enumerate(
                (None, float("nan"), float("inf"), -5.0, 0.0, 40.0, 9000.0)
            )
        ],
        "draft_assignments": [
            {
                "line_id": -n,
                "site_id": site,
                "task_id": task,
                "employee_id": employee,
                "drafted_at": noon,
            }
            for n, (site, task, employee) in enumerate(drafts, 1)
        ],
        "scorecards": [
            dict(
                term_id=-n,
                model_name=name,
                feature=feature,
                category=category,
                weight=0.3,
                fill_value=1.0,
            )
            for n, (name, feature, category) in enumerate(terms, 1)
        ],
    }


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("awkward")
    edge_case_rows = _make_edge_case_rows()
    for name in TABLES:
        sample = read_sample_table(name)
        add_parquet_file(data_dir, name, sample)
        add_parquet_file(
            data_dir,
            name,
            pa.Table.from_pylist(edge_case_rows.get(name, []), sample.schema),
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Return a directory in which every table except ``scorecards`` is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        add_parquet_file(
            data_dir,
            name,
            read_sample_table(name)[: None if name == "scorecards" else 0],
        )
    return str(data_dir)
