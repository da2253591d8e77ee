"""Check that streaming jobs produce the same tables regardless of batching and recover from failures."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from taskloom.jobs import streams, streams_sql
from taskloom.sources.tables import create_small_table
from taskloom.streaming import sinks
from taskloom.streaming.totals import TotalsSpec
from tests.support import add_parquet_file, assert_same_rows, run_duckdb_sql

STREAM_CASES = {
    streams.stream_score_requests: ("score_requests", streams_sql.REQUEST_PREDICTIONS),
    streams.stream_prepare_feed: ("task_feed", streams_sql.PREPARED_MESSAGES),
    streams.merge_task_feed: ("task_feed", streams_sql.MERGED_TASKS),
    streams.stream_department_daily: ("task_feed", streams_sql.DAILY_DEPARTMENTS),
    streams.stream_employee_history: ("task_feed", streams_sql.EMPLOYEE_PROFILES),
    streams.stream_model_monitor: ("task_feed", streams_sql.WEEKLY_OUTCOMES),
}
# A failure is injected after each job writes its second batch to this table. Spark's built-in file sink is excluded.
FAILURE_POINTS = {
    streams.stream_score_requests: "predictions",
    streams.merge_task_feed: "tasks/changes",
    streams.stream_department_daily: "summary/changes",
    streams.stream_employee_history: "totals/changes",
    streams.stream_model_monitor: "periods/changes",
}


@pytest.mark.parametrize("job", STREAM_CASES)
def test_output_is_unaffected_by_reordering_duplicates_and_failure(
    spark, awkward_tables, tmp_path, monkeypatch, job
):
    source, reference_sql = STREAM_CASES[job]
    for name in ("task_log", "scorecards"):
        add_parquet_file(tmp_path, name, run_duckdb_sql(awkward_tables, f"FROM {name}"))
    rows = run_duckdb_sql(awkward_tables, f"FROM {source}")
    shuffled = rows.take(np.random.default_rng(5).permutation(len(rows)))
    original_write = sinks.BatchTable.write

    def write_and_fail(table, batch, batch_id):
        written = original_write(table, batch, batch_id)
        if table.path.endswith(FAILURE_POINTS[job]):
            raise OSError("made-up failure")
        return written

    add_parquet_file(tmp_path, source, shuffled[: len(rows) // 2])
    job(spark, str(tmp_path), tmp_path / "out")
    add_parquet_file(tmp_path, source, shuffled[len(rows) // 3 :])
    if job in FAILURE_POINTS:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patch.setattr(sinks.BatchTable, "write", write_and_fail)
            job(spark, str(tmp_path), tmp_path / "out")
    assert_same_rows(
        job(spark, str(tmp_path), tmp_path / "out"),
        run_duckdb_sql(awkward_tables, reference_sql),
    )


def test_ingestion_loads_each_file_exactly_once_after_partial_write(
    spark, awkward_tables, tmp_path, monkeypatch
):
    files = run_duckdb_sql(awkward_tables, "FROM task_files")
    original_write = sinks.BatchTable.write

    def fail_on_ledger_write(table, batch, batch_id):
        if table.path.endswith("ledger"):
            raise OSError("made-up failure")
        return original_write(table, batch, batch_id)

    add_parquet_file(tmp_path, "task_files", files[: len(files) // 2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(sinks.BatchTable, "write", fail_on_ledger_write)
        streams.stream_ingest_files(spark, str(tmp_path), tmp_path / "resumed")
    add_parquet_file(tmp_path, "task_files", files[len(files) // 2 :])
    output_dirs = (tmp_path / "resumed", tmp_path / "unbroken")
    assert_same_rows(
        *(
            streams.stream_ingest_files(spark, str(tmp_path), output_dir)
            for output_dir in output_dirs
        )
    )
    assert_same_rows(
        *(
            spark.read.parquet(str(output_dir / "raw_tasks")).drop("batch")
            for output_dir in output_dirs
        )
    )


def test_classification_reuses_model_trained_on_first_run(
    spark, awkward_tables, tmp_path, monkeypatch
):
    add_parquet_file(
        tmp_path, "task_log", run_duckdb_sql(awkward_tables, "FROM task_log")
    )
    requests = run_duckdb_sql(awkward_tables, "FROM score_requests")
    add_parquet_file(tmp_path, "score_requests", requests[: len(requests) // 2])
    initial_predictions = streams.stream_classify_requests(
        spark, str(tmp_path), tmp_path / "out"
    ).collect()

    monkeypatch.setattr(
        streams, "fit_models", lambda *args: pytest.fail("The model was trained again.")
    )
    add_parquet_file(tmp_path, "score_requests", requests[len(requests) // 3 :])
    all_predictions = streams.stream_classify_requests(
        spark, str(tmp_path), tmp_path / "out"
    ).collect()
    valid_ids = run_duckdb_sql(awkward_tables, streams_sql.REQUEST_PREDICTIONS)[
        "request_id"
    ].to_pylist()
    assert set(initial_predictions) < set(all_predictions) and sorted(
        row.request_id for row in all_predictions
    ) == sorted(valid_ids)
    assert all(0 <= row.delay_probability <= 1 for row in all_predictions)


def test_upsert_applies_updates_and_deletes_across_snapshots_and_replays(
    spark, tmp_path, monkeypatch
):
    def make_df(*rows):
        return create_small_table(spark, rows, "name STRING, amount INT")

    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    table = sinks.UpsertTable(
        spark, str(tmp_path), make_df().schema, ["name"], live="amount > 0"
    )
    table.start_from(lambda: make_df(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.upsert(make_df(("a", 5), ("d", 6)), 0)
    table.upsert(make_df(("c", 99)), 1)
    table.upsert(make_df(("b", 0), ("d", 7)), 1)
    table.upsert(make_df(("e", 8)), 2)
    assert table.snapshots.batches() == [-1, 1]
    assert sorted(table.read().collect()) == [("a", 5), ("c", 4), ("d", 7), ("e", 8)]
    assert sorted(table.read(before=1).collect()) == [
        ("a", 5),
        ("b", 3),
        ("c", 4),
        ("d", 6),
    ]


def test_retracting_large_values_preserves_sum_precision(spark):
    def make_costs_df(*values):
        return create_small_table(
            spark, [("unit", value) for value in values], "team STRING, cost DOUBLE"
        )

    spec = TotalsSpec(["team"], ["cost"])
    outliers = (1e14 + 0.5, 1e20, 1e300)
    corrected_df = spec.updated(
        spec.of(make_costs_df(0.1, *outliers)),
        added=make_costs_df(0.2),
        withdrawn=make_costs_df(*outliers),
    )
    assert spec.with_sums(corrected_df).select("task_count", "cost").head() == (2, 0.3)
