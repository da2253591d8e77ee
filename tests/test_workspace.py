"""Tests for scratch storage and the stored task history."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from taskloom.jobs import analysis, analysis_sql, loading, loading_sql
from taskloom.jobs.inputs import STORED_HISTORY, load_prepared_history
from taskloom.operators import cleaning
from taskloom.parallel import run_concurrently
from taskloom.sources.workspace import (
    materialize,
    is_input_within_size,
    scratch_scope,
    get_shared_dir,
    write_table,
)
from tests.support import (
    RAW_SCHEMA,
    add_parquet_file,
    assert_same_rows,
    make_raw_task,
    run_duckdb_sql,
    read_sample_table,
)


def list_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = list_input_files(materialize(spark.range(0, 3, numPartitions=1)))
    assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    df = spark.range(0, 3, numPartitions=1)
    (unscoped_file,) = list_input_files(materialize(df))
    with scratch_scope(spark):
        (scoped_file,) = list_input_files(
            *run_concurrently(spark, lambda: materialize(df))
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cleaning_removes_shuffle_files_and_leaves_spark_conf_unchanged(
    spark, monkeypatch
):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    monkeypatch.setattr(cleaning, "column_medians", lambda *args: {})
    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    cleaning.deduplicate_and_parse_history(
        spark.createDataFrame(pa.Table.from_pylist([make_raw_task()] * 3, RAW_SCHEMA))
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= files_before and spark.conf.getAll == conf_before


def test_input_size_check_accepts_only_files_within_limit(spark, tmp_path):
    stored_df = write_table(
        spark.range(0, 1000, numPartitions=2), str(tmp_path / "with space and 100%")
    )
    size_bytes = sum(file.stat().st_size for file in tmp_path.glob("*/*.parquet"))
    assert is_input_within_size(stored_df, size_bytes) and not is_input_within_size(
        stored_df, size_bytes - 1
    )
    assert not is_input_within_size(spark.range(10**15), size_bytes)


def test_jobs_read_stored_history_until_task_log_changes(spark, tmp_path):
    def reads_stored_history(df) -> bool:
        return all(
            file.is_relative_to(tmp_path / STORED_HISTORY)
            for file in list_input_files(df)
        )

    add_parquet_file(tmp_path, "task_log", read_sample_table("task_log"))
    medians = load_prepared_history(spark, tmp_path).medians
    assert_same_rows(
        loading.store_prepared_history(spark, tmp_path),
        run_duckdb_sql(tmp_path, loading_sql.PREPARED_TASKS),
    )
    assert load_prepared_history(spark, tmp_path).medians == medians
    summary_df = analysis.department_summary(spark, tmp_path)
    assert reads_stored_history(summary_df)
    assert_same_rows(
        summary_df, run_duckdb_sql(tmp_path, analysis_sql.DEPARTMENT_SUMMARY)
    )

    add_parquet_file(
        tmp_path,
        "task_log",
        pa.Table.from_pylist([make_raw_task(department="Archive")], RAW_SCHEMA),
    )
    summary_df = analysis.department_summary(spark, tmp_path)
    assert not reads_stored_history(summary_df)
    assert_same_rows(
        summary_df, run_duckdb_sql(tmp_path, analysis_sql.DEPARTMENT_SUMMARY)
    )
