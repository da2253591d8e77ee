"""Tests for reading task CSV exports and writing CSV reports. Edge-case strings are synthetic."""

from datetime import datetime
from itertools import product

import pytest

from taskloom.jobs import analysis, analysis_sql
from taskloom.jobs.inputs import task_log
from taskloom.operators.cleaning import nullify_missing_markers
from taskloom.schema import TASK_COLUMNS
from taskloom.sources.csv_files import read_task_csv, write_csv
from taskloom.sources.tables import create_small_table
from tests.support import assert_same_rows, run_duckdb_sql, override_spark_conf

HEADER = ",".join(name.title().replace("_", " ") for name in TASK_COLUMNS)


def test_write_csv_is_lossless_and_overwrites_on_rerun(spark, tmp_path):
    texts = [" padded\t", '"', '""', 'a "b", c', "a\r\nb", "a\rb", "\n", "end\\", '\\"']
    texts += ["#hash", " ", "é😀", "x" * 40_000, None]
    rows = [
        (text, n / 7, datetime(1700, 3, 9, 2, 30, 0, n)) for n, text in enumerate(texts)
    ]
    df = create_small_table(
        spark,
        [*rows, ("inf", float("inf"), None)],
        "text STRING, number DOUBLE, time TIMESTAMP_NTZ",
    )
    write_csv(df, str(tmp_path / "report"))
    assert_same_rows(write_csv(df, str(tmp_path / "report")), df)


def test_special_character_sequences_round_trip(spark, tmp_path):
    special_chars = 'a ,"\\#\t\r\n\x00\x1a\x85\u2028\ufeff'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    df = create_small_table(
        spark, [(text, text) for text in texts], "first STRING, last STRING"
    )
    assert_same_rows(write_csv(df, str(tmp_path / "report")), df)


def test_task_log_round_trips_through_csv(spark, awkward_tables, tmp_path):
    log_df = task_log(spark, awkward_tables)
    write_csv(log_df, str(tmp_path / "export"))
    expected_df = nullify_missing_markers(
        log_df.withColumn("site_id", log_df.site_id.cast("string"))
    )
    assert_same_rows(read_task_csv(spark, tmp_path / "export"), expected_df)


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_records_with_extra_fields_raise_or_are_quarantined(spark, tmp_path, gap):
    valid_record = (
        'W1,"Setup,%sphase 1",T1,Intake,Routine,Billing,E1,,,60,90,Yes,Self,4,180' % gap
    )
    malformed_records = [
        valid_record.replace("180", "1,250"),
        "W2,Setup, phase 2,T2,Intake,Routine,Billing,E1,,,60,90,Yes,Self,4,",
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join(
            [
                HEADER,
                malformed_records[0],
                valid_record,
                "W3,short",
                malformed_records[1],
                "",
            ]
        )
    )
    with pytest.raises(ValueError, match="2 records have more fields"):
        read_task_csv(spark, tmp_path / "export.csv")
    valid_df = read_task_csv(
        spark, tmp_path / "export.csv", tmp_path / "quarantine"
    ).select("workflow_id", "cost_per_task")
    assert sorted(valid_df.collect()) == [("W1", "180"), ("W3", None)]
    quarantined_df = spark.read.csv(
        str(tmp_path / "quarantine"), header=True, multiLine=True, escape='"'
    )
    assert (
        sorted(row.record.strip() for row in quarantined_df.collect())
        == malformed_records
    )


def test_large_csv_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    records = [HEADER, *(f'W{n},"a, ""b""",5" disk' for n in range(20_000))]
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        for file_name, last_record, is_split in (
            ("plain.csv", "W,end", True),
            ("broken.csv", 'W,"the\nend"', False),
        ):
            (tmp_path / file_name).write_text("\n".join([*records, last_record]))
            df = read_task_csv(spark, tmp_path / file_name)
            assert (df.count(), len(df.inputFiles()) > 1) == (20_001, is_split)


def test_job_accepts_csv_input(spark, awkward_tables, tmp_path):
    write_csv(task_log(spark, awkward_tables), str(tmp_path / "task_log.csv"))
    expected = run_duckdb_sql(awkward_tables, analysis_sql.DEPARTMENT_SUMMARY)
    for source in (tmp_path, tmp_path / "task_log.csv"):
        assert_same_rows(analysis.department_summary(spark, source), expected)


@pytest.mark.parametrize("gap", [" ", "\r\n"])
def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path, gap):
    path = tmp_path / "export.csv"
    path.write_bytes(
        f'\ufeff{HEADER}, Note ,\r\nW1,"Returns,{gap}""fast""",N/A\r\n\r\n'.encode()
    )
    (row,) = read_task_csv(spark, path).collect()
    expected = dict.fromkeys((*TASK_COLUMNS, "Note", "unnamed_16"))
    assert row.asDict() == expected | {
        "workflow_id": "W1",
        "process_name": f'Returns,{gap[-1]}"fast"',
    }


def test_missing_file_or_invalid_header_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_task_csv(spark, tmp_path / "absent.csv")
    cases = {
        "missing: workflow_id, task_id$": HEADER.replace("Workflow Id", "a").replace(
            "Task Id", "b"
        )
    }
    cases |= {
        "same column: department": f"{HEADER},Department",
        "missing: workflow_id, process_name": "",
    }
    for index, (error_pattern, header) in enumerate(cases.items()):
        (tmp_path / f"{index}.csv").write_text(header)
        with pytest.raises(ValueError, match=error_pattern):
            read_task_csv(spark, tmp_path / f"{index}.csv")


def test_large_partition_is_written_as_multiple_files_for_parallel_reads(
    spark, tmp_path
):
    df = spark.range(0, 450_000, numPartitions=1).selectExpr(
        "id", "'two\\nlines' AS text"
    )
    written_df = write_csv(df, str(tmp_path / "report"))
    rows_per_file = (
        written_df.filter("text = 'two\\nlines'")
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    )
    assert sorted(count for _, count in rows_per_file) == [50_000, 200_000, 200_000]
    assert written_df.rdd.getNumPartitions() > 1


def test_compressed_csv_is_smaller_and_round_trips(spark, tmp_path):
    columns = (f"concat('line one\\nline ', id % 7) AS {name}" for name in TASK_COLUMNS)
    df = spark.range(0, 300, numPartitions=1).selectExpr(*columns)
    assert_same_rows(write_csv(df, str(tmp_path / "export"), compressed=True), df)
    (part_file,) = (tmp_path / "export").glob("part-*.csv.gz")
    assert part_file.stat().st_size < 300 * len(TASK_COLUMNS)
    assert_same_rows(read_task_csv(spark, tmp_path / "export"), df)
