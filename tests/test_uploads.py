"""Tests for CSV upload validation and ingestion, using Python's csv module as the reference parser."""

import csv
import io
import random
from collections import Counter

import pyarrow as pa
import pytest

from taskloom.functions.parsing import MISSING_MARKERS
from taskloom.jobs import loading, streams
from taskloom.schema import TASK_COLUMNS
from taskloom.sources.uploads import RECORDS_PER_CHUNK
from tests.support import add_parquet_file, read_sample_table

HEADER = ",".join(TASK_COLUMNS)


def make_edge_case_csv_texts() -> list[str | None]:
    """Generate synthetic CSV contents covering edge cases and malformed input."""
    texts = [None, "", "\ufeff", "\r\n\n", HEADER, f'\n\n{HEADER}\n \n""\n,\n']
    texts += [f"{HEADER},Task ID\nx", "task_id\n1,2"]
    texts += [
        f"{HEADER},Note, Note \n",
        f"{HEADER},Note,note,\n{',' * 15}a,b,c",
        f'{HEADER}\n5" disk,back\\,"end\\"',
    ]
    texts += [
        HEADER + "".join(f"\nW{n}" for n in range(2 * RECORDS_PER_CHUNK + 1)),
        f'{HEADER}\n"{'""x' * 50_000}"',
    ]
    rng = random.Random(7)
    for _ in range(40):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="\r\n",
        )
        writer.writerow(rng.sample([*map(str.upper, TASK_COLUMNS), "Unit, local"], 16))
        for _ in range(rng.randrange(12)):
            tokens = ['"', ",", "\n", "\r\n", "\r", " ", "\\", "7", ".5", "é😀", "N/A"]
            field_count = rng.randint(12, 17)
            writer.writerow(
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(field_count)
            )
        texts.append(buffer.getvalue())
    return texts


def reference_parse_upload(text: str | None) -> dict:
    """Return the expected validation result and loaded rows for one file."""
    lines = [
        line
        for line in csv.reader(
            io.StringIO((text or "").removeprefix("\ufeff"), newline="")
        )
        if line
    ]
    header = [name.strip() for name in (lines or [[]])[0]]
    records = lines[1:]
    column_names = [
        (
            normalized
            if (normalized := name.lower().replace(" ", "_")) in TASK_COLUMNS
            else name
        )
        for name in header
    ]
    missing_columns = [column for column in TASK_COLUMNS if column not in column_names]
    errors = {
        "empty": not lines,
        "missing_columns": missing_columns,
        "colliding_columns": len(set(column_names)) < len(column_names),
    }
    status = next((error for error, present in errors.items() if present), "accepted")
    valid_records = [
        dict(zip(column_names, record))
        for record in records
        if len(record) <= len(column_names)
    ]
    extra_columns = "|".join(name for name in column_names if name not in TASK_COLUMNS)
    rows = [
        tuple(
            None if row.get(c, "") in MISSING_MARKERS else row[c] for c in TASK_COLUMNS
        )
        for row in valid_records
    ]
    validation_result = (
        status,
        "|".join(missing_columns),
        extra_columns,
        len(records),
        len(records) - len(valid_records),
    )
    return {"verdict": validation_result, "rows": rows if status == "accepted" else []}


@pytest.fixture(scope="module")
def files() -> pa.Table:
    sample = read_sample_table("task_files", "sf0.01")
    edge_cases = [
        {"file_id": -n, "site_id": 1, "csv_text": text}
        for n, text in enumerate(make_edge_case_csv_texts(), 1)
    ]
    return pa.concat_tables([sample, pa.Table.from_pylist(edge_cases, sample.schema)])


@pytest.fixture(scope="module")
def expected(files) -> dict[int, dict]:
    return {
        file["file_id"]: reference_parse_upload(file["csv_text"])
        for file in files.to_pylist()
    }


def test_file_validation_matches_reference_parser(spark, files, expected, tmp_path):
    add_parquet_file(tmp_path, "task_files", files)
    validation_results = loading.validate_task_files(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, validation_results)) == sorted(
        (file_id, *file["verdict"]) for file_id, file in expected.items()
    )


def test_ingestion_loads_valid_records_and_quarantines_invalid_ones(
    spark, files, expected, tmp_path
):
    add_parquet_file(tmp_path, "task_files", files)
    loaded_rows = (
        loading.ingest_task_files(spark, str(tmp_path), tmp_path / "out")
        .drop("site_id")
        .collect()
    )
    assert Counter(map(tuple, loaded_rows)) == Counter(
        (file_id, *row) for file_id, file in expected.items() for row in file["rows"]
    )

    def read_report(name: str):
        return spark.read.parquet(str(tmp_path / "out" / name))

    validation_results = [file["verdict"] for file in expected.values()]
    assert read_report("rejected_files").count() == sum(
        result[0] != "accepted" for result in validation_results
    )
    assert read_report("overlong_records").count() == sum(
        result[4] for result in validation_results if result[0] == "accepted"
    )
    raw_tasks_df = spark.read.parquet(str(tmp_path / "out/raw_tasks"))
    assert raw_tasks_df.filter("file_id = -10").head().extra_values == {
        "Note": "a",
        "note": "b",
        "": "c",
    }


def test_streaming_ingestion_logs_each_upload_exactly_once(
    spark, files, expected, tmp_path
):
    def parse_cost(text: str | None) -> float:
        try:
            return float(text) if text.isascii() and abs(float(text)) < 1e308 else 0
        except (AttributeError, ValueError):
            return 0

    for batch in (files[:50], files[50:]):
        add_parquet_file(tmp_path, "task_files", batch)
        ingestion_log = streams.stream_ingest_files(
            spark, str(tmp_path), tmp_path / "out"
        ).collect()
    assert len(ingestion_log) == len(expected)
    for entry in ingestion_log:
        (status, *_, overlong_count), rows = expected[entry.file_id].values()
        assert entry[2:5] == (
            status,
            len(rows),
            overlong_count if status == "accepted" else 0,
        )
        assert entry.loaded_cost == pytest.approx(
            sum(parse_cost(row[-1]) for row in rows)
        )
    assert spark.read.parquet(str(tmp_path / "out/raw_tasks")).count() == sum(
        entry.loaded_rows for entry in ingestion_log
    )
