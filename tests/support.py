"""Shared test helpers for locating sample data, building small tables and comparing rows."""

import math
import os
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from taskloom.schema import TASK_COLUMNS

RAW_SCHEMA = pa.schema(
    dict.fromkeys(TASK_COLUMNS, pa.string())
    | {"site_id": pa.int64(), "remarks": pa.string()}
)


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_table(name: str, scale: str = "sf0.001") -> pa.Table:
    """Read a sample Parquet table as an Arrow table."""
    return pq.read_table(f"{get_sample_data_dir(scale)}/{name}.parquet")


def make_raw_task(**overrides) -> dict:
    """Build a valid synthetic raw task record with the given field overrides."""
    defaults = (
        "W1",
        "Setup",
        "T1",
        "Intake",
        "Routine",
        "Billing",
        "E1",
        "2025-01-06 09:00:00",
        "2025-01-06 10:30:00",
    )
    return (
        dict(
            zip(
                RAW_SCHEMA.names,
                (*defaults, "60", "90", "Yes", "Self", "4", "180", 1, None),
            )
        )
        | overrides
    )


def make_raw_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a DataFrame from raw task records."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records), RAW_SCHEMA))


def add_parquet_file(data_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Append rows to a table by writing a new Parquet part file to its directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def to_pandas_df(df: DataFrame) -> pd.DataFrame:
    """Collect a small Spark DataFrame into a pandas DataFrame."""
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def override_spark_conf(spark: SparkSession, overrides: dict[str, str]):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_duckdb_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by a key that tolerates small floating-point differences."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} are not {expected_schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
