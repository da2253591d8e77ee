"""Schemas and readers for the Parquet input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taskloom.schema import TASK_COLUMNS

_RAW_TASK_SCHEMA = ", ".join(f"{column} STRING" for column in TASK_COLUMNS)

# task_log has no declared schema because its column names vary in spelling and its extra columns pass through.
SCHEMAS = {
    "task_files": "file_id BIGINT, site_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_NTZ, csv_text STRING",
    "task_feed": f"message_id BIGINT, sent_at TIMESTAMP_NTZ, {_RAW_TASK_SCHEMA}, site_id BIGINT, remarks STRING",
    "score_requests": "request_id BIGINT, requested_at TIMESTAMP_NTZ, payload STRING",
    "open_tasks": (
        "task_id STRING, site_id BIGINT, workflow_id STRING, process_name STRING, task_type STRING, "
        "priority_level STRING, department STRING, approval_level STRING, task_start_time TIMESTAMP_NTZ, "
        "estimated_time_minutes DOUBLE"
    ),
    "draft_assignments": "line_id BIGINT, site_id BIGINT, task_id STRING, employee_id STRING, drafted_at TIMESTAMP_NTZ",
    "scorecards": (
        "term_id BIGINT, model_name STRING, feature STRING, category STRING, weight DOUBLE, fill_value DOUBLE"
    ),
}

# Approximate input limit per micro-batch, so that a stream can restart partway through a backlog.
BYTES_PER_BATCH = 256 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.load(table_path(data_dir, name), "parquet", SCHEMAS.get(name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. Files added to its directory arrive as new micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    # The file source rejects a path to a single file but accepts a glob pattern that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as model parameters, without starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
