"""A persistent cache of the prepared history, so that a large log is cleaned once rather than by every job.

The cache stores a fingerprint of the source log files and is invalidated when they change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.functions.columns import quoted_column
from taskloom.operators.history import History, prepare_keyed_history
from taskloom.schema import ROW_KEY
from taskloom.sources.tables import create_small_table
from taskloom.sources.workspace import is_complete, write_table

_METADATA_SCHEMA = "log_version BIGINT, medians MAP<STRING, DOUBLE>"


def _compute_log_fingerprint(spark: SparkSession, log_path: str) -> int:
    """Hash the paths, sizes and modification times of the log files without reading their contents."""
    files = spark.read.load(log_path, "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).head()[0]


def store_history(spark: SparkSession, log_path: str, cache_dir: str) -> DataFrame:
    """Prepare the Parquet log at ``log_path``, overwrite the cache in ``cache_dir`` and return the stored tasks."""
    fingerprint = _compute_log_fingerprint(spark, log_path)
    history = prepare_keyed_history(spark.read.parquet(log_path))
    # Clear the metadata first and write it last, so that a partially written cache is never used.
    write_table(create_small_table(spark, [], _METADATA_SCHEMA), f"{cache_dir}/origin")
    tasks = write_table(history.tasks, f"{cache_dir}/tasks")
    write_table(
        create_small_table(spark, [(fingerprint, history.medians)], _METADATA_SCHEMA),
        f"{cache_dir}/origin",
    )
    return tasks.drop(ROW_KEY)


def load_history(
    spark: SparkSession,
    log_path: str,
    cache_dir: str,
    columns: Sequence[str] | None = None,
) -> History | None:
    """Load the cached history with ``columns`` (default: all). Return ``None`` if it is missing, incomplete or stale."""
    if not is_complete(spark, f"{cache_dir}/origin"):
        return None
    metadata = spark.read.schema(_METADATA_SCHEMA).parquet(f"{cache_dir}/origin").head()
    if metadata is None or metadata.log_version != _compute_log_fingerprint(
        spark, log_path
    ):
        return None
    tasks = spark.read.parquet(f"{cache_dir}/tasks")
    selected = (
        tasks.drop(ROW_KEY)
        if columns is None
        else tasks.select(*map(quoted_column, columns))
    )
    return History(selected, metadata.medians)
