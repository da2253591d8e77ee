"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate tables are written there as Parquet. Unlike cached blocks, they survive executor
loss, have a known size, and support column pruning in later steps.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Shuffle data is several times larger than its Parquet source, so inputs above this size are split into SLICES buckets.
UNSLICED_BYTES, SLICES = 32 * 1024**2, 4

_lock = threading.RLock()
_app_scratch_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may leave it unconfigured.

    Also sets it as the SparkContext's checkpoint directory if none is set yet.
    """
    sc = spark.sparkContext
    with _lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            shared_dir = tempfile.mkdtemp(prefix="taskloom-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
        return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared directory."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/taskloom-output/{job}-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the current ``scratch_scope`` (if none, the application) exits."""
    return (
        f"{_scoped_scratch_dir.get() or _get_app_scratch_dir(spark)}/{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's intermediate tables on exit, so that long-running jobs do not accumulate them."""
    scratch_dir = new_scratch_path(spark)
    fs, path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(path)
    token = _scoped_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        fs.delete(path, True)


def with_scratch_scope[Job: Callable](job: Job) -> Job:
    """Wrap a ``job(spark, ...)`` function in a ``scratch_scope``. Its result must not depend on scratch files."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each query in this block as soon as the query finishes.

    Otherwise they remain until the JVM garbage-collects the query plan. An explicit session setting is not overridden.
    """
    with _lock:
        if (
            manages_conf := spark in _shuffle_cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
            _shuffle_cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            if manages_conf:
                _shuffle_cleanup_ref_counts[spark] -= 1
                if not _shuffle_cleanup_ref_counts[spark]:
                    del _shuffle_cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def write_table(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Overwrite the Parquet table at ``path``, write a ``_SUCCESS`` marker and return the table read back."""
    writer = df.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_if_incomplete(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, building and writing it only if no previous run completed it."""
    return (
        spark.read.parquet(path)
        if is_complete(spark, path)
        else write_table(build_fn(), path)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage to compute it once and truncate its lineage."""
    return write_table(df, new_scratch_path(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return write_table(build_fn(), path)


def materialize_in_buckets(
    rows: DataFrame,
    keys: Sequence[Column | str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Hash-bucket a large input by ``keys``, apply ``transform`` to each bucket in turn and materialize the results.

    Only one bucket's shuffle data is on disk at a time. Each bucket rescans the input, so only Parquet is bucketed.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    is_parquet = {uri.endswith(".parquet") for uri in rows.inputFiles()} == {True}
    if is_parquet and not is_input_within_size(rows, UNSLICED_BYTES):
        buckets = [
            rows.filter(F.pmod(F.xxhash64(*keys), F.lit(SLICES)) == bucket_id)
            for bucket_id in range(SLICES)
        ]
    else:
        buckets = [rows]
    with shuffle_cleanup_scope(spark):
        for result_df in map(transform, buckets):
            result_df.write.parquet(path, mode="append")
    return spark.read.schema(result_df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a ``_SUCCESS`` marker."""
    return bool(glob_paths(spark, f"{path}/_SUCCESS"))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the existing paths that match a path or glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def is_input_within_size(df: DataFrame, max_bytes: int) -> bool:
    """Return whether a DataFrame has input files and their total size is at most ``max_bytes``."""
    # The file list stays in the JVM, so only the first few files of a large table are inspected.
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    total_bytes = 0
    for uri in input_files:
        fs, path = _resolve_hadoop_path(spark, getattr(spark._jvm, "java.net.URI")(uri))
        total_bytes += fs.getFileStatus(path).getLen()
        if total_bytes > max_bytes:
            return False
    return len(input_files) > 0


def _get_app_scratch_dir(spark: SparkSession) -> str:
    app_id, shared_dir = key = (spark.sparkContext.applicationId, get_shared_dir(spark))
    with _lock:
        if key not in _app_scratch_dirs:
            scratch_dir = f"{shared_dir}/taskloom-scratch-{app_id}-{uuid.uuid4().hex}"
            fs, path = _resolve_hadoop_path(spark, scratch_dir)
            fs.mkdirs(path)
            fs.deleteOnExit(path)
            _app_scratch_dirs[key] = scratch_dir
        return _app_scratch_dirs[key]


def _resolve_hadoop_path(spark: SparkSession, location):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, so that any storage Spark supports works."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
