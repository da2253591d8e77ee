"""Idempotent Parquet sinks for ``foreachBatch``: replaying a batch neither loses nor duplicates rows.

Each batch writes its own directory and reads only those of earlier batches. A replay after a
failure therefore sees the same input and overwrites its own output.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from taskloom.functions.blocks import coalesce_batches
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.parallel import map_concurrently
from taskloom.sources.workspace import (
    glob_paths,
    new_scratch_path,
    scratch_scope,
    write_table,
)

# An upsert table is compacted into a new snapshot once this many change batches have accumulated.
BATCHES_PER_SNAPSHOT = 50
# Snapshots are sorted by key hash bucket in runs of RUN_BYTES, so sorting needs no shuffle and never spills.
KEY_BUCKETS, RUN_BYTES = 4096, 64 * 1024**2
# Keep Parquet pages small, since a lookup reads about one page per bucket per sorted run.
_SNAPSHOT_OPTIONS = {"parquet.page.row.count.limit": 512}
_BEFORE_FIRST_BATCH = -1


def for_each_batch(
    stream: DataFrame, output_dir: str, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its ID, checkpointing under ``output_dir``.

    The batch is materialized first, so it is computed only once and its size is known for join
    planning. It is deleted along with all other intermediate tables when the batch finishes.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            path = new_scratch_path(spark)
            batch_df.write.parquet(path)
            handler(spark.read.schema(batch_df.schema).parquet(path), batch_id)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Process all input that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


class BatchTable:
    """An append-only table, partitioned by the ``batch`` that wrote the rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        **write_options: object,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.write_options = write_options

    def batches(self) -> list[int]:
        """Return the IDs of committed batches in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's partition, overwriting any previous attempt, and return the rows read back."""
        return write_table(rows, f"{self.path}/batch={batch_id}", **self.write_options)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed ones), including the ``batch`` partition column."""
        paths = [
            f"{self.path}/batch={batch}"
            for batch in (self.batches() if batch_ids is None else batch_ids)
        ]
        reader = self.spark.read.schema(StructType([*self.schema]).add("batch", "long"))
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )

    def before(self, batch_id: int) -> DataFrame:
        """Read the rows written by batches before ``batch_id``."""
        return self.read([batch for batch in self.batches() if batch < batch_id]).drop(
            "batch"
        )


class UpsertTable:
    """A merge-on-read table in which the latest batch's row for a key replaces all earlier ones.

    Batches store only their changes, which are merged with the latest snapshot at read time. A row
    that fails the SQL predicate ``live`` is a tombstone for its key. Superseded directories are not deleted.
    Snapshot runs are sorted by a hash of ``lookup_columns``: the key, or the subset of it that ``read`` matches on.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        live: str = "true",
        lookup_columns: Sequence[str] = (),
    ):
        snapshot_schema = StructType([*schema]).add("key_bucket", "long")
        self.snapshots = BatchTable(
            spark, f"{path}/snapshots", snapshot_schema, **_SNAPSHOT_OPTIONS
        )
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self.columns = schema.names
        self.key = list(key)
        self.live = live
        self._bucket = F.pmod(F.xxhash64(*(lookup_columns or key)), F.lit(KEY_BUCKETS))

    def _write_snapshot(self, rows: DataFrame, batch_id: int) -> None:
        def sort_runs_by_bucket(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for run in coalesce_batches(record_batches, RUN_BYTES):
                yield from run.take(run["key_bucket"].to_numpy().argsort()).to_batches(
                    max_chunksize=10_000
                )

        bucketed_df = rows.withColumn("key_bucket", self._bucket)
        self.snapshots.write(
            bucketed_df.mapInArrow(sort_runs_by_bucket, bucketed_df.schema), batch_id
        )

    def start_from(self, rows: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot unless a snapshot already exists."""
        if not self.snapshots.batches():
            self._write_snapshot(rows(), _BEFORE_FIRST_BATCH)

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's changes, which must have one row per key, and return them read back."""
        # Exclude the current batch from the snapshot because it may still be replayed.
        if len(self._parts(batch_id)[1]) >= BATCHES_PER_SNAPSHOT:
            self._write_snapshot(self.read(before=batch_id), batch_id - 1)
        return self.changes.write(rows, batch_id)

    def _parts(self, before: float) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the subsequent changes, all earlier than ``before``."""
        snapshot_ids = [batch for batch in self.snapshots.batches() if batch < before][
            -1:
        ]
        latest_snapshot_id = max(snapshot_ids, default=_BEFORE_FIRST_BATCH)
        return snapshot_ids, [
            batch
            for batch in self.changes.batches()
            if latest_snapshot_id < batch < before
        ]

    def _in_buckets_of(self, keys: DataFrame, snapshot_df: DataFrame) -> DataFrame:
        """Filter a snapshot to the buckets of ``keys``, so that Parquet predicate pushdown skips the others."""
        buckets = [
            str(bucket) for (bucket,) in keys.select(self._bucket).distinct().collect()
        ]
        # Snapshots written by older versions have no key_bucket column.
        return snapshot_df.filter(
            f"key_bucket IN ({', '.join(buckets) or -1}) OR key_bucket IS NULL"
        )

    def read(
        self, before: float = math.inf, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state before a batch, optionally semi-joined to the keys in ``matching``."""
        snapshot_ids, change_ids = self._parts(before)
        df, changes_df = self.snapshots.read(snapshot_ids), self.changes.read(
            change_ids
        )
        if matching is not None and (snapshot_ids or change_ids):
            key_lookup = SkewedJoinLookup(matching.distinct(), matching.columns)
            if snapshot_ids:
                df = self._in_buckets_of(key_lookup.table, df)
            df, changes_df = (
                key_lookup.attach_to(part_df, "left_semi")
                for part_df in (df, changes_df)
            )
        if len(change_ids) > 1:
            changes_df = (
                changes_df.groupBy(self.key)
                .agg(F.max_by(F.struct("*"), "batch").alias("last"))
                .select("last.*")
            )
        if change_ids:
            if snapshot_ids:
                df = SkewedJoinLookup(changes_df.select(self.key), self.key).attach_to(
                    df, "left_anti"
                )
            df = df.drop("key_bucket").unionByName(changes_df)
        return df.filter(self.live).select(self.columns)


class FanOutSink:
    """Appends each micro-batch to multiple tables; ``outputs`` maps each table name to its transformation."""

    def __init__(
        self,
        stream: DataFrame,
        output_dir: str,
        outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
    ):
        self.stream = stream
        self.folder = output_dir
        self.outputs = outputs

    def _table(self, name: str, rows: DataFrame) -> BatchTable:
        return BatchTable(
            self.stream.sparkSession, f"{self.folder}/{name}", rows.schema
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to all output tables."""

        def write_output(name: str) -> None:
            output_df = self.outputs[name](batch_df)
            self._table(name, output_df).write(output_df, batch_id)

        map_concurrently(batch_df.sparkSession, write_output, self.outputs)

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that appends micro-batches as they arrive."""
        return for_each_batch(self.stream, self.folder, self.apply)

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the named output table."""
        return self._table(name, self.outputs[name](self.stream)).read().drop("batch")
