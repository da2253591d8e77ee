"""Utilities for processing Arrow batches in bounded-size slices inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Approximate bytes of text a task processes at a time. A single longer text is never split.
SLICE_BYTES = 2 * 1024**2

Batches = Iterable[pa.RecordBatch]


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``size`` bytes in ``column``, which must be non-null."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // size)) + 1
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its offsets, from 0 to the total length."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a binary array whose element i holds the bytes of ``data[offsets[i]:offsets[i + 1]]``.

    The conversion is zero-copy if ``data`` is contiguous.
    """
    data = np.ascontiguousarray(data)
    byte_offsets = np.asarray(offsets, np.int64) * (
        data.itemsize * int(np.prod(data.shape[1:]))
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(data.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, starting at 0."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, stop)`` for each start and stop pair into one array."""
    sizes = np.maximum(stops - starts, 0)
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def cache_per_worker[Made](
    spark: SparkSession, factory: Callable[..., Made], *args
) -> Callable[[], Made]:
    """Broadcast ``args`` and return a getter that tasks call to obtain ``factory(*args)``.

    Each Python worker builds the object once and reuses it, including any internal cache, across tasks.
    """
    broadcast = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(partial(factory, *args))}
    )

    def get_or_create() -> Made:
        cache = broadcast.value
        if "made" not in cache:
            cache["made"] = cloudpickle.loads(cache["recipe"])()
        return cache["made"]

    return get_or_create
