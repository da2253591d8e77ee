"""Helpers for processing a partition in size-bounded blocks."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

from taskloom.parallel import register_pickle_by_value

register_pickle_by_value(__name__)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive Arrow batches into non-empty tables of roughly ``target_bytes`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
