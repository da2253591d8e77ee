"""Deduplication of batch and streaming data from sources with at-least-once delivery."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_deliveries(deliveries: DataFrame, id_column: str) -> DataFrame:
    """Return one row per id. Rows with the same id must be exact duplicates.

    Streaming deduplication uses no watermark, because a duplicate can arrive arbitrarily late. Unlike
    batch ``distinct``, it does no partial aggregation before the shuffle. Duplicates are therefore
    dropped within each Arrow batch first, so that a repeatedly redelivered message cannot overload one task.
    """
    if not deliveries.isStreaming:
        return deliveries.distinct()

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_column], return_index=True)[1])

    return deliveries.mapInArrow(
        deduplicate_within_batches, deliveries.schema
    ).dropDuplicates([id_column])
