"""TF-IDF weights for word shingles, using corpus-wide document frequencies.

Exploding to one row per shingle, aggregating and joining back would shuffle many times the corpus size. Instead, each
*block* of texts sends its distinct shingles to each hash *bucket* as one packed request row, and the bucket responds
with the document frequencies of those that occur in more than one text. A block requests each shingle only once,
however frequent it is. The texts themselves are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from taskloom.llm.batches import (
    Batches,
    sizes_to_offsets,
    to_binary_array,
    flatten_binary,
    concat_ranges,
    run_start_mask,
    slice_batches,
)
from taskloom.llm.planes import pack_planes, unpack_planes
from taskloom.llm.shingles import shingle_texts

BLOCK_BYTES = 4 * 1024**2
# There is one bucket per BUCKET_BYTES of text. Within a bucket, a shingle is keyed by KEY_BYTES of its hash,
# so about one shingle in a million collides with another.
BUCKET_BYTES, KEY_BYTES = 4 * 1024**2, 5
_KEY_BITS = 8 * KEY_BYTES

# Maps each shingle in a block to its text. It passes through the bucket stage and is regrouped with the responses.
_LAYOUT_TYPE = pa.struct(
    {"nodes": pa.list_(pa.int64()), "size": pa.int64(), "planes": pa.list_(pa.binary())}
)
_DOC_FREQ_REQUEST_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "first": pa.int64(),
        "keys": pa.binary(),
        "texts": pa.binary(),
        "layout": _LAYOUT_TYPE,
    }
)
_DOC_FREQ_RESPONSE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "numbers": pa.binary(),
        "shingles": pa.binary(),
        "texts": pa.binary(),
        "layout": _LAYOUT_TYPE,
    }
)
_VECTOR_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "total": pa.float64(),
        "common": pa.float64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
    }
)


@dataclass(frozen=True)
class CorpusSize:
    """The number of distinct texts and their total size in bytes."""

    texts: int
    bytes: int


def _table(schema: pa.Schema, **columns) -> pa.Table:
    """Build a table with the given schema, filling omitted columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        {
            field.name: columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in schema
        }
    ).cast(schema)


def _binary_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return flatten_binary(column.combine_chunks())[0].view(dtype)


def _build_doc_freq_requests(
    batch: pa.RecordBatch, block_id: int, width: int, bucket_count: int
) -> pa.Table:
    """Build a block's layout row and per-bucket requests with its distinct shingles and local document frequencies."""
    shingled = shingle_texts(batch["text"], width)
    shingles = shingled.hashes % np.uint64(bucket_count << _KEY_BITS)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_indices = np.repeat(
        np.arange(len(batch), dtype=np.uint32), np.diff(shingled.bounds)
    )[order]
    is_first = run_start_mask(shingles)
    distinct_shingles = shingles[is_first]
    doc_freqs = np.bincount(
        np.cumsum(is_first)[run_start_mask(shingles, text_indices)] - 1
    ).astype(np.uint32)

    bucket_starts = np.flatnonzero(run_start_mask(distinct_shingles >> _KEY_BITS))
    offsets = np.append(bucket_starts, len(distinct_shingles))
    requests = _table(
        _DOC_FREQ_REQUEST_SCHEMA,
        bucket=distinct_shingles[bucket_starts] >> _KEY_BITS,
        block=np.full(len(bucket_starts), block_id),
        first=bucket_starts,
        keys=to_binary_array(
            distinct_shingles.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES], offsets
        ),
        texts=to_binary_array(doc_freqs, offsets),
    )
    layout = {
        "nodes": batch["node"].to_pylist(),
        "size": len(text_indices),
        "planes": pack_planes(text_indices << 1 | is_first),
    }
    layout_row = _table(
        _DOC_FREQ_REQUEST_SCHEMA,
        bucket=[~block_id],
        block=[block_id],
        layout=pa.array([layout], _LAYOUT_TYPE),
    )
    return pa.concat_tables([requests, layout_row])


def _build_doc_freq_responses(requests: pa.Table) -> pa.Table:
    """Return, per block, the document frequencies of its shingles in this bucket that occur in more than one text."""
    bucket = requests["bucket"][0].as_py()
    if bucket < 0:
        return _table(
            _DOC_FREQ_RESPONSE_SCHEMA,
            block=requests["block"],
            layout=requests["layout"],
        )
    key_bytes, byte_offsets = flatten_binary(requests["keys"].combine_chunks())
    keys = (
        np.pad(key_bytes.reshape(-1, KEY_BYTES), ((0, 0), (0, 8 - KEY_BYTES)))
        .view(np.uint64)
        .ravel()
    )
    ranks = np.unique(keys, return_inverse=True)[1]
    doc_freqs = np.bincount(ranks, _binary_to_numpy(requests["texts"], np.uint32))[
        ranks
    ]

    is_shared = doc_freqs > 1
    offsets = byte_offsets // KEY_BYTES
    starts = requests["first"].to_numpy()
    shingle_indices = concat_ranges(starts, starts + np.diff(offsets))
    offsets = sizes_to_offsets(is_shared)[offsets]
    responses = _table(
        _DOC_FREQ_RESPONSE_SCHEMA,
        block=requests["block"],
        numbers=to_binary_array(shingle_indices[is_shared].astype(np.uint32), offsets),
        shingles=to_binary_array(bucket << 32 | ranks[is_shared], offsets),
        texts=to_binary_array(doc_freqs[is_shared].astype(np.float32), offsets),
    )
    return responses.filter(np.diff(offsets) > 0)


def _compute_block_vectors(
    responses: pa.Table, corpus: CorpusSize, idf_power: float, min_common_ratio: float
) -> pa.Table:
    """Compute the TF-IDF vectors of a block's texts from its layout and document frequency responses."""
    layout = responses["layout"].drop_null()[0].as_py()
    responses = responses.filter(responses["layout"].is_null())
    nodes = np.array(layout["nodes"], np.int64)
    postings = unpack_planes(layout["planes"], layout["size"])
    shingle_indices, text_indices = (
        np.cumsum(postings & 1, dtype=np.int64) - 1,
        postings >> 1,
    )

    shingles, doc_freqs = np.zeros(len(postings), np.int64), np.ones(len(postings))
    shared_indices = _binary_to_numpy(responses["numbers"], np.uint32)
    shingles[shared_indices] = _binary_to_numpy(responses["shingles"], np.int64)
    doc_freqs[shared_indices] = _binary_to_numpy(responses["texts"], np.float32)

    run_starts = np.flatnonzero(run_start_mask(shingle_indices, text_indices))
    text_indices, shingles, doc_freqs = (
        text_indices[run_starts],
        shingles[shingle_indices[run_starts]],
        doc_freqs[shingle_indices[run_starts]],
    )
    idf = 1 + np.log((1 + corpus.texts) / (1 + doc_freqs))
    weights = (np.diff(run_starts, append=len(postings)) * idf**idf_power).astype(
        np.float32
    )
    total, common = (
        np.bincount(text_indices, values, len(nodes))
        for values in (weights, weights * (doc_freqs > 1))
    )

    is_candidate = (common > 0) & (common >= min_common_ratio * total)
    output_indices = np.flatnonzero(is_candidate[text_indices] & (doc_freqs > 1))
    output_indices = output_indices[
        np.argsort(text_indices[output_indices], kind="stable")
    ]
    offsets = sizes_to_offsets(
        np.bincount(text_indices[output_indices], minlength=len(nodes))[is_candidate]
    )
    vectors = {
        "shingles": to_binary_array(shingles[output_indices], offsets),
        "weights": to_binary_array(weights[output_indices], offsets),
    }
    return _table(
        _VECTOR_SCHEMA,
        node=nodes[is_candidate],
        total=total[is_candidate],
        common=common[is_candidate],
        **vectors
    )


def compute_tfidf_vectors(
    texts_df: DataFrame,
    corpus: CorpusSize,
    width: int,
    idf_power: float,
    min_common_ratio: float,
) -> DataFrame:
    """Compute TF-IDF vectors for a DataFrame of distinct texts with ``node`` and ``text`` columns.

    A shingle's weight is ``tf * (1 + ln((1 + corpus.texts) / (1 + df))) ** idf_power``. Each output row contains a
    text's ``total`` weight, the ``common`` weight of the shingles it shares with other texts, and those ``shingles``
    (int64) with their ``weights`` (float32). Texts with ``common / total`` below ``min_common_ratio`` are omitted.
    """
    bucket_count = min(
        math.ceil((corpus.bytes + 1) / BUCKET_BYTES), 2 ** (64 - _KEY_BITS) - 1
    )

    def build_requests(batches: Batches) -> Batches:
        for batch_index, batch in enumerate(slice_batches(batches, size=BLOCK_BYTES)):
            yield from _build_doc_freq_requests(
                batch,
                TaskContext.get().partitionId() << 32 | batch_index,
                width,
                bucket_count,
            ).to_batches()

    def compute_vectors(responses: pa.Table) -> pa.Table:
        return _compute_block_vectors(responses, corpus, idf_power, min_common_ratio)

    # Sort within partitions so that a task retried after executor loss produces the same blocks.
    requests_df = texts_df.sortWithinPartitions("node", "text").mapInArrow(
        build_requests, from_arrow_schema(_DOC_FREQ_REQUEST_SCHEMA)
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _build_doc_freq_responses, from_arrow_schema(_DOC_FREQ_RESPONSE_SCHEMA)
    )
    return responses_df.groupBy("block").applyInArrow(
        compute_vectors, from_arrow_schema(_VECTOR_SCHEMA)
    )
