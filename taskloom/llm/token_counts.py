"""Partition-local token counting that shuffles neither the texts nor their pre-token streams.

A first pass finds the most frequent pre-tokens. Their token counts are broadcast in a compact hash table, which is the
first lookup tier. The second tier is each worker's local cache in front of the tokenizer.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from taskloom.llm.batches import (
    Batches,
    sizes_to_offsets,
    flatten_binary,
    cache_per_worker,
    splitmix64,
    slice_batches,
)
from taskloom.llm.frames import select_id_and_text
from taskloom.llm.pretokens import TOKEN_ID_DTYPE, PieceEncoder, read_tokenizer_json

# A table key is a piece's zero-padded bytes followed by its length. Longer pieces fall back to the second tier.
KEY_BYTES = 16
# Fan-in of the tree aggregation: the number of frequent-piece summaries merged per task.
MERGED_SUMMARIES = 64

_SUMMARY_SCHEMA = "pieces ARRAY<BINARY>, counts ARRAY<BIGINT>"


def _pack_keys(pieces: pa.Array) -> np.ndarray:
    """Pack each piece into two 64-bit words. An oversized piece's key never collides with that of a short piece."""
    data, offsets = flatten_binary(pieces)
    sizes = np.minimum(np.diff(offsets), KEY_BYTES)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, KEY_BYTES)), KEY_BYTES
    )
    keys = windows[offsets[:-1]] * (np.arange(KEY_BYTES) < sizes[:, None])
    keys[:, -1] = sizes
    return keys.view(np.uint64)


def _hash_to_slots(keys: np.ndarray, slot_count: int) -> np.ndarray:
    return (splitmix64(keys[:, 0] ^ splitmix64(keys[:, 1])) % slot_count).astype(
        np.int64
    )


class LengthTable:
    """An open-addressing hash table mapping short pieces to their token counts. Lookups compare the full key."""

    ABSENT = -1

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        self.keys, self.lengths = keys, lengths

    @classmethod
    def of(cls, pieces: pa.Array, lengths: np.ndarray) -> "LengthTable":
        """Build a table with a load factor of about 0.5 from distinct pieces, each shorter than ``KEY_BYTES``."""
        keys = _pack_keys(pieces)
        slot_count = 2 * len(pieces) + 1
        table = cls(
            np.zeros((slot_count, 2), np.uint64),
            np.full(slot_count, cls.ABSENT, np.int8),
        )
        pending = np.arange(len(keys))
        slots = _hash_to_slots(keys, slot_count)
        while len(pending):
            to_insert = np.unique(slots, return_index=True)[1]
            to_insert = to_insert[table.lengths[slots[to_insert]] == cls.ABSENT]
            table.keys[slots[to_insert]], table.lengths[slots[to_insert]] = (
                keys[pending[to_insert]],
                lengths[pending[to_insert]],
            )
            pending = np.delete(pending, to_insert)
            slots = (np.delete(slots, to_insert) + 1) % slot_count
        return table

    def get(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece, or ``ABSENT`` if it is not in the table."""
        keys = _pack_keys(pieces)
        token_counts = np.full(len(pieces), self.ABSENT, np.int64)
        pending = np.arange(len(keys))
        slots = _hash_to_slots(keys, len(self.lengths))
        while len(pending):
            lengths = self.lengths[slots]
            is_match = (self.keys[slots] == keys[pending]).all(axis=1)
            token_counts[pending[is_match]] = lengths[is_match]
            is_collision = ~is_match & (lengths != self.ABSENT)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.lengths)
        return token_counts


def _merge_piece_counts(
    partial_counts: Iterable[tuple[pa.Array, pa.Array]], size: int
) -> pa.RecordBatch:
    """Merge partial counts into one row with the approximate top ``size`` pieces by frequency, in bounded memory."""
    schema = pa.schema({"piece": pa.binary(), "count": pa.int64()})

    def aggregate_top_k(table: pa.Table) -> pa.Table:
        totals = table.group_by("piece", use_threads=False).aggregate(
            [("count", "sum")]
        )
        totals = totals.select(["piece", "count_sum"]).rename_columns(schema.names)
        return totals.take(
            np.argsort(-totals["count"].to_numpy(), kind="stable")[:size]
        )

    buffer = schema.empty_table()
    for pieces, counts in partial_counts:
        buffer = pa.concat_tables(
            [buffer, pa.table([pieces, counts], schema.names).cast(schema)]
        )
        if len(buffer) > 4 * size:
            buffer = aggregate_top_k(buffer)
    columns = [
        pa.ListArray.from_arrays([0, len(column)], column.combine_chunks())
        for column in aggregate_top_k(buffer).columns
    ]
    return pa.record_batch(columns, ["pieces", "counts"])


def _build_length_table(
    texts: DataFrame, get_encoder: Callable[[], PieceEncoder], size: int
) -> LengthTable:
    """Build the lookup table for a corpus by summarizing each partition in one row and tree-aggregating the rows."""

    def count_pieces(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        pieces, _ = get_encoder().cutter.pieces(batch["text"])
        is_short = pc.less(pc.binary_length(pieces.dictionary), KEY_BYTES)
        return pieces.dictionary.filter(is_short), pa.array(
            np.bincount(pieces.indices.to_numpy())
        ).filter(is_short)

    def summarize_partition(batches: Batches) -> Batches:
        yield _merge_piece_counts(map(count_pieces, slice_batches(batches)), size)

    def merge_summaries(batches: Batches) -> Batches:
        rows = (
            row for batch in batches for row in zip(batch["pieces"], batch["counts"])
        )
        yield _merge_piece_counts(
            ((pieces.values, counts.values) for pieces, counts in rows), size
        )

    def build_table(batches: Batches) -> Batches:
        pieces = next(merge_summaries(batches))["pieces"].flatten()
        lengths = [
            len(ids) // TOKEN_ID_DTYPE.itemsize
            for ids in get_encoder().encode_pieces(pieces.to_pylist())
        ]
        table = LengthTable.of(pieces, np.array(lengths, np.int8))
        yield pa.record_batch(
            {"keys": [table.keys.tobytes()], "lengths": [table.lengths.tobytes()]}
        )

    summaries_df = texts.select("text").mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    num_partitions = texts.rdd.getNumPartitions()
    while (num_partitions := math.ceil(num_partitions / MERGED_SUMMARIES)) > 1:
        summaries_df = summaries_df.repartition(num_partitions).mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    for keys, lengths in (
        summaries_df.repartition(1)
        .mapInArrow(build_table, "keys BINARY, lengths BINARY")
        .collect()
    ):
        return LengthTable(
            np.frombuffer(keys, np.uint64).reshape(-1, 2),
            np.frombuffer(lengths, np.int8),
        )
    return LengthTable.of(pa.array([], pa.binary()), np.empty(0, np.int8))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table_size: int = 100_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 size) and ``n_tokens`` for each row.

    Counts exactly match the tokenizers library without added special tokens, truncation or padding. ``table_size``
    limits the size of the broadcast table (34 bytes per pre-token) and does not affect the result. Null or empty text
    has a count of 0. Duplicate rows and rows with a null id are counted like any other, empty input returns no rows,
    and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    get_encoder = cache_per_worker(
        spark, PieceEncoder, read_tokenizer_json(tokenizer_path)
    )
    length_table = _build_length_table(texts, get_encoder, table_size)
    get_length_table = cache_per_worker(
        spark, LengthTable, length_table.keys, length_table.lengths
    )

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            pieces, text_offsets = get_encoder().cutter.pieces(batch["text"])
            lengths = get_length_table().get(pieces.dictionary)
            misses = np.flatnonzero(lengths == LengthTable.ABSENT)
            encoded = get_encoder().encode_pieces(
                pieces.dictionary.take(misses).to_pylist()
            )
            lengths[misses] = [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded]
            token_counts = np.diff(
                sizes_to_offsets(lengths[pieces.indices.to_numpy()])[text_offsets]
            )
            byte_counts = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": byte_counts,
                    "n_tokens": token_counts,
                }
            )

    return texts.mapInArrow(
        count_partition_tokens, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"
    )
