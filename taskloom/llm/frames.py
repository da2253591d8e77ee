"""Shared DataFrame helpers for the inputs and outputs of the text operators."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.columns import quoted_column
from taskloom.operators import joins
from taskloom.sources.workspace import is_input_within_size

# Key sets too large to broadcast use a blocked Bloom filter of at most BITMAP_WORDS 64-bit words.
# Each key sets up to BITS_PER_KEY bits in a single word.
BITMAP_WORDS, BITS_PER_KEY = 2**20, 3


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text. A 64-bit hash would collide across billions of rows."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def pack_row(rows: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct(*map(quoted_column, rows.columns)).alias("row")


def unpack_row(rows: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing any column of the same name in place."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns
            | {name: value.alias(name) for name, value in result_columns.items()}
        ).values()
    )


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's files are within the broadcast threshold."""
    return is_input_within_size(materialized_df, joins.BROADCAST_BYTES)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame's files are small enough; otherwise return it unchanged."""
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def _bloom_word_and_mask(key: str) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""

    def bit_mask(hash_idx: int) -> Column:
        position = (
            F.shiftright(F.xxhash64(key), 6 * hash_idx).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    word_idx = F.pmod(
        F.shiftright(F.xxhash64(key), 6 * BITS_PER_KEY), F.lit(BITMAP_WORDS)
    )
    return word_idx, reduce(
        lambda acc, x: acc.bitwiseOR(x), map(bit_mask, range(BITS_PER_KEY))
    )


def split_by_keys(
    rows: DataFrame, materialized_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on ``key``, without shuffling them.

    The split is exact if ``materialized_df`` is small enough to broadcast. Otherwise its keys are hashed into a Bloom
    filter of bounded size, and the first DataFrame contains more false positives as the filter fills up.
    """
    if fits_broadcast(materialized_df):
        filter_df = materialized_df.select(key)
        condition = key
    else:
        word_idx, mask = _bloom_word_and_mask(key)
        filter_df = materialized_df.groupBy(word_idx.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        condition = (word_idx == F.col("_word")) & (
            F.bitwise_not("_bits").bitwiseAND(mask) == 0
        )
    return rows.join(F.broadcast(filter_df), condition, "left_semi"), rows.join(
        F.broadcast(filter_df), condition, "left_anti"
    )


def left_join_prefiltered(lookup: joins.SkewedJoinLookup, rows: DataFrame) -> DataFrame:
    """Left-join wide rows to a single-key lookup of any size, shuffling only the rows that may match."""
    if fits_broadcast(lookup.table):
        return lookup.attach_to(rows, "left")
    (key,) = lookup.keys
    candidates, unmatched = split_by_keys(rows, lookup.table, key)
    joined = lookup.attach_to(candidates, "left")
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in lookup.table.drop(key).schema
    }
    return joined.union(unmatched.withColumns(null_columns).select(joined.columns))
