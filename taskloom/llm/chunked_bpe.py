"""Byte-level BPE tokenization that encodes chunks shared across documents only once.

Content-defined chunking with a rolling hash splits identical passages into identical chunks, regardless of offset.
Chunks that occur in multiple documents are encoded once and joined back to those documents. A chunk boundary may fall
inside a word, so the text around each boundary is re-encoded until the result matches the per-chunk token ids.
"""

import json
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.llm.batches import (
    Batches,
    sizes_to_offsets,
    to_binary_array,
    flatten_binary,
    cache_per_worker,
    splitmix64,
    slice_batches,
)
from taskloom.llm.frames import select_id_and_text, split_by_keys
from taskloom.llm.pretokens import TOKEN_ID_DTYPE, PieceEncoder, read_tokenizer_json
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.sources.workspace import materialize

# Rolling hash window in bytes, which is also the minimum distance between chunk boundaries.
HASH_WINDOW = 32
_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
# Encoding holds several 64-bit values per token in memory, so it uses smaller batches than other steps.
ENCODED_SLICE_BYTES = 512 * 1024


class Chunks:
    """Content-defined chunks of a batch of texts, about ``mean_bytes`` long and aligned to UTF-8 characters."""

    def __init__(self, texts: pa.Array, mean_bytes: int):
        self.data, self.text_bounds = flatten_binary(texts)
        self.joins = self._find_joins(mean_bytes)
        offsets = np.union1d(self.joins, self.text_bounds)
        self.contents = to_binary_array(self.data, offsets)
        self.digests = list(map(xxhash.xxh3_128_digest, self.contents.to_pylist()))
        self.text_numbers = np.searchsorted(self.text_bounds, offsets[:-1], "right") - 1

    def _find_joins(self, mean_bytes: int) -> np.ndarray:
        # Compute the gear hash h = 2h + gear[byte] at every offset, doubling the window on each iteration.
        hashes, window = _GEAR_TABLE[self.data], 1
        while window < HASH_WINDOW:
            hashes[window:] += hashes[:-window] << window
            window *= 2
        offsets = np.flatnonzero(hashes[:-1] < 2**32 // mean_bytes) + 1
        text_starts = self.text_bounds[
            np.searchsorted(self.text_bounds, offsets, "right") - 1
        ]
        is_char_start = (self.data[offsets] & 0xC0) != 0x80
        offsets = offsets[is_char_start & (offsets - text_starts >= HASH_WINDOW)]
        return offsets[np.diff(offsets, prepend=0) >= HASH_WINDOW]


def _token_bytes(config: dict) -> list[bytes]:
    """Return the raw bytes of each token in a byte-level vocabulary, indexed by token id."""
    # Printable Latin-1 bytes map to themselves; all other bytes map to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    to_latin1 = dict(enumerate(sorted(set(range(256)).difference(printable)), 0x100))
    tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    for token_text, token_id in config["model"]["vocab"].items():
        if token_id not in tokens:
            tokens[token_id] = token_text.translate(to_latin1).encode("latin-1")
    return [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]


def _load_byte_level_definition(tokenizer_path: str) -> str:
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    match json.loads(tokenizer_json):
        case {
            "normalizer": None,
            "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False},
        }:
            return tokenizer_json
    raise ValueError(
        "Chunks can be reused only with a byte-level tokenizer that leaves the text as it is."
    )


class ChunkCodec:
    """Encodes chunks, merges them into the exact token ids of the full texts, and decodes token ids."""

    def __init__(self, tokenizer_json: str):
        self.encoder = PieceEncoder(tokenizer_json)
        # Out-of-vocabulary ids decode to the trailing empty entry.
        self._tokens = pa.array(
            [*_token_bytes(json.loads(tokenizer_json)), b""], pa.large_binary()
        )
        self._token_sizes = np.diff(flatten_binary(self._tokens)[1])

    def encode(
        self, chunks: Chunks, cache: Mapping[bytes, bytes]
    ) -> pa.LargeBinaryArray:
        """Return the token ids of each text, reusing the ids of chunks whose digest is in ``cache``."""
        is_uncached = pa.array(
            [digest not in cache for digest in chunks.digests], pa.bool_()
        )
        new_ids = iter(
            self.encoder.encode(chunks.contents.filter(is_uncached)).to_pylist()
        )
        merged_ids = b"".join(
            cache[digest] if digest in cache else next(new_ids)
            for digest in chunks.digests
        )
        ids = np.frombuffer(self._repair_joins(chunks, merged_ids), TOKEN_ID_DTYPE)
        return to_binary_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_sizes[ids]), chunks.text_bounds
            ),
        )

    def _repair_joins(self, chunks: Chunks, merged_ids: bytes) -> bytes:
        """Re-encode the pre-tokens at each chunk boundary, expanding outwards until the token ids stop changing."""
        offsets = self.encoder.cutter.cuts(chunks.data, chunks.text_bounds)
        pretokens = to_binary_array(chunks.data, offsets)
        token_starts = sizes_to_offsets(
            self._token_sizes[np.frombuffer(merged_ids, TOKEN_ID_DTYPE)]
        )
        visited = np.zeros(len(pretokens), bool)
        patches = []
        pending = np.unique(
            np.searchsorted(offsets, [chunks.joins - 1, chunks.joins], "right") - 1
        )
        while len(pending):
            visited[pending] = True
            spans = (
                np.searchsorted(
                    token_starts, [offsets[pending], offsets[pending + 1]]
                ).T
                * TOKEN_ID_DTYPE.itemsize
            )
            encoded = self.encoder.encode_pieces(pretokens.take(pending).to_pylist())
            neighbours = []
            for idx, (start, stop), ids in zip(
                pending.tolist(), spans.tolist(), encoded
            ):
                if merged_ids[start:stop] != ids:
                    patches.append((start, stop, ids))
                    neighbours += (max(idx - 1, 0), min(idx + 1, len(pretokens) - 1))
            pending = np.unique(np.array(neighbours, np.int64))
            pending = pending[~visited[pending]]
        parts, cursor = [], 0
        for start, stop, ids in sorted(patches):
            parts += (merged_ids[cursor:start], ids)
            cursor = stop
        return b"".join([*parts, merged_ids[cursor:]])

    def decode(self, encoded: pa.Array) -> pa.StringArray:
        """Decode each row of token ids, keeping special tokens. Invalid UTF-8 is replaced with U+FFFD."""
        data, offsets = flatten_binary(encoded)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("A row of ids is not a whole number of 32-bit integers.")
        text, token_offsets = flatten_binary(
            self._tokens.take(
                np.minimum(data.view(TOKEN_ID_DTYPE), len(self._tokens) - 1)
            )
        )
        texts = to_binary_array(
            text, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _with_shared_chunks(
    texts: DataFrame, get_codec: Callable[[], ChunkCodec], mean_bytes: int
) -> DataFrame:
    """Add a ``shared`` column with the digests and token ids of chunks that also occur in another document."""

    def extract_digests(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            chunks = Chunks(batch["text"], mean_bytes)
            digests = pa.array(chunks.digests, pa.binary())
            yield pa.record_batch(
                {"holder": batch["holder"].take(chunks.text_numbers), "digest": digests}
            )

    def encode_owned_chunks(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=ENCODED_SLICE_BYTES):
            chunks, digests = (
                Chunks(batch["text"], mean_bytes),
                batch["owned"].flatten().unique(),
            )
            idx_by_digest = dict(zip(chunks.digests, range(len(chunks.digests))))
            ids = get_codec().encoder.encode(
                chunks.contents.take(
                    [idx_by_digest[digest] for digest in digests.to_pylist()]
                )
            )
            yield pa.record_batch({"digest": digests, "ids": ids.cast(pa.binary())})

    # Include doc_id in the join key so that duplicate texts are spread across partitions.
    texts = texts.withColumn(
        "holder",
        F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text")),
    )
    chunk_refs = materialize(
        texts.mapInArrow(
            extract_digests, "holder STRUCT<id: BIGINT, text: BIGINT>, digest BINARY"
        )
    )
    key_ranges = chunk_refs.groupBy("digest").agg(
        F.min("holder").alias("owner"), F.max("holder").alias("last")
    )
    shared_lookup = SkewedJoinLookup(
        key_ranges.filter(F.col("owner") != F.col("last")).drop("last"), ["digest"]
    )
    shared_refs = materialize(
        shared_lookup.attach_to(chunk_refs).select("holder", "digest").distinct()
    )
    # Prefilter so that only texts that may share a chunk are shuffled in the joins below.
    candidates, unmatched = split_by_keys(
        texts, materialize(shared_refs.select("holder").distinct()), "holder"
    )

    owned_digests = shared_lookup.table.groupBy(F.col("owner").alias("holder")).agg(
        F.collect_list("digest").alias("owned")
    )
    owner_docs = candidates.join(owned_digests, "holder").dropDuplicates(["holder"])
    ids_lookup = SkewedJoinLookup(
        owner_docs.mapInArrow(encode_owned_chunks, "digest BINARY, ids BINARY"),
        ["digest"],
    )
    shared_agg = F.collect_list(F.struct("digest", "ids")).alias("shared")
    shared_by_doc = ids_lookup.attach_to(shared_refs).groupBy("holder").agg(shared_agg)
    return (
        candidates.join(shared_by_doc, "holder", "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .drop("holder")
    )


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    mean_chunk_bytes: int = 1024,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids``, ``n_tokens``, ``n_chunks`` and ``n_shared_chunks``.

    ``ids`` holds little-endian uint32 token ids, identical to the tokenizers library's output without added special
    tokens, truncation or padding. ``with_decoded`` adds a ``decoded`` column with the ids decoded back to text.
    Null or empty text yields no tokens. Duplicate rows and rows with a null ``doc_id`` are encoded normally, empty
    input returns no rows, and other columns are ignored.
    """
    if mean_chunk_bytes < HASH_WINDOW:
        raise ValueError(
            f"Chunks cannot be shorter than the {HASH_WINDOW} bytes that the rolling hash sees."
        )
    get_codec = cache_per_worker(
        docs.sparkSession, ChunkCodec, _load_byte_level_definition(tokenizer_path)
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=ENCODED_SLICE_BYTES):
            chunks, shared = (
                Chunks(batch["text"], mean_chunk_bytes),
                batch["shared"].flatten(),
            )
            cache = dict(
                zip(shared.field("digest").to_pylist(), shared.field("ids").to_pylist())
            )
            is_cached = np.array([digest in cache for digest in chunks.digests], bool)
            ids = get_codec().encode(chunks, cache)
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids.cast(pa.binary()),
                "n_tokens": np.diff(flatten_binary(ids)[1]) // TOKEN_ID_DTYPE.itemsize,
                "n_chunks": np.bincount(chunks.text_numbers, minlength=len(batch)),
                "n_shared_chunks": np.bincount(
                    chunks.text_numbers[is_cached], minlength=len(batch)
                ),
            }
            yield pa.record_batch(
                columns | ({"decoded": get_codec().decode(ids)} if with_decoded else {})
            )

    schema = "doc_id BIGINT, ids BINARY, n_tokens BIGINT, n_chunks BIGINT, n_shared_chunks BIGINT"
    texts = _with_shared_chunks(select_id_and_text(docs), get_codec, mean_chunk_bytes)
    return texts.mapInArrow(
        encode_batches, schema + (", decoded STRING" if with_decoded else "")
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` to ``text`` for each ``doc_id``, matching the tokenizers library with special tokens kept.

    Null ``ids`` decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    get_codec = cache_per_worker(
        encoded_df.sparkSession, ChunkCodec, _load_byte_level_definition(tokenizer_path)
    )

    def decode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("ids", F.lit(b"")).alias("ids"),
    )
    return ids_df.mapInArrow(decode_batches, "doc_id BIGINT, text STRING")
