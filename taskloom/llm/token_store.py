"""Token id storage: fixed-size blocks that are transposed into bit or byte planes and compressed.

A store is a directory with two Parquet tables:

``chunks``  One row per block of ids: a zstandard frame for each bit or byte plane, a checksum, and the documents that
            the block overlaps. A *shard* holds a range of documents; only its last block may be partial.
``index``   One row per chunk: its file name, global token offset, document id range and plane sizes.
            It is written last, so its presence marks the store as complete.
"""

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from taskloom.llm.batches import (
    Batches,
    flatten_binary,
    cache_per_worker,
    slice_batches,
)
from taskloom.llm.frames import broadcast_if_small, select_id_and_text
from taskloom.llm.planes import BIT_PLANES, BYTE_PLANES, pack_planes, unpack_planes
from taskloom.llm.pretokens import TOKEN_ID_DTYPE, PieceEncoder, read_tokenizer_json
from taskloom.operators.ordering import with_block_offsets
from taskloom.sources.workspace import materialize

ROW_GROUP_BYTES = 16 * 1024**2

_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_ids": pa.int64()}
)
_CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int32(),
        "crc32": pa.int64(),
        "plane_bits": pa.int32(),
        "plane_sizes": pa.list_(pa.int32()),
        "planes": pa.list_(pa.binary()),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
_PART_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "doc_id": pa.int64(),
        "part_offset": pa.int64(),
        "ids": pa.binary(),
    }
)


def _iter_fixed_size_blocks(
    encoded_batches: Iterable[tuple[list, pa.Array]], eos_id: int, block_size: int
) -> Iterator[tuple[int, np.ndarray, list[dict]]]:
    """Split a shard's documents into blocks, yielding each block's shard offset, ids and overlapping documents."""
    buffer, offset, documents = np.empty(0, TOKEN_ID_DTYPE), 0, deque()

    def pop_block() -> tuple[int, np.ndarray, list[dict]]:
        nonlocal buffer, offset
        block, buffer = buffer[:block_size], buffer[block_size:]
        offset += len(block)
        block_docs = []
        while documents and documents[0]["offset"] < offset:
            block_docs.append(documents.popleft())
        if block_docs[-1]["offset"] + block_docs[-1]["n_ids"] > offset:
            documents.appendleft(block_docs[-1])
        return offset - len(block), block, block_docs

    for doc_ids, token_ids in encoded_batches:
        data, byte_offsets = flatten_binary(token_ids)
        token_offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        doc_offsets = (
            offset + len(buffer) + token_offsets + np.arange(len(token_offsets))
        ).tolist()
        for doc_id, start, stop in zip(doc_ids, doc_offsets, doc_offsets[1:]):
            documents.append({"doc_id": doc_id, "offset": start, "n_ids": stop - start})
        buffer = np.concatenate(
            (buffer, np.insert(data.view(TOKEN_ID_DTYPE), token_offsets[1:], eos_id))
        )
        while len(buffer) >= block_size:
            yield pop_block()
    if len(buffer):
        yield pop_block()


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    shard_sizes = chunks.groupBy(F.col("shard").alias("block")).agg(
        F.sum("n_ids").alias("size")
    )
    shard_starts = with_block_offsets(shard_sizes, []).select(
        F.col("block").alias("shard"), F.col("earlier").alias("shard_start")
    )
    entries = chunks.select(
        *("shard", "offset", "n_ids", "plane_sizes"),
        F.col("_metadata.file_name").alias("file"),
        F.array_min("documents.doc_id").alias("first_doc_id"),
        F.array_max("documents.doc_id").alias("last_doc_id"),
    )
    joined = entries.join(broadcast_if_small(materialize(shard_starts)), "shard")
    return joined.withColumn("start", F.col("shard_start") + F.col("offset")).drop(
        "shard_start"
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    block_size: int = 65_536,
    plane_bits: int = BYTE_PLANES,
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write the token ids to a new store in ``doc_id`` order.

    A null or empty text produces only the EOS token. Rows are not deduplicated; null ``doc_id`` values sort first, and
    ties are broken by text hash. Other columns are ignored. Empty input produces an empty store.
    An existing store is never overwritten.
    """
    if plane_bits not in (BIT_PLANES, BYTE_PLANES) or block_size < 1:
        raise ValueError(
            "A plane holds 1 or 8 bits of each id, and a block at least one id."
        )
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, PieceEncoder, read_tokenizer_json(tokenizer_path)
    )

    def pack_shard(batches: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        encoded_batches = (
            (batch["doc_id"].to_pylist(), get_encoder().encode(batch["text"]))
            for batch in slice_batches(batches)
        )
        for offset, ids, documents in _iter_fixed_size_blocks(
            encoded_batches, eos_id, block_size
        ):
            planes = pack_planes(ids, plane_bits)
            chunk = (
                shard,
                offset,
                len(ids),
                zlib.crc32(ids),
                plane_bits,
                list(map(len, planes)),
                planes,
                documents,
            )
            yield pa.record_batch([[value] for value in chunk], _CHUNK_SCHEMA)

    sort_keys = ("doc_id", F.xxhash64("text"))
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    chunks = sorted_docs.mapInArrow(pack_shard, from_arrow_schema(_CHUNK_SCHEMA))
    write_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.enable.dictionary": False,
    }
    chunks.write.options(**write_options).parquet(f"{path}/chunks", compression="none")
    _build_chunk_index(spark.read.parquet(f"{path}/chunks")).write.parquet(
        f"{path}/index"
    )


def _unpack_chunks(batches: Batches) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each chunk with its unpacked token ids, after verifying its checksum."""
    for batch in batches:
        for row in batch.to_struct_array():
            chunk = row.as_py()
            ids = unpack_planes(chunk["planes"], chunk["n_ids"], chunk["plane_bits"])
            if zlib.crc32(ids) != chunk["crc32"]:
                raise ValueError(
                    f"The chunk at offset {chunk['offset']} of shard {chunk['shard']} is damaged."
                )
            yield chunk, ids


def _extract_document_parts(chunks: DataFrame, whole: bool) -> DataFrame:
    """Return the documents contained in a single chunk if ``whole``, otherwise the parts of multi-chunk documents."""

    def extract_parts(batches: Batches) -> Batches:
        for chunk, ids in _unpack_chunks(batches):
            parts = []
            for document in chunk["documents"]:
                start = document["offset"] - chunk["offset"]
                part = ids[max(start, 0) : start + document["n_ids"]]
                if (len(part) == document["n_ids"]) == whole:
                    location = {"shard": chunk["shard"], "part_offset": chunk["offset"]}
                    parts.append(document | location | {"ids": part.tobytes()})
            yield pa.RecordBatch.from_pylist(parts, _PART_SCHEMA)

    return chunks.mapInArrow(extract_parts, from_arrow_schema(_PART_SCHEMA))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (global token offset) and ``ids`` (including the EOS token).

    Only documents that span a chunk boundary are shuffled.
    """
    chunks, index = (
        spark.read.parquet(f"{path}/{table}") for table in ("chunks", "index")
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part_offset", "ids")))
    merged_ids = F.aggregate(
        sorted_parts, F.lit(b""), lambda acc, part: F.concat(acc, part["ids"])
    )
    multi_chunk_docs = (
        _extract_document_parts(chunks, whole=False)
        .groupBy("shard", "offset", "doc_id")
        .agg(merged_ids.alias("ids"))
    )
    documents = (
        _extract_document_parts(chunks, whole=True)
        .drop("part_offset")
        .unionByName(multi_chunk_docs)
    )
    shard_starts = materialize(
        index.where(F.col("offset") == 0).select("shard", "start")
    )
    joined = documents.join(broadcast_if_small(shard_starts), "shard")
    return joined.select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "ids"
    )


def read_id_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at positions ``[start, stop)``, as one row of ``start`` and ``ids`` per chunk.

    The index is used for file pruning, so only chunk files that overlap the range are opened.
    """
    index = spark.read.parquet(f"{path}/index")
    entries = materialize(
        index.where((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start))
    )
    files = [
        f"{path}/chunks/{row.file}"
        for row in entries.select("file").distinct().collect()
    ]
    schema = pa.schema({"start": pa.int64(), "ids": pa.binary()})

    def trim_to_range(batches: Batches) -> Batches:
        for chunk, ids in _unpack_chunks(batches):
            slice_start = max(start, chunk["start"])
            yield pa.record_batch(
                [
                    [slice_start],
                    [
                        ids[
                            slice_start - chunk["start"] : stop - chunk["start"]
                        ].tobytes()
                    ],
                ],
                schema,
            )

    chunks = spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(*files)
    matching_chunks = chunks.join(
        broadcast_if_small(entries.select("shard", "offset", "start")),
        ["shard", "offset"],
    )
    return matching_chunks.mapInArrow(trim_to_range, from_arrow_schema(schema))
