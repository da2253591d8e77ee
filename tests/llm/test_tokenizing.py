"""Tests that token storage, chunked encoding and token counts match the tokenizers library."""

import json
import tracemalloc
from collections import Counter
from functools import cache
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taskloom.llm import pretokens, token_counts
from taskloom.llm.chunked_bpe import (
    ChunkCodec,
    Chunks,
    decode_documents,
    encode_documents,
)
from taskloom.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from taskloom.llm.planes import BIT_PLANES, BYTE_PLANES, pack_planes, unpack_planes
from taskloom.llm.pretokens import (
    PieceEncoder,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from taskloom.llm.token_counts import LengthTable, count_tokens
from taskloom.llm.token_store import read_id_range, read_token_store, write_token_store
from taskloom.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents_df,
    unpack_token_ids,
    reference_token_ids,
    generate_prose,
)

FRAGMENTS = [
    *" \n\t'.,<|>!aZ09éİΣß́  　\x1f\x85😀語",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]
edge_case_text_strategy = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=120
).map("".join)
edge_case_texts_strategy = st.lists(edge_case_text_strategy, max_size=5)


@cache
def load_encoders(name: str) -> tuple[PieceEncoder, Tokenizer]:
    tokenizer_json = read_tokenizer_json(resolve_tokenizer_path(name))
    return PieceEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@cache
def codec() -> ChunkCodec:
    return ChunkCodec(read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=150)
@given(edge_case_texts_strategy)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    encoder, reference_tokenizer = load_encoders(name)
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(unpack_token_ids, encoded)) == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_split_points_are_safe_across_unicode_characters(name):
    text = "".join(f"{c}. {c}  {c}'s!{c},{c}\n" for c in map(chr, range(0x3100)))
    assert (
        unpack_token_ids(load_encoders(name)[0].encode(pa.array([text]))[0].as_py())
        == reference_token_ids(name, [text])[0]
    )


def test_text_is_not_split_for_unrecognized_tokenizer_config():
    tokenizer_config = json.loads(
        read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoded = PieceEncoder(json.dumps(tokenizer_config)).encode(pa.array(["a, b.\nc"]))
    assert (
        unpack_token_ids(encoded[0].as_py())
        == Tokenizer.from_str(json.dumps(tokenizer_config)).encode("a, b.\nc").ids
    )


def make_distinct_pieces(count: int) -> list[str]:
    return [f" {number}" for number in range(10**6, 10**6 + count)]


def test_piece_cache_has_low_memory_overhead():
    encoder = PieceEncoder(read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)))
    pieces = make_distinct_pieces(30_000)
    texts = pa.array(["".join(pieces)])
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        payload_bytes = texts.nbytes + encoder.encode(texts).nbytes
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < payload_bytes + 32 * len(pieces)


def test_encoder_uses_small_batches_and_rarely_reencodes_pieces():
    encoder = PieceEncoder(read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)))
    pieces = make_distinct_pieces(30_000)
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    texts = ["".join(pieces)]
    for _ in range(2):
        assert list(
            map(unpack_token_ids, encoder.encode(pa.array(texts)).to_pylist())
        ) == reference_token_ids(BYTE_TOKENIZER, texts)
    chars_per_batch = [
        len("".join(call.args[0]))
        for call in tokenizer_spy.encode_batch_fast.call_args_list
    ]
    assert max(chars_per_batch) < 20_000
    assert sum(chars_per_batch) < 1.05 * len(texts[0])


@pytest.mark.parametrize("room", [1, 50])
def test_small_cache_capacity_does_not_change_token_ids(monkeypatch, room):
    monkeypatch.setattr(pretokens, "CACHED_PIECES", room)
    encoder = PieceEncoder(read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)))
    texts = [*EDGE_CASE_TEXTS[1:], *map(generate_prose, range(5))] * 2
    encoded = [
        unpack_token_ids(encoder.encode(pa.array([text]))[0].as_py()) for text in texts
    ]
    assert encoded == reference_token_ids(BYTE_TOKENIZER, texts)


@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 3)),
    st.sampled_from([BIT_PLANES, BYTE_PLANES]),
)
def test_planes_round_trip(values, plane_bits):
    frames = pack_planes(np.array(values, np.uint32), plane_bits)
    assert unpack_planes(frames, len(values), plane_bits).tolist() == values


@pytest.mark.parametrize(
    ("block_ids", "plane_bits"), [(500, BIT_PLANES), (65_536, BYTE_PLANES)]
)
def test_token_store_round_trips_all_documents_in_order(
    spark, tmp_path, block_ids, plane_bits
):
    rows = make_edge_case_rows()
    store_path = str(tmp_path / "store")
    write_token_store(
        make_documents_df(spark, rows),
        store_path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        block_ids,
        plane_bits,
    )
    stored_rows = sorted(
        read_token_store(spark, store_path).collect(), key=lambda row: row.start
    )

    expected = zip(
        (row[0] for row in rows),
        reference_token_ids(WORD_TOKENIZER, (row[1] for row in rows)),
    )
    assert Counter(
        (row.doc_id, *unpack_token_ids(row.ids)) for row in stored_rows
    ) == Counter((doc_id, *ids, 2) for doc_id, ids in expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(row[0] for row in rows[:-1]),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(len(row.ids) // 4 for row in stored_rows[:-1])]
    ).tolist()
    range_bytes = b"".join(
        row.ids
        for row in sorted(read_id_range(spark, store_path, 499, 70_000).collect())
    )
    assert range_bytes == b"".join(row.ids for row in stored_rows)[4 * 499 : 4 * 70_000]


def test_empty_token_store_reads_back_empty_and_is_not_overwritten(spark, tmp_path):
    store_path = str(tmp_path / "store")
    write_token_store(
        make_documents_df(spark, []),
        store_path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    assert (
        read_token_store(spark, store_path).count()
        == read_id_range(spark, store_path, 0, 10).count()
        == 0
    )
    with pytest.raises(AnalysisException):
        write_token_store(
            make_documents_df(spark, []),
            store_path,
            resolve_tokenizer_path(WORD_TOKENIZER),
            2,
        )


def test_read_raises_on_chunk_checksum_mismatch(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, [(1, "some text")]),
        f"{tmp_path}/sound",
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    # Copy the store with a deliberately corrupted checksum.
    spark.read.parquet(f"{tmp_path}/sound/chunks").withColumn(
        "crc32", F.lit(1)
    ).write.parquet(f"{tmp_path}/bad/chunks")
    spark.read.parquet(f"{tmp_path}/sound/index").write.parquet(f"{tmp_path}/bad/index")
    with pytest.raises(PythonException, match="damaged"):
        read_token_store(spark, f"{tmp_path}/bad").collect()


@settings(deadline=None, max_examples=150)
@given(edge_case_texts_strategy)
def test_chunked_encoding_matches_full_text_encoding(texts):
    texts = [text * 3 + generate_prose(len(text), 20) + text for text in texts]
    ids = codec().encode(Chunks(pa.array(texts, pa.string()), 32), {})
    assert list(map(unpack_token_ids, ids.to_pylist())) == [
        load_encoders(BYTE_TOKENIZER)[1].encode(text).ids for text in texts
    ]
    assert codec().decode(ids).to_pylist() == texts


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_prose(1, 600)
    standalone_digests, embedded_digests = (
        Chunks(pa.array([text]), 128).digests
        for text in (passage, generate_prose(2) + passage + generate_prose(3))
    )
    assert len(standalone_digests) > 15 and set(standalone_digests[2:-1]) <= set(
        embedded_digests
    )


def assert_chunked_encoding_matches(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (
                100 + n,
                generate_prose(200 + n)
                + generate_prose(1000, 400)
                + EDGE_CASE_TEXTS[n + 1],
            )
            for n in range(6)
        ),
    ]
    encoded = encode_documents(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        128,
        with_decoded=True,
    ).collect()
    expected = zip(rows, reference_token_ids(BYTE_TOKENIZER, (row[1] for row in rows)))
    assert Counter(
        (row.doc_id, row.decoded, row.n_tokens, *unpack_token_ids(row.ids))
        for row in encoded
    ) == Counter(
        (doc_id, text or "", len(ids), *ids) for (doc_id, text), ids in expected
    )
    assert {row.doc_id for row in encoded if row.n_shared_chunks > 10} == set(
        range(100, 106)
    )


def test_shared_chunks_are_reused_without_changing_token_ids(spark):
    assert_chunked_encoding_matches(spark)


def test_shared_chunks_are_reused_without_broadcasts(spark, without_broadcasts):
    assert_chunked_encoding_matches(spark)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    id_sequences = [
        *np.random.default_rng(0).integers(0, 400, (20, 30)).tolist(),
        [50256, 99_999, 64],
        [],
    ]
    encoded_rows = [
        (doc_id, np.array(ids, "<u4").tobytes())
        for doc_id, ids in enumerate(id_sequences)
    ] + [(len(id_sequences), None)]
    decoded_df = decode_documents(
        create_small_table(spark, encoded_rows, "doc_id BIGINT, ids BINARY"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    expected = load_encoders(BYTE_TOKENIZER)[1].decode_batch(
        [*id_sequences, []], skip_special_tokens=False
    )
    assert [row.text for row in sorted(decoded_df.collect())] == expected


def test_chunked_encoding_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            make_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        )


@given(
    st.lists(st.binary(min_size=1, max_size=15), unique=True),
    st.lists(st.binary(min_size=1, max_size=20)),
)
def test_length_table_matches_dict_lookup(pieces, extra_keys):
    expected = {piece: len(piece) for piece in pieces}
    table = LengthTable.of(
        pa.array(pieces, pa.binary()), np.array(list(expected.values()), np.int8)
    )
    lookup_keys = [*pieces, *extra_keys, *(piece + b"\0" for piece in pieces)]
    assert table.get(pa.array(lookup_keys, pa.binary())).tolist() == [
        expected.get(piece, -1) for piece in lookup_keys
    ]


@pytest.mark.parametrize("table_size", [20, 100_000])
def test_token_counts_are_independent_of_lookup_table_size(
    spark, monkeypatch, table_size
):
    monkeypatch.setattr(token_counts, "MERGED_SUMMARIES", 2)
    rows = make_edge_case_rows()
    counts_df = count_tokens(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        table_size,
    )
    expected = zip(rows, reference_token_ids(BYTE_TOKENIZER, (row[1] for row in rows)))
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in expected
    )


@pytest.mark.parametrize("operator", [count_tokens, encode_documents])
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_yields_no_tokens(spark, operator, rows):
    result_df = operator(
        make_documents_df(spark, rows), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    assert [row.n_tokens for row in result_df.collect()] == [0] * len(rows)
