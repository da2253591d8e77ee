"""End-to-end tests on a synthetic corpus, checking that each stage's output feeds the next."""

import pytest

import corpus_pipeline
from taskloom.llm.jobs import BYTE_TOKENIZER
from taskloom.sources.tables import create_small_table
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    unpack_token_ids,
    reference_token_ids,
    generate_prose,
)

ITEM = generate_prose(900, 30)
NOTICE = "All rights reserved."


def write_tables(spark, data_dir, rows, labels) -> str:
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_small_table(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_table(spark, [(0, ITEM)], "item_id BIGINT, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def stage_columns(monkeypatch) -> list[list[str]]:
    """Record the input columns of each pipeline stage."""
    recorded = []

    def spy_on(stage):
        return lambda spark, docs_df, data_dir: recorded.append(
            docs_df.columns
        ) or stage(spark, docs_df, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return recorded


@pytest.mark.parametrize(
    "broadcasts", [True, False], ids=["small lookups", "large lookups"]
)
def test_encodes_only_clean_documents(
    spark, tmp_path, stage_columns, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    clean_texts = {n: " ".join(generate_prose(n).split()) for n in range(20)} | {
        20: generate_prose(20, 30_000),
        None: generate_prose(21),
    }
    rows = [(n, f"{NOTICE}\n{text}", f"site{n}") for n, text in clean_texts.items()]
    low_quality = [
        (30 + n, generate_prose(30 + n).replace(" ", "### ")) for n in range(8)
    ] + [(40, None), (41, ""), (42, "spam " * 99)]
    duplicates = [
        rows[0],
        (50, clean_texts[1], None),
        (51, replace_words(clean_texts[2], 60)),
    ]
    contaminated = (60, generate_prose(60) + ITEM + generate_prose(61))
    labels = [(n, 1) for n in range(12)] + [(30 + n, 0) for n in range(6)]

    encoded = corpus_pipeline.run(
        spark,
        write_tables(
            spark, tmp_path, [*rows, *low_quality, *duplicates, contaminated], labels
        ),
    ).collect()
    assert len(encoded) == len(clean_texts)
    expected = dict(
        zip(clean_texts, reference_token_ids(BYTE_TOKENIZER, clean_texts.values()))
    )
    assert {row.doc_id: unpack_token_ids(row.ids) for row in encoded} == expected
    assert all(
        columns[: len(stage_columns[0])] == stage_columns[0]
        for columns in stage_columns
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
