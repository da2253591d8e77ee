"""Tests that a line is removed if and only if it appears on enough distinct sites."""

from collections import Counter

from taskloom.llm import jobs, jobs_sql
from taskloom.llm.line_dedup import remove_boilerplate_lines, find_boilerplate_lines
from tests.llm.corpus import make_documents_df
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_duckdb_sql,
    get_sample_data_dir,
)


def test_job_matches_reference_sql_without_python_udfs(spark):
    cleaned_df = jobs.documents_without_boilerplate(
        spark, get_sample_data_dir("sf0.01")
    )
    assert_same_rows(
        cleaned_df,
        run_duckdb_sql(
            get_sample_data_dir("sf0.01"), jobs_sql.DOCUMENTS_WITHOUT_BOILERPLATE
        ),
    )
    assert not any(
        keyword in get_physical_plan(cleaned_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_remove_boilerplate_handles_edge_case_rows(spark, without_broadcasts):
    long_doc_lines = [f"line {n}" for n in range(30_000)]
    cases = [
        ((1, "Menu\nfirst\n\ntwo sites", "a"), "first\n\ntwo sites", 1),
        ((2, "two sites\n\n  Menu\r\nMenu", "b"), "two sites\n", 2),
        ((2, "two sites\n\n  Menu\r\nMenu", "b"), "two sites\n", 2),
        ((3, "Menu", "c"), "", 1),
        ((None, "two sites\n\nMenu", None), "two sites\n", 1),
        ((4, None, "c"), None, 0),
        ((5, "", "c"), "", 0),
        (
            (6, "\nMenu\n".join(long_doc_lines), "c"),
            "\n".join(long_doc_lines),
            len(long_doc_lines) - 1,
        ),
    ]
    docs_df = make_documents_df(spark, (row for row, _, _ in cases))
    cleaned_df = remove_boilerplate_lines(docs_df, min_sites=3)
    assert cleaned_df.columns == [*docs_df.columns, "n_removed_lines"]
    actual = Counter(
        (row.doc_id, row.text, row.n_removed_lines, row.line)
        for row in cleaned_df.collect()
    )
    assert actual == Counter(
        (row[0], text, n_removed, "extra") for row, text, n_removed in cases
    )


def test_falls_back_to_exact_counts_when_sketch_is_inconclusive(spark):
    site_counts = [3, *range(190, 210), 2000]
    rows = [
        (site, "\n".join(f"on {n}" for n in site_counts if site < n), f"site{site}")
        for site in range(2000)
    ]
    boilerplate_rows = find_boilerplate_lines(
        make_documents_df(spark, rows), min_sites=200, sketch_bits=6
    ).collect()
    assert sorted(row.n_sites for row in boilerplate_rows if row.is_exact) == list(
        range(200, 210)
    )
    assert len(boilerplate_rows) == 11


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate_lines(make_documents_df(spark, [])).count() == 0
