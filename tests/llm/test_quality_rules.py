"""Tests that text statistics are exact and learned rules generalize to held-out documents."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from taskloom.llm import jobs, jobs_sql
from taskloom.llm.decision_lists import Condition, DecisionList, learn_decision_list
from taskloom.llm.quality_rules import (
    REPORTED_COUNTS,
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from taskloom.sources.tables import read_table, create_small_table
from tests.llm.corpus import make_edge_case_rows, make_documents_df, generate_prose
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_duckdb_sql,
    get_sample_data_dir,
)


def brute_force_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\f\v")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    repetitive_texts = [
        "a " * 5,
        "a " * 6,
        "a b c d e f a b c d e\n#\n#\n# \n \n ",
        "spam " * 30_000,
    ]
    repetitive_texts.append(generate_prose(1, 40) + generate_prose(1, 5))
    rows = [*make_edge_case_rows(), *enumerate(repetitive_texts, 100)]
    evaluated_rows = evaluate_quality(
        make_documents_df(spark, rows), DecisionList()
    ).collect()
    assert len(evaluated_rows) == len(rows)
    for row in evaluated_rows:
        assert tuple(row[name] for name in REPORTED_COUNTS) == brute_force_counts(
            row.text or ""
        )
        assert (
            row.kept
            != row.base_failed
            == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *words: F.length(words[0]))
    evaluated_df = evaluate_quality(
        make_documents_df(
            spark,
            [
                (1, generate_prose(1, 60)),
                (2, generate_prose(1, 40) + generate_prose(1, 5)),
            ],
        ),
        DecisionList(),
    )
    for row in evaluated_df.collect():
        assert row.n_repeat_words == brute_force_counts(row.text)[-1]


def test_job_matches_reference_sql_without_python_udfs_or_shuffle(spark):
    verdicts_df = jobs.quality_verdicts(spark, get_sample_data_dir("sf0.001"))
    assert_same_rows(
        verdicts_df.drop("kept", "rejected_by"),
        run_duckdb_sql(get_sample_data_dir("sf0.001"), jobs_sql.TEXT_STATISTICS),
    )
    assert not any(
        keyword in get_physical_plan(verdicts_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )


def test_recovers_ground_truth_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    is_bad = (features["a"] > 0.8) | ((features["b"] <= 0.3) & (features["c"] > 0.6))
    decision_list = learn_decision_list(features, is_bad ^ (rng.random(6000) < 0.02))
    rules = [
        {(c.feature, c.above, round(c.threshold, 1)) for c in rule}
        for rule in decision_list.rules
    ]
    assert rules[:2] == [{("a", True, 0.8)}, {("b", False, 0.3), ("c", True, 0.6)}]
    assert len(rules) <= 4


def test_rules_are_accurate_on_held_out_labels(spark):
    docs_df, labels_df = (
        read_table(spark, get_sample_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id < 600"))
    evaluated_df = evaluate_quality(
        docs_df.join(labels_df.filter("doc_id >= 600"), "doc_id"), rules
    )
    grouped_by_label = evaluated_df.filter("NOT base_failed").groupBy("quality")
    retention_rates = dict(
        grouped_by_label.agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1


def test_reports_first_matching_rule_and_preserves_input_columns(spark):
    rules = DecisionList(
        ((Condition("capital_share", True, 0.5),), (Condition("n_words", False, 20),))
    )
    texts = [
        generate_prose(1, 15).upper(),
        generate_prose(2, 15),
        generate_prose(3),
        None,
    ]
    docs_df = make_documents_df(spark, enumerate(texts)).withColumn("kept", F.lit(7))
    rejection_reasons = [
        row.rejected_by for row in sorted(evaluate_quality(docs_df, rules).collect())
    ]
    assert rejection_reasons == ["capital_share > 0.5", "n_words <= 20", None, None]
    assert_same_rows(drop_low_quality(docs_df, rules), docs_df.filter("doc_id = 2"))


def test_learns_no_rules_without_examples_of_both_classes(spark):
    labels_df = create_small_table(
        spark,
        [(1, 1), (1, 1), (2, None), (None, 0), (77, 0)],
        "doc_id BIGINT, quality INT",
    )
    for rows in ([], [(1, generate_prose(1)), (2, generate_prose(2).upper())]):
        rules = learn_quality_rules(make_documents_df(spark, rows), labels_df)
        assert str(rules) == "keep otherwise"
        assert drop_low_quality(make_documents_df(spark, rows), rules).count() == len(
            rows
        )
