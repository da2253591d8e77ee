"""Document quality filtering with two fixed base rules and a learned decision list. No Python runs on executors."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.columns import alias_columns
from taskloom.llm.decision_lists import DecisionList, learn_decision_list
from taskloom.llm.expressions import evaluate_once
from taskloom.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    sanitize_text,
    unpack_row,
    pack_row,
)
from taskloom.llm.text_statistics import compute_text_counts, compute_text_features
from taskloom.sources.workspace import materialize

MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _fails_base_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rejection rules that supplement the base rules from ``doc_id`` and ``quality`` (0 = bad, 1 = good) labels.

    Features are computed and collected to the driver for at most ``max_examples`` labelled documents, sampled by a hash
    of their id. Null labels and labels with no matching document are ignored, and a document with conflicting labels is
    treated as bad. If either class has no examples, the decision list is empty and only the base rules apply.
    """
    texts_df = select_id_and_text(docs)
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    doc_labels = labels.filter(F.isnotnull("quality")).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = doc_labels.agg(
        (F.min(F.col("quality").cast("int")) == 0).alias("is_bad")
    )
    sample_df = (
        doc_labels.join(texts_df.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_examples)
    )

    labelled_df = texts_df.join(broadcast_if_small(materialize(sample_df)), "doc_id")
    counts_df = labelled_df.select(
        "doc_id",
        "is_bad",
        evaluate_once(compute_text_counts(F.col("text"))).alias("counts"),
    )
    features = compute_text_features(F.col("counts"))
    training_df = counts_df.filter(~_fails_base_rules(F.col("counts"))).select(
        "doc_id", "is_bad", *alias_columns(**features)
    )
    rows = (
        training_df.distinct()
        .orderBy(*sample_order, *features)
        .limit(max_examples)
        .collect()
    )
    examples = {name: np.array([row[name] for row in rows]) for name in features}
    return learn_decision_list(examples, [row.is_bad for row in rows])


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``REPORTED_COUNTS`` of ``text`` and the ``base_failed``, ``kept`` and ``rejected_by`` columns to each row.

    A text fails the base rules if it has fewer than 10 words or more than 20% of its words are in repeated 5-grams.
    It is kept if it passes the base rules and matches no learned rule; ``rejected_by`` describes the learned rule that
    matched. Null or empty text has no words and fails. Rows are evaluated independently, regardless of length or
    duplicates, with no shuffle. Existing columns with the same name as an output column are overwritten. Empty input
    returns no rows.
    """
    counts = F.col("counts")
    counts_df = docs.select(
        pack_row(docs), evaluate_once(sanitize_text()).alias("text")
    )
    counts_df = counts_df.select(
        "row", evaluate_once(compute_text_counts(F.col("text"))).alias("counts")
    )
    base_failed = _fails_base_rules(counts)
    matched_rule = rules.first_match(compute_text_features(counts))
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & matched_rule.isNull(),
        "rejected_by": F.when(~base_failed, matched_rule),
    }
    return unpack_row(
        counts_df, {name: counts[name] for name in REPORTED_COUNTS} | result_columns
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with their original columns unchanged."""
    evaluated_df = evaluate_quality(docs.select(pack_row(docs), "text"), rules)
    return unpack_row(evaluated_df.filter("kept"), {})
