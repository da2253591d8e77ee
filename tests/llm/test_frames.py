"""Tests that bitmap prefiltering by join key loses no rows, regardless of the number of keys."""

import pytest

from taskloom.llm import frames
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.sources.workspace import materialize


@pytest.mark.parametrize(
    ("words", "most_strays"), [(frames.BITMAP_WORDS, 1), (64, 100), (1, 1900)]
)
def test_bitmap_filter_has_no_false_negatives(
    spark, without_broadcasts, monkeypatch, words, most_strays
):
    monkeypatch.setattr(frames, "BITMAP_WORDS", words)
    split_dfs = frames.split_by_keys(
        spark.range(2000), materialize(spark.range(0, 2000, 20)), "id"
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000))
    assert (
        set(candidate_ids) >= set(range(0, 2000, 20))
        and len(candidate_ids) <= 100 + most_strays
    )


def test_prefiltered_left_join_is_correct_with_undersized_bitmap(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(frames, "BITMAP_WORDS", 4)
    left_df = spark.range(600).selectExpr(
        "id AS number", "CASE id % 3 WHEN 0 THEN 20 WHEN 1 THEN id END AS id"
    )
    lookup = SkewedJoinLookup(
        spark.range(0, 2000, 20).selectExpr("id", "-id AS value"), ["id"]
    )
    expected = left_df.join(lookup.table, "id", "left").orderBy("number").collect()
    assert (
        frames.left_join_prefiltered(lookup, left_df).orderBy("number").collect()
        == expected
    )
