"""Tests for distributed quantiles, ranking, lookup joins and histograms."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taskloom.operators import joins, quantiles
from taskloom.operators.distributions import compute_histogram
from taskloom.operators.ordering import top_n_per_group, rank_rows
from taskloom.operators.quantiles import column_medians, compute_exact_quantiles
from taskloom.sources.tables import create_small_table
from tests.support import assert_same_rows, override_spark_conf

QUANTILES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "highest": 1.0}
FLOAT_STRATEGY = (
    st.floats(-1e300, 1e300) | st.integers(-2, 2).map(float) | st.floats(1e9, 1e9 + 1)
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(FLOAT_STRATEGY, min_size=1, max_size=30), min_size=15, max_size=15
    )
)
def test_quantiles_are_exact(spark, groups):
    rows = [
        (key or None, value)
        for key, values in enumerate(groups)
        for value in (*values, None)
    ]
    with patch.object(quantiles, "LARGE_GROUP_ROWS", 2):
        result = compute_exact_quantiles(
            create_small_table(spark, rows, "key INT, value DOUBLE"), ["key"], QUANTILES
        ).collect()
    assert len(result) == len(groups)
    for key, *quantile_values in result:
        assert quantile_values == pytest.approx(
            np.quantile(groups[key or 0], list(QUANTILES.values())), rel=1e-13
        )


def test_medians_are_exact_when_all_values_fall_in_one_bucket(spark):
    rows = [(1e12 + n, float(n % 4 + 1), None) for n in range(1000)]
    df = create_small_table(spark, rows, "close DOUBLE, few DOUBLE, absent DOUBLE")
    assert column_medians(df, df.columns) == {
        "close": 1e12 + 499.5,
        "few": 2.5,
        "absent": 0,
    }


@pytest.mark.parametrize("keys", [[], ["site"]])
def test_row_numbers_are_consecutive_across_partitions(spark, keys):
    df = spark.range(5000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 37) AS site", "hash(id) % 5 AS score"
    )
    window = f"{'PARTITION BY site' if keys else ''} ORDER BY score DESC, id"
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = rank_rows(df, keys, [F.desc("score"), "id"])
    assert_same_rows(
        ranked_df,
        df.selectExpr("*", f"bigint(row_number() OVER ({window})) AS position"),
    )


@pytest.mark.parametrize("count", [0, 3, 1500])
def test_top_n_per_group_handles_any_limit(spark, count):
    df = spark.range(5000).selectExpr("id", "IF(id < 10, 1, 0) AS site")
    top_rows = top_n_per_group(df, ["site"], ["id"], count).collect()
    assert sorted(row.id for row in top_rows) == [
        *range(min(count, 10)),
        *range(10, 10 + count),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_distributes_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    skewed_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id % 101) AS key", "id"
    )
    lookup_df = spark.range(90).selectExpr("id AS key", "id * 2 AS figure")
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.SkewedJoinLookup(lookup_df, ["key"]).attach_to(skewed_df, how)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        assert (
            joined_df.selectExpr("key", "spark_partition_id()")
            .distinct()
            .where("key = 0")
            .count()
            == 8
        )


def test_histogram_of_constant_column_has_unit_range(spark):
    bins = compute_histogram(spark.range(3), F.lit(7)).orderBy("bin").collect()
    assert (bins[0].lower_edge, bins[-1].upper_edge) == (6.5, 7.5)
    assert [row.task_count for row in bins] == [0] * 12 + [3] + [0] * 12
