"""Tests for splitting data and for training, evaluating, saving and applying delay models."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from taskloom.jobs import learning, learning_sql, loading_sql, streams
from taskloom.jobs.inputs import load_prepared_tasks
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.parallel import map_concurrently
from taskloom.prediction import metrics, site_models
from taskloom.prediction.frame import add_missing_feature_columns
from taskloom.prediction.preprocessing import Encoder, encode_sparse_features
from taskloom.prediction.scorecards import Scorecard, Term
from taskloom.schema import LABEL, NUMERIC_FEATURES, ROW_KEY, TEXT_FEATURES
from taskloom.sources.tables import create_small_table
from tests.support import (
    assert_same_rows,
    to_pandas_df,
    run_duckdb_sql,
    get_sample_data_dir,
)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(labels) - n_positive)
    )


def build_design_matrix(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> np.ndarray:
    """Return the encoded features plus an intercept column, using categories and statistics from ``train_pdf``."""
    columns = [
        pdf[name] == value
        for name in TEXT_FEATURES
        for value in sorted(set(train_pdf[name]))
    ]
    for name in NUMERIC_FEATURES:
        imputed = train_pdf[name].fillna(train_pdf[name].median())
        columns.append(
            (pdf[name].fillna(train_pdf[name].median()) - imputed.mean())
            / (imputed.std(ddof=0) or 1)
        )
    return np.column_stack([*columns, np.ones(len(pdf))]).astype(float)


def fit_reference_logistic_regression(
    design_matrix: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Minimise class-balanced, L2-regularised log loss by Newton's method. The last column is the unpenalised intercept."""
    weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    penalty = np.append(np.ones(design_matrix.shape[1] - 1), 0)

    def loss(coefficients: np.ndarray) -> float:
        margins = design_matrix @ coefficients
        return (
            weights @ (np.logaddexp(0, margins) - labels * margins)
            + penalty @ coefficients**2 / 2
        )

    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probabilities = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        gradient = (
            design_matrix.T @ (weights * (probabilities - labels))
            + penalty * coefficients
        )
        hessian = (
            design_matrix.T * (weights * probabilities * (1 - probabilities))
        ) @ design_matrix + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            break
        current_loss = loss(coefficients)
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients = coefficients - step
    return coefficients


def reference_probabilities(pdf: pd.DataFrame) -> np.ndarray:
    """Fit the reference model on the training split, assert a near-zero gradient and return probabilities for all rows."""
    train_pdf = pdf[pdf.split == "train"]
    design_matrix = build_design_matrix(train_pdf, train_pdf)
    labels = train_pdf[LABEL].to_numpy()
    coefficients = fit_reference_logistic_regression(design_matrix, labels)
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    gradient = design_matrix.T @ (
        weights * (1 / (1 + np.exp(-design_matrix @ coefficients)) - labels)
    ) + np.append(coefficients[:-1], 0)
    assert np.abs(gradient).max() < 1e-2
    return 1 / (1 + np.exp(-build_design_matrix(pdf, train_pdf) @ coefficients))


def test_metrics_match_hand_computed_values(spark):
    rows = zip(
        "m" * 8, (1, 1, 0, 1, 1, 0, 1, 0), (0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.1)
    )
    scored_df = create_small_table(
        spark, rows, f"model STRING, {LABEL} INT, delay_probability DOUBLE"
    )
    actual = (
        metrics.evaluate(scored_df, ["model"])
        .select(*metrics.CONFUSION_COUNTS, *metrics.QUALITY_METRICS)
        .head()
    )
    assert tuple(actual) == pytest.approx((3, 1, 2, 2, 0.625, 0.75, 0.6, 2 / 3, 0.7))


def test_scorecard_imputes_missing_features_and_supports_many_terms(spark):
    terms = [
        Term("start_hour", None, 0.5, 2.0),
        *(Term("department", f"D{n}", 0.001, 1.0) for n in range(300)),
    ]
    scored_row = Scorecard(tuple(terms)).score(spark.range(1)).head()
    assert scored_row.delay_probability == pytest.approx(1 / (1 + math.exp(-1.3)))


def test_encoding_handles_special_characters_and_imputes_non_finite_values_with_median(
    spark,
):
    special_category = "it's \\ ${env:HOME} __THIS__\n😀"
    schema = "id INT, department STRING, cost_per_task DOUBLE"
    history_df = create_small_table(
        spark,
        [(1, special_category, 1.0), (2, special_category, 2.0), (3, "A", 6.0)],
        schema,
    )
    requests_df = create_small_table(
        spark, [(4, None, math.nan), (5, "unseen", -math.inf)], schema
    )
    slots = encode_sparse_features(
        add_missing_feature_columns(history_df), requests_df, "id"
    ).collect()
    departments = [
        (row.id, row.slot_name)
        for row in slots
        if row.slot_name.startswith("department")
    ]
    assert departments == [(4, f"department={special_category}")]
    costs = [row.value for row in slots if row.slot_name == "cost_per_task"]
    assert costs == pytest.approx([(2 - 3) / np.std([1, 2, 6])] * 2)


def test_encoder_stddev_does_not_overflow_on_large_values(spark):
    history_df = create_small_table(
        spark, [(1.0,), (2.0,), (1e300,)], "cost_per_task DOUBLE"
    )
    expected = (2, 1e300 / 3, 1e300 * np.std([0, 0, 1]))
    assert Encoder.fit(add_missing_feature_columns(history_df)).scalings[
        "cost_per_task"
    ] == pytest.approx(expected)


def test_sparse_encoding_supports_cardinality_above_model_limit(spark):
    history_df = add_missing_feature_columns(
        spark.range(210_000).selectExpr("id", "lpad(id, 6, '0') AS department")
    )
    slots = {
        row.slot_name: row.slot
        for row in encode_sparse_features(
            history_df, history_df.where("id = 205000"), "id"
        ).collect()
    }
    assert (slots["department=205000"], slots[NUMERIC_FEATURES[0]]) == (
        205_000,
        210_000,
    )
    with pytest.raises(ValueError, match="more than 10 categories"):
        Encoder.fit(history_df.limit(11), max_categories=10)


def test_stratified_split_preserves_rows_and_is_balanced_across_features(spark):
    split_df = learning.stratified_split(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(
        split_df.drop("split"),
        run_duckdb_sql(get_sample_data_dir("sf0.01"), learning_sql.MODEL_FRAME),
    )
    split_pdf = to_pandas_df(split_df).assign(held_out=lambda pdf: pdf.split == "test")
    assert split_pdf.held_out.sum() == math.ceil(len(split_pdf) / 5)
    for column in (*TEXT_FEATURES, "start_dayofweek", LABEL):
        test_fractions = (
            split_pdf.groupby(column)
            .held_out.agg(["size", "mean"])
            .query("size >= 2000")["mean"]
        )
        assert test_fractions.between(0.15, 0.25).all()


def test_logistic_regression_converges_to_reference_solution(spark):
    scored_pdf = to_pandas_df(
        learning.train_logistic(spark, get_sample_data_dir("sf0.01"))
    )
    assert (
        np.abs(scored_pdf.delay_probability - reference_probabilities(scored_pdf)).max()
        < 0.002
    )
    assert scored_pdf.predicted_class.eq(scored_pdf.delay_probability > 0.5).all()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert auc(test_pdf[LABEL], test_pdf.delay_probability) >= max(
        0.68, auc(test_pdf[LABEL], test_pdf.employee_workload) + 0.01
    )


def test_tree_models_beat_workload_baseline_and_boosted_models_are_calibrated(spark):
    jobs = (
        learning.train_stochastic_boosting,
        learning.train_gradient_boosting,
        learning.train_random_forest,
    )
    *boosted_pdfs, forest_pdf = map_concurrently(
        spark, lambda job: to_pandas_df(job(spark, get_sample_data_dir("sf0.01"))), jobs
    )
    for scored_pdf in (*boosted_pdfs, forest_pdf):
        assert scored_pdf.delay_probability.between(0, 1).all()
        test_pdf = scored_pdf[scored_pdf.split == "test"]
        assert auc(test_pdf[LABEL], test_pdf.delay_probability) >= max(
            0.68, auc(test_pdf[LABEL], test_pdf.employee_workload) + 0.01
        )
    for scored_pdf in boosted_pdfs:
        train_pdf = scored_pdf[scored_pdf.split == "train"]
        assert train_pdf.delay_probability.mean() == pytest.approx(
            train_pdf[LABEL].mean(), abs=0.03
        )


def test_model_round_trip_preserves_scores(spark, awkward_tables):
    scored_pdf = to_pandas_df(learning.model_round_trip(spark, awkward_tables))
    assert len(scored_pdf) == len(
        run_duckdb_sql(awkward_tables, learning_sql.MODEL_FRAME)
    )
    assert scored_pdf.probability_before.between(0, 1).all()
    assert scored_pdf.probability_before.equals(scored_pdf.probability_after)
    assert auc(scored_pdf[LABEL], scored_pdf.probability_after) >= 0.68


def test_missing_model_raises_file_not_found(spark, awkward_tables, tmp_path):
    with pytest.raises(FileNotFoundError):
        learning.classify_new_tasks(
            spark, awkward_tables, model_path=str(tmp_path / "absent")
        )


class TestStandardModels:
    """Tests for the three full-size models, which are trained once for the class."""

    @pytest.fixture(scope="class")
    @staticmethod
    def trained(spark, tmp_path_factory):
        output_dir = tmp_path_factory.mktemp("models")
        leaderboard_df = learning.train_delay_models(
            spark, get_sample_data_dir("sf0.01"), output_dir
        )
        return to_pandas_df(leaderboard_df).sort_values("model_rank"), str(
            output_dir / "delay_model"
        )

    def test_models_meet_minimum_auc_and_are_ranked_by_f1(self, trained):
        leaderboard, _ = trained
        assert set(leaderboard.model_name) == {
            "Logistic Regression",
            "Random Forest",
            "Gradient Boosting",
        }
        assert (leaderboard.roc_auc >= 0.68).all()
        assert leaderboard.f1_score.is_monotonic_decreasing
        assert (
            leaderboard[list(metrics.CONFUSION_COUNTS)]
            .sum(axis=1)
            .equals(leaderboard.test_rows)
        )

    def test_workload_is_a_top_numeric_feature_of_best_model(self, spark, trained):
        leaderboard, model_path = trained
        importances = to_pandas_df(
            learning.feature_importance(spark, "no data needed", model_path=model_path)
        ).sort_values("position")
        assert set(importances.model_name) == {leaderboard.model_name.iloc[0]}
        assert (
            importances.importance.is_monotonic_decreasing
            and importances.in_top_15.sum() == 15
        )
        assert (
            "employee_workload"
            in importances.feature[importances.feature.isin(NUMERIC_FEATURES)]
            .head(2)
            .tolist()
        )

    def test_saved_best_model_classifies_each_valid_request_once(
        self, spark, trained, awkward_tables, tmp_path
    ):
        predictions = to_pandas_df(
            learning.classify_new_tasks(
                spark, awkward_tables, tmp_path, model_path=trained[1]
            )
        )
        requests = run_duckdb_sql(
            awkward_tables, loading_sql.PARSED_REQUESTS
        ).to_pandas()
        assert sorted(predictions.request_id) == sorted(
            requests.request_id[requests.is_valid]
        )
        assert (
            spark.read.parquet(str(tmp_path / "invalid_requests")).count()
            == (~requests.is_valid).sum()
        )
        assert predictions.delay_probability.between(0, 1).all()
        assert predictions.predicted_class.eq(
            predictions.delay_probability >= 0.5
        ).all()
        joined = predictions.merge(requests, on="request_id")
        high_workload_mean, low_workload_mean = (
            joined.query(f"employee_workload {condition}").delay_probability.mean()
            for condition in (">= 8", "<= 3")
        )
        assert high_workload_mean >= low_workload_mean + 0.1

    def test_streaming_predictions_match_batch_predictions(
        self, spark, trained, awkward_tables
    ):
        streamed_df = streams.stream_classify_requests(
            spark, awkward_tables, model_path=trained[1]
        )
        batch_df = learning.classify_new_tasks(
            spark, awkward_tables, model_path=trained[1]
        )
        assert_same_rows(streamed_df.drop("requested_at"), batch_df)


def test_site_models_skip_untrainable_sites_and_meet_minimum_auc(
    spark, awkward_tables, tmp_path
):
    sites = to_pandas_df(learning.train_site_models(spark, awkward_tables, tmp_path))
    assert sites.trained.equals(
        np.minimum(sites.delayed_count, sites.row_count - sites.delayed_count) >= 2
    )
    assert not sites.trained.all() and sites[~sites.trained].loc[
        :, "test_rows":
    ].isna().all(axis=None)
    trained_sites = sites[sites.trained]
    assert trained_sites.test_rows.equals(np.ceil(trained_sites.row_count / 5))
    assert (
        trained_sites[list(metrics.CONFUSION_COUNTS)]
        .sum(axis=1)
        .equals(trained_sites.test_rows)
    )
    assert (
        np.average(
            trained_sites.dropna().roc_auc, weights=trained_sites.dropna().test_rows
        )
        >= 0.65
    )
    assert spark.read.parquet(str(tmp_path / "site_models")).count() == len(
        trained_sites
    )


def test_single_task_and_distributed_site_fits_match_with_extreme_cost(spark):
    tasks_df = (
        load_prepared_tasks(
            spark, get_sample_data_dir("sf0.001"), *learning.TRAINING_COLUMNS
        )
        .orderBy(ROW_KEY)
        .limit(60)
    )
    cost_expr = f"IF(pmod({ROW_KEY}, 3) = 0 AND {LABEL} = 1, 1e200D, cost_per_task) AS cost_per_task"
    site_df = spark.createDataFrame(
        tasks_df.selectExpr(
            "* EXCEPT (cost_per_task)", cost_expr, "1L AS site_id"
        ).toArrow()
    )
    class_counts = SkewedJoinLookup(site_models.site_class_counts(site_df), ["site_id"])
    single_task_pdf, distributed_pdf = (
        to_pandas_df(
            site_models.score_by_site(
                site_df, site_models.fit_site_models(site_df, class_counts, max_rows)
            )
        ).set_index(ROW_KEY)
        for max_rows in (100, 1)
    )
    assert (
        single_task_pdf.delay_probability - distributed_pdf.delay_probability
    ).abs().max() < 1e-6


def test_distributed_fit_handles_many_large_sites_with_duplicates_and_nulls(spark):
    tasks_pdf = to_pandas_df(
        load_prepared_tasks(
            spark, get_sample_data_dir("sf0.001"), *learning.TRAINING_COLUMNS
        )
    ).sort_values(ROW_KEY)
    tasks_pdf = pd.concat([tasks_pdf, tasks_pdf.iloc[[0] * 500]]).assign(
        site_id=lambda pdf: pdf[ROW_KEY] % 12, split="train"
    )
    split_df = spark.createDataFrame(
        pa.Table.from_pandas(tasks_pdf, preserve_index=False)
    )
    class_counts = SkewedJoinLookup(
        site_models.site_class_counts(split_df), ["site_id"]
    )
    models = site_models.fit_site_models(split_df, class_counts, max_rows_in_task=40)
    site_groups = to_pandas_df(site_models.score_by_site(split_df, models)).groupby(
        "site_id"
    )
    assert len(site_groups) == 12
    for _, site_pdf in site_groups:
        assert (
            np.abs(site_pdf.delay_probability - reference_probabilities(site_pdf)).max()
            < 0.002
        )
    with pytest.raises(ValueError, match="more than 5 categories"):
        site_models.fit_site_models(split_df, class_counts, max_categories=5)
