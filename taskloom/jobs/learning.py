"""Jobs that prepare model input, train delay models and score requests with the best saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.functions.calendar import timestamp_ntz_literal
from taskloom.functions.columns import alias_columns
from taskloom.jobs.inputs import (
    load_prepared_history,
    load_prepared_tasks,
    score_requests,
)
from taskloom.operators.cleaning import clean_new_records
from taskloom.operators.features import derive_features
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.parallel import run_concurrently
from taskloom.prediction import metrics, site_models, training
from taskloom.prediction.frame import compute_class_weights, require_both_classes
from taskloom.prediction.models import DelayModel
from taskloom.prediction.preprocessing import (
    compute_feature_statistics,
    encode_sparse_features,
)
from taskloom.prediction.splits import SEED, sides, split_by_class, split_by_time
from taskloom.schema import FEATURES, LABEL, ROW_KEY, UNKNOWN
from taskloom.sources.csv_files import write_reports
from taskloom.sources.requests import invalid_requests
from taskloom.sources.tables import read_table
from taskloom.sources.workspace import (
    with_scratch_scope,
    glob_paths,
    materialize,
    materialize_with_cleanup,
    resolve_output_dir,
    shuffle_cleanup_scope,
    write_table,
)
from taskloom.streaming.feed import latest_messages

FRAME_COLUMNS = ("site_id", "task_id", *FEATURES, LABEL)
TRAINING_COLUMNS = (*FEATURES, LABEL, ROW_KEY)
_METRIC_COLUMNS = (*metrics.CONFUSION_COUNTS, *metrics.QUALITY_METRICS)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the delay label and the nine features that are known before a task ends."""
    tasks = load_prepared_tasks(spark, data_dir, *FRAME_COLUMNS)
    require_both_classes(tasks)
    return tasks


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tasks 80/20 into training and test sets, stratified by the delay label."""
    return split_by_class(
        load_prepared_tasks(spark, data_dir, *FRAME_COLUMNS, ROW_KEY)
    ).drop(ROW_KEY)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights so that delayed and on-time tasks contribute equally to training."""
    return compute_class_weights(load_prepared_tasks(spark, data_dir, LABEL))


def fit_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation values, category counts and scaling parameters used to encode task features."""
    return compute_feature_statistics(load_prepared_tasks(spark, data_dir, *FEATURES))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, one-hot encode and standardise the valid scoring requests using statistics from the task history."""
    history, requests = run_concurrently(
        spark,
        lambda: load_prepared_tasks(spark, data_dir, *FEATURES),
        lambda: materialize(
            score_requests(spark, data_dir).select("request_id", "is_valid", *FEATURES)
        ),
    )
    return encode_sparse_features(history, requests.filter("is_valid"), "request_id")


def _train_and_score(
    spark: SparkSession, data_dir: str, candidate: training.Candidate
) -> DataFrame:
    split = split_by_class(
        load_prepared_tasks(spark, data_dir, *FRAME_COLUMNS, ROW_KEY)
    )
    (model,) = training.fit_models(sides(split)[0], [candidate])
    predicted_class = (F.col("delay_probability") > 0.5).cast("int")
    return model.score(split.drop(ROW_KEY)).withColumn(
        "predicted_class", predicted_class
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-balanced logistic model and score training and held-out tasks."""
    return _train_and_score(spark, data_dir, training.LOGISTIC)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-balanced random forest and score training and held-out tasks."""
    return _train_and_score(spark, data_dir, training.RANDOM_FOREST)


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the gradient-boosted model and score training and held-out tasks."""
    return _train_and_score(spark, data_dir, training.GRADIENT_BOOSTING)


def train_stochastic_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the larger boosted model with row and feature sampling, and score training and held-out tasks."""
    return _train_and_score(spark, data_dir, training.STOCHASTIC_BOOSTING)


def publish_best_model(
    tasks: DataFrame,
    output_path: str,
    candidates: Sequence[training.Candidate] = training.STANDARD_CANDIDATES,
    seed: int = SEED,
) -> tuple[DelayModel, dict[str, DataFrame]]:
    """Compare the candidates on prepared tasks, save the best model to ``delay_model`` and write the reports."""
    spark = tasks.sparkSession
    comparison = training.compare_models(
        split_by_class(tasks, seed=seed), candidates, seed=seed
    )
    best_model = comparison.winner
    leaderboard = comparison.leaderboard
    reports = {
        "model_comparison": leaderboard.select(
            "model_name", "model_rank", "train_rows", "test_rows", *_METRIC_COLUMNS
        ),
        "confusion_matrices": metrics.unpivot_confusion_counts(
            leaderboard, ["model_name"]
        ),
        "classification_reports": metrics.class_report(leaderboard, ["model_name"]),
        "feature_importance": best_model.importances(spark),
    }
    written_reports, _ = run_concurrently(
        spark,
        lambda: write_reports(output_path, reports),
        lambda: best_model.save(spark, f"{output_path}/delay_model"),
    )
    return best_model, written_reports


@with_scratch_scope
def train_delay_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[training.Candidate] = training.STANDARD_CANDIDATES,
    seed: int = SEED,
) -> DataFrame:
    """Train three delay classifiers on one split, compare them on held-out tasks and save the best."""
    output_path = resolve_output_dir(spark, output_dir, "train_delay_models")
    _, reports = publish_best_model(
        load_prepared_tasks(spark, data_dir, *TRAINING_COLUMNS),
        output_path,
        candidates,
        seed,
    )
    return reports["model_comparison"]


def saved_model(
    spark: SparkSession, data_dir: str, output_path: str, model_path: str | None
) -> DelayModel:
    """Load the model at ``model_path``. Without a path, first train the best model and save it under ``output_path``."""
    if model_path is None:
        train_delay_models(spark, data_dir, output_path)
    return DelayModel.load(spark, model_path or f"{output_path}/delay_model")


@with_scratch_scope
def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Report the importance of each encoded feature in the best delay model.

    Uses the model saved at ``model_path``; without one, the best model is first trained and saved.
    """
    output_path = resolve_output_dir(spark, output_dir, "feature_importance")
    if model_path is None:
        _, reports = publish_best_model(
            load_prepared_tasks(spark, data_dir, *TRAINING_COLUMNS), output_path
        )
    else:
        reports = write_reports(
            output_path,
            {
                "feature_importance": DelayModel.load(spark, model_path).importances(
                    spark
                )
            },
        )
    return reports["feature_importance"]


@with_scratch_scope
def classify_new_tasks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Predict for every valid scoring request whether its task will be delayed.

    Uses the model saved at ``model_path`` and no training data; without a path, the best model is
    first trained and saved. Writes ``predictions`` and the quarantine table ``invalid_requests``.
    """
    output_path = resolve_output_dir(spark, output_dir, "classify_new_tasks")
    model = saved_model(spark, data_dir, output_path, model_path)
    quarantined_payload = F.when(~F.col("is_valid"), F.col("payload"))
    with shuffle_cleanup_scope(spark):
        requests = materialize(
            score_requests(spark, data_dir).withColumn("payload", quarantined_payload)
        )
    predicted_class = (
        (F.col("delay_probability") >= 0.5).cast("int").alias("predicted_class")
    )
    predictions = model.score(requests.filter("is_valid")).select(
        "request_id", "task_id", "delay_probability", predicted_class
    )
    tables = {
        "predictions": predictions,
        "invalid_requests": invalid_requests(requests),
    }
    return write_reports(output_path, tables, write_table)["predictions"]


def model_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the logistic model on all tasks, save and reload it, and score every task with both copies."""
    model_path = (
        f"{resolve_output_dir(spark, output_dir, 'model_round_trip')}/delay_model"
    )
    tasks = load_prepared_tasks(spark, data_dir, *FRAME_COLUMNS, ROW_KEY)
    (trained_model,) = training.fit_models(tasks, [training.LOGISTIC])
    trained_model.save(spark, model_path)
    loaded_model = DelayModel.load(spark, model_path)
    scored = loaded_model.score(
        trained_model.score(tasks).withColumnRenamed(
            "delay_probability", "probability_before"
        )
    )
    probability_after = F.col("delay_probability").alias("probability_after")
    return scored.select(
        "site_id",
        "task_id",
        LABEL,
        *alias_columns(model_name=loaded_model.name),
        "probability_before",
        probability_after,
    )


def time_split_validation(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[training.Candidate] = training.STANDARD_CANDIDATES,
) -> DataFrame:
    """Run out-of-time validation: train the delay models on earlier tasks and evaluate them on later ones."""

    def build_leaderboard() -> DataFrame:
        split, cutoff = split_by_time(
            load_prepared_tasks(spark, data_dir, *TRAINING_COLUMNS, "task_start_time")
        )
        return training.compare_models(split, candidates).leaderboard.select(
            "model_name",
            "model_rank",
            timestamp_ntz_literal(cutoff).alias("cutoff_time"),
            "train_rows",
            "test_rows",
            F.col("delayed_count").alias("test_delayed"),
            *_METRIC_COLUMNS,
        )

    return materialize_with_cleanup(spark, build_leaderboard)


def train_site_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate a logistic model on each site's own history, and save them all to ``site_models``."""
    output_path = resolve_output_dir(spark, output_dir, "train_site_models")
    tasks = load_prepared_tasks(spark, data_dir, "site_id", *TRAINING_COLUMNS)
    site_lookup, (train, test) = run_concurrently(
        spark,
        lambda: SkewedJoinLookup(site_models.site_class_counts(tasks), ["site_id"]),
        lambda: sides(materialize(split_by_class(tasks, ["site_id"]))),
    )
    models = write_table(
        site_models.fit_site_models(train, site_lookup), f"{output_path}/site_models"
    )
    return site_models.evaluate_sites(site_lookup.table, test, models)


def _split_updated_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest feed messages into the history and return (new tasks with a start time, all other rows)."""
    join_keys = ["site_id", "task_id"]
    columns = (*FRAME_COLUMNS, "task_start_time", ROW_KEY)
    history = load_prepared_history(spark, data_dir, columns)
    messages = derive_features(
        clean_new_records(read_table(spark, data_dir, "task_feed"), history.medians)
    )
    messages = messages.withColumn(ROW_KEY, F.xxhash64("message_id")).select(
        *columns, "message_id", "sent_at"
    )
    existing_keys = history.tasks.select(
        *join_keys, F.lit(True).alias("is_known")
    ).distinct()
    updates = materialize(
        SkewedJoinLookup(existing_keys, join_keys).attach_to(
            latest_messages(messages), "left"
        )
    )

    has_id = F.col("task_id") != UNKNOWN
    is_new = has_id & F.isnull("is_known") & F.isnotnull("task_start_time")
    unchanged = SkewedJoinLookup(
        updates.filter(has_id).select(join_keys), join_keys
    ).attach_to(history.tasks, "left_anti")
    return updates.filter(is_new).select(*columns), unchanged.unionByName(
        updates.filter(~is_new).select(*columns)
    )


@with_scratch_scope
def refresh_delay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Retrain the saved delay model with the feed's tasks and compare both versions on the latest 20% of new tasks.

    Without ``model_path``, the best model is first trained and saved. Writes ``refresh_comparison`` and saves the
    better model as ``kept_model``; ties go to the existing model. The model at ``model_path`` is never overwritten.
    """
    output_path = resolve_output_dir(spark, output_dir, "refresh_delay_model")
    current_model, (new_tasks, other_tasks) = run_concurrently(
        spark,
        lambda: saved_model(spark, data_dir, output_path, model_path),
        lambda: _split_updated_history(spark, data_dir),
    )
    if model_path and glob_paths(spark, str(model_path)) == glob_paths(
        spark, f"{output_path}/kept_model"
    ):
        raise ValueError(
            "Choose another output folder: a stopped run would leave the saved model half replaced."
        )
    split, cutoff = split_by_time(new_tasks)
    new_train, test = sides(split)
    candidates = {
        candidate.name: candidate
        for candidate in (*training.STANDARD_CANDIDATES, training.STOCHASTIC_BOOSTING)
    }
    with shuffle_cleanup_scope(spark):
        train = materialize(
            other_tasks.select(*TRAINING_COLUMNS).union(
                new_train.select(*TRAINING_COLUMNS)
            )
        )
    (retrained_model,) = training.fit_models(train, [candidates[current_model.name]])

    models = {"saved": current_model, "retrained": retrained_model}
    comparison = training.rank_on(test, models).select(
        *alias_columns(
            role=F.col("model_name"),
            model_name=current_model.name,
            cutoff_time=timestamp_ntz_literal(cutoff),
        ),
        *(
            "train_rows",
            "test_rows",
            F.col("delayed_count").alias("test_delayed"),
            *_METRIC_COLUMNS,
        ),
        (F.col("model_rank") == 1).alias("kept"),
    )
    models[comparison.filter("kept").head().role].save(
        spark, f"{output_path}/kept_model"
    )
    return write_table(comparison, f"{output_path}/refresh_comparison")
