"""Per-site logistic regression models for task delays.

Splitting, preprocessing, scoring and evaluation run for all sites at once as grouped Spark operations, and every site
is fitted with the same Newton solver. A small site is solved within a single Spark task. Larger sites iterate together:
partial sums are computed per batch across the cluster, and only a site's aggregated sums are sent to a single task.

Each model is one row: ``site_id``, ``intercept`` and, per feature, a struct of preprocessing parameters and weights.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from taskloom.functions.arithmetic import finite
from taskloom.functions.columns import quoted_column, alias_columns
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.parallel import (
    run_concurrently,
    register_pickle_by_value,
    repartition_across_cores,
)
from taskloom.prediction import metrics, newton
from taskloom.prediction.frame import add_missing_feature_columns
from taskloom.prediction.preprocessing import MAX_CATEGORIES, fit_group_encoders
from taskloom.schema import FEATURES, LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from taskloom.sources.workspace import materialize

register_pickle_by_value(__name__)

# Minimum rows per class to train a site, so that one remains after the train/test split.
MIN_CLASS_ROWS = 2
# Larger sites are hash-partitioned into parts of about this size. This affects the query plan but not the model.
MAX_ROWS_IN_TASK = 50_000
# Batch size for storing and aggregating encoded rows.
ROWS_PER_BATCH = 2000

_ACTIVE_SLOT_COUNT = len(FEATURES) + 1
_EXAMPLE_DTYPE = np.dtype(
    [
        ("slots", "<i4", _ACTIVE_SLOT_COUNT),
        ("values", "<f8", _ACTIVE_SLOT_COUNT),
        ("delayed", "?"),
        ("weight", "<f8"),
    ]
)
_BATCH_SCHEMA = pa.schema({"site_id": pa.int64(), "examples": pa.binary()})
_SOLUTION_SCHEMA = pa.schema({"site_id": pa.int64(), "trial": pa.list_(pa.float64())})
_SOLVER_STATE_SCHEMA = pa.schema(
    [
        *_SOLUTION_SCHEMA,
        ("best", pa.list_(pa.float64())),
        ("loss", pa.float64()),
        ("done", pa.bool_()),
    ]
)
_SITE_SUMS_SCHEMA = newton.SUMS_SCHEMA.append(_BATCH_SCHEMA.field("site_id"))


def site_class_counts(df: DataFrame) -> DataFrame:
    """Count total and delayed rows per site, and flag the sites with enough rows to train a model."""
    row_count = F.count("*")
    delayed_count = F.count_if(F.col(LABEL) == 1)
    is_trainable = F.least(delayed_count, row_count - delayed_count) >= MIN_CLASS_ROWS
    return df.groupBy("site_id").agg(
        row_count.alias("row_count"),
        delayed_count.alias("delayed_count"),
        is_trainable.alias("trained"),
    )


def _fit_site_encoders(
    df: DataFrame, max_rows_in_task: int, max_categories: int
) -> DataFrame:
    """Fit an encoder per site and add ``delayed_share``, ``unknowns`` (coefficient count) and ``parts`` (part count)."""
    num_parts = F.ceil(F.count("*") / max_rows_in_task)
    site_stats = df.groupBy("site_id").agg(
        *alias_columns(delayed_share=F.avg(LABEL), parts=num_parts)
    )
    num_coefficients = (
        sum(F.size(F.col(name)["categories"]) for name in TEXT_FEATURES)
        + len(NUMERIC_FEATURES)
        + 1
    )
    encoders = fit_group_encoders(df, ["site_id"], max_categories).withColumn(
        "unknowns", num_coefficients
    )
    return materialize(encoders.join(site_stats, "site_id"))


def _encode_examples(rows: pa.Table, site: dict) -> list[np.ndarray]:
    """Encode a site's deduplicated rows as example batches, weighted by duplicate count and balanced class weight."""
    examples = np.ones(len(rows), _EXAMPLE_DTYPE)
    offset = 0
    for index, name in enumerate(TEXT_FEATURES):
        categories = pa.array(site[name]["categories"])
        imputed = rows[name].fill_null(site[name]["fill_category"])
        examples["slots"][:, index] = (
            offset + pc.index_in(imputed, categories).to_numpy()
        )
        offset += len(categories)
    for index, name in enumerate(NUMERIC_FEATURES, len(TEXT_FEATURES)):
        imputed = rows[name].fill_null(site[name]["fill_number"]).to_numpy()
        examples["values"][:, index] = (imputed - site[name]["center"]) / site[name][
            "scale"
        ]
    examples["slots"][:, len(TEXT_FEATURES) :] = np.arange(offset, site["unknowns"])
    examples["delayed"] = rows[LABEL].to_numpy() == 1
    class_share = np.where(
        examples["delayed"], site["delayed_share"], 1 - site["delayed_share"]
    )
    examples["weight"] = rows["copies"].to_numpy() / (2 * class_share)
    return [
        examples[start : start + ROWS_PER_BATCH]
        for start in range(0, len(examples), ROWS_PER_BATCH)
    ]


def _map_site_parts(
    df: DataFrame,
    encoders: DataFrame,
    func: Callable[[list[np.ndarray], dict], list[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func(batches, site)`` to each part of the sites in ``encoders`` and materialize the resulting rows."""

    def process_part(part: pa.Table, encoder: pa.Table) -> pa.Table:
        (site,) = encoder.to_pylist()
        results = func(_encode_examples(part, site), site) if len(part) else []
        return pa.Table.from_pylist(
            [{"site_id": site["site_id"], **row} for row in results], schema
        )

    # Aggregate duplicates before the shuffle so that a frequently repeated row cannot skew the hash partitioning.
    with_part_counts = SkewedJoinLookup(
        encoders.select("site_id", "parts"), ["site_id"]
    ).attach_to(df)
    deduplicated = with_part_counts.groupBy(with_part_counts.columns).agg(
        F.count("*").alias("copies")
    )
    partitioned = deduplicated.withColumn(
        "part", F.pmod(F.xxhash64(*FEATURES), "parts")
    )
    replicated_encoders = encoders.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    left, right = (
        repartition_across_cores(side, "site_id", "part").groupBy("site_id", "part")
        for side in (partitioned, replicated_encoders)
    )
    return materialize(
        left.cogroup(right).applyInArrow(process_part, from_arrow_schema(schema))
    )


def _solve_locally(batches: list[np.ndarray], site: dict) -> list[dict]:
    return [{"trial": newton.solve(batches, site["unknowns"])}]


def _serialize_batches(batches: list[np.ndarray], site: dict) -> list[dict]:
    return [{"examples": batch.tobytes()} for batch in batches]


def _compute_batch_loss_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for site_id, examples, coefficients in zip(
            batch["site_id"], batch["examples"], batch["trial"]
        ):
            sums = newton.compute_loss_sums(
                np.frombuffer(examples.as_buffer(), _EXAMPLE_DTYPE),
                coefficients.values.to_numpy(),
            )
            yield from sums.append_column(
                "site_id", pa.repeat(site_id, len(sums))
            ).to_batches()


def _step_site_solver(sums: pa.Table, state: pa.Table) -> pa.Table:
    (site,) = state.to_pylist()
    previous_state = newton.SolverState(
        np.array(site["trial"]), np.array(site["best"]), site["loss"], site["done"]
    )
    return pa.Table.from_pylist(
        [site | newton.take_step(previous_state, sums)._asdict()], _SOLVER_STATE_SCHEMA
    )


def _solve_distributed(df: DataFrame, encoders: DataFrame) -> list[DataFrame]:
    """Fit the sites in ``encoders``. Each pass over the batches takes one Newton step for every unfinished site."""
    if encoders.isEmpty():
        return []
    batches = _map_site_parts(df, encoders, _serialize_batches, _BATCH_SCHEMA)
    solutions = []
    zeros = F.array_repeat(F.lit(0.0), "unknowns")
    states = encoders.select(
        "site_id",
        *alias_columns(trial=zeros, best=zeros, loss=F.lit(np.inf), done=F.lit(False)),
    )
    while not (unfinished := states.where("NOT done")).isEmpty():
        coefficient_lookup = SkewedJoinLookup(
            unfinished.select(_SOLUTION_SCHEMA.names), ["site_id"]
        )
        partial_sums = coefficient_lookup.attach_to(batches).mapInArrow(
            _compute_batch_loss_sums, from_arrow_schema(_SITE_SUMS_SCHEMA)
        )
        site_sums = partial_sums.groupBy("site_id", "row", "column").agg(
            F.sum("sum").alias("sum")
        )
        by_site = site_sums.groupBy("site_id").cogroup(unfinished.groupBy("site_id"))
        states = materialize(
            by_site.applyInArrow(
                _step_site_solver, from_arrow_schema(_SOLVER_STATE_SCHEMA)
            )
        )
        solutions.append(states.where("done").select(_SOLUTION_SCHEMA.names))
    return solutions


def _build_site_models(solutions: DataFrame) -> DataFrame:
    """Build model rows from encoders joined with their fitted coefficients."""
    terms, offset = {}, F.lit(1)
    for name in TEXT_FEATURES:
        categories = F.col(name)["categories"]
        weights = F.map_from_arrays(
            categories, F.slice("trial", offset, F.size(categories))
        )
        terms[name] = F.col(name).withField("weights", weights).dropFields("categories")
        offset += F.size(categories)
    for index, name in enumerate(NUMERIC_FEATURES):
        terms[name] = F.col(name).withField(
            "weight", F.element_at("trial", offset + index)
        )
    return solutions.select(
        "site_id",
        *alias_columns(
            intercept=F.element_at("trial", -1), terms=F.struct(*alias_columns(**terms))
        ),
    )


def fit_site_models(
    train_df: DataFrame,
    sites: SkewedJoinLookup,
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Fit a model for every site flagged as ``trained`` in ``sites``, a lookup built from ``site_class_counts``.

    Raises ``ValueError`` if any of those sites has more than ``max_categories`` categories.
    """
    numeric_cols = (
        finite(F.col(name).cast("double")).alias(name) for name in NUMERIC_FEATURES
    )
    trainable_df = sites.attach_to(train_df).where("trained")
    features_df = trainable_df.select(
        F.col("site_id").cast("long").alias("site_id"),
        LABEL,
        *TEXT_FEATURES,
        *numeric_cols,
    )
    encoders = _fit_site_encoders(features_df, max_rows_in_task, max_categories)
    local_solutions, distributed_solutions = run_concurrently(
        train_df.sparkSession,
        lambda: _map_site_parts(
            features_df, encoders.where("parts = 1"), _solve_locally, _SOLUTION_SCHEMA
        ),
        lambda: _solve_distributed(features_df, encoders.where("parts > 1")),
    )
    return _build_site_models(
        encoders.join(
            reduce(DataFrame.union, distributed_solutions, local_solutions), "site_id"
        )
    )


def score_by_site(tasks: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``delay_probability`` using the model for each task's site. Tasks from sites without a model are dropped."""
    margin = F.col("intercept")
    for name in TEXT_FEATURES:
        term = F.col("terms")[name]
        margin += F.coalesce(
            F.try_element_at(term["weights"], F.coalesce(name, term["fill_category"])),
            F.lit(0.0),
        )
    for name in NUMERIC_FEATURES:
        term = F.col("terms")[name]
        imputed = F.coalesce(finite(F.col(name).cast("double")), term["fill_number"])
        margin += term["weight"] * (imputed - term["center"]) / term["scale"]
    joined = SkewedJoinLookup(models, ["site_id"]).attach_to(
        add_missing_feature_columns(tasks)
    )
    return joined.select(
        *map(quoted_column, tasks.columns),
        (1 / (1 + F.exp(-margin))).alias("delay_probability"),
    )


def evaluate_sites(
    sites: DataFrame, test_df: DataFrame, models: DataFrame
) -> DataFrame:
    """Evaluate each model on its site's test rows and left-join the metrics to the ``site_class_counts`` output."""
    test_rows = (F.col("delayed_count") + F.col("on_time_count")).alias("test_rows")
    results = metrics.evaluate(score_by_site(test_df, models), ["site_id"])
    site_metrics = results.select(
        "site_id", test_rows, *metrics.CONFUSION_COUNTS, "f1_score", "roc_auc"
    )
    return sites.join(site_metrics, "site_id", "left")
