"""Filling, one-hot encoding and standardising features with statistics from training rows."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from taskloom.functions.arithmetic import finite
from taskloom.functions.columns import explode_rows, alias_columns
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.operators.ordering import rank_rows
from taskloom.operators.quantiles import compute_exact_quantiles
from taskloom.parallel import map_concurrently, run_concurrently
from taskloom.prediction.frame import add_missing_feature_columns
from taskloom.schema import NUMERIC_FEATURES, TEXT_FEATURES, UNKNOWN
from taskloom.sources.workspace import materialize

# Categories become model parameters, which every executor holds, so their number is checked.
MAX_CATEGORIES = 200_000
# In units of this size, the square of any double is finite.
_OVERFLOW_SCALE = 2.0**600


class Vocabulary(NamedTuple):
    """What is learned about a text feature: its most frequent value, and all its values in order."""

    fill_category: str
    categories: list[str]


class ScalingStats(NamedTuple):
    """What is learned about a numeric feature: its median, and its mean and deviation with gaps so filled."""

    fill_number: float
    center: float
    scale: float

    def apply(self, column: str) -> Column:
        """A column filled and standardised."""
        return (
            F.coalesce(finite(F.col(column).cast("double")), F.lit(self.fill_number))
            - self.center
        ) / self.scale


def _count_categories(frame: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """How many rows have each ``value`` of each text ``feature``."""
    values = frame.unpivot(list(by), TEXT_FEATURES, "feature", "value").dropna()
    return values.groupBy(*by, "feature", "value").agg(F.count("*").alias("uses"))


def _compute_scaling_stats(frame: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The fields of ``Scaling`` for each numeric ``feature``. A constant feature has scale 1.

    The filled column is a mixture of the known values and a constant, so its mean and variance
    follow from theirs without another pass. Should the variance overflow, it is taken in larger units.
    """
    values = frame.select(
        *by,
        F.posexplode(F.array(*NUMERIC_FEATURES).cast("array<double>")).alias(
            "slot", "value"
        ),
    )
    keys = [*by, "slot"]
    known = values.groupBy(keys).agg(
        (F.count("value") / F.count("*")).alias("share"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.var_pop(F.col("value") / _OVERFLOW_SCALE).alias("huge_variance"),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    median = F.coalesce("median", F.lit(0.0))
    share = F.col("share")
    varies = F.col("varies")
    gap = F.col("mean") - median
    deviation = F.coalesce(
        *(
            finite(
                unit
                * F.sqrt(
                    share * F.col(variance)
                    + share * (1 - share) * (gap / unit) * (gap / unit)
                )
            )
            for unit, variance in (
                (1.0, "variance"),
                (_OVERFLOW_SCALE, "huge_variance"),
            )
        )
    )
    return known.join(
        compute_exact_quantiles(values, keys, {"median": 0.5}), keys, "left"
    ).select(
        *by,
        F.get(F.lit(list(NUMERIC_FEATURES)), "slot").alias("feature"),
        median.alias("fill_number"),
        F.when(varies, median + share * gap).otherwise(median).alias("center"),
        F.when(varies & (deviation > 0), deviation).otherwise(1.0).alias("scale"),
    )


def _most_frequent_value() -> Column:
    return F.min_by("value", F.struct(-F.col("uses"), "value"))


def _compute_text_statistics(uses: DataFrame) -> DataFrame:
    return uses.groupBy("feature").agg(
        *alias_columns(
            fill_category=_most_frequent_value(), category_count=F.count("*")
        )
    )


def _too_many_categories_error(max_categories: int) -> ValueError:
    return ValueError(
        f"The text features have more than {max_categories} categories, too many to encode."
    )


def fit_group_encoders(
    frame: DataFrame, by: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """What an ``Encoder`` would learn from each group's rows: per feature a struct like ``Vocabulary`` or ``Scaling``.

    Raises ``ValueError`` if a group has more than ``max_categories``.
    """
    statistics = (_count_categories(frame, by), _compute_scaling_stats(frame, by))
    uses, scalings = map_concurrently(frame.sparkSession, materialize, statistics)
    if not uses.groupBy(*by).count().filter(F.col("count") > max_categories).isEmpty():
        raise _too_many_categories_error(max_categories)

    def learned(feature: str, fields: Sequence[str]) -> Column:
        return F.first(
            F.when(F.col("feature") == feature, F.struct(*fields)), ignorenulls=True
        )

    found = alias_columns(
        fill_category=_most_frequent_value(),
        categories=F.sort_array(F.collect_list("value")),
    )
    unknown = F.struct(
        *alias_columns(fill_category=F.lit(UNKNOWN), categories=F.lit([UNKNOWN]))
    )
    texts = (
        F.coalesce(learned(name, Vocabulary._fields), unknown).alias(name)
        for name in TEXT_FEATURES
    )
    numbers = (
        learned(name, ScalingStats._fields).alias(name) for name in NUMERIC_FEATURES
    )
    vocabularies = uses.groupBy(*by, "feature").agg(*found)
    return (
        vocabularies.unionByName(scalings, allowMissingColumns=True)
        .groupBy(*by)
        .agg(*texts, *numbers)
    )


def compute_feature_statistics(frame: DataFrame) -> DataFrame:
    """What preprocessing learns from training rows, as one row per feature."""
    return _compute_text_statistics(_count_categories(frame)).unionByName(
        _compute_scaling_stats(frame), allowMissingColumns=True
    )


def encode_sparse_features(
    history: DataFrame, tasks: DataFrame, id_column: str
) -> DataFrame:
    """Tasks in the slots of an ``Encoder`` of ``history``: every numeric slot, and the category slots that are set.

    The slots stay a table, so there may be any number of them.
    """
    features = F.lit(list(TEXT_FEATURES))
    uses = _count_categories(history).withColumn(
        "place", F.array_position(features, F.col("feature"))
    )
    uses, rows = run_concurrently(
        history.sparkSession,
        lambda: materialize(uses),
        _compute_scaling_stats(history).collect,
    )
    learned = {row.feature: row for row in _compute_text_statistics(uses).collect()}
    scalings = _scalings_by_feature(rows)
    tasks = add_missing_feature_columns(tasks)

    slot = (F.col("position") - 1).cast("int")
    name = F.concat_ws("=", "feature", "value")
    slots = SkewedJoinLookup(
        rank_rows(uses, [], ["place", "value"]).select(
            *alias_columns(slot=slot, slot_name=name)
        ),
        ["slot_name"],
    )
    names = (
        F.concat(F.lit(f"{text}="), F.coalesce(text, F.lit(row.fill_category)))
        for text, row in learned.items()
    )
    categories = tasks.select(
        id_column, F.explode(F.array(*names).cast("array<string>")).alias("slot_name")
    )

    numbered = enumerate(
        scalings.items(), sum(row.category_count for row in learned.values())
    )
    numbers = (
        {"slot": slot, "slot_name": name, "value": scaling.apply(name)}
        for slot, (name, scaling) in numbered
    )
    indicators = slots.attach_to(categories).withColumn("value", F.lit(1.0))
    return tasks.select(id_column, explode_rows(*numbers)).unionByName(indicators)


def _scalings_by_feature(rows: Iterable[Row]) -> dict[str, ScalingStats]:
    found = {feature: ScalingStats(*figures) for feature, *figures in rows}
    return {
        name: found.get(name, ScalingStats(0.0, 0.0, 1.0)) for name in NUMERIC_FEATURES
    }


def _fit_vocabularies(frame: DataFrame, max_categories: int) -> dict[str, Vocabulary]:
    uses = (
        _count_categories(frame)
        .orderBy(F.desc("uses"), "value")
        .limit(max_categories + 1)
        .collect()
    )
    if len(uses) > max_categories:
        raise _too_many_categories_error(max_categories)
    commonest_first = defaultdict(list)
    for row in uses:
        commonest_first[row.feature].append(row.value)
    values = {name: commonest_first[name] or [UNKNOWN] for name in TEXT_FEATURES}
    return {name: Vocabulary(found[0], sorted(found)) for name, found in values.items()}


def _to_sql_literal(text: str) -> str:
    """A text as a SQL constant. In hexadecimal, no character needs escaping."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


@dataclass(frozen=True)
class Encoder:
    """Maps features to model slots: one per training category, in order, then one per number."""

    vocabularies: dict[str, Vocabulary]
    scalings: dict[str, ScalingStats]

    @classmethod
    def fit(cls, frame: DataFrame, max_categories: int = MAX_CATEGORIES) -> "Encoder":
        """Learn from training rows. Raises ``ValueError`` if they have more than ``max_categories``."""
        vocabularies, rows = run_concurrently(
            frame.sparkSession,
            lambda: _fit_vocabularies(frame, max_categories),
            _compute_scaling_stats(frame).collect,
        )
        return cls(vocabularies, _scalings_by_feature(rows))

    @property
    def category_slots(self) -> list[str]:
        """The leading slots, named like ``department=Billing``."""
        return [
            f"{name}={value}"
            for name, learned in self.vocabularies.items()
            for value in learned.categories
        ]

    @property
    def slot_names(self) -> list[str]:
        """All slots in order."""
        return [*self.category_slots, *self.scalings]

    def stages(self) -> list[Transformer]:
        """Stock ML stages that add the vector ``_features``, so that a saved model loads without this library.

        A task's four categories are counted against the slot names as a vocabulary. That sets one
        indicator per text feature, or none for a value unseen in training.
        """
        categories = ", ".join(
            f"'{name}=' || coalesce({name}, {_to_sql_literal(learned.fill_category)})"
            for name, learned in self.vocabularies.items()
        )
        numbers = ", ".join(
            f"(IF(abs({name}) < double('inf'), {name}, double('{fill}')) - double('{center}')) / double('{scale}')"
            f" AS _scaled_{name}"
            for name, (fill, center, scale) in self.scalings.items()
        )
        scaled = [f"_scaled_{name}" for name in self.scalings]
        return [
            SQLTransformer(
                statement=f"SELECT *, array({categories}) AS _categories, {numbers} FROM __THIS__"
            ),
            CountVectorizerModel.from_vocabulary(
                self.category_slots, inputCol="_categories", outputCol="_indicators"
            ),
            VectorAssembler(inputCols=["_indicators", *scaled], outputCol="_features"),
        ]
