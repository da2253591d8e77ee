"""Logistic scorecards with manually defined weights, evaluated as native Spark expressions."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.columns import translate
from taskloom.prediction.frame import add_missing_feature_columns
from taskloom.schema import FEATURES, NUMERIC_FEATURES

# Scorecards are model parameters embedded in the query plan, so their size is capped.
MAX_TERMS = 10_000


class Term(NamedTuple):
    """One additive scorecard term: ``weight`` times the feature value, or times ``fill_value`` if it is null.

    The value of "intercept" is 1. The value of a text feature is 1 if it matches ``category`` and 0 otherwise.
    """

    feature: str
    category: str | None
    weight: float
    fill_value: float


def _feature_contribution(feature: str, terms: Sequence[Term]) -> Column:
    """Sum all terms for a feature, using a single product or lookup regardless of the number of terms."""
    value = F.col(feature)
    if feature in NUMERIC_FEATURES:
        contribution = value * sum(term.weight for term in terms)
    else:
        weights = defaultdict(float)
        for term in terms:
            if term.category is not None:
                weights[term.category] += term.weight
        contribution = F.coalesce(translate(value, weights), F.lit(0.0))
    return F.when(
        value.isNull(), sum(term.weight * term.fill_value for term in terms)
    ).otherwise(contribution)


@dataclass(frozen=True)
class Scorecard:
    """A logistic scoring rule over the model features. Terms for unknown features are ignored."""

    terms: tuple[Term, ...]

    def probability(self) -> Column:
        """Build the delay probability expression. All feature columns must be present."""
        margin = F.lit(
            float(
                sum(term.weight for term in self.terms if term.feature == "intercept")
            )
        )
        for feature in FEATURES:
            if terms := [term for term in self.terms if term.feature == feature]:
                margin += _feature_contribution(feature, terms)
        return 1 / (1 + F.exp(-margin))

    def score(self, tasks: DataFrame) -> DataFrame:
        """Add ``delay_probability`` to a batch or streaming DataFrame, treating missing feature columns as null."""
        return add_missing_feature_columns(tasks).withColumn(
            "delay_probability", self.probability()
        )


def load_scorecards(
    terms: DataFrame, max_terms: int = MAX_TERMS
) -> dict[str, Scorecard]:
    """Group terms into scorecards by ``model_name``. Raises ``ValueError`` if there are more than ``max_terms``."""
    rows = terms.orderBy("term_id").limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(f"The scorecards have more than {max_terms} terms.")
    terms_by_model = defaultdict(list)
    for row in rows:
        terms_by_model[row.model_name].append(
            Term(row.feature, row.category, row.weight, row.fill_value)
        )
    return {
        name: Scorecard(tuple(model_terms))
        for name, model_terms in terms_by_model.items()
    }


def score_with_scorecards(
    tasks: DataFrame, scorecards: Mapping[str, Scorecard]
) -> DataFrame:
    """Return one row per task and scorecard, with ``model_name`` and ``delay_probability``, in a single scan."""
    scores = F.array(
        *(
            F.struct(F.lit(name), scorecard.probability())
            for name, scorecard in scorecards.items()
        )
    )
    typed_scores = scores.cast(
        "array<struct<model_name: string, delay_probability: double>>"
    )
    return add_missing_feature_columns(tasks).select("*", F.inline(typed_scores))
