"""Ordered lists of threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A feature is above a threshold, or at most that."""

    feature: str
    above: bool
    threshold: float

    def holds[Values: (np.ndarray, Column)](
        self, features: Mapping[str, Values]
    ) -> Values:
        """Where the condition is true, for arrays of examples or for columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers[Values: (np.ndarray, Column)](
    rule: Rule, features: Mapping[str, Values]
) -> Values:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))


@dataclass(frozen=True)
class DecisionList:
    """Rules that are tried in order. The first whose conditions all hold rejects a row; if none does, it passes."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """One CASE expression that gives the wording of the rule that rejects a row, or null."""
        case = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case = case.when(_covers(rule, features), _format_rule(rule))
        return case

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"reject if {_format_rule(rule)}" for rule in self.rules),
                "keep otherwise",
            ]
        )


def _find_best_condition(
    examples: Examples, is_bad: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """The condition with the highest FOIL gain on some rows; of equals, the one with the widest margin."""
    bad_total, total = is_bad[rows].sum(), len(rows)
    best, best_score = None, (1e-9, 0.0)
    for feature, column in examples.items():
        ordered = rows[np.argsort(column[rows], kind="stable")]
        values = column[ordered]
        cuts = np.flatnonzero(np.diff(values) > 0)
        if not len(cuts):
            continue
        bad_below = np.cumsum(is_bad[ordered])[cuts]
        for above, bad, size in (
            (False, bad_below, cuts + 1),
            (True, bad_total - bad_below, total - cuts - 1),
        ):
            gains = bad * np.log2(np.maximum(bad, 1) / size * total / bad_total)
            low, high = values[cuts[gains.argmax()] + np.arange(2)]
            if (score := (gains.max(), (high - low) / values.std())) > best_score:
                best = Condition(feature, above, float((low + high) / 2))
                best_score = score
    return best


def _grow_rule(examples: Examples, is_bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Add conditions until the rule covers no good row, or none helps."""
    rule = ()
    while 0 < is_bad[rows].sum() < len(rows) and (
        condition := _find_best_condition(examples, is_bad, rows)
    ):
        rule += (condition,)
        rows = rows[condition.holds(examples)[rows]]
    return rule


def _net_gain(
    rule: Rule, examples: Examples, is_bad: np.ndarray, rows: np.ndarray
) -> int:
    """How many more bad than good rows a rule covers."""
    covered = rows[_covers(rule, examples)[rows]]
    return int(2 * is_bad[covered].sum() - len(covered))


def _prune_rule(
    rule: Rule,
    examples: Examples,
    is_bad: np.ndarray,
    held_out: np.ndarray,
    rows: np.ndarray,
) -> Rule:
    """The start of a rule that does best on held-out rows; of equals, the best on all rows, then the shortest."""
    starts = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        starts,
        key=lambda start: [
            _net_gain(start, examples, is_bad, part) for part in (held_out, rows)
        ],
    )


def learn_decision_list(
    examples: Examples,
    is_bad: Sequence[bool],
    min_precision: float = 0.75,
    min_share: float = 0.001,
) -> DecisionList:
    """Learn rules for the bad examples, which must be in random order.

    A rule is grown on two thirds of the examples that no earlier rule covers and pruned on the other third. Learning
    ends with the first rule that does harm on that third, covers under ``min_share`` of all examples or fewer than
    two, or of whose examples less than ``min_precision`` are bad. Examples of one class give no rules.
    """
    is_bad, rules = np.asarray(is_bad, bool), []
    rows = np.argsort(is_bad, kind="stable")
    while grown := _grow_rule(examples, is_bad, np.delete(rows, slice(2, None, 3))):
        rule = _prune_rule(grown, examples, is_bad, rows[2::3], rows)
        covered = _covers(rule, examples)[rows]
        is_sound = (
            is_bad[rows[covered]].mean() >= min_precision
            and _net_gain(rule, examples, is_bad, rows[2::3]) >= 0
        )
        if not is_sound or covered.sum() < max(2, min_share * len(is_bad)):
            break
        rules.append(rule)
        rows = rows[~covered]
    return DecisionList(tuple(rules))
