"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"


class Rule(NamedTuple):
    """A rule that rejects rows meeting all of its conditions."""

    conditions: tuple[Condition, ...]

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a single ``CASE WHEN`` that returns the first matching rule as a string, or null if none match."""
    initial_case = when(lit(False), lit(""))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rules, initial_case
    )


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        low,
    )


def _best_condition(examples: pd.DataFrame, labels: pd.Series) -> Condition | None:
    """Find the threshold condition with the highest FOIL gain, breaking ties by the widest margin."""
    best, best_score = None, (1e-9, 0.0)
    for feature, column in examples.items():
        values, inverse = np.unique(column, return_inverse=True)
        rows_below = np.cumsum(np.bincount(inverse))[:-1]
        positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
        sides = (
            (False, rows_below, positives_below),
            (True, len(labels) - rows_below, labels.sum() - positives_below),
        )
        for above, n_covered, true_positives in sides if len(values) > 1 else ():
            gain = true_positives * np.log2(
                np.maximum(true_positives, 1) / n_covered / labels.mean()
            )
            split = gain.argmax()
            score = (
                gain[split],
                (values[split + 1] - values[split]) / (values[-1] - values[0]),
            )
            if score > best_score:
                best = Condition(
                    feature, above, _round_between(*values[split : split + 2].tolist())
                )
                best_score = score
    return best


def _grow_rule(
    examples: pd.DataFrame, labels: pd.Series, max_conditions: int
) -> list[Condition]:
    conditions = []
    while (
        len(conditions) < max_conditions
        and labels.any()
        and (condition := _best_condition(examples, labels))
    ):
        conditions.append(condition)
        covered = condition.holds(examples)
        examples = examples[covered]
        labels = labels[covered]
    return conditions


def _prune_rule(
    conditions: list[Condition], examples: pd.DataFrame, labels: pd.Series
) -> Rule:
    """Return the shortest prefix of ``conditions`` with the best smoothed precision on held-out examples."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[rule.holds(examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (Rule(tuple(conditions[:count])) for count in range(1, len(conditions) + 1)),
        key=smoothed_precision,
    )


def learn_rules(
    examples: pd.DataFrame,
    labels: pd.Series,
    min_precision: float = 0.8,
    min_support: int = 2,
    max_conditions: int = 4,
    max_rules: int = 32,
) -> list[Rule]:
    """Learn rules that reject the ``examples`` whose ``labels`` are true. Examples should be in random order.

    Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the
    held-out third. Training stops when a rule has fewer than ``min_support`` true positives, or its
    precision is below ``min_precision`` on either split.
    """
    rules = []
    while len(rules) < max_rules and labels.any():
        is_holdout = labels.groupby(labels).cumcount() % 3 == 1
        conditions = _grow_rule(
            examples[~is_holdout], labels[~is_holdout], max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(conditions, examples[is_holdout], labels[is_holdout])
        covered = rule.holds(examples)
        meets_precision = all(
            labels[covered & mask].mean() >= min_precision
            for mask in (is_holdout, ~is_holdout)
        )
        if not meets_precision or labels[covered].sum() < min_support:
            break
        rules.append(rule)
        examples, labels = examples[~covered], labels[~covered]
    return rules
