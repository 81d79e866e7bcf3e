"""Decision lists learned by sequential covering (Cohen, "Fast effective rule induction", 1995).

Each rule is grown one condition at a time on two thirds of the rows not covered by earlier rules,
and pruned on the other third. The rows it covers are then removed from the training set.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CONDITIONS = 4
# Retry so that one bad random grow/prune split does not end the rule search.
MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate on a pandas frame, or build the expression from a mapping of Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        cases = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            cases = cases.when(rule.holds(features), str(rule))
        return cases

    def __str__(self) -> str:
        return "\n".join(f"{index}. {rule}" for index, rule in enumerate(self.rules, 1))


def learn_decision_list(
    features: pd.DataFrame,
    labels: np.ndarray,
    min_precision: float = 0.75,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that cover the rows with positive ``labels``.

    A rule is accepted if most of the pruning rows it covers are positive and its Laplace-smoothed
    precision on all remaining rows exceeds ``min_precision``. The list is empty unless both
    classes are present.
    """
    rng = np.random.default_rng(seed)
    rules: list[Rule] = []
    failures = 0
    while failures < MAX_ATTEMPTS and labels.any() and not labels.all():
        grow_mask = _stratified_split_mask(labels, rng)
        conditions = _grow_rule(features[grow_mask], labels[grow_mask])
        rule = _prune_rule(conditions, features[~grow_mask], labels[~grow_mask])
        covered = (
            rule.holds(features).to_numpy() if rule else np.zeros(len(labels), bool)
        )
        if rule and (labels[covered].sum() + 1) / (covered.sum() + 2) > min_precision:
            rules.append(rule)
            features = features[~covered]
            labels = labels[~covered]
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _stratified_split_mask(labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a mask that randomly selects two thirds of the rows in each class."""
    mask = np.ones(len(labels), bool)
    for class_mask in (labels, ~labels):
        mask[rng.permutation(np.flatnonzero(class_mask))[2::3]] = False
    return mask


def _grow_rule(features: pd.DataFrame, labels: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until only positive rows are covered."""
    conditions: list[Condition] = []
    while len(conditions) < MAX_CONDITIONS and not labels.all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(features[name], labels)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features).to_numpy()
        features, labels = features[covered], labels[covered]
    return conditions


def _find_best_splits(
    feature: pd.Series, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return a feature's best ``<=`` and ``>`` splits, with FOIL gain and a tie-breaking margin."""
    order = np.argsort(feature.to_numpy(), kind="stable")
    values = feature.to_numpy()[order]
    cum_positives = np.cumsum(labels[order])
    boundaries = np.flatnonzero(values[1:] > values[:-1])
    if not len(boundaries):
        return []
    counts_below = cum_positives[boundaries], boundaries + 1
    counts_above = (
        cum_positives[-1] - cum_positives[boundaries],
        len(values) - boundaries - 1,
    )
    splits = []
    for above, (positives, total) in ((False, counts_below), (True, counts_above)):
        gains = positives * np.log2(
            np.maximum(positives, 1) / total * len(values) / cum_positives[-1]
        )
        low, high = values[boundaries[gains.argmax()] :][:2]
        condition = Condition(str(feature.name), above, float(low + high) / 2)
        splits.append(
            (float(gains.max()), float((high - low) / values.std()), condition)
        )
    return splits


def _prune_rule(
    conditions: list[Condition], features: pd.DataFrame, labels: np.ndarray
) -> Rule | None:
    """Return the shortest rule prefix that maximizes true positives minus false positives."""
    best_rule, best_score = None, 0
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]))
        covered_labels = labels[rule.holds(features).to_numpy()]
        if (score := 2 * covered_labels.sum() - len(covered_labels)) > best_score:
            best_rule, best_score = rule, score
    return best_rule
