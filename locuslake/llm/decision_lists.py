"""Decision lists learned by sequential covering, written out as Spark conditional expressions.

Rules are grown one at a time on two thirds of the examples: conditions of the form ``feature >=
threshold`` or ``feature <= threshold`` are added while they raise the information gain. The last
third prunes the rule again and decides whether it is precise enough to keep. Covered examples are
set aside before the next rule is grown.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PRECISION = 0.95
MIN_COVERED = 3
MAX_CONDITIONS = 4
MAX_RULES = 24
THRESHOLDS = 48


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        column = values[self.feature]
        return column >= self.threshold if self.above else column <= self.threshold

    def expression(self) -> Column:
        column = F.col(self.feature)
        return column >= self.threshold if self.above else column <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Rules in order, each a conjunction; a row that meets one is positive."""

    rules: tuple[tuple[Condition, ...], ...]

    def expression(self) -> Column:
        """True where a rule fires; a null feature meets no condition."""
        verdict = F.lit(None).cast("boolean")
        for rule in reversed(self.rules):
            verdict = F.when(reduce(operator.and_, (c.expression() for c in rule)), True).otherwise(verdict)
        return F.coalesce(verdict, F.lit(False))

    def predict(self, values: dict[str, np.ndarray]) -> np.ndarray:
        size = len(next(iter(values.values())))
        return reduce(operator.or_, (_covers(rule, values) for rule in self.rules), np.zeros(size, bool))


def _covers(rule: tuple[Condition, ...], values: dict[str, np.ndarray]) -> np.ndarray:
    size = len(next(iter(values.values())))
    return reduce(operator.and_, (c.holds(values) for c in rule), np.ones(size, bool))


def _best_condition(values, positive, covered) -> Condition | None:
    """The condition with the largest information gain over the covered rows."""
    before = np.log2(positive[covered].mean())
    best, best_gain = None, 1e-9
    for feature, column in values.items():
        inside, labels = column[covered], positive[covered]
        order = np.argsort(inside, kind="stable")
        inside, labels = inside[order], labels[order]
        hits = np.concatenate([[0], np.cumsum(labels)])
        cuts = np.flatnonzero(np.diff(inside)) + 1
        if len(cuts) > THRESHOLDS:
            cuts = cuts[np.linspace(0, len(cuts) - 1, THRESHOLDS).astype(int)]
        for cut in cuts:
            middle = float((inside[cut - 1] + inside[cut]) / 2)
            for above, found, rows in ((False, hits[cut], cut), (True, hits[-1] - hits[cut], len(inside) - cut)):
                if found:
                    gain = found * (np.log2(found / rows) - before)
                    if gain > best_gain:
                        best, best_gain = Condition(feature, above, middle), gain
    return best


def _grow(values, positive, rows) -> tuple[Condition, ...]:
    rule: tuple[Condition, ...] = ()
    covered = rows.copy()
    while len(rule) < MAX_CONDITIONS and 0 < positive[covered].sum() < covered.sum():
        condition = _best_condition(values, positive, covered)
        if condition is None:
            break
        rule += (condition,)
        covered &= condition.holds(values)
    return rule


def _precision(rule, values, positive, rows) -> tuple[float, int]:
    covered = _covers(rule, values) & rows
    found = int(positive[covered].sum())
    return (found / max(1, int(covered.sum())), found)


def learn_decision_list(values: dict[str, np.ndarray], positive: np.ndarray,
                        min_precision: float = MIN_PRECISION) -> DecisionList:
    """Learn rules for the positive rows; without both kinds of rows the list is empty."""
    positive = np.asarray(positive, bool)
    pruning = np.arange(len(positive)) % 3 == 2
    left = np.ones(len(positive), bool)
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < MAX_RULES and positive[left & ~pruning].any() and not positive[left].all():
        grown = _grow(values, positive, left & ~pruning)
        versions = [grown[:n] for n in range(len(grown), 0, -1)]
        if not versions:
            break
        rule = max(versions, key=lambda r: _precision(r, values, positive, left & pruning))
        precision, found = _precision(rule, values, positive, left)
        held_out, _ = _precision(rule, values, positive, left & pruning)
        if precision < min_precision or held_out < min_precision or found < MIN_COVERED:
            break
        rules.append(rule)
        left &= ~_covers(rule, values)
    return DecisionList(tuple(rules))
