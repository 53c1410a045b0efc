"""Learn ordered rules by sequential covering and compile them into one Spark conditional expression.

Each rule is grown on two thirds of the uncovered rows, one threshold at a time, and pruned on the
remaining third. The rows it covers are removed and the next rule is learned from the rest.

Based on Cohen, "Fast Effective Rule Induction" (1995).
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: ``>`` if ``above``, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds[Values: (np.ndarray, Column)](self, values: Values) -> Values:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with counts of the bad and good training rows it was the first to match."""

    conditions: tuple[Condition, ...]
    bad_rows: int
    good_rows: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE`` expression that returns the text of the first rule a row matches, or null."""
    case = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        predicates = [
            condition.holds(col(condition.statistic)) for condition in rule.conditions
        ]
        case = case.when(reduce(operator.and_, predicates), str(rule))
    return case


def learn_rules(
    statistics: Statistics,
    is_bad: np.ndarray,
    min_rows: int = 2,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that identify bad rows. The input rows must be in random order.

    Learning stops at the first rule that covers fewer than ``min_rows`` bad rows, or whose precision
    is below ``min_precision``. Single-class input yields no rules.
    """
    rules = []
    uncovered = np.arange(len(is_bad))
    while is_bad[uncovered].any():
        by_class = uncovered[np.argsort(~is_bad[uncovered], kind="stable")]
        held_out = np.arange(len(by_class)) % 3 == 2
        unpruned = _grow_rule(statistics, is_bad, by_class[~held_out])
        conditions = _prune_rule(unpruned, statistics, is_bad, by_class[held_out])
        covered = _filter_covered_rows(conditions, statistics, uncovered)
        bad_count = int(is_bad[covered].sum())
        if not conditions or bad_count < max(min_rows, min_precision * len(covered)):
            break
        rules.append(Rule(tuple(conditions), bad_count, len(covered) - bad_count))
        uncovered = np.setdiff1d(uncovered, covered)
    return rules


def _filter_covered_rows(
    conditions: Sequence[Condition], statistics: Statistics, rows: np.ndarray
) -> np.ndarray:
    for condition in conditions:
        rows = rows[condition.holds(statistics[condition.statistic][rows])]
    return rows


def _grow_rule(
    statistics: Statistics, is_bad: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by information gain until no good row is covered or no split has positive gain."""
    conditions = []
    while not is_bad[rows].all():
        splits = [
            split
            for name in statistics
            for split in _find_best_splits(name, statistics[name][rows], is_bad[rows])
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        rows = _filter_covered_rows([condition], statistics, rows)
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the gain, margin and condition of a statistic's best threshold in each direction.

    Thresholds lie midway between adjacent values. The margin breaks ties in gain, since a wider one is safer.
    """
    order = np.argsort(values, kind="stable")
    values = values[order]
    cumulative_bad = np.cumsum(is_bad[order])
    boundaries = np.flatnonzero(np.diff(values) > 0)
    if not len(boundaries):
        return []
    counts_by_side = {
        False: (cumulative_bad[boundaries], boundaries + 1),
        True: (
            cumulative_bad[-1] - cumulative_bad[boundaries],
            len(values) - boundaries - 1,
        ),
    }
    splits = []
    for above, (bad_counts, total_counts) in counts_by_side.items():
        gains = bad_counts * (
            np.log2(np.maximum(bad_counts, 1) / total_counts) - np.log2(is_bad.mean())
        )
        best_index = boundaries[gains.argmax()]
        low = values[best_index]
        high = values[best_index + 1]
        midpoint = min((low + high) / 2, np.nextafter(high, low))
        splits.append(
            (
                gains.max(),
                (high - low) / np.ptp(values),
                Condition(name, above, float(midpoint)),
            )
        )
    return splits


def _prune_rule(
    unpruned: list[Condition],
    statistics: Statistics,
    is_bad: np.ndarray,
    rows: np.ndarray,
) -> list[Condition]:
    """Return the shortest rule prefix with the best score on held-out rows, or an empty list if that score is negative."""

    def score(conditions: list[Condition]) -> int:
        covered_labels = is_bad[_filter_covered_rows(conditions, statistics, rows)]
        return int(covered_labels.sum() - (~covered_labels).sum())

    best_prefix = max(
        (unpruned[:length] for length in range(1, len(unpruned) + 1)),
        key=score,
        default=[],
    )
    return best_prefix if score(best_prefix) >= 0 else []
