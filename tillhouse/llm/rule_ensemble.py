"""A sparse rule ensemble (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow boosted trees generate candidate rules: each root-to-node path is a conjunction of thresholds.
A lasso logistic regression then selects and weights a sparse subset of them.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.3
_MIN_SAMPLES_LEAF = 2
_MIN_NOISE = 0.05


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a dict of NumPy arrays or on a struct column."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: dict[str, np.ndarray],
        labels: np.ndarray,
        num_trees: int = 30,
        max_depth: int = 3,
        penalty: float = 1.0,
    ) -> RuleEnsemble:
        """Fit to 0/1 labels. The L1 strength is ``penalty`` times the standard error of the trees' residuals.

        Unless both classes are present, the model has no rules and predicts the smoothed prior (0.5 for empty input).
        """
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return cls(prior, {})
        rules, residuals = _fit_boosted_rules(
            features, labels, prior, num_trees, max_depth
        )
        l1_strength = penalty * max(residuals.std(), _MIN_NOISE) / np.sqrt(len(labels))
        design = np.array(
            [
                np.ones(len(labels), bool),
                *(_evaluate_rule(rule, features) for rule in rules),
            ],
            np.float32,
        )
        intercept, *weights = fit_lasso_logistic(design, labels, l1_strength).tolist()
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a single column expression over a struct of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        by_weight = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_weight
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, l1_strength: float
) -> np.ndarray:
    """Minimize mean log loss plus ``l1_strength`` times the weights' L1 norm, by Newton steps and coordinate descent.

    ``design`` has one row per feature. The first row is all ones, and its weight (the intercept) is not penalized.
    """
    weights = np.zeros(len(design))
    penalties = [0.0] + [l1_strength] * (len(design) - 1)
    for _ in range(25):
        predicted = _sigmoid(weights.astype(design.dtype) @ design)
        hessian = (
            (design * np.maximum(predicted * (1 - predicted), 0.01))
            @ design.T
            / len(labels)
        )
        neg_gradient = (
            design @ (labels - predicted).astype(design.dtype) / len(labels)
        ).astype(float)
        previous_weights = weights.copy()
        for _ in range(30):
            for j in np.flatnonzero(
                (weights != 0) | (np.abs(neg_gradient) > penalties)
            ):
                unpenalized = neg_gradient[j] + hessian[j, j] * weights[j]
                new_weight = (
                    np.sign(unpenalized)
                    * max(abs(unpenalized) - penalties[j], 0)
                    / hessian[j, j]
                )
                neg_gradient -= hessian[j] * (new_weight - weights[j])
                weights[j] = new_weight
        if np.abs(weights - previous_weights).max() < 1e-3:
            break
    return weights


def _fit_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> tuple[list[Rule], np.ndarray]:
    """Boost trees on random halves of the features. Return the rules, deduplicated by matched rows, and residuals."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    rules = {}
    for _ in range(num_trees):
        sampled_features = {
            name: features[name]
            for name in rng.permutation(list(features)).tolist()[::2]
        }
        predicted = _sigmoid(log_odds)
        residuals = labels - predicted
        hessian = predicted * (1 - predicted)
        for path, mask, is_leaf in _grow_tree(
            sampled_features,
            residuals,
            hessian,
            (),
            np.ones(len(labels), bool),
            max_depth,
        ):
            mask_key = np.packbits(mask).tobytes()
            if path:
                rules[mask_key] = min(rules.get(mask_key, path), path, key=len)
            if is_leaf:
                log_odds[mask] += (
                    _LEARNING_RATE * residuals[mask].sum() / (hessian[mask].sum() + 1)
                )
    return list(rules.values()), labels - _sigmoid(log_odds)


def _grow_tree(
    features, residuals, hessian, path: Rule, mask: np.ndarray, max_depth: int
) -> Iterator[tuple]:
    """Grow a tree, yielding each node's path, its row mask and whether it is a leaf."""
    split = None
    if max_depth and mask.sum() >= 2 * _MIN_SAMPLES_LEAF:
        split = _find_best_split(
            {name: values[mask] for name, values in features.items()},
            residuals[mask],
            hessian[mask],
        )
    yield path, mask, split is None
    for branch in (split, split._replace(above=False)) if split else ():
        yield from _grow_tree(
            features,
            residuals,
            hessian,
            (*path, branch),
            mask & branch.holds(features),
            max_depth - 1,
        )


def _find_best_split(
    features, residuals: np.ndarray, hessian: np.ndarray
) -> Condition | None:
    best_split = None
    best_gain = residuals.sum() ** 2 / (hessian.sum() + 1)
    for name, values in features.items():
        levels, inverse, counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        cum_count, cum_residual, cum_hessian = map(
            np.cumsum,
            (counts, np.bincount(inverse, residuals), np.bincount(inverse, hessian)),
        )
        gains = cum_residual**2 / (cum_hessian + 1) + (
            cum_residual[-1] - cum_residual
        ) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
        gains[np.minimum(cum_count, len(values) - cum_count) < _MIN_SAMPLES_LEAF] = 0
        if gains[index := gains.argmax()] > best_gain:
            best_split = Condition(name, True, float(levels[index : index + 2].mean()))
            best_gain = gains[index]
    return best_split


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )
