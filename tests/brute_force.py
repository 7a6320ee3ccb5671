"""Brute-force reference implementations for checking the package's optimized algorithms."""

import itertools
import math

import numpy as np
import pandas as pd

from cartcast.operators.expected_f1 import TIE_TOLERANCE

Curve = dict[tuple[int, bool], float]


def f1(predicted: set, actual: set) -> float:
    """Return the F1 score of two baskets, treating an empty basket as the single item "None"."""
    predicted = predicted or {"None"}
    actual = actual or {"None"}
    return 2 * len(predicted & actual) / (len(predicted) + len(actual))


def curve_by_enumeration(probs: list[float]) -> Curve:
    """Compute the expected F1 of each (k, with_none) by enumerating every possible cart."""
    probs = sorted(probs, reverse=True)
    curve = dict.fromkeys(itertools.product(range(len(probs) + 1), [True, False]), 0.0)
    for outcome in itertools.product([False, True], repeat=len(probs)):
        weight = math.prod(
            p if bought else 1 - p for p, bought in zip(probs, outcome, strict=True)
        )
        cart = {rank for rank, bought in enumerate(outcome) if bought}
        for k, with_none in curve:
            if k or with_none:
                curve[k, with_none] += weight * f1(
                    {*range(k), *["None"] * with_none}, cart
                )
    return curve


def _count_distribution(probs: list[float]) -> np.ndarray:
    distribution = np.ones(1)
    for p in probs:
        distribution = np.convolve(distribution, [1 - p, p])
    return distribution


def value_by_convolution(probs: list[float], k: int, with_none: bool) -> float:
    """Compute one expected F1 from the distributions of true positives and false negatives."""
    probs = sorted(probs, reverse=True)
    joint = np.outer(_count_distribution(probs[:k]), _count_distribution(probs[k:]))
    tp, fn = np.indices(joint.shape)
    expected_f1 = (joint * 2 * tp / np.maximum(k + with_none + tp + fn, 1)).sum()
    return expected_f1 + with_none * 2 * joint[0, 0] / (k + 2)


def best_choice(curve: Curve) -> tuple[int, bool]:
    """Return the best (k, with_none), breaking ties by including "None", then by smaller k."""
    tied = [
        choice
        for choice, value in curve.items()
        if value >= max(curve.values()) - TIE_TOLERANCE
    ]
    return min(tied, key=lambda choice: (not choice[1], choice[0]))


def signed_streak_length(purchases_newest_first: list[bool]) -> int | None:
    """Return the latest streak's length, negative for non-purchases, or None if never bought."""
    if not any(purchases_newest_first):
        return None
    bought, run = next(itertools.groupby(purchases_newest_first))
    return len(list(run)) * (1 if bought else -1)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly."""
    margins = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(margins).mean() + 1) / 2


def log_loss(labels, probs) -> float:
    """Compute the mean log loss using the natural logarithm."""
    return -np.log(np.where(labels == 1, probs, 1 - probs)).mean()
