"""Platt scaling (Platt, 1999): calibrate raw scores to probabilities with a fitted sigmoid."""

import math
from collections.abc import Sequence
from typing import NamedTuple

NEWTON_STEPS = 50
RIDGE = 1e-6


class Sigmoid(NamedTuple):
    """Sigmoid parameters, where the log odds are `slope * score + intercept`."""

    slope: float
    intercept: float


def fit_sigmoid(counts: Sequence[tuple[float, float, float]]) -> Sigmoid:
    """Fit a maximum-likelihood sigmoid to rows of (score, negatives, positives).

    Targets are smoothed away from 0 and 1, so a finite solution exists even for separable scores.
    Empty input gives a probability of 0.5.
    """
    negatives, positives = (sum(row[i] for row in counts) for i in (1, 2))
    neg_target = 1 / (negatives + 2)
    pos_target = (positives + 1) / (positives + 2)
    rows = [
        (score, neg + pos, neg * neg_target + pos * pos_target)
        for score, neg, pos in counts
    ]

    def loss(slope: float, intercept: float) -> float:
        logits = (
            (slope * score + intercept, count, target) for score, count, target in rows
        )
        return sum(
            n * (max(z, 0) + math.log1p(math.exp(-abs(z)))) - t * z
            for z, n, t in logits
        )

    best = Sigmoid(0.0, math.log((positives + 1) / (negatives + 1)))
    for _ in range(NEWTON_STEPS):
        grad_slope = grad_intercept = hess_cross = 0.0
        hess_slope = hess_intercept = RIDGE
        for score, count, target in rows:
            prob = (1 + math.tanh((best.slope * score + best.intercept) / 2)) / 2
            error = count * prob - target
            weight = count * prob * (1 - prob)
            grad_slope = grad_slope + error * score
            grad_intercept = grad_intercept + error
            hess_slope = hess_slope + weight * score**2
            hess_intercept = hess_intercept + weight
            hess_cross += weight * score
        determinant = max(hess_slope * hess_intercept - hess_cross**2, RIDGE**2)
        slope_step = (
            hess_intercept * grad_slope - hess_cross * grad_intercept
        ) / determinant
        intercept_step = (
            hess_slope * grad_intercept - hess_cross * grad_slope
        ) / determinant
        trials = (
            Sigmoid(
                best.slope - slope_step / 4**attempt,
                best.intercept - intercept_step / 4**attempt,
            )
            for attempt in range(6)
        )
        loss_threshold = loss(*best) * (1 - 1e-9)
        if not (
            accepted := next(
                (trial for trial in trials if loss(*trial) < loss_threshold), None
            )
        ):
            break
        best = accepted
    return best
