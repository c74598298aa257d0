"""Ridge logistic regression on a bounded sample, with probability calibration."""

from dataclasses import dataclass

import numpy as np

from cartload.llm.calibration import fit_sigmoid

NEWTON_STEPS = 30
TOLERANCE = 1e-3
INTERCEPT_RIDGE = 0.01


@dataclass(frozen=True)
class LinearModel:
    """A linear model of the log odds."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return features @ self.weights + self.intercept


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Apply the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> tuple[LinearModel, np.ndarray]:
    """Fit the model and return it with each row's leave-one-out (LOO) log odds.

    LOO values are approximated by one Newton step from the full fit, so no holdout set is needed.
    """
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), INTERCEPT_RIDGE)
    coefficients = np.zeros(len(penalty))
    for _ in range(NEWTON_STEPS):
        probs = probability(design @ coefficients)
        residuals = sample_weights * (probs - labels)
        curvature = sample_weights * probs * (1 - probs)
        weighted_design = design * np.sqrt(curvature)[:, None]
        inverse_hessian = np.linalg.inv(
            weighted_design.T @ weighted_design + np.diag(penalty)
        )
        gradient = residuals @ design + penalty * coefficients
        coefficients -= inverse_hessian @ gradient
        if gradient @ inverse_hessian @ gradient < TOLERANCE:
            break
    leverage = np.einsum("ij,ij->i", design @ inverse_hessian, design)
    loo_log_odds = design @ coefficients + residuals * leverage / (
        1 - curvature * leverage
    )
    return LinearModel(coefficients[:-1], coefficients[-1]), loo_log_odds


def calibrate(
    model: LinearModel,
    loo_log_odds: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[LinearModel, np.ndarray]:
    """Rescale the model and its leave-one-out log odds by sigmoid calibration against `labels`."""
    bin_values, bin_indices = np.unique(loo_log_odds.round(1), return_inverse=True)
    counts = (
        np.bincount(bin_indices, sample_weights * (labels == label)).tolist()
        for label in (0, 1)
    )
    slope, shift = fit_sigmoid(list(zip(bin_values.tolist(), *counts)))
    return (
        LinearModel(slope * model.weights, slope * model.intercept + shift),
        slope * loo_log_odds + shift,
    )
