"""Brute-force reference implementations of the library's algorithms, for small in-memory data."""

import json
from collections.abc import Sequence

import numpy as np

CATEGORY_COLUMNS = ("sleep_band", "gender", "commute_minutes", "support")


def parse_json(text: str | None) -> tuple[bool, object]:
    """Parse the text as strict JSON and return (is_valid, value)."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return True, json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return False, None


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    labels = np.array(labels)
    scores = np.array(scores)
    signs = np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0]))
    return float(signs.mean() + 1) / 2 if signs.size else None


def fit_ridge_logistic(
    design: np.ndarray, labels: Sequence[int]
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression on a dense design matrix and return (weights, objective)."""
    labels = np.array(labels)
    weights = np.zeros(design.shape[1])
    for _ in range(80):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probs * (1 - probs)) @ design + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, design.T @ (probs - labels) + weights) / 2
    log_odds = design @ weights
    return weights, float(
        (np.logaddexp(0, log_odds) - labels * log_odds).sum() + weights @ weights / 2
    )


class DenseModel:
    """Reference burnout model, fitted on training rows passed as dicts."""

    def __init__(self, rows: Sequence[dict]) -> None:
        hours = np.array([row["work_hours"] for row in rows])
        self._mean = hours.mean()
        self._deviation = hours.std() or 1.0
        self.categories = list(
            {(name, row[name]) for row in rows for name in CATEGORY_COLUMNS}
        )
        labels = [row["burnout"] for row in rows]
        self.weights, self.objective = fit_ridge_logistic(self._design(rows), labels)

    def probabilities(self, rows: Sequence[dict]) -> list[float]:
        return (1 / (1 + np.exp(-self._design(rows) @ self.weights))).tolist()

    def _design(self, rows: Sequence[dict]) -> np.ndarray:
        def encode_features(row: dict) -> list[float]:
            scaled_hours = (row["work_hours"] - self._mean) / self._deviation
            return [
                1,
                scaled_hours,
                *(row[name] == value for name, value in self.categories),
            ]

        return np.array([encode_features(row) for row in rows])
