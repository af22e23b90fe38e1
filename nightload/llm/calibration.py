"""Platt scaling: calibrate raw classifier scores to probabilities (Platt, 1999)."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 50
_MAX_STEP_HALVINGS = 8


class Curve(NamedTuple):
    """An increasing logistic curve. Scores beyond ``scale`` are log-compressed (arcsinh) so outliers don't flatten it."""

    scale: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * np.arcsinh(scores / self.scale) + self.intercept)

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Curve":
        """Fit to 0/1 labels. If the scores are uninformative, centre the curve on the smoothed positive rate."""
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        weights = np.array([0.0, np.log((n_positive + 1) / (n_negative + 1))])
        if not (
            n_positive
            and n_negative
            and scores[labels == 1].mean() > scores[labels == 0].mean()
        ):
            return cls(intercept=weights[1])
        scale = scores.std() / 10
        features = np.column_stack([np.arcsinh(scores / scale), np.ones(len(scores))])
        # Label smoothing keeps the slope finite when the classes are perfectly separable.
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )

        def log_loss(candidate: np.ndarray) -> float:
            return np.sum(
                np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
            )

        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(features @ weights)
            step = np.linalg.lstsq(
                (features.T * probs * (1 - probs)) @ features,
                features.T @ (targets - probs),
            )[0]
            weights = min(
                (
                    weights + step / 2**halvings
                    for halvings in range(_MAX_STEP_HALVINGS)
                ),
                key=log_loss,
            )
        return cls(scale, *weights)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
