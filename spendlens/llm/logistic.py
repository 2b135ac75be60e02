"""Logistic regression on a sample that fits in memory."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 50
_BIAS_PENALTY = 0.01


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Logistic:
    """A binary logistic regression model, whose log-odds are a linear function of the features."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        penalty: float,
        offset: np.ndarray | float = 0.0,
    ) -> "Logistic":
        """Minimise log loss with L2 regularization of strength `penalty`, using Newton's method with step halving.

        `offset` is added to each row's log-odds. Empty input gives a model with zero weights and bias.
        """
        design_matrix = np.ones((len(targets), features.shape[1] + 1), np.float32)
        feature_means = features.sum(axis=0, dtype=np.float64) / max(1, len(targets))
        np.subtract(features, feature_means, out=design_matrix[:, :-1])
        penalties = np.append(np.full(features.shape[1], penalty), _BIAS_PENALTY)

        def compute_log_odds(weights: np.ndarray) -> np.ndarray:
            return (design_matrix @ weights.astype(np.float32)).astype(
                np.float64
            ) + offset

        def compute_loss(weights: np.ndarray) -> float:
            return (
                np.logaddexp(0, (1 - 2 * targets) * compute_log_odds(weights)).sum()
                + penalties @ weights**2 / 2
            )

        weights = np.zeros(len(penalties))
        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(compute_log_odds(weights))
            gradient = (probs - targets).astype(
                np.float32
            ) @ design_matrix + penalties * weights
            weighted_design = (
                design_matrix
                * np.sqrt(probs * (1 - probs) + 1e-9, dtype=np.float32)[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalties), gradient
            )
            current_loss = compute_loss(weights)
            while (
                gradient @ step > 1e-3 and compute_loss(weights - step) > current_loss
            ):
                step /= 2
            if gradient @ step <= 1e-3:
                break
            weights -= step
        return cls(weights[:-1], float(weights[-1] - feature_means @ weights[:-1]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Return the model calibrated on held-out rows by Platt scaling, or unchanged if either class is missing."""
        num_positives = labels.sum()
        num_negatives = (1 - labels).sum()
        if not num_positives or not num_negatives:
            return self
        raw_log_odds = self.log_odds(features)
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        correction = Logistic.fit(
            raw_log_odds[:, None], targets, penalty=1.0, offset=raw_log_odds
        )
        scale = 1 + correction.weights[0]
        return Logistic(scale * self.weights, scale * self.bias + correction.bias)
