"""A logistic factorization machine over binary features (Rendle, "Factorization machines", 2010)."""

from dataclasses import dataclass

import numpy as np

BATCH_ROWS = 256
STEPS = 1500
LEARNING_RATES = {"bias": 0.1, "linear": 0.1, "factors": 0.02}
# Regularization relative to the loss summed over all rows: L1 on the weights and group lasso on the factor vectors.
# Both zero out the many features that correlate with the label only by chance.
LINEAR_PENALTY = 0.3
FACTOR_PENALTY = 3.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier whose log-odds are the bias, plus the ``linear`` weight of each active feature, plus the
    dot product of the ``factors`` of each pair of active features."""

    bias: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Predict probabilities for a binary feature matrix.

        Pairwise interactions are computed in linear time using the square-of-sum identity.
        """
        interactions = (
            np.square(x @ self.factors).sum(axis=1)
            - x @ np.square(self.factors).sum(axis=1)
        ) / 2
        return np.exp(-np.logaddexp(0, -(self.bias + x @ self.linear + interactions)))

    @classmethod
    def fit(
        cls,
        packed_features: np.ndarray,
        labels: np.ndarray,
        num_features: int,
        rank: int,
        seed: int,
    ) -> "FactorizationMachine":
        """Train on feature rows packed with ``np.packbits``, using Adam with a proximal step for regularization."""
        rng = np.random.default_rng(seed)
        num_rows = len(labels)
        prior_log_odds = np.log(
            (labels.sum() + 0.5) / (num_rows - labels.sum() + 1), dtype=np.float32
        )
        factors = rng.normal(0, 0.05, (num_features, rank)).astype(np.float32)
        model = cls(
            np.array([prior_log_odds]), np.zeros(num_features, np.float32), factors
        )
        first_moment = dict.fromkeys(LEARNING_RATES, 0.0)
        second_moment = dict.fromkeys(LEARNING_RATES, 0.0)
        for step in range(STEPS if num_features else 0):
            batch_indices = rng.integers(num_rows, size=BATCH_ROWS)
            x = np.unpackbits(
                packed_features[batch_indices], axis=1, count=num_features
            ).astype(np.float32)
            step_sizes = {}
            for name, gradient in model._gradients(x, labels[batch_indices]).items():
                squared_gradient = (
                    np.square(gradient).mean(axis=1, keepdims=True)
                    if gradient.ndim > 1 and rank
                    else gradient**2
                )
                first_moment[name] += (gradient - first_moment[name]) / min(
                    step + 1, 10
                )
                second_moment[name] += (squared_gradient - second_moment[name]) / min(
                    step + 1, 200
                )
                step_sizes[name] = (
                    LEARNING_RATES[name]
                    * (1 - step / STEPS)
                    / (np.sqrt(second_moment[name]) + 1e-6)
                )
                getattr(model, name)[:] -= step_sizes[name] * first_moment[name]
            model._shrink(
                step_sizes["linear"] * LINEAR_PENALTY / num_rows,
                step_sizes["factors"] * FACTOR_PENALTY / num_rows,
            )
        return model

    def _gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        errors = ((self.probabilities(x) - labels) / len(labels)).astype(np.float32)
        linear_grad = errors @ x
        factors_grad = (
            x.T @ (errors[:, None] * (x @ self.factors))
            - linear_grad[:, None] * self.factors
        )
        return {
            "bias": errors.sum(keepdims=True),
            "linear": linear_grad,
            "factors": factors_grad,
        }

    def _shrink(
        self, linear_threshold: np.ndarray, factor_threshold: np.ndarray
    ) -> None:
        self.linear[:] -= np.clip(self.linear, -linear_threshold, linear_threshold)
        self.factors[:] *= np.maximum(
            0,
            1
            - factor_threshold
            / (np.linalg.norm(self.factors, axis=1, keepdims=True) + 1e-12),
        )
