"""A second-order factorization machine (Rendle, 2010) over sparse features quantized to one byte."""

from dataclasses import dataclass

import numpy as np

from riskloom.arrays import sigmoid

# Scale factor that converts a quantized byte to its feature value.
VALUE_STEP = 1 / 128


@dataclass(frozen=True)
class FitSettings:
    """Training hyperparameters. Penalties are relative to the summed log loss, so they matter less with more data.

    Each step drops a fraction ``dropout`` of every example's features (Wager, Wang and Liang, 2013). Predictive
    features tend to co-occur, so without dropout the most common few would fit the labels and the rest go untrained.
    """

    n_factors: int = 8
    weight_penalty: float = 0.03
    squared_weight_penalty: float = 0.05
    factor_penalty: float = 2.0
    dropout: float = 0.3
    n_steps: int = 1000
    batch_size: int = 256
    learning_rate: float = 0.2


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as the sum of a bias, linear terms and pairwise interactions (inner products of factors)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, levels: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Score ``n_rows`` examples in COO format: the row, feature index and quantized value of each nonzero entry."""
        values = levels * VALUE_STEP
        log_odds = self.bias.item() + np.bincount(
            rows, self.weights[features, 0] * values, n_rows
        )
        for factor in self.factors.T:
            terms = factor[features] * values
            log_odds += 0.5 * (
                np.bincount(rows, terms, n_rows) ** 2
                - np.bincount(rows, terms**2, n_rows)
            )
        return sigmoid(log_odds)

    @classmethod
    def fit(
        cls, levels: np.ndarray, labels: np.ndarray, settings: FitSettings
    ) -> "FactorizationMachine":
        """Fit the model to rows of byte-quantized features by minimizing log loss with proximal Adam.

        An L1 penalty on the weights and a group lasso penalty on the factor vectors set uninformative features to
        exactly zero, so that long texts do not accumulate noise.
        """
        rng = np.random.default_rng(0)
        n_features = levels.shape[1]
        model = cls(
            np.full(
                (1, 1),
                np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)),
                np.float32,
            ),
            np.zeros((n_features, 1), np.float32),
            rng.normal(0, 0.01, (n_features, settings.n_factors)).astype(np.float32),
        )
        if not len(labels):
            return model
        optimizers = [
            _ProximalAdam(params)
            for params in (model.bias, model.weights, model.factors)
        ]
        for step in range(settings.n_steps):
            progress = step / settings.n_steps
            batch = rng.choice(
                len(labels), min(settings.batch_size, len(labels)), replace=False
            )
            values = levels[batch] * np.float32(VALUE_STEP)
            values *= rng.random(values.shape, np.float32) >= settings.dropout
            bias_grad, weight_grad, factor_grad = model._gradients(
                values, labels[batch]
            )
            weight_grad += settings.squared_weight_penalty / len(labels) * model.weights
            lr = settings.learning_rate * (1 - progress)
            # Warm up the factor penalty, because factors that reach zero stop receiving gradients.
            penalties = (
                0,
                settings.weight_penalty,
                settings.factor_penalty * min(4 * progress, 1),
            )
            updates = zip(
                (bias_grad, weight_grad, factor_grad),
                (lr, lr, lr / 10),
                penalties,
                strict=True,
            )
            for optimizer, (gradient, param_lr, penalty) in zip(
                optimizers, updates, strict=True
            ):
                optimizer.step(gradient, param_lr, penalty / len(labels))
        return model

    def _gradients(
        self, values: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums, squares = values @ self.factors, values**2
        interactions = 0.5 * (sums**2 - squares @ self.factors**2).sum(
            axis=1, keepdims=True
        )
        errors = (
            sigmoid(self.bias + values @ self.weights + interactions)
            - labels[:, None].astype(np.float32)
        ) / len(labels)
        factor_grad = values.T @ (errors * sums) - (squares.T @ errors) * self.factors
        return errors.sum(keepdims=True), values.T @ errors, factor_grad


class _ProximalAdam:
    """Adam optimizer that updates a matrix in place, with one step size per row, then soft-thresholds each row."""

    def __init__(self, params: np.ndarray):
        self._values = params
        self._momentum = np.zeros_like(params)
        self._energy = np.zeros((len(params), 1), params.dtype)
        self._steps = 0

    def step(self, gradient: np.ndarray, lr: float, penalty: float) -> None:
        self._steps += 1
        self._momentum += 0.1 * (gradient - self._momentum)
        self._energy += 0.01 * ((gradient**2).sum(axis=1, keepdims=True) - self._energy)
        step_sizes = lr / (np.sqrt(self._energy / (1 - 0.99**self._steps)) + 1e-6)
        self._values -= step_sizes * self._momentum / (1 - 0.9**self._steps)
        norms = np.sqrt((self._values**2).sum(axis=1, keepdims=True))
        self._values *= np.maximum(norms - step_sizes * penalty, 0) / np.maximum(
            norms, 1e-12
        )
