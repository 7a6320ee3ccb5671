"""A small neural network that predicts which partitions contain a vector's nearest neighbours.

It is initialized as a linear classifier that models each partition as an isotropic Gaussian around
its centroid, then learns the residual. With few samples per partition, random initialization would
give a worse fit.
"""

from typing import NamedTuple, Self

import numpy as np

from cartcast.llm.graph_partition import compute_centroids
from cartcast.llm.optimizer import Adam

HIDDEN_UNITS = 192
EPOCHS = 4
MIN_STEPS = 200

_BATCH_SIZE = 256
_LEARNING_RATE = 0.003
_OUTLIER_THRESHOLD = 20.0
_MIN_VARIANCE = 0.01


class RobustScaler(NamedTuple):
    """Normalizes vectors to roughly unit scale, using medians for robustness to outliers."""

    centre: np.ndarray
    spread: float

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        """Fit a scaler to a sample of vectors."""
        centre = np.median(vectors, axis=0)
        return cls(
            centre, float(np.median(np.abs(vectors - centre).mean(axis=1))) or 1.0
        )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centre, scale and clip vectors for use as network inputs."""
        scaled = (vectors - self.centre) / self.spread
        return np.clip(scaled, -_OUTLIER_THRESHOLD, _OUTLIER_THRESHOLD).astype(
            np.float32
        )


class Router(NamedTuple):
    """A partition classifier with one ReLU hidden layer and a linear skip connection."""

    scaling: RobustScaler
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    direct_weights: np.ndarray

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return len(self.hidden_weights)

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return len(self.output_bias)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the logit (unnormalized log probability) for each vector and partition."""
        return self._layers(self.scaling.apply(vectors))[1]

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradient for each weight and bias, given scaled inputs."""
        hidden, logits = self._layers(inputs)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        ) / len(inputs)
        grad_hidden = grad_logits @ self.output_weights.T * (hidden > 0)
        output_layer_grads = [
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
            inputs.T @ grad_logits,
        ]
        return [inputs.T @ grad_hidden, grad_hidden.sum(axis=0), *output_layer_grads]

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        linear_logits = inputs @ self.direct_weights + self.output_bias
        return hidden, linear_logits + hidden @ self.output_weights


def _initialize_layers(
    inputs: np.ndarray,
    centroids: np.ndarray,
    neighbour_partitions: np.ndarray,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    variance = np.mean(
        [np.square(inputs - centroids[ids]).mean() for ids in neighbour_partitions.T]
    )
    direct_weights = centroids.T / max(variance, _MIN_VARIANCE)
    layers = [
        rng.normal(0, len(direct_weights) ** -0.5, (len(direct_weights), HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros((HIDDEN_UNITS, len(centroids))),
        -(direct_weights * centroids.T).sum(axis=0) / 2,
        direct_weights,
    ]
    return [np.ascontiguousarray(layer, np.float32) for layer in layers]


def fit_router(
    vectors: np.ndarray,
    partition_ids: np.ndarray,
    neighbours: np.ndarray,
    seed: int = 0,
) -> Router:
    """Train a router from each vector's partition id and the indices of its nearest neighbours."""
    rng = np.random.default_rng(seed)
    scaler = RobustScaler.of(vectors)
    inputs = scaler.apply(vectors)
    neighbour_partitions = partition_ids[neighbours]
    layers = _initialize_layers(
        inputs, compute_centroids(inputs, partition_ids), neighbour_partitions, rng
    )
    router = Router(scaler, *layers)
    optimizer = Adam(layers)

    n_steps = max(MIN_STEPS, EPOCHS * len(inputs) // _BATCH_SIZE)
    for step in range(n_steps):
        batch = rng.integers(len(inputs), size=_BATCH_SIZE)
        targets = np.zeros((_BATCH_SIZE, router.partitions), np.float32)
        np.add.at(
            targets, (np.arange(_BATCH_SIZE)[:, None], neighbour_partitions[batch]), 1
        )
        gradients = router.gradients(
            inputs[batch], targets / neighbour_partitions.shape[1]
        )
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / n_steps))
    return router
