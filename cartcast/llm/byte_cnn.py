"""A CNN classifier for byte windows: embeddings, multi-width filters, max pooling and softmax."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cartcast.llm.optimizer import Adam

# This byte never occurs in valid UTF-8.
PADDING = 0xFF

_WINDOW_BATCH_SIZE = 64


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters."""

    window: int = 128
    widths: tuple[int, ...] = (1, 2, 3, 4)
    filters_per_width: int = 12
    dimensions: int = 8
    steps: int = 500
    batch: int = 48
    rate: float = 0.02
    seed: int = 0


def split_into_windows(
    texts: list[bytes], window: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows covering each text (at least one per text) and their text indices."""
    stride = window - overlap
    window_counts = np.array(
        [max(-(-(len(text) - overlap) // stride), 1) for text in texts]
    )
    pad = bytes([PADDING])
    padded = b"".join(
        text.lower().ljust(n * stride + overlap, pad)
        for text, n in zip(texts, window_counts)
    )
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = np.arange(len(text_indices)) * stride + text_indices * overlap
    return (
        sliding_window_view(np.frombuffer(padded, np.uint8), window)[starts],
        text_indices,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


class ByteCnn(NamedTuple):
    """Network weights. All filters share one matrix, with narrower filters right-padded by zeros."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the embeddings in the widest filter's receptive field, per position and window."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)
        return np.ascontiguousarray(
            patches[:, :: self.embeddings.shape[1]].swapaxes(0, 1)
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return np.tensordot(patches, self.filters, axes=1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, _softmax(
            hidden.astype(np.float64) @ self.output + self.output_bias
        )

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        batches = np.split(
            windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
        )
        pooled = [
            self._responses(self._patches(batch)).max(axis=0) for batch in batches
        ]
        return self._classify(np.concatenate(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Return the mean cross-entropy gradients, backpropagated via each filter's argmax only."""
        patches = self._patches(windows)
        rows = np.arange(len(windows))[:, None]
        responses = self._responses(patches)
        max_positions = responses.argmax(axis=0)
        hidden, d_logits = self._classify(responses.max(axis=0))
        d_logits[rows[:, 0], labels] -= 1
        d_logits /= len(windows)
        d_pooled = d_logits @ self.output.T * (hidden > 0)

        embedding_dim = self.embeddings.shape[1]
        byte_positions = max_positions[..., None] + np.arange(
            len(self.filters) // embedding_dim
        )
        d_embedded = (d_pooled[..., None] * self.filters.T).reshape(-1, embedding_dim)
        byte_ids = windows[rows[..., None], byte_positions].ravel()
        return ByteCnn(
            np.column_stack(
                [np.bincount(byte_ids, d, len(self.embeddings)) for d in d_embedded.T]
            ),
            np.einsum("wfp,wf->pf", patches[max_positions, rows], d_pooled),
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )


def fit_cnn(windows: np.ndarray, labels: np.ndarray, settings: CnnSettings) -> ByteCnn:
    """Train on windows with zero-based labels, truncating some per batch to mimic short texts."""
    rng = np.random.default_rng(settings.seed)
    fan_in = (
        np.repeat(settings.widths, settings.filters_per_width) * settings.dimensions
    )
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    n_classes = labels.max() + 1
    initial_weights = (
        rng.normal(size=(256, settings.dimensions)) / 2,
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(size=(len(fan_in), n_classes)) / len(fan_in),
        np.zeros(n_classes),
    )
    network = ByteCnn(*(weights.astype(np.float32) for weights in initial_weights))
    optimizer = Adam(network)
    for step in range(settings.steps):
        batch_indices = rng.integers(len(windows), size=settings.batch)
        lengths = rng.integers(
            settings.window // 16, 2 * settings.window, (settings.batch, 1)
        )
        batch = np.where(
            np.arange(settings.window) < lengths, windows[batch_indices], PADDING
        )
        gradients = network.gradients(batch, labels[batch_indices])
        learning_rate = settings.rate * min(1, 2 * (1 - step / settings.steps))
        optimizer.step(
            gradients._replace(filters=gradients.filters * filter_mask), learning_rate
        )
    return network
