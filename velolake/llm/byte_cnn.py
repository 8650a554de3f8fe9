"""A small NumPy convolutional network that classifies fixed-length byte windows.

The architecture is a byte embedding, convolutions with several kernel widths, global max pooling and a softmax
output layer (based on Kim, "Convolutional neural networks for sentence classification").
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
KERNEL_WIDTHS = (1, 2, 3, 4)
MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# Pads short windows. This byte never occurs in UTF-8, and its embedding is zero.
PAD_BYTE = 0xFF
# Number of windows per training step.
BATCH_SIZE = 64

_EMBEDDING_SIZE = 8
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteCnn:
    """Byte-level CNN. `filters` holds one zero-padded column per filter, so a single matmul applies all filters."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> "ByteCnn":
        widths = np.repeat(KERNEL_WIDTHS, filters_per_width)
        kernel_mask = (
            np.arange(MAX_KERNEL_WIDTH * _EMBEDDING_SIZE)[:, None]
            < widths * _EMBEDDING_SIZE
        )
        parameters = (
            rng.normal(size=(256, _EMBEDDING_SIZE))
            * (np.arange(256) != PAD_BYTE)[:, None],
            rng.normal(size=kernel_mask.shape)
            * kernel_mask
            / np.sqrt(widths * _EMBEDDING_SIZE),
            np.zeros(len(widths)),
            rng.normal(size=(len(widths), n_classes)) / len(widths),
            np.zeros(n_classes),
        )
        return cls(*(values.astype(np.float32) for values in parameters))

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return log-probabilities with shape (windows, classes). Small batches keep activations in the CPU cache."""
        pooled = np.empty((len(windows), len(self.filter_biases)), self.filters.dtype)
        for start in range(0, len(windows), BATCH_SIZE // 2):
            batch_slice = slice(start, start + BATCH_SIZE // 2)
            self._convolve(windows[batch_slice])[1].max(axis=0, out=pooled[batch_slice])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        patches, activations = self._convolve(windows)
        features, log_probabilities = self._classify(activations.max(axis=0))
        grad_logits = np.exp(log_probabilities)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_features = grad_logits @ self.weights.T * (features > 0)

        # Max pooling routes each filter's gradient only to the patch with the highest activation.
        max_patches = patches[
            activations.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        embedded = self.embeddings[max_patches].reshape(*grad_features.shape, -1)
        grad_filters = np.einsum("bfp,bf->pf", embedded, grad_features) * (
            self.filters != 0
        )
        grad_patches = (grad_features[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        grad_embeddings = np.column_stack(
            [np.bincount(max_patches.ravel(), column, 256) for column in grad_patches.T]
        )
        grad_embeddings[PAD_BYTE] = 0
        return ByteCnn(
            grad_embeddings,
            grad_filters,
            grad_features.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `MAX_KERNEL_WIDTH`-byte patches and their activations, both indexed by (position, window)."""
        padded = np.full(
            (windows.shape[1] + MAX_KERNEL_WIDTH - 1, len(windows)), PAD_BYTE, np.intp
        )
        padded[: windows.shape[1]] = windows.T
        patches = sliding_window_view(padded, MAX_KERNEL_WIDTH, axis=0)
        embedded = self.embeddings.take(patches, axis=0).reshape(-1, len(self.filters))
        return patches, (embedded @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_biases, 0)
        return features, log_softmax(features @ self.weights + self.biases)


def fit(
    windows: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int = 0,
) -> ByteCnn:
    """Train with Adam. About half of each batch is randomly truncated so the model also learns short texts."""
    rng = np.random.default_rng(seed)
    network = ByteCnn.untrained(labels.max() + 1, filters_per_width, rng)
    moments = {
        name: np.zeros((2, *values.shape)) for name, values in vars(network).items()
    }
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=BATCH_SIZE)
        length_mask = np.arange(WINDOW_BYTES) < np.exp2(
            rng.uniform(3, 11, size=(BATCH_SIZE, 1))
        )
        gradients = network.gradients(
            np.where(length_mask, windows[batch_indices], PAD_BYTE),
            labels[batch_indices],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in vars(gradients).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            vars(network)[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
    return network


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
