"""A small convolutional network that classifies fixed-length byte windows.

Byte embeddings are convolved with filters of several widths and max-pooled over the window. A softmax layer then
produces class probabilities (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 96
FILTER_WIDTHS = (1, 2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING = 0xFF  # Never occurs in valid UTF-8
_WINDOWS_PER_BATCH = 64
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    """Network weights. All filters are zero-padded to the maximum filter width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return log probabilities with shape (windows, classes)."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            pooled[batch_slice] = self._responses(
                self._patches(windows[batch_slice])
            ).max(axis=0)
        return log_softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        patches = self._patches(windows)
        rows = np.arange(len(windows))
        responses = self._responses(patches)
        features = np.maximum(responses.max(axis=0) + self.filter_bias, 0)
        d_logits = np.exp(log_softmax(features @ self.output + self.output_bias))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)

        # Max pooling backpropagates the gradient only to each filter's argmax position.
        d_features = d_logits @ self.output.T * (features > 0)
        max_positions = responses.argmax(axis=0)
        d_filters = np.einsum(
            "wfp,wf->pf", patches[max_positions, rows[:, None]], d_features
        )
        patch_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            rows[:, None], max_positions
        ].ravel()
        d_patches = (d_features[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        d_embedding = np.stack(
            [np.bincount(patch_bytes, component, 256) for component in d_patches.T],
            axis=1,
        )
        return (
            d_embedding,
            d_filters * _filter_mask(),
            d_features.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte embeddings in each receptive field, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * EMBEDDING_SIZE, axis=1
        )[:, ::EMBEDDING_SIZE]
        return np.ascontiguousarray(patches.swapaxes(0, 1))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a window at each offset in ``starts``, padding from the matching offset in ``ends`` onward.

    Windows are slightly longer than ``WINDOW_BYTES`` so that filters cover every position at that stride.
    """
    positions = starts[:, None] + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), _PADDING
    )


def fit_network(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on random windows from the texts in ``data``, which are delimited by ``offsets``."""
    rng = np.random.default_rng(seed)
    network = _init_network(labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels),
        (steps, _WINDOWS_PER_BATCH),
        p=sample_weights / sample_weights.sum(),
    )
    for step, text_indices in enumerate(batches, start=1):
        starts = rng.integers(offsets[text_indices], offsets[text_indices + 1])
        gradients = network.gradients(
            extract_windows(data, starts, offsets[text_indices + 1]),
            labels[text_indices],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-softmax over each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _filter_mask() -> np.ndarray:
    """Return a mask that is true for weights within each filter's width and false for padding."""
    return np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
        FILTER_WIDTHS, FILTERS_PER_WIDTH
    )


def _init_network(num_classes: int, rng: np.random.Generator) -> ByteNetwork:
    mask = _filter_mask()
    weights = (
        rng.normal(0, 0.3, (256, EMBEDDING_SIZE)),
        rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.1, (mask.shape[1], num_classes)),
        np.zeros(num_classes),
    )
    return ByteNetwork(*(arr.astype(np.float32) for arr in weights))
