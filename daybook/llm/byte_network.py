"""A byte-level convolutional network: embeddings, filters of several widths, max pooling and a softmax."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from daybook.llm.ragged import Ragged

# Number of filter positions per window. Filters at the last positions overlap the next window.
WINDOW_BYTES = 64
FILTER_WIDTHS = (2,) * 12 + (3,) * 18 + (4,) * 18

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_EMBEDDING_DIM = 8
_PADDING_BYTE = 0xFF
_WINDOWS_PER_BATCH = 48

# All filters share one matrix, so one matmul applies them all. The mask zeroes weights beyond each filter's width.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
    < _EMBEDDING_DIM * np.array(FILTER_WIDTHS)
).astype(np.float32)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


class WindowExtractor:
    """Extracts windows from UTF-8 bytes, padding short ones with a byte that never occurs in UTF-8."""

    def __init__(self, data: np.ndarray) -> None:
        self._from_each_byte = sliding_window_view(
            np.pad(data, (0, WINDOW_BYTES + _MAX_FILTER_WIDTH)),
            WINDOW_BYTES + _MAX_FILTER_WIDTH - 1,
        )

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        windows = self._from_each_byte[starts]
        windows[np.arange(windows.shape[1]) >= sizes[:, None]] = _PADDING_BYTE
        return windows


class ByteNetwork(NamedTuple):
    """The network weights. Gradients use the same structure."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_classes: int, rng: np.random.Generator) -> ByteNetwork:
        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        num_filters = len(FILTER_WIDTHS)
        filters = normal(0.2, *_FILTER_MASK.shape) * _FILTER_MASK
        output = normal(0.1, num_filters, num_classes)
        return cls(
            normal(0.5, 256, _EMBEDDING_DIM),
            filters,
            normal(0, num_filters),
            output,
            normal(0, num_classes),
        )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return log-probabilities with one row per window and one column per class."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            self._convolve(windows[batch])[1].max(axis=0, out=pooled[batch])
        # Use double precision so a window's result does not depend on the batch size of the matmul.
        hidden = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        return log_softmax(hidden @ self.output + self.output_bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        patches, feature_maps = self._convolve(windows)
        rows = np.arange(len(windows))
        max_idx = feature_maps.argmax(axis=0)
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        d_logits = np.exp(log_softmax(hidden @ self.output + self.output_bias))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.output.T) * (hidden > 0)
        d_filters = (
            np.einsum("wfp,wf->pf", patches[max_idx, rows[:, None]], d_pooled)
            * _FILTER_MASK
        )

        taps = self.filters.T.reshape(-1, _EMBEDDING_DIM)
        byte_ids = windows[
            rows[:, None, None], max_idx[..., None] + np.arange(_MAX_FILTER_WIDTH)
        ].reshape(len(windows), -1)
        flat_idx = byte_ids.astype(np.int64) * len(taps) + np.arange(len(taps))
        d_tap_outputs = np.bincount(
            flat_idx.ravel(), np.repeat(d_pooled, _MAX_FILTER_WIDTH), 256 * len(taps)
        ).reshape(256, -1)
        d_embedding = np.einsum("bt,te->be", d_tap_outputs, taps)
        return ByteNetwork(
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        window_patches = sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, axis=1
        )[:, ::_EMBEDDING_DIM]
        patches = window_patches.transpose(1, 0, 2)
        return patches, patches @ self.filters


def train_network(
    texts: Ragged,
    labels: np.ndarray,
    num_classes: int,
    steps: int,
    batch_size: int = 128,
    lr: float = 0.03,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam on byte windows sampled randomly from the texts. Some are truncated to simulate short texts."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(num_classes, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    extractor = WindowExtractor(texts.values)
    lengths = texts.lengths
    for step in range(1, steps + 1):
        rows = rng.integers(len(texts), size=batch_size)
        starts = rng.integers(np.maximum(lengths[rows] - WINDOW_BYTES, 0) + 1)
        sizes = np.minimum(
            lengths[rows] - starts,
            rng.integers(_MAX_FILTER_WIDTH, 4 * WINDOW_BYTES, size=batch_size),
        )
        gradients = network.gradients(
            extractor.cut(texts.offsets[rows] + starts, sizes), labels[rows]
        )
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
