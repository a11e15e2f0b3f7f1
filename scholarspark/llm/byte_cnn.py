"""Byte-level convolutional classifier (based on Kim, 2014), with training and inference in NumPy.

Filters of several widths are convolved over a fixed-length window of one-hot encoded bytes,
followed by global max pooling, ReLU and a softmax output layer. A text's class probabilities
are averaged over all of its windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from scholarspark.llm.batches import enumerate_runs, to_bytes, with_leading_space

PADDING = ord(" ")

# Windows per inference batch, sized so that the activations at one position fit in the CPU cache.
WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class ByteCNNConfig:
    """Architecture and training hyperparameters. ``window`` is the number of filter positions per window."""

    widths: Sequence[int] = (2, 3, 4)
    filters_per_width: int = 16
    window: int = 96
    steps: int = 400
    batch_size: int = 64
    learning_rate: float = 0.03

    @property
    def reach(self) -> int:
        """Receptive field in bytes: the largest filter width, rounded up to an even number."""
        return max(self.widths) + max(self.widths) % 2


class ByteCNN:
    """Byte-level CNN classifier. ``kernel[offset, byte, filter]`` is zero beyond a filter's width."""

    def __init__(self, n_classes: int, config: ByteCNNConfig, seed: int):
        self.design = config
        self.random = np.random.default_rng(seed)
        widths = np.repeat(config.widths, config.filters_per_width)
        self.within_width = (np.arange(config.reach)[:, None] < widths)[:, None, :]
        self.kernel = self._noise(config.reach, 256, len(widths)) * self.within_width
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = self._noise(len(widths), n_classes)
        self.class_bias = np.zeros(n_classes, np.float32)

    def fit(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Minimize cross-entropy with Adam, using class-balanced sampling of windows."""
        windows, text_indices = self._windows(texts)
        labels = labels[text_indices]
        weights = _count_letter_bytes(windows) + 1e-9
        weights /= np.bincount(labels, weights)[labels]
        batches = self.random.choice(
            len(windows),
            (self.design.steps, self.design.batch_size),
            p=weights / weights.sum(),
        )
        params = [self.kernel, self.filter_bias, self.output, self.class_bias]
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
        for step, batch_indices in enumerate(batches, start=1):
            lr = self.design.learning_rate * min(
                1.0, 2.0 * (1.0 - (step - 1) / len(batches))
            )
            gradients = self.gradients(
                self._shortened(windows[batch_indices]), labels[batch_indices]
            )
            for param, gradient, (first_moment, second_moment) in zip(
                params, gradients, moments, strict=True
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                param -= (
                    lr
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
                )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy for the kernel, filter bias, output weights and class bias."""
        offsets = range(self.design.reach)
        rows = np.arange(len(windows))
        filters = np.arange(len(self.filter_bias))
        activations = sum(
            self.kernel[k].take(windows[:, k : k + self.design.window], axis=0)
            for k in offsets
        )
        max_positions = activations.argmax(axis=1)
        features, d_logits = self._head(
            activations[rows[:, None], max_positions, filters]
        )
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.output.T) * (features > 0)
        d_kernel = np.zeros_like(self.kernel)
        for k in offsets:
            np.add.at(
                d_kernel[k],
                (windows[rows[:, None], max_positions + k], filters),
                d_pooled,
            )
        return [
            d_kernel * self.within_width,
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def pair_tables(self) -> np.ndarray:
        """Precompute filter activations for every byte pair at offsets 0, 2, ... to halve the convolution cost."""
        return (self.kernel[0::2, :, None] + self.kernel[1::2, None, :]).reshape(
            self.design.reach // 2, 1 << 16, -1
        )

    def probabilities(self, texts: pa.Array, pair_tables: np.ndarray) -> np.ndarray:
        """Average each text's window probabilities, weighted by letter count so that numeric tables are ignored."""
        windows, text_indices = self._windows(texts)
        totals = np.zeros((len(texts), len(self.class_bias)))
        for start in range(0, len(windows), WINDOW_BATCH_SIZE):
            batch = slice(start, start + WINDOW_BATCH_SIZE)
            _, probs = self._head(
                self._max_pool(windows[batch], pair_tables).astype(np.float64)
            )
            np.add.at(
                totals,
                text_indices[batch],
                probs * (_count_letter_bytes(windows[batch])[:, None] + 1e-9),
            )
        return totals / totals.sum(axis=1, keepdims=True)

    def _max_pool(self, windows: np.ndarray, pair_tables: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(windows.T).astype(np.intp)
        pairs = columns[:-1] << 8 | columns[1:]
        pooled = np.full(
            (len(windows), len(self.filter_bias)), -np.inf, pair_tables.dtype
        )
        for position in range(self.design.window):
            activation = pair_tables[0].take(pairs[position], axis=0, mode="clip")
            for pair_index in range(1, len(pair_tables)):
                activation += pair_tables[pair_index].take(
                    pairs[position + 2 * pair_index], axis=0, mode="clip"
                )
            np.maximum(pooled, activation, out=pooled)
        return pooled

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU features and the softmax class probabilities."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping windows of each lowercased text (the last one padded) and each window's text index."""
        data, offsets = to_bytes(with_leading_space(pc.utf8_lower(texts)))
        stride = self.design.window
        length = self.design.window + self.design.reach - 1
        text_indices, window_indices = enumerate_runs(
            np.maximum(-(-np.diff(offsets) // stride), 1)
        )
        starts = offsets[text_indices] + window_indices * stride
        windows = sliding_window_view(np.pad(data, (0, length)), length)[starts]
        remaining = offsets[text_indices + 1] - starts
        pad_rows = np.flatnonzero(remaining < length)
        windows[pad_rows] = np.where(
            np.arange(length) < remaining[pad_rows, None], windows[pad_rows], PADDING
        )
        return windows, text_indices

    def _shortened(self, windows: np.ndarray) -> np.ndarray:
        """Randomly truncate about half of the windows, as data augmentation for short texts."""
        length = windows.shape[1]
        return np.where(
            np.arange(length) < self.random.integers(6, 2 * length, (len(windows), 1)),
            windows,
            PADDING,
        )

    def _noise(self, *shape: int) -> np.ndarray:
        return self.random.normal(0, 0.1, shape).astype(np.float32)


def _count_letter_bytes(windows: np.ndarray) -> np.ndarray:
    """Count the lowercase ASCII letters and non-ASCII bytes in each window."""
    return np.count_nonzero(
        (windows - np.uint8(ord("a")) < 26) | (windows >= 0x80), axis=1
    )
