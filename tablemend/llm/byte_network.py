"""A byte-level convolutional text classifier in NumPy (based on Kim 2014, and Zhang, Zhao and LeCun 2015).

Filters of several widths slide over a window of one-hot bytes. Each is max-pooled over the window, and a hidden layer
maps the maxima to logits. On one-hot input a convolution is a sum of table lookups, and only the argmax position has a
gradient, so neither the forward nor the backward pass needs a large matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from tablemend.llm.texts import (
    enumerate_segments,
    map_texts,
    lengths_to_offsets,
    sum_segments,
    iter_slices,
    to_utf8_buffers,
)

N_SYMBOLS = 256
# Two bytes that never occur in UTF-8: one pads short texts, the other marks a byte that repeats nearby text.
PAD_SYMBOL = 0xFE
REPEAT_SYMBOL = 0xFF

_BYTES_PER_BATCH = 1 << 17
_CACHE_BLOCK_BYTES = 1 << 12


@dataclass(frozen=True)
class Design:
    """Network architecture and training hyperparameters.

    Narrow filters cannot detect repeated words. If a four-byte sequence also occurs up to ``echo_reach`` bytes earlier
    in the window, its last byte is replaced with ``REPEAT_SYMBOL``.

    Training keeps at most ``stretches`` spans of ``stretch_bytes`` bytes from each sampled text, evenly spaced from
    start to end. This bounds the sample in bytes as well as in rows; scoring always reads every byte.
    """

    window: int
    widths: tuple[int, ...]
    echo_reach: int = 0
    filters_per_width: int = 16
    hidden_units: int = 32
    steps: int = 1500
    batch_windows: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    stretches: int = 8
    stretch_bytes: int = 256

    def __post_init__(self) -> None:
        if (
            not self.widths
            or min(self.widths) < 1
            or self.window < 2 * max(self.widths)
        ):
            raise ValueError("Filters need a positive width of at most half the window")
        if self.stretches < 2 or self.stretch_bytes < self.window:
            raise ValueError(
                "Training needs at least two stretches of a text, each at least as long as the window"
            )


@dataclass
class ByteNetwork:
    """A byte-level convolutional network.

    ``filters`` holds one (width, symbol, filter) array per width, and ``layers`` holds the weights and biases of the
    two dense layers.
    """

    design: Design
    filters: list[np.ndarray]
    layers: list[np.ndarray]

    def mean_logits(self, texts: pa.Array) -> np.ndarray:
        """Return each text's logits, averaged over windows that cover the whole text.

        The windows overlap so that every filter is applied at every position. Texts shorter than one window are padded.
        """
        content, offsets = to_utf8_buffers(texts)
        lengths = np.diff(offsets)
        window = self.design.window
        stride = window - max(self.design.widths) + 1
        last_start = np.maximum(lengths - window, 0)
        n_windows = -(-last_start // stride) + 1
        text_idx, window_idx = enumerate_segments(n_windows)
        starts = offsets[text_idx] + np.minimum(
            window_idx * stride, last_start[text_idx]
        )

        windows = _sliding_windows(content, window)
        logits = []
        for batch in iter_slices(window * np.arange(len(starts) + 1), _BYTES_PER_BATCH):
            symbols = _encode_windows(
                windows[starts[batch]], lengths[text_idx[batch]], self.design.echo_reach
            )
            blocks = np.array_split(
                symbols,
                min(symbols.shape[1], symbols.size // _CACHE_BLOCK_BYTES + 1),
                axis=1,
            )
            logits.append(
                self._dense(np.vstack([self._pooled(block) for block in blocks]))[1]
            )
        return (
            sum_segments(np.vstack(logits), lengths_to_offsets(n_windows))
            / n_windows[:, None]
        )

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss for ``filters``, followed by those for ``layers``.

        ``symbols`` has shape (position, window).
        """
        maxima, max_positions = [], []
        for bank in self.filters:
            n_positions = len(symbols) - len(bank) + 1
            activations = sum(
                table.take(symbols[shift : shift + n_positions], axis=0)
                for shift, table in enumerate(bank)
            )
            max_positions.append(activations.argmax(axis=0))
            maxima.append(activations.max(axis=0))
        pooled = np.hstack(maxima)
        hidden, logits = self._dense(pooled)

        grad_logits = (softmax(logits) - np.eye(logits.shape[1])[labels]) / len(labels)
        grad_hidden = grad_logits @ self.layers[2].T * (hidden > 0)
        grad_pooled = np.split(
            grad_hidden @ self.layers[0].T, len(self.filters), axis=1
        )
        grad_filters = []
        for bank, positions, grad_output in zip(
            self.filters, max_positions, grad_pooled
        ):
            shifts, window_idx, filter_idx = np.ogrid[
                : len(bank), : len(labels), : bank.shape[2]
            ]
            flat_idx = np.ravel_multi_index(
                (shifts, symbols[positions + shifts, window_idx], filter_idx),
                bank.shape,
            )
            grad_bank = np.bincount(
                flat_idx.ravel(),
                np.broadcast_to(grad_output, flat_idx.shape).ravel(),
                bank.size,
            )
            grad_filters.append(grad_bank.reshape(bank.shape).astype(bank.dtype))
        return [
            *grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _dense(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(pooled @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _pooled(self, symbols: np.ndarray) -> np.ndarray:
        pairs = symbols.astype(np.intp) * N_SYMBOLS
        pairs[:-1] += symbols[1:]
        maxima = []
        for bank, tables in zip(self.filters, self._pair_tables):
            n_positions = len(symbols) - len(bank) + 1
            activations = tables[0].take(pairs[:n_positions], axis=0)
            for i, table in enumerate(tables[1:], 1):
                activations += table.take(pairs[2 * i : 2 * i + n_positions], axis=0)
            maxima.append(activations.max(axis=0))
        return np.hstack(maxima)

    @cached_property
    def _pair_tables(self) -> list[list[np.ndarray]]:
        """Precomputed activations for byte pairs, which halve the number of lookups. Each task builds its own copy."""
        padded_banks = [
            np.pad(bank, ((0, len(bank) % 2), (0, 0), (0, 0))) for bank in self.filters
        ]
        return [
            [
                (first[:, None] + second).reshape(N_SYMBOLS**2, -1)
                for first, second in zip(bank[::2], bank[1::2])
            ]
            for bank in padded_banks
        ]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_training_excerpt(config: Design) -> Column:
    """Return a column of training excerpts: short texts in full, and evenly spaced spans of long texts."""

    def extract_excerpt(content: bytes) -> bytes:
        if len(content) <= config.stretches * config.stretch_bytes:
            return content
        starts = np.linspace(
            0, len(content) - config.stretch_bytes, config.stretches
        ).astype(int)
        return b"".join(
            content[start : start + config.stretch_bytes] for start in starts
        )

    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_excerpt, texts.cast(pa.large_binary()).to_pylist()), pa.binary()
        )

    return map_texts(extract_batch, "binary")


def train_network(
    excerpts: Sequence[bytes],
    labels: np.ndarray,
    n_classes: int,
    config: Design,
    seed: int,
) -> ByteNetwork:
    """Train a network with Adam on random windows of the excerpts, using class-balanced sampling.

    If there are no excerpts, the network gives every class the same score.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(config, n_classes, rng)
    if not excerpts:
        return network
    lengths = np.array([len(excerpt) for excerpt in excerpts])
    offsets = lengths_to_offsets(lengths)
    windows = _sliding_windows(
        np.frombuffer(b"".join(excerpts), np.uint8), config.window
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(excerpts),
        (config.steps, config.batch_windows),
        p=sample_weights / sample_weights.sum(),
    )

    params = [*network.filters, *network.layers]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        starts = offsets[batch] + rng.integers(
            np.maximum(lengths[batch] - config.window, 0) + 1
        )
        gradients = network.gradients(
            _encode_windows(windows[starts], lengths[batch], config.echo_reach),
            labels[batch],
        )
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - step / (config.steps + 1))
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            param -= learning_rate * (update + config.weight_decay * param)
    return network


def _init_network(
    config: Design, n_classes: int, rng: np.random.Generator
) -> ByteNetwork:
    shapes = [(width, N_SYMBOLS, config.filters_per_width) for width in config.widths]
    filters = [
        rng.normal(0, 0.2 / np.sqrt(shape[0]), shape).astype(np.float32)
        for shape in shapes
    ]
    n_pooled = len(filters) * config.filters_per_width
    n_hidden = config.hidden_units
    hidden_weights = rng.normal(0, 1 / np.sqrt(n_pooled), (n_pooled, n_hidden))
    layers = [
        hidden_weights,
        np.full(n_hidden, 0.1),
        np.zeros((n_hidden, n_classes)),
        np.zeros(n_classes),
    ]
    return ByteNetwork(config, filters, layers)


def _sliding_windows(content: np.ndarray, window: int) -> np.ndarray:
    return sliding_window_view(np.pad(content, (0, window)), window)


def _encode_windows(
    windows: np.ndarray, text_lengths: np.ndarray, max_repeat_distance: int
) -> np.ndarray:
    """Encode rows of bytes as a (position, window) symbol matrix, marking repeats and padding."""
    symbols = windows.T.copy()
    is_repeat = np.zeros(symbols.shape, bool)
    for distance in range(1, max_repeat_distance + 1):
        byte_matches = symbols[distance:] == symbols[:-distance]
        pair_matches = byte_matches[1:] & byte_matches[:-1]
        is_repeat[distance + 3 :] |= pair_matches[2:] & pair_matches[:-2]
    symbols[is_repeat] = REPEAT_SYMBOL
    symbols[np.arange(len(symbols))[:, None] >= text_lengths] = PAD_SYMBOL
    return symbols
