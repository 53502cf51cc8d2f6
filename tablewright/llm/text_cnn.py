"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

Filters of several widths are convolved over the word embeddings. Activations are max-pooled over each text,
and a linear layer maps the pooled features to log odds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablewright.llm.arrays import (
    sizes_to_offsets,
    mix_hashes,
    parent_indices,
    concat_ranges,
    run_offsets,
)

# Each embedding concatenates one row per hash table, which limits the impact of a collision in any one table.
HASH_TABLES = 4
TABLE_ROWS = 1 << 18
TABLE_WIDTH = 4
EMBEDDING_WIDTH = HASH_TABLES * TABLE_WIDTH

FILTER_WIDTHS = np.repeat([1, 2, 3], 8)
MAX_FILTER_WIDTH = int(FILTER_WIDTHS.max())

WINDOWS_AT_ONCE = 1 << 13
BATCH_SIZE = 32
LEARNING_RATE = 0.07
WORD_DROPOUT = 0.1

# Weight initialization priors: about 1 in CUE_ONE_IN words is a cue, predicting the positive class with this precision.
CUE_ONE_IN = 5000
CUE_PRECISION = 0.95


@dataclass
class TextCnn:
    """Model weights. ``filters[i]`` applies to the i-th word of a window, and is zero for narrower filters."""

    tables: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def log_odds(
        self, hashes: np.ndarray, codes: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return log odds per text, given flattened indices (``codes``) into ``hashes`` and word counts (``sizes``)."""
        embeddings = np.zeros((len(hashes) + 1, EMBEDDING_WIDTH), np.float32)
        embeddings[:-1] = self.tables[_embedding_indices(hashes)].reshape(
            -1, EMBEDDING_WIDTH
        )
        padded, text_indices = _pad_sequences(codes, sizes)
        pooled = np.zeros((len(sizes), len(FILTER_WIDTHS)), np.float32)
        for start in range(0, len(text_indices), WINDOWS_AT_ONCE):
            chunk_indices = text_indices[start : start + WINDOWS_AT_ONCE]
            activations = self._convolve(
                embeddings[
                    padded[start : start + len(chunk_indices) + MAX_FILTER_WIDTH - 1]
                ]
            )
            offsets = run_offsets(chunk_indices)[:-1]
            pooled[chunk_indices[offsets]] = np.maximum(
                pooled[chunk_indices[offsets]],
                np.maximum.reduceat(activations, offsets),
            )
        return pooled.astype(np.float64) @ self.output + self.output_bias

    def gradients(
        self, rows: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, TextCnn]:
        """Return the embedding rows to update and the log loss gradients, with ``tables`` limited to those rows.

        ``rows`` holds each word's embedding indices. Max pooling backpropagates to one window per text and filter.
        """
        padded, text_indices = _pad_sequences(np.arange(len(rows)), sizes)
        embeddings = np.zeros((len(padded), EMBEDDING_WIDTH), np.float32)
        embeddings[padded >= 0] = self.tables[rows].reshape(-1, EMBEDDING_WIDTH)
        activations = self._convolve(embeddings)
        offsets = run_offsets(text_indices)
        max_indices = (
            np.stack(
                [part.argmax(axis=0) for part in np.split(activations, offsets[1:-1])]
            )
            + offsets[:-1, None]
        )
        pooled = np.maximum(np.take_along_axis(activations, max_indices, axis=0), 0)
        errors = (sigmoid(pooled @ self.output + self.output_bias) - labels).astype(
            np.float32
        )

        grad_conv = np.outer(errors, self.output) * (pooled > 0)
        windows = max_indices + np.arange(MAX_FILTER_WIDTH)[:, None, None]
        grad_conv_masked = grad_conv * _filter_mask()[:, None, :]
        grad_embeddings = np.einsum("wtf,wef->wtfe", grad_conv_masked, self.filters)[
            padded[windows] >= 0
        ]
        active_rows, inverse = np.unique(
            rows[padded[windows][padded[windows] >= 0]], return_inverse=True
        )
        grad_tables = np.zeros((len(active_rows), TABLE_WIDTH), np.float32)
        np.add.at(
            grad_tables, inverse.ravel(), grad_embeddings.reshape(-1, TABLE_WIDTH)
        )
        grad_filters = np.einsum("wtf,wtfe->wef", grad_conv_masked, embeddings[windows])
        return active_rows, TextCnn(
            grad_tables,
            grad_filters,
            grad_conv.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        )

    def _convolve(self, embeddings: np.ndarray) -> np.ndarray:
        num_windows = len(embeddings) - MAX_FILTER_WIDTH + 1
        activations = embeddings[:num_windows] @ self.filters[0] + self.filter_biases
        for offset in range(1, MAX_FILTER_WIDTH):
            activations += (
                embeddings[offset : offset + num_windows] @ self.filters[offset]
            )
        return activations


def train_cnn(
    hashes: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    steps: int = 600,
    seed: int = 0,
) -> TextCnn:
    """Train a network with AdaGrad on flattened word ``hashes``, word counts (``sizes``) and binary ``labels``."""
    random = np.random.default_rng(seed)
    starts = sizes_to_offsets(sizes)[:-1]
    network = _init_network(hashes, sizes, labels, random)
    accumulators = TextCnn(
        **{name: np.full_like(weights, 0.1) for name, weights in vars(network).items()}
    )
    for _ in range(steps if len(labels) else 0):
        batch_indices = random.integers(len(labels), size=BATCH_SIZE)
        # Word dropout prevents a text's strongest feature from masking the others.
        keep_mask = random.random(sizes[batch_indices].sum()) >= WORD_DROPOUT
        rows = _embedding_indices(
            hashes[
                concat_ranges(sizes[batch_indices], starts[batch_indices])[keep_mask]
            ]
        )
        masked_sizes = np.bincount(
            parent_indices(sizes[batch_indices])[keep_mask],
            minlength=len(batch_indices),
        )
        active_rows, gradients = network.gradients(
            rows, masked_sizes, labels[batch_indices]
        )
        for name, gradient in vars(gradients).items():
            index = active_rows if name == "tables" else slice(None)
            getattr(accumulators, name)[index] += gradient**2
            getattr(network, name)[index] -= (
                LEARNING_RATE * gradient / np.sqrt(getattr(accumulators, name)[index])
            )
    return network


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _init_network(
    hashes: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    random: np.random.Generator,
) -> TextCnn:
    """Initialize each embedding row's first weight from its posterior cue probability, and bias filters toward it.

    Only a filter's max-pooled window receives a gradient, so random initialization would seldom find rare cues.
    The other weights are random for frequent words, which allows learning phrases, and near zero for rare words.
    """
    doc_counts = np.zeros((2, HASH_TABLES * TABLE_ROWS), np.float32)
    for words, label in zip(
        np.split(hashes, np.cumsum(sizes))[:-1], labels, strict=True
    ):
        doc_counts[label, _embedding_indices(words)] += 1
    positive_rate = (labels.sum() + 1) / (len(labels) + 3)
    prior_log_odds = np.log(positive_rate / (1 - positive_rate))
    log_likelihood_ratio = doc_counts[1] * np.log(
        CUE_PRECISION / positive_rate
    ) + doc_counts[0] * np.log((1 - CUE_PRECISION) / (1 - positive_rate))
    doc_freq = doc_counts.sum(axis=0)
    tables = (
        random.standard_normal((len(doc_freq), TABLE_WIDTH), np.float32)
        * (doc_freq / (doc_freq + 50) / 2)[:, None]
    )
    tables[:, 0] = np.where(
        doc_freq, 3 * sigmoid(log_likelihood_ratio - np.log(CUE_ONE_IN)), 0
    )

    filters = random.normal(
        0, 0.1, (MAX_FILTER_WIDTH, EMBEDDING_WIDTH, len(FILTER_WIDTHS))
    )
    filters[:, ::TABLE_WIDTH] += 1 / HASH_TABLES / np.sqrt(FILTER_WIDTHS)
    filters *= _filter_mask()[:, None, :]
    biases = random.uniform(-1, 0.2, len(FILTER_WIDTHS))
    output = np.full(len(FILTER_WIDTHS), 0.1)
    weights = (
        filters,
        biases,
        output,
        np.array([prior_log_odds - np.maximum(biases, 0) @ output]),
    )
    return TextCnn(tables, *(values.astype(np.float32) for values in weights))


def _embedding_indices(hashes: np.ndarray) -> np.ndarray:
    table_ids = np.arange(HASH_TABLES)
    return (
        mix_hashes(hashes[:, None], table_ids).view(np.int64) & (TABLE_ROWS - 1)
    ) + table_ids * TABLE_ROWS


def _filter_mask() -> np.ndarray:
    return np.arange(MAX_FILTER_WIDTH)[:, None] < FILTER_WIDTHS


def _pad_sequences(
    codes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad texts with -1 so no window spans two texts. Return the padded codes and each window's text index."""
    pad_width = MAX_FILTER_WIDTH - 1
    padded = np.full(len(codes) + pad_width * (len(sizes) + 1), -1)
    padded[np.arange(len(codes)) + pad_width * (parent_indices(sizes) + 1)] = codes
    return padded, parent_indices(sizes + pad_width)
