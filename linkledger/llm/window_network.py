"""A small neural network that predicts a masked token from its left and right context.

The context embeddings pass through one hidden layer. To avoid a softmax over the full vocabulary, the tokens are
arranged in a grid (Li et al., 2016): the network predicts the token's row, then its column conditioned on the row.
This factorised softmax is still an exactly normalised distribution.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Powers of two up to this exponent can be summed in float32 without overflow.
_MAX_EXPONENT = 100
_BITS_PER_NAT = math.log2(math.e)

# Sized so that one batch's activations fit in the CPU cache.
_TOKEN_BATCH_SIZE = 1024


class Layers(NamedTuple):
    """Per-layer views into a flat weight array."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    rows: np.ndarray
    row_bias: np.ndarray
    row_shift: np.ndarray
    columns: np.ndarray
    cell_bias: np.ndarray

    def in_bits(self) -> Layers:
        """Return the layers rescaled to produce base-2 logits, as ``exp2`` costs half as much as ``exp``."""
        output_layers = ("rows", "row_bias", "columns", "cell_bias")
        return self._replace(
            **{name: getattr(self, name) * _BITS_PER_NAT for name in output_layers}
        )


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Token ids are 0 to ``n_tokens - 1``, and ``n_tokens`` is the padding id."""

    n_tokens: int
    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32

    @property
    def side(self) -> int:
        """The side length of the square token grid."""
        return math.isqrt(self.n_tokens - 1) + 1

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialise the weights from token counts, so that training starts from a unigram baseline."""
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self._layers(weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        cell_counts = (
            np.pad(
                counts + 1.0, (0, self.side**2 - self.n_tokens), constant_values=1e-9
            )
            .reshape(self.side, -1)
            .T
        )
        layers.row_bias[:] = np.log(cell_counts.sum(axis=1) / cell_counts.sum())
        layers.cell_bias[:] = np.log(
            cell_counts / cell_counts.sum(axis=1, keepdims=True)
        )
        return weights

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, given its ``2 * reach`` context tokens."""
        layers = self._layers(weights).in_bits()
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), _TOKEN_BATCH_SIZE):
            batch = slice(start, start + _TOKEN_BATCH_SIZE)
            *_, row_softmax, column_softmax = self._forward(
                layers, contexts[batch], targets[batch]
            )
            log_probs[batch] = (
                row_softmax.log_probabilities() + column_softmax.log_probabilities()
            )
        return log_probs

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over all targets."""
        layers = self._layers(weights)
        inputs, row_hidden, column_hidden, row_softmax, column_softmax = self._forward(
            layers.in_bits(), contexts, targets
        )
        row = row_softmax.chosen
        row_error = row_softmax.errors()
        column_error = column_softmax.errors()
        column_hidden_error = (
            column_error @ layers.columns.T * (1 - column_hidden * column_hidden)
        )
        hidden_error = (
            row_error @ layers.rows.T * (1 - row_hidden * row_hidden)
            + column_hidden_error
        )
        input_error = (hidden_error @ layers.hidden.T).reshape(contexts.size, -1)
        gradients = Layers(
            embeddings=_sum_by_key(contexts.ravel(), input_error, self.n_tokens + 1),
            hidden=inputs.T @ hidden_error,
            hidden_bias=hidden_error.sum(axis=0),
            rows=row_hidden.T @ row_error,
            row_bias=row_error.sum(axis=0),
            row_shift=_sum_by_key(row, column_hidden_error, self.side),
            columns=column_hidden.T @ column_error,
            cell_bias=_sum_by_key(row, column_error, self.side),
        )
        return np.concatenate(gradients, axis=None, dtype=weights.dtype)

    def _forward(
        self, layers: Layers, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, _Softmax, _Softmax]:
        column, row = np.divmod(targets, self.side)
        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        preactivation = inputs @ layers.hidden + layers.hidden_bias
        row_hidden = np.tanh(preactivation)
        column_hidden = np.tanh(preactivation + layers.row_shift.take(row, axis=0))
        row_softmax = _Softmax(row_hidden @ layers.rows, layers.row_bias, row)
        column_softmax = _Softmax(
            column_hidden @ layers.columns, layers.cell_bias.take(row, axis=0), column
        )
        return inputs, row_hidden, column_hidden, row_softmax, column_softmax

    def _shapes(self) -> Layers:
        hidden_size, side = self.hidden_size, self.side
        return Layers(
            embeddings=(self.n_tokens + 1, self.embedding_size),
            hidden=(2 * self.reach * self.embedding_size, hidden_size),
            hidden_bias=(hidden_size,),
            rows=(hidden_size, side),
            row_bias=(side,),
            row_shift=(side, hidden_size),
            columns=(hidden_size, side),
            cell_bias=(side, side),
        )

    def _layers(self, weights: np.ndarray) -> Layers:
        shapes = self._shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        return Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


class _Softmax:
    """Row-wise softmax over base-2 logits, with one target class per row. Overwrites ``logits`` in place."""

    def __init__(
        self, logits: np.ndarray, bias: np.ndarray, targets: np.ndarray
    ) -> None:
        logits += bias
        if max(logits.max(), -logits.min()) > _MAX_EXPONENT:
            logits -= logits.max(axis=1, keepdims=True)
        self.chosen = targets
        self._chosen_logits = logits[np.arange(len(targets)), targets]
        self._odds = np.exp2(logits, out=logits)
        self._totals = self._odds @ np.ones(logits.shape[1], logits.dtype)

    def log_probabilities(self) -> np.ndarray:
        return (self._chosen_logits - np.log2(self._totals)) / _BITS_PER_NAT

    def errors(self) -> np.ndarray:
        """Return the predicted probabilities minus the one-hot targets."""
        errors = self._odds / self._totals[:, None]
        errors[np.arange(len(errors)), self.chosen] -= 1
        return errors


def _sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    """Sum the rows of ``values`` by key and return the flattened result."""
    width = values.shape[1]
    return np.bincount(
        (keys[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
        n_keys * width,
    )
