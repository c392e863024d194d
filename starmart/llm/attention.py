"""A single causal self-attention block in NumPy, run by each task on a batch of context windows.

Each position attends to itself and earlier positions in its window, with a learned relative
position bias. With a single head, the key projection can be merged into the query projection and
the value projection into the hidden layer, so both are omitted. The block predicts the class of
the next subword.

All weights are packed into one matrix, embeddings first, so that Spark can average them by row.
"""

import math
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

# Logits are clipped to this magnitude, so softmax can skip the usual max subtraction.
_LOGIT_LIMIT = 30.0
# BLAS multiplies blocks of this many rows in place, twice as fast as a tall matrix that it repacks.
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. Scoring uses a sliding `window` of subwords that advances by `stride`."""

    width: int = 16
    hidden: int = 32
    classes: int = 32
    window: int = 16
    stride: int = 8

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("the stride must be positive and at most the window")

    def dense_shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "query": (self.width, self.width),
            "hidden": (2 * self.width + 1, self.hidden),
            "output": (self.hidden, self.classes),
            "output_bias": (self.classes,),
            "distance_bias": (self.window,),
        }

    def dense_rows(self) -> int:
        return math.ceil(sum(map(math.prod, self.dense_shapes().values())) / self.width)

    def dense_views(self, rows: np.ndarray) -> SimpleNamespace:
        """Return named views of the dense parameters, stored in the rows after the embeddings."""
        flat, views = rows.reshape(-1), {}
        for name, shape in self.dense_shapes().items():
            views[name], flat = (
                flat[: math.prod(shape)].reshape(shape),
                flat[math.prod(shape) :],
            )
        return SimpleNamespace(**views)

    def initial_weights(self, vocabulary: int, seed: int) -> np.ndarray:
        shape = (vocabulary + self.dense_rows(), self.width)
        weights = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, shape)
            .astype(np.float32)
        )
        dense = self.dense_views(weights[vocabulary:])
        dense.hidden[-1], dense.output_bias[:] = 0, 0
        dense.distance_bias[:] = -np.log1p(np.abs(np.arange(self.window) - 1))
        return weights


class AttentionBlock:
    """An attention block backed by one weight matrix, which training updates in place."""

    def __init__(self, config: ModelConfig, weights: np.ndarray):
        self.size, self.weights = config, weights
        self.dense_rows = np.arange(len(weights) - config.dense_rows(), len(weights))
        self.dense = config.dense_views(weights[self.dense_rows[0] :])
        positions = np.arange(config.window)
        self.distance = np.maximum(positions[:, None] - positions, 0)
        self.causal = np.tri(config.window, dtype=weights.dtype)
        self._slots = np.empty(len(weights), np.intp)

    def log_probabilities(
        self, ids: np.ndarray, targets: np.ndarray, padding: np.ndarray
    ) -> np.ndarray:
        """Return natural log probabilities of `targets` at the last positions of the windows `ids`.

        The first `padding` positions of each window are left padding and are masked.
        """
        state = self._forward(ids, targets.shape[1], padding)
        target_odds = state.odds.take(self._cells_of(targets)) * state.prior.take(
            targets.ravel()
        )
        return np.log(target_odds / state.total).reshape(targets.shape)

    def gradient(
        self, ids: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return weight row indices and their gradients for the loss summed over `loss_mask`."""
        state = self._forward(ids, ids.shape[1])
        dense = self.dense
        width = self.size.width
        d_dense = np.zeros((len(self.dense_rows), width), self.weights.dtype)
        grads = self.size.dense_views(d_dense)
        loss_mask = loss_mask.reshape(-1).astype(self.weights.dtype)

        # Like `odds`, `d_logits` omits the `prior` factor, which is applied to the smaller matrices.
        d_logits, prior = state.odds, state.prior
        d_logits *= (loss_mask / state.total)[:, None]
        target_term = loss_mask / prior.take(targets.ravel())
        np.subtract.at(d_logits.reshape(-1), self._cells_of(targets), target_term)
        grads.output[:] = _sum_outer_products(state.hidden, d_logits) * prior
        grads.output_bias[:] = loss_mask @ d_logits * prior
        relu_mask = state.hidden > 0
        d_hidden = _matmul(d_logits, (dense.output * prior).T, out=state.hidden)
        d_hidden *= relu_mask
        grads.hidden[:] = _sum_outer_products(state.inputs, d_hidden)

        d_x = _matmul(d_hidden, dense.hidden[:width].T).reshape(state.x.shape)
        d_context = _matmul(d_hidden, dense.hidden[width:-1].T).reshape(state.x.shape)
        d_scores = d_context @ state.keys
        d_scores -= _matmul(d_scores * state.attention, np.ones_like(self.causal))
        d_scores *= state.attention
        grads.distance_bias[:] = np.bincount(
            self.distance.flat, d_scores.sum(axis=0).flat
        )
        d_queries = d_scores @ state.x
        grads.query[:] = _sum_outer_products(state.x, d_queries)

        d_x += state.attention.swapaxes(1, 2) @ d_context
        d_x += d_scores.swapaxes(1, 2) @ state.queries
        d_x += _matmul(d_queries, dense.query.T)
        rows, d_embeddings = self._sum_by_id(ids.reshape(-1), d_x)
        return np.concatenate([rows, self.dense_rows]), np.concatenate(
            [d_embeddings, d_dense]
        )

    def _forward(
        self, ids: np.ndarray, n_scored: int, padding: np.ndarray | None = None
    ) -> SimpleNamespace:
        """Compute activations for the last `n_scored` positions.

        `hidden` and later activations are flattened to one row per position.
        """
        dense, width = self.dense, self.size.width
        x = self.weights.take(ids, axis=0)
        keys = np.ascontiguousarray(x.swapaxes(1, 2))
        queries = x[:, -n_scored:] @ dense.query

        attention = _clipped_exp_in_place(np.exp, queries @ keys)
        attention *= (np.exp(dense.distance_bias)[self.distance] * self.causal)[
            -n_scored:
        ]
        if padding is not None:
            (padded,) = padding.nonzero()
            attention[padded] *= (
                np.arange(self.size.window) >= padding[padded, None, None]
            )
        attention /= _matmul(attention, np.ones_like(self.causal))

        # The hidden layer's input is the token embedding, its context vector and a 1 for the bias.
        inputs = np.empty((len(ids), n_scored, len(dense.hidden)), x.dtype)
        inputs[..., :width], inputs[..., -1] = x[:, -n_scored:], 1
        np.matmul(attention, x, out=inputs[..., width:-1])
        hidden = _matmul(inputs.reshape(-1, len(dense.hidden)), dense.hidden)
        hidden.clip(0, np.inf, out=hidden)
        odds = _clipped_exp_in_place(
            np.exp2, _matmul(hidden, dense.output / math.log(2))
        )
        prior = np.exp(dense.output_bias)
        return SimpleNamespace(
            x=x,
            keys=keys,
            queries=queries,
            attention=attention,
            inputs=inputs,
            hidden=hidden,
            odds=odds,
            prior=prior,
            total=odds @ prior,
        )

    def _cells_of(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each position's target class in the flattened `odds`."""
        return (
            np.arange(0, targets.size * self.size.classes, self.size.classes)
            + targets.ravel()
        )

    def _sum_by_id(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique ids, found without sorting, and the sum of the vectors for each."""
        self._slots[ids] = positions = np.arange(len(ids))
        unique_ids = ids[self._slots.take(ids) == positions]
        self._slots[unique_ids] = positions[: len(unique_ids)]
        sums = np.zeros((len(unique_ids), self.size.width), vectors.dtype)
        indices = (
            np.arange(sums.size).reshape(sums.shape).take(self._slots.take(ids), axis=0)
        )
        np.add.at(sums.reshape(-1), indices.reshape(-1), vectors.reshape(-1))
        return unique_ids, sums


def _clipped_exp_in_place(exp: np.ufunc, logits: np.ndarray) -> np.ndarray:
    return exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


def _reshape_to_blocks(vectors: np.ndarray) -> np.ndarray:
    dim = vectors.shape[-1]
    return vectors.reshape(-1, math.gcd(vectors.size // dim, _BLOCK_ROWS), dim)


def _matmul(
    vectors: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute `vectors @ matrix` in blocks of rows."""
    out = None if out is None else _reshape_to_blocks(out)
    product = np.matmul(
        _reshape_to_blocks(vectors), np.ascontiguousarray(matrix), out=out
    )
    return product.reshape(*vectors.shape[:-1], -1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of corresponding vectors in `left` and `right`."""
    return (_reshape_to_blocks(left).swapaxes(1, 2) @ _reshape_to_blocks(right)).sum(
        axis=0
    )
