"""A small causal self-attention network in NumPy, cheap enough to train on and score a whole corpus.

One transformer block (masked attention and a feed-forward layer, both with residual connections) feeds a
hierarchical softmax over a Huffman tree, so a token costs about two small softmaxes instead of one over the
vocabulary. All parameters are rows of one matrix, which lets Spark average the rows that tasks updated.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from castlake.llm.batches import lengths_to_offsets, concat_ranges

_BRANCHING_FACTOR = 16
# BLAS has a fast path for small matrices, so large multiplications are split into chunks.
_PART_COLUMNS = 4096
_SCORE_LIMIT = 20.0
_SAFE_EXPONENT = 60.0
_INITIAL_ACCUMULATOR = 4.0


@dataclass(frozen=True)
class ModelConfig:
    """Embedding dimension (`width`), context length (`window`) and leading context-only tokens per window (`overlap`)."""

    width: int = 8
    window: int = 24
    overlap: int = 6

    def __post_init__(self):
        if self.width < 2 or not 0 <= self.overlap < self.window:
            raise ValueError(
                "The width must be at least 2, and the overlap less than the window."
            )

    @property
    def stride(self) -> int:
        return self.window - self.overlap


@dataclass(frozen=True)
class Batch:
    """Token windows (one token longer than the model input), a mask of scored targets and each window's document index."""

    tokens: np.ndarray
    scored: np.ndarray
    documents: np.ndarray


def window_batches(
    ids: np.ndarray,
    offsets: np.ndarray,
    config: ModelConfig,
    batch_tokens: int,
    rng: np.random.Generator | None = None,
) -> Iterator[Batch]:
    """Yield batches of sliding windows in which each token is a target exactly once, shuffled if `rng` is given.

    Every document ends with the end-of-document token, which is also used as left padding, so a
    window never attends to another document.
    """
    n_windows = -(-np.diff(offsets) // config.stride)
    documents = np.repeat(np.arange(len(n_windows)), n_windows)
    starts = (
        offsets[documents]
        + config.stride * concat_ranges(np.zeros_like(n_windows), n_windows)
        - config.overlap
        - 1
    )
    order = rng.permutation(len(starts)) if rng else np.arange(len(starts))
    for window_idx in np.array_split(
        order, -(-len(order) * config.stride // max(batch_tokens, config.stride))
    ):
        doc_idx = documents[window_idx]
        positions = starts[window_idx, None] + np.arange(config.window + 1)
        tokens = ids.take(positions, mode="clip")
        tokens[positions < offsets[doc_idx, None]] = ids[-1]
        yield Batch(
            tokens, positions[:, -config.stride :] < offsets[doc_idx + 1, None], doc_idx
        )


class HuffmanTree:
    """A Huffman tree over token ids. Leaves are numbered left to right, so each node covers a contiguous range."""

    def __init__(self, counts: np.ndarray):
        # Padding leaves fill the deepest node. They are never targets and start with near-zero probability.
        weights = [
            *(counts + 0.1),
            *[1e-20] * (-(len(counts) - 1) % (_BRANCHING_FACTOR - 1)),
        ]
        self.n_leaves = len(weights)
        heap = sorted(zip(weights, range(len(weights))))
        children = []
        while len(heap) > 1:
            children.append([heapq.heappop(heap)[1] for _ in range(_BRANCHING_FACTOR)])
            weights.append(sum(weights[child] for child in children[-1]))
            heapq.heappush(heap, (weights[-1], len(weights) - 1))

        sizes = np.ones(len(weights), np.int64)
        starts = np.zeros(len(weights), np.int64)
        for node, child_nodes in enumerate(children, self.n_leaves):
            sizes[node] = sizes[child_nodes].sum()
        for node, child_nodes in reversed(list(enumerate(children, self.n_leaves))):
            starts[child_nodes] = (
                starts[node] + lengths_to_offsets(sizes[child_nodes])[:-1]
            )

        leaf_dtype = np.min_scalar_type(self.n_leaves)
        self.leaf_of_id = starts[: len(counts)].astype(leaf_dtype)
        self.edges = np.column_stack(
            [starts[children], (starts + sizes)[self.n_leaves :]]
        ).astype(leaf_dtype)
        self.log_shares = np.log(
            np.array(weights)[children] / np.array(weights)[self.n_leaves :, None]
        )


class AttentionNetwork:
    """A language model with its parameters in `weights` and Adagrad's squared-gradient accumulator in `history`."""

    def __init__(self, counts: np.ndarray, config: ModelConfig, seed: int = 0):
        """Initialize an untrained network that predicts the unigram distribution of `counts` regardless of context."""
        self.shape = config
        self.tree = HuffmanTree(counts)
        width = config.width
        rng = np.random.default_rng(seed)
        outputs = np.zeros((self.tree.log_shares.size, width))
        outputs[:, -1] = self.tree.log_shares.ravel()
        # Bias attention towards the preceding tokens at first; the residual connection carries the current token.
        position_bias = np.resize(
            -2 * np.log1p(np.abs(np.arange(config.window) - 1)),
            (-(-config.window // width), width),
        )
        layers = (
            rng.normal(0, width**-0.5, (4, width, width))
            * np.array([0.1, 1, 1, 0.5])[:, None, None]
        )
        param_groups = [
            rng.normal(0, 0.3, (self.tree.n_leaves, width)),
            outputs,
            layers.reshape(-1, width),
            position_bias,
        ]
        self._sections = lengths_to_offsets([len(group) for group in param_groups])
        self.weights = np.concatenate(param_groups, dtype=np.float32)
        self.history = np.full_like(self.weights, _INITIAL_ACCUMULATOR)

    def log_probabilities(self, batch: Batch) -> np.ndarray:
        """Return the total natural log-probability of each window's scored targets. Tokens must be tree leaf indices."""
        softmax = _HierarchicalSoftmax(
            self, _TransformerBlock(self, batch).hidden, batch
        )
        return np.bincount(
            softmax.rows // self.shape.stride,
            softmax.log_probabilities(),
            len(batch.tokens),
        )

    def gradient(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the batch's negative log-likelihood as `weights` row indices and their values."""
        block = _TransformerBlock(self, batch)
        output_rows, output_grads, hidden_grads = _HierarchicalSoftmax(
            self, block.hidden, batch
        ).backward()
        embedding_rows, embedding_grads, dense_grads = block.backward(hidden_grads)
        rows = [
            embedding_rows,
            self._sections[1] + output_rows,
            np.arange(self._sections[2], len(self.weights)),
        ]
        return np.concatenate(rows), np.concatenate(
            [embedding_grads, output_grads, dense_grads]
        )

    def learn(self, batch: Batch, learning_rate: float) -> None:
        rows, grads = self.gradient(batch)
        self.history[rows] = accumulator = self.history.take(rows, 0) + grads**2
        self.weights[rows] = self.weights.take(
            rows, 0
        ) - learning_rate * grads / np.sqrt(accumulator)

    def parts(self) -> list[np.ndarray]:
        """Return views of the embeddings, softmax output weights, four dense layers and relative position biases."""
        return np.split(self.weights, self._sections[1:-1])


class _TransformerBlock:
    """Attention and feed-forward passes for one batch. Queries are computed only for the scored positions."""

    def __init__(self, network: AttentionNetwork, batch: Batch):
        config, (embeddings, _, layers, self._recency) = network.shape, network.parts()
        self._layers = w_query, w_value, w_up, w_down = layers.reshape(
            4, config.width, config.width
        )
        self._shape = config
        self._tokens = batch.tokens[:, :-1]
        self._by_window = (len(batch.tokens), config.stride, -1)
        self._in_parts = (config.stride, len(batch.tokens), -1)
        self._distances = np.arange(config.overlap, config.window)[:, None] - np.arange(
            config.window
        )

        self._keys = embeddings.take(self._tokens, 0)
        self._keys_across = np.ascontiguousarray(self._keys.mT)
        self._current = embeddings.take(self._tokens[:, config.overlap :], 0).reshape(
            self._in_parts
        )
        self._queries = (self._current @ w_query).reshape(self._by_window)
        attention = self._queries @ self._keys_across
        np.exp(
            attention.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=attention), out=attention
        )
        attention *= np.exp(self._recency.ravel()[self._distances]) * (
            self._distances >= 0
        )
        self._attention = attention
        # Multiplying by a matrix of ones gives pre-broadcast row sums, much faster than reducing and broadcasting.
        self._totals = attention.reshape(self._in_parts) @ np.ones(
            (config.window, config.width), attention.dtype
        )
        self._context = (attention @ self._keys).reshape(self._in_parts)
        self._context /= self._totals

        self._mixed = self._context @ w_value
        self._mixed += self._current
        self._active = self._mixed @ w_up
        self._active *= self._active > 0
        hidden = self._active @ w_down
        hidden += self._mixed
        self.hidden = hidden.reshape(-1, config.width)
        # Fix the last dimension at 1 so that the last column of the output weights acts as the bias.
        self.hidden[:, -1] = 1

    def backward(
        self, d_hidden: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate `d_hidden`, returning the embedding rows used, their gradients and the dense gradients."""
        config, (w_query, w_value, w_up, w_down) = self._shape, np.ascontiguousarray(
            self._layers.mT
        )
        d_hidden[:, -1] = 0
        d_hidden = d_hidden.reshape(self._in_parts)
        d_active = d_hidden @ w_down
        d_active *= self._active > 0
        d_mixed = d_active @ w_up
        d_mixed += d_hidden
        d_context = d_mixed @ w_value
        d_context /= self._totals

        softmax_correction = (d_context * self._context) @ np.ones(
            (config.width, config.window), d_context.dtype
        )
        d_context = d_context.reshape(self._by_window)
        d_scores = d_context @ self._keys_across
        d_scores -= softmax_correction.reshape(d_scores.shape)
        d_scores *= self._attention
        d_queries = (d_scores @ self._keys).reshape(self._in_parts)
        d_keys = self._attention.mT @ d_context
        d_keys += d_scores.mT @ self._queries
        d_current = d_queries @ w_query
        d_current += d_mixed
        d_keys[:, config.overlap :] += d_current.reshape(self._by_window)

        d_position_bias = np.bincount(
            self._distances.clip(0).ravel(), d_scores.sum(0).ravel(), self._recency.size
        )
        inputs_and_grads = zip(
            (self._current, self._context, self._mixed, self._active),
            (d_queries, d_mixed, d_active, d_hidden),
        )
        d_layers = [(inputs.mT @ grads).sum(0) for inputs, grads in inputs_and_grads]
        d_dense = np.concatenate(
            [*d_layers, d_position_bias.reshape(self._recency.shape)],
            dtype=d_hidden.dtype,
        )
        return (
            *_sum_by_key(self._tokens.ravel(), d_keys.reshape(-1, config.width)),
            d_dense,
        )


class _HierarchicalSoftmax:
    """The softmaxes along each target's path through the tree. Targets are sorted to batch each node's matmul."""

    def __init__(self, network: AttentionNetwork, hidden: np.ndarray, batch: Batch):
        edges = network.tree.edges
        self._hidden_shape = hidden.shape
        scored_idx = np.flatnonzero(batch.scored)
        targets = batch.tokens[:, -network.shape.stride :].ravel()[scored_idx]
        order = np.argsort(targets, kind="stable")
        self._order = scored_idx[order]
        targets = targets[order]
        self._sorted = np.ascontiguousarray(hidden.take(self._order, 0).T)

        self._nodes = np.flatnonzero(
            targets.searchsorted(edges[:, 0]) < targets.searchsorted(edges[:, -1])
        )
        self._matrices = network.parts()[1].reshape(len(edges), _BRANCHING_FACTOR, -1)[
            self._nodes
        ]
        child_bounds = targets.searchsorted(edges[self._nodes])
        self._firsts = child_bounds[:, 0]
        self._sizes = child_bounds[:, -1] - child_bounds[:, 0]
        col_offsets = lengths_to_offsets(self._sizes).tolist()
        # One entry per chunk of a node: (node index, slice of the sorted targets, slice of the logit columns).
        self._spans = [
            (
                node,
                slice(target_start + begin, target_start + end),
                slice(col_start + begin, col_start + end),
            )
            for node, (target_start, col_start, size) in enumerate(
                zip(self._firsts.tolist(), col_offsets, self._sizes.tolist())
            )
            for begin in range(0, size, _PART_COLUMNS)
            for end in [min(begin + _PART_COLUMNS, size)]
        ]

        # Compute the logits in base 2 because exp2 is the cheapest exponential.
        logits = np.empty((_BRANCHING_FACTOR, col_offsets[-1]), hidden.dtype)
        base2_weights = self._matrices / math.log(2)
        for node, target_slice, col_slice in self._spans:
            np.matmul(
                base2_weights[node],
                self._sorted[:, target_slice],
                out=logits[:, col_slice],
            )
        branch_offsets = np.tile(
            np.arange(_BRANCHING_FACTOR) * col_offsets[-1], len(child_bounds)
        )
        self._taken = np.repeat(
            branch_offsets, np.diff(child_bounds).ravel()
        ) + np.arange(col_offsets[-1])
        self._taken_logits = logits.take(self._taken)
        if max(logits.max(), -self._taken_logits.min()) > _SAFE_EXPONENT:
            logits -= logits.max(0)
            self._taken_logits = logits.take(self._taken)
        self._odds = np.exp2(logits, out=logits)
        self._totals = self._odds.sum(0)

    @property
    def rows(self) -> np.ndarray:
        """The index of the `hidden` row that is the input to each softmax."""
        return self._order[concat_ranges(self._firsts, self._sizes)]

    def log_probabilities(self) -> np.ndarray:
        return self._taken_logits * math.log(2) - np.log(self._totals)

    def backward(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the output weight rows used, their gradients and the gradient with respect to `hidden`."""
        d_logits = self._odds
        d_logits *= 1 / self._totals
        d_logits.ravel()[self._taken] -= 1
        d_matrices = np.zeros_like(self._matrices)
        d_sorted = np.zeros(self._hidden_shape, d_logits.dtype)
        for node, target_slice, col_slice in self._spans:
            chunk = d_logits[:, col_slice]
            d_matrices[node] += chunk @ self._sorted[:, target_slice].T
            d_sorted[target_slice] += chunk.T @ self._matrices[node]
        # Map unscored positions to the last row, which stays zero whenever any position is unscored.
        inverse_order = np.full(len(d_sorted), len(d_sorted) - 1)
        inverse_order[self._order] = np.arange(len(self._order))
        rows = (
            self._nodes[:, None] * _BRANCHING_FACTOR + np.arange(_BRANCHING_FACTOR)
        ).ravel()
        return rows, d_matrices.reshape(len(rows), -1), d_sorted.take(inverse_order, 0)


def _sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[group_starts], np.add.reduceat(rows.take(order, 0), group_starts)
