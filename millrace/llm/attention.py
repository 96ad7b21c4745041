"""A small causal self-attention network over subword ids, in NumPy, for use inside tasks.

It has one layer with one head. Attention to later positions is masked, and attention to earlier
ones fades linearly in the logit (Press, Smith and Lewis, "Train short, test long", ICLR 2022). The
output is a hierarchical softmax along a Huffman tree: an exact distribution over the vocabulary
that costs a token two or three small softmaxes instead of one over every id.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from millrace.llm import arrays

BRANCHES = 16

_FADING = 0.25
_MAX_LOGIT = 30

# How many tokens are computed at a time. It changes no result.
_BLOCK_TOKENS = 8192


@dataclass(frozen=True, eq=False)
class HuffmanTree:
    """A Huffman tree whose leaves are numbered from left to right.

    `leaves` maps each id to its leaf. Branch `b` of node `n` leads to the leaves from `edges[n, b]`
    up to `edges[n, b + 1]`, and has the share `shares[n, b]` of the node's counts.
    """

    leaves: np.ndarray
    edges: np.ndarray
    shares: np.ndarray

    @classmethod
    def build(cls, counts: np.ndarray) -> HuffmanTree:
        """The tree for ids with these counts. Ids that were never seen share a count of one."""
        n_leaves = len(counts) + (1 - len(counts)) % (BRANCHES - 1)
        weights = np.pad(counts, (0, n_leaves - len(counts))) + 1 / n_leaves
        heap = [(weight, item) for item, weight in enumerate(weights.tolist())]
        heapq.heapify(heap)
        children = []
        sizes = [1] * n_leaves
        totals = weights.tolist()
        while len(heap) > 1:
            items = [heapq.heappop(heap)[1] for _ in range(BRANCHES)]
            children.append(items)
            sizes.append(sum(sizes[item] for item in items))
            totals.append(sum(totals[item] for item in items))
            heapq.heappush(heap, (totals[-1], len(totals) - 1))

        first_leaves = np.zeros(len(sizes), np.int64)
        edges = np.empty((len(children), BRANCHES + 1), np.int64)
        for node, items in reversed(list(enumerate(children))):
            widths = [sizes[item] for item in items]
            edges[node] = first_leaves[n_leaves + node] + arrays.lengths_to_offsets(
                widths
            )
            first_leaves[items] = edges[node, :-1]
        shares = np.array(totals)[children] / np.array(totals)[n_leaves:, None]
        return cls(
            first_leaves[: len(counts)].astype(np.min_scalar_type(n_leaves)),
            edges,
            shares,
        )


class ContextWindows(NamedTuple):
    """Rows of `inputs`, the token that follows each input, and which of those count."""

    inputs: np.ndarray
    targets: np.ndarray
    is_scored: np.ndarray
    owner: np.ndarray

    @classmethod
    def over(
        cls,
        tokens: np.ndarray,
        offsets: np.ndarray,
        end: int,
        context: int,
        overlap: int,
    ) -> ContextWindows:
        """Windows that score each token of each text once, and then its `end`.

        After a text's first window, each repeats `overlap` tokens that serve only as context.
        """
        stream = np.insert(tokens, offsets, end)
        n_targets = np.diff(offsets) + 1
        stride = context - overlap
        counts = 1 + -(-np.maximum(n_targets - context, 0) // stride)
        owner = arrays.row_indices(counts)
        skipped = arrays.concat_ranges(0, counts) * stride
        starts = arrays.lengths_to_offsets(n_targets)[owner] + skipped
        padded = np.pad(stream, (0, context))
        rows = np.lib.stride_tricks.sliding_window_view(padded, context + 1)[starts]
        columns = np.arange(context)
        is_new = columns >= np.where(skipped > 0, overlap, 0)[:, None]
        is_inside = columns < (n_targets[owner] - skipped)[:, None]
        return cls(rows[:, :-1].copy(), rows[:, 1:].copy(), is_new & is_inside, owner)

    def batches(self, n_tokens: int, order: np.ndarray) -> Iterator[ContextWindows]:
        """The windows in the given order, about `n_tokens` positions at a time."""
        size = max(n_tokens // self.inputs.shape[1], 1)
        for start in range(0, len(order), size):
            yield ContextWindows(
                *(part.take(order[start : start + size], axis=0) for part in self)
            )


class Weights(NamedTuple):
    """Views of one flat vector, which is what tasks exchange and average."""

    embeddings: np.ndarray
    query: np.ndarray
    value: np.ndarray
    branches: np.ndarray

    @classmethod
    def viewing(cls, flat: np.ndarray, edges: np.ndarray, width: int) -> Weights:
        shapes = _weight_shapes(edges, width)
        parts = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        return cls(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


def initial_weights(tree: HuffmanTree, width: int, seed: int) -> np.ndarray:
    """Random weights with which the network predicts exactly the tree's own frequencies."""
    size = sum(math.prod(shape) for shape in _weight_shapes(tree.edges, width))
    flat = np.random.default_rng(seed).standard_normal(size, np.float32) / np.float32(
        width**0.5
    )
    branches = Weights.viewing(flat, tree.edges, width).branches
    branches[:] = 0
    branches[:, :, 0] = np.log(tree.shares)
    return flat


class _Attention:
    """The attention layer on a few windows, few enough for all its arrays to stay in cache."""

    def __init__(
        self, weights: Weights, tokens: np.ndarray, visibility: np.ndarray
    ) -> None:
        self._weights = weights
        self._inputs = inputs = weights.embeddings.take(tokens, axis=0)
        self._queries = (_flatten_leading_dims(inputs) @ weights.query).reshape(
            inputs.shape
        )
        self._shares = shares = _clipped_exp(self._queries @ inputs.mT)
        shares *= visibility
        shares /= _last_axis_sums(shares)
        self._attended = _flatten_leading_dims(shares @ inputs)

    def write_states(self, states: np.ndarray) -> None:
        np.matmul(self._attended, self._weights.value, out=states)
        states += _flatten_leading_dims(self._inputs)

    def backward(
        self, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The gradients of the inputs, the query matrix and the value matrix."""
        weights = self._weights
        inputs = self._inputs
        shares = self._shares
        d_attended = (d_states @ weights.value.T).reshape(inputs.shape)
        d_logits = d_attended @ inputs.mT
        d_logits -= _last_axis_sums(d_logits * shares)
        d_logits *= shares
        d_queries = _flatten_leading_dims(d_logits @ inputs)
        d_inputs = d_queries @ weights.query.T
        d_inputs += d_states
        d_inputs += _flatten_leading_dims(shares.mT @ d_attended)
        d_inputs += _flatten_leading_dims(d_logits.mT @ self._queries)
        return (
            d_inputs,
            _flatten_leading_dims(inputs).T @ d_queries,
            self._attended.T @ d_states,
        )


class _HierarchicalSoftmax:
    """The softmax for some tokens at some nodes of the tree, with a column for each such step.

    Of the rows of `hidden`, those from `bounds[i, b]` to `bounds[i, b + 1]` take branch `b` at the
    node whose weights are `branches[i]`.
    """

    def __init__(
        self, branches: np.ndarray, bounds: np.ndarray, hidden: np.ndarray
    ) -> None:
        steps = arrays.lengths_to_offsets(bounds[:, -1] - bounds[:, 0]).tolist()
        token_spans = map(slice, bounds[:, 0].tolist(), bounds[:, -1].tolist())
        self._visits = list(zip(branches, token_spans, map(slice, steps, steps[1:])))
        self._hidden = hidden
        logits = np.empty((BRANCHES, steps[-1]), hidden.dtype)
        for branch, tokens, columns in self._visits:
            np.matmul(branch, hidden[tokens].T, out=logits[:, columns])
        self._odds = _clipped_exp(logits)
        self._totals = self._odds.sum(axis=0)
        takers = (bounds[:, 1:] - bounds[:, :-1]).ravel()
        self._taken = (np.arange(len(takers)) % BRANCHES * steps[-1]).repeat(takers)
        self._taken += np.arange(steps[-1])

    def add_log_probabilities(self, sums: np.ndarray) -> None:
        logs = np.log(self._odds.take(self._taken) / self._totals)
        for _, tokens, steps in self._visits:
            sums[tokens] += logs[steps]

    def backward(self, d_hidden: np.ndarray) -> list[np.ndarray]:
        """Add to the gradient of `hidden`, and return that of each node. This spends the odds."""
        errors = np.multiply(self._odds, 1 / self._totals, out=self._odds)
        errors.ravel()[self._taken] -= 1
        for branch, tokens, steps in self._visits:
            d_hidden[tokens] += errors[:, steps].T @ branch
        return [
            errors[:, steps] @ self._hidden[tokens] for _, tokens, steps in self._visits
        ]


class ForwardPass:
    """One batch of windows run through the network, block by block.

    Only a batch `for_learning` keeps what `gradients` needs.
    """

    def __init__(
        self,
        weights: Weights,
        edges: np.ndarray,
        windows: ContextWindows,
        for_learning: bool = False,
    ) -> None:
        self._weights = weights
        self._edges = edges
        self._windows = windows
        (n_windows, context), width = windows.inputs.shape, len(weights.query)
        distance = np.subtract.outer(np.arange(context), np.arange(context))
        visibility = np.where(distance >= 0, np.exp(-_FADING * distance), 0).astype(
            np.float32
        )
        states = np.empty((n_windows, context, width), weights.query.dtype)
        self._layers = []
        size = max(_BLOCK_TOKENS // context, 1)
        for start in range(0, n_windows, size):
            block = slice(start, start + size)
            layer = _Attention(weights, windows.inputs[block], visibility)
            layer.write_states(_flatten_leading_dims(states[block]))
            if for_learning:
                self._layers.append((block, layer))

        # Sorted by leaf, the tokens that pass through any one node of the tree are adjacent.
        scored = np.flatnonzero(windows.is_scored)
        targets = windows.targets.ravel()[scored]
        self._positions = scored[np.argsort(targets, kind="stable")]
        self._hidden = _flatten_leading_dims(states).take(self._positions, axis=0)
        # The first component is constant, which makes its weights the biases of the branches.
        self._hidden[:, 0] = 1
        before = arrays.lengths_to_offsets(
            np.bincount(targets, minlength=edges[-1, -1])
        )
        self._nodes = np.flatnonzero(before[edges[:, -1]] > before[edges[:, 0]])
        self._bounds = before[edges[self._nodes]]

    def log_probabilities(self) -> np.ndarray:
        """The natural log of each scored target's probability, in the shape of the windows."""
        sums = np.zeros(len(self._hidden), self._hidden.dtype)
        for _, softmaxes in self._descents():
            softmaxes.add_log_probabilities(sums)
        shape = self._windows.inputs.shape
        return np.bincount(self._positions, sums, math.prod(shape)).reshape(shape)

    def gradients(self) -> list[tuple[np.ndarray | slice, np.ndarray]]:
        """For each part of the weights: the rows that the total loss depends on, and how."""
        tokens = self._windows.inputs
        hidden = self._hidden
        width, dtype = hidden.shape[1], hidden.dtype
        # One more row stays zero, for the positions that are not scored.
        d_hidden = np.zeros((len(hidden) + 1, width), dtype)
        d_branches = np.zeros((len(self._nodes), BRANCHES, width), dtype)
        for visited, softmaxes in self._descents():
            d_branches[visited] += softmaxes.backward(d_hidden)
        d_hidden[:, 0] = 0
        rows = np.full(tokens.shape, len(hidden))
        rows.ravel()[self._positions] = np.arange(len(hidden))

        d_inputs = np.empty((width, *tokens.shape), dtype)
        d_query = 0
        d_value = 0
        for block, layer in self._layers:
            of_inputs, of_query, of_value = layer.backward(
                d_hidden.take(rows[block].ravel(), 0)
            )
            d_inputs[:, block] = of_inputs.T.reshape(width, -1, tokens.shape[1])
            d_query = d_query + of_query
            d_value = d_value + of_value
        used, which = _unique_tokens(tokens.ravel(), self._edges[-1, -1])
        d_embeddings = np.array(
            [np.bincount(which, column.ravel()) for column in d_inputs], dtype
        )
        changed = used, slice(None), slice(None), self._nodes
        return list(zip(changed, (d_embeddings.T, d_query, d_value, d_branches)))

    def _descents(self) -> Iterator[tuple[np.ndarray, _HierarchicalSoftmax]]:
        """For each block of tokens: which of the batch's nodes it visits, and their softmaxes."""
        for start in range(0, len(self._hidden), _BLOCK_TOKENS):
            bounds = self._bounds.clip(start, start + _BLOCK_TOKENS)
            visited = np.flatnonzero(bounds[:, -1] > bounds[:, 0])
            branches = self._weights.branches[self._nodes[visited]]
            yield visited, _HierarchicalSoftmax(branches, bounds[visited], self._hidden)


def adagrad_step(
    weights: Weights, squares: Weights, forward: ForwardPass, rate: float
) -> None:
    """Move `weights` against a batch's gradients, whose `squares` add up and damp later steps."""
    for values, summed, (rows, gradient) in zip(weights, squares, forward.gradients()):
        summed[rows] = total = summed[rows] + gradient * gradient
        values[rows] -= rate * gradient / np.sqrt(total + 1)


def _weight_shapes(edges: np.ndarray, width: int) -> list[tuple[int, ...]]:
    return [
        (edges[-1, -1], width),
        (width, width),
        (width, width),
        (len(edges), BRANCHES, width),
    ]


def _flatten_leading_dims(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _unique_tokens(tokens: np.ndarray, n_leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens, and each token's place among them."""
    used = np.flatnonzero(np.bincount(tokens) > 0)
    places = np.empty(n_leaves, np.intp)
    places[used] = np.arange(len(used))
    return used, places.take(tokens)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _last_axis_sums(values: np.ndarray) -> np.ndarray:
    """Like `sum` with `keepdims`. A product with ones is the fastest way for short rows."""
    return (
        _flatten_leading_dims(values) @ np.ones(values.shape[-1], values.dtype)
    ).reshape(*values.shape[:-1], 1)
