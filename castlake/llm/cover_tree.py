"""Cover trees over blocks of integer vectors, and dual-tree maximum inner product search (MIPS).

The tree follows Beygelzimer, Kakade and Langford (ICML 2006), and the node-pair bound follows Curtin and
Ram (2014). Leaves hold many points, so a leaf pair that cannot be pruned is scored with one matrix product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from castlake.llm.batches import bounded_slices

_BASE = 1.3
# Safety margin so that floating-point rounding never underestimates an upper bound.
_MARGIN = 1e-9
_NO_SCORE = np.iinfo(np.int64).min

NODE = np.dtype(
    [(name, "<i8") for name in ("centre", "start", "end", "first_child", "children")]
    + [("radius", "<f8")]
)


@dataclass(frozen=True)
class CoverTree:
    """Points stored in tree order. Each node covers those from `start` to `end`, within `radius` of its `centre`."""

    ids: np.ndarray
    points: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "CoverTree":
        float_points = points.astype(float)
        order = np.arange(len(ids))
        queue, nodes = [(0, 0, len(ids))], []
        for centre, start, end in queue:
            members = order[start:end].copy()
            distances = np.linalg.norm(
                float_points[members] - float_points[centre], axis=1
            )
            groups = (
                list(_split_node(float_points[members], distances, leaf_size))
                if len(members) > leaf_size
                else []
            )
            nodes.append((centre, start, end, len(queue), len(groups), distances.max()))
            for group in groups:
                order[start : start + len(group)] = members[group]
                queue.append((members[group[0]], start, start + len(group)))
                start += len(group)
        node_array = np.array(nodes, NODE)
        node_array["centre"] = np.argsort(order)[node_array["centre"]]
        return cls(ids[order], points[order], node_array)

    @cached_property
    def real(self) -> np.ndarray:
        return self.points.astype(float)

    @cached_property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.real, axis=1)

    def span(self, node: int) -> slice:
        return slice(self.nodes["start"][node], self.nodes["end"][node])

    def below(self, node: int) -> np.ndarray:
        """Return the indices of a node's children, or the node itself if it is a leaf."""
        first_child = self.nodes["first_child"][node]
        n_children = self.nodes["children"][node]
        return (
            np.arange(first_child, first_child + n_children)
            if n_children
            else np.array([node])
        )


class TopKSearch:
    """Tracks the top `k` matches for each point in a query tree. Each data tree visited tightens later pruning."""

    def __init__(self, queries: CoverTree, k: int):
        self.queries = queries
        self.k = k
        self.products = 0
        self.scores = np.full((len(queries.ids), k), _NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    @property
    def found(self) -> np.ndarray:
        return self.scores != _NO_SCORE

    def visit(self, data: CoverTree) -> None:
        """Traverse both trees, highest bound first, pruning node pairs that cannot reach the lowest kth score."""
        stack = [(math.inf, 0, 0)]
        while stack:
            bound, query_node, data_node = stack.pop()
            if bound < self.scores[self.queries.span(query_node), -1].min():
                continue
            if (
                self.queries.nodes["children"][query_node]
                or data.nodes["children"][data_node]
            ):
                query_nodes = self.queries.below(query_node)
                data_nodes = data.below(data_node)
                bounds = self._bounds(
                    self.queries.nodes[query_nodes], data, data.nodes[data_nodes]
                )
                rows, columns = np.unravel_index(
                    np.argsort(bounds, axis=None), bounds.shape
                )
                stack += zip(
                    bounds[rows, columns].tolist(),
                    query_nodes[rows].tolist(),
                    data_nodes[columns].tolist(),
                )
            else:
                self._compare(self.queries.span(query_node), data, data.span(data_node))

    def _bounds(
        self, query_nodes: np.ndarray, data: CoverTree, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the inner product between the points of each query node and each data node."""
        query_idx = query_nodes["centre"]
        data_idx = data_nodes["centre"]
        centre_norm_products = np.outer(
            self.queries.norms[query_idx], data.norms[data_idx]
        )
        max_norm_products = np.outer(
            self.queries.norms[query_idx] + query_nodes["radius"],
            data.norms[data_idx] + data_nodes["radius"],
        )
        return (
            _inner_products(self.queries.real[query_idx], data.real[data_idx])
            + max_norm_products * (1 + _MARGIN)
            - centre_norm_products
        )

    def _compare(self, query_span: slice, data: CoverTree, data_span: slice) -> None:
        # Floating point is much faster, and exact as long as every partial sum stays below 2**53.
        if self.queries.norms[query_span].max() * data.norms[data_span].max() < 2**52:
            scores = _inner_products(
                self.queries.real[query_span], data.real[data_span]
            ).astype(np.int64)
        else:
            scores = _inner_products(
                self.queries.points[query_span], data.points[data_span]
            )
        self.products += scores.size
        rows, columns = np.nonzero(scores >= self.scores[query_span, -1:])
        not_self_match = (
            self.queries.ids[query_span][rows] != data.ids[data_span][columns]
        )
        rows = rows[not_self_match]
        columns = columns[not_self_match]
        if len(rows):
            self._admit(
                rows + query_span.start,
                data.ids[data_span][columns],
                scores[rows, columns],
            )

    def _admit(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_rows = np.unique(rows)
        rows = np.append(np.repeat(updated_rows, self.k), rows)
        ids = np.append(self.ids[updated_rows], ids)
        scores = np.append(self.scores[updated_rows], scores)
        order = np.lexsort((ids, ~scores, rows))
        top_k = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(self.k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = ids[top_k], scores[top_k]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    return left[:, :n_dims] @ right[:, :n_dims].T


def _split_node(
    points: np.ndarray, distances: np.ndarray, leaf_size: int
) -> Iterator[np.ndarray]:
    """Split a node's points into child groups. The first point of the node, and of each group, is its centre.

    The centres are separated by more than the next smaller scale, and every point is within that scale
    of a centre. Groups too small to be worth visiting individually are merged into leaves.
    """
    if not distances.any():
        yield from np.array_split(np.arange(len(points)), -(-len(points) // leaf_size))
        return
    scale = _BASE ** math.floor(math.log(distances.max(), _BASE) - _MARGIN)
    squared_norms = (points**2).sum(1)
    uncovered = distances > scale
    groups = [np.flatnonzero(~uncovered)]
    while uncovered[centre := uncovered.argmax()]:
        in_group = uncovered & (
            squared_norms + squared_norms[centre] - 2 * (points @ points[centre])
            <= scale**2
        )
        in_group[centre] = True
        groups.append(np.flatnonzero(in_group))
        uncovered &= ~in_group
    yield from (group for group in groups if 4 * len(group) >= leaf_size)
    small_groups = [group for group in groups if 4 * len(group) < leaf_size]
    for group_slice in bounded_slices(
        np.array([len(group) for group in small_groups]), leaf_size
    ):
        yield np.concatenate(small_groups[group_slice])
