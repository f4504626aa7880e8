"""One decision tree inside a task, and the leaves that a block of rows reaches in it.

Blocks are arrays of (features, rows), so that one feature's values lie side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# In a tree of up to so many nodes, trying every split on all rows is faster than following each row's way.
_MAX_SMALL_TREE_NODES = 63


def take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values.flat[places]`` for places known to be valid; this mode of take is the fastest."""
    return values.take(places, mode="wrap")


class TraversalArrays(NamedTuple):
    """A tree laid out for descending it: node ``n`` leads to ``onward[2n]`` on the left and ``onward[2n + 1]``."""

    feature: np.ndarray
    threshold: np.ndarray
    is_split: np.ndarray
    onward: np.ndarray

    @classmethod
    def of(
        cls,
        feature: np.ndarray,
        threshold: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> TraversalArrays:
        is_split = left >= 0
        # A leaf leads to itself, so finished rows need only be set aside once they are the majority.
        onward = np.where(
            is_split[:, None],
            np.column_stack([left, right]),
            np.arange(len(left))[:, None],
        )
        return cls(
            np.maximum(feature, 0, dtype=np.intp), threshold, is_split, onward.ravel()
        )


@dataclass(frozen=True)
class Tree:
    """A tree or a piece of one, with one entry per node; node 0 is the root, and a leaf has children -1.

    ``value`` is a node's share of leavers, or 0 if the node is borrowed from another piece.
    """

    tree_id: int
    model_id: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    value: np.ndarray
    is_own: np.ndarray

    @cached_property
    def steps(self) -> TraversalArrays:
        return TraversalArrays.of(self.feature, self.threshold, self.left, self.right)

    def cut_below(self, least_split: int) -> Tree:
        """The tree with its nodes of fewer draws as leaves. The nodes under those stay listed, out of reach."""
        is_cut = (self.size < least_split) & (self.left >= 0)
        if not is_cut.any():
            return self
        return replace(
            self,
            left=np.where(is_cut, -1, self.left),
            right=np.where(is_cut, -1, self.right),
        )

    def own_rows(self, block: np.ndarray) -> np.ndarray:
        """The rows that get past the borrowed nodes to one of the piece's own."""
        found = np.zeros(block.shape[1], bool)
        pending = [(0, np.ones(block.shape[1], bool))]
        while pending:
            node, reaches = pending.pop()
            if self.is_own[node]:
                found |= reaches
            elif self.left[node] >= 0:
                goes_right = reaches & (
                    block[self.feature[node]] > self.threshold[node]
                )
                pending += [
                    (self.left[node], reaches ^ goes_right),
                    (self.right[node], goes_right),
                ]
        return np.flatnonzero(found)

    def places(self) -> np.ndarray:
        """Each node's place in a binary heap: 1 for the root, ``2p`` and ``2p + 1`` for the children of ``p``.

        A node that is out of reach has 0.
        """
        places = np.zeros(len(self.left), np.int64)
        level = np.zeros(1, np.intp)
        places[0] = 1
        while len(level := level[self.left[level] >= 0]):
            places[self.left[level]], places[self.right[level]] = (
                2 * places[level],
                2 * places[level] + 1,
            )
            level = np.concatenate([self.left[level], self.right[level]])
        return places


def parse_trees(table: pa.Table, features: Sequence[str]) -> Iterator[Tree]:
    """The rows of a tree table in the order of their ids, with features as positions in ``features``."""
    names = pa.array([*features, ""])
    for row in np.argsort(table["tree_id"].to_numpy()):
        feature = pc.index_in(table["split_feature"][row].values, names)
        if feature.null_count:
            raise ValueError(
                f"tree {table['tree_id'][row]} splits on a feature outside {list(features)}"
            )
        threshold, left, right, negatives, positives = (
            table[name][row].values.to_numpy()
            for name in (
                "threshold",
                "left_child",
                "right_child",
                "n_existing",
                "n_attrited",
            )
        )
        borrowed = table["borrowed"][row]
        is_own = (
            ~borrowed.values.to_numpy(zero_copy_only=False)
            if borrowed.is_valid
            else np.ones(len(left), bool)
        )
        yield Tree(
            table["tree_id"][row].as_py(),
            table["model_id"][row].as_py(),
            np.where(left < 0, 0, feature.to_numpy()).astype(np.intp),
            threshold,
            left,
            right,
            negatives + positives,
            is_own * positives / (negatives + positives),
            is_own,
        )


def traverse_tree(
    block: np.ndarray, steps: TraversalArrays, depths: Sequence[float] = (np.inf,)
) -> Iterator[np.ndarray]:
    """The node at which each row stands at each of the rising ``depths``; by default, its leaf."""
    feature, threshold, is_split, onward = steps
    offset = feature * block.shape[1]
    rows = np.arange(block.shape[1])
    node = np.zeros_like(rows)
    reached = np.zeros_like(rows)
    level = 0
    for depth in depths:
        while level < depth and len(rows):
            goes_right = take_unchecked(
                block, take_unchecked(offset, node) + rows
            ) > take_unchecked(threshold, node)
            node = take_unchecked(onward, 2 * node + goes_right)
            level += 1
            moving = np.flatnonzero(take_unchecked(is_split, node))
            if 2 * len(moving) <= len(rows):
                reached[rows] = node
                rows = take_unchecked(rows, moving)
                node = take_unchecked(node, moving)
        reached[rows] = node
        yield reached.copy()


def _traverse_small_tree(
    tree: Tree, block: np.ndarray, depth: float, node: int = 0
) -> np.ndarray:
    """What ``descend`` finds ``depth`` levels below a node of a small tree, worked out on one byte per row."""
    if depth <= 0 or tree.left[node] < 0:
        return np.full(block.shape[1], node, np.uint8)
    left, right = (
        _traverse_small_tree(tree, block, depth - 1, side[node])
        for side in (tree.left, tree.right)
    )
    goes_right = block[tree.feature[node]] > tree.threshold[node]
    return left ^ goes_right.view(np.uint8) * (left ^ right)


def predict_at_depths(
    tree: Tree, block: np.ndarray, depths: Sequence[float] = (np.inf,)
) -> list[np.ndarray]:
    """Each row's probability under the tree as cut off at each of the rising ``depths``."""
    if len(tree.left) <= _MAX_SMALL_TREE_NODES:
        return [
            take_unchecked(tree.value, _traverse_small_tree(tree, block, depth))
            for depth in depths
        ]
    if tree.is_own[0]:
        return [
            take_unchecked(tree.value, nodes)
            for nodes in traverse_tree(block, tree.steps, depths)
        ]
    rows = tree.own_rows(block)
    values = np.zeros((len(depths), block.shape[1]))
    for own, nodes in zip(
        values, traverse_tree(block.take(rows, axis=1), tree.steps, depths), strict=True
    ):
        own[rows] = take_unchecked(tree.value, nodes)
    return list(values)
