"""Exact path-dependent TreeSHAP values for one tree and a block of rows.

The value function is a sum over *boxes* (hyperrectangles), one per node where the tree's value changes.
A box's contribution depends only on which of a row's features fall outside its bounds. Adjacent boxes
share most bounds, so a *run* of consecutive boxes partitions the rows into a small grid of *cells*.
One matrix product per feature builds a lookup table of the run's SHAP values for all cells. Longer runs
are evaluated on one representative row per occupied cell. In both cases, larger blocks cost less per row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from stayline.models.trees import Tree, take_unchecked

# Maximum cells per row for building lookup tables, searching for occupied cells, and using a mask in that search.
_TABULATED_CELLS_PER_ROW = 1.5
_SEARCHED_CELLS_PER_ROW = 0.5
_MARKED_CELLS_PER_ROW = 256
# Cost of evaluating one box in one cell, relative to one cell of a matrix product.
_BOX_COST = 8
# Up to this many (box, row) pairs, direct evaluation is faster than grouping rows into cells.
_PAIRS_PER_BATCH = 2048
# A linear scan beats binary search with at most this many thresholds and at least this many values per threshold.
_MAX_LINEAR_SCAN_THRESHOLDS = 64


class _Axis(NamedTuple):
    """One feature's cells, beginning at the ascending ranks in ``starts``. Lower ranks map to the last cell."""

    feature: int
    starts: list[int]

    def cells(self, ranks: np.ndarray) -> np.ndarray:
        first, *rest = self.starts
        # Ranks are unsigned, so those below the first start wrap around.
        shifted = ranks[self.feature] - first if first else ranks[self.feature]
        return _compute_ranks(shifted, [start - first - 1 for start in rest])


class _Boxes(NamedTuple):
    """Boxes in depth-first order. ``fork`` is the depth where a box's path diverges from the previous box's.

    For each box and feature, ranks in ``[low, high)`` follow the path, and ``shares`` is the fraction
    of training weight that does. A value's rank is the number of the tree's thresholds that it exceeds.
    """

    value: np.ndarray
    fork: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shares: np.ndarray

    def halves(self) -> list[_Boxes]:
        """Split into two runs of similar length, as close to the root as possible."""
        margin = math.ceil(len(self.value) / 4)
        split_idx = margin + self.fork[margin : len(self.value) - margin + 1].argmin()
        return [
            _Boxes(*(column[half] for column in self))
            for half in (slice(split_idx), slice(split_idx, None))
        ]

    def only(self, features: list[int]) -> _Boxes:
        return self._replace(
            low=self.low[:, features],
            high=self.high[:, features],
            shares=self.shares[:, features],
        )

    def axes(self) -> list[_Axis]:
        """Return a grid axis for each feature that bounds at least one box."""
        unbounded = 256**self.high.itemsize - 1
        bounds = enumerate(map(set, np.concatenate([self.low, self.high]).T.tolist()))
        return [
            _Axis(i, sorted(edges - {unbounded} if 0 in edges else edges))
            for i, edges in bounds
            if edges != {0, unbounded}
        ]


def add_shap(tree: Tree, block: np.ndarray, out: np.ndarray) -> None:
    """Add the tree's SHAP values to ``out``, an array with the same shape as ``block``."""
    is_split = tree.left >= 0
    if not is_split[0] or not block.shape[1]:
        return
    features = np.unique(tree.feature[is_split])
    ranks = []
    split_ranks = np.zeros(len(is_split), np.intp)
    for feature in features:
        nodes = np.flatnonzero(is_split & (tree.feature == feature))
        thresholds, threshold_idx = np.unique(
            tree.threshold[nodes], return_inverse=True
        )
        split_ranks[nodes] = threshold_idx + 1
        ranks.append(_compute_ranks(block[feature], thresholds))
    rank_type = np.min_scalar_type(split_ranks.max() + 1)
    boxes = _build_boxes(tree, features, split_ranks.astype(rank_type))
    if len(boxes.value):
        _add_runs(
            [boxes], np.array(ranks, rank_type), [out[feature] for feature in features]
        )


def _compute_ranks(values: np.ndarray, thresholds: Sequence[float]) -> np.ndarray:
    """Count how many of the ascending ``thresholds`` each value exceeds."""
    if (
        not 0
        < len(thresholds)
        <= min(
            _MAX_LINEAR_SCAN_THRESHOLDS, len(values) // _MAX_LINEAR_SCAN_THRESHOLDS + 1
        )
    ):
        return np.searchsorted(thresholds, values).astype(
            np.min_scalar_type(len(thresholds))
        )
    ranks = (values > thresholds[0]).view(np.uint8)
    for threshold in thresholds[1:]:
        ranks += (values > threshold).view(np.uint8)
    return ranks


def _compute_node_deltas(tree: Tree, levels: Sequence[np.ndarray]) -> np.ndarray:
    """Compute sparse node deltas that sum to the leaf value along each root-to-leaf path.

    If child sizes sum to their parent's, a node is reached as often as its two children combined. A subtree
    whose leaves are mostly 1 can then be represented as 1, with corrections for the other leaves (Fitch, 1971).
    """
    value = np.where(tree.left < 0, np.nan_to_num(tree.value), 0)
    splits = np.concatenate(levels)
    left_size = tree.size[tree.left[splits]]
    right_size = tree.size[tree.right[splits]]
    if not np.all(
        (left_size > 0)
        & (right_size > 0)
        & (left_size + right_size == tree.size[splits])
    ):
        return value
    vote = (value == 1).astype(np.int8) - (value == 0)
    parent_value = np.zeros(len(value))
    for parents in reversed(levels):
        vote[parents] = np.sign(vote[tree.left[parents]] + vote[tree.right[parents]])
    for parents in levels:
        value[parents] = np.where(
            vote[parents] == 0, parent_value[parents], vote[parents] > 0
        )
        parent_value[tree.left[parents]] = parent_value[tree.right[parents]] = value[
            parents
        ]
    return value - parent_value


def _build_boxes(tree: Tree, features: np.ndarray, split_ranks: np.ndarray) -> _Boxes:
    """Build the tree's boxes, given the minimum rank that each node routes to its right child."""
    levels, nodes = [], np.zeros(1, np.intp)
    while len(parents := nodes[tree.left[nodes] >= 0]):
        levels.append(parents)
        nodes = np.concatenate([tree.left[parents], tree.right[parents]])
    deltas = _compute_node_deltas(tree, levels)
    subtree_size = np.ones(len(tree.left), np.intp)
    for parents in reversed(levels):
        subtree_size[parents] += (
            subtree_size[tree.left[parents]] + subtree_size[tree.right[parents]]
        )

    preorder = np.zeros_like(subtree_size)
    depths = np.zeros(subtree_size[0] + 1, np.intp)
    level_boxes = []
    low, shares = np.zeros((1, len(features)), split_ranks.dtype), np.ones(
        (1, len(features))
    )
    high = ~low
    for depth, parents in enumerate(levels):
        children = np.array([tree.left[parents], tree.right[parents]])
        nodes, column = children.ravel(), np.searchsorted(
            features, tree.feature[parents]
        )
        low, high, shares = (np.concatenate([arr, arr]) for arr in (low, high, shares))
        left, right = child_idx = np.arange(children.size).reshape(2, -1)
        high[left, column] = low[right, column] = split_ranks[parents].clip(
            low[left, column], high[left, column]
        )
        shares[child_idx, column] *= tree.size[children] / tree.size[parents]
        # Visit the smaller subtree first to keep the small subtrees along a branch adjacent.
        is_second = (subtree_size[children[0]] <= subtree_size[children[1]]) == [
            [False],
            [True],
        ]
        preorder[children] = (
            preorder[parents] + 1 + is_second * subtree_size[children[::-1]]
        )
        depths[preorder[nodes]] = depth
        level_boxes.append(
            [arr[deltas[nodes] != 0] for arr in (nodes, low, high, shares)]
        )
        low, high, shares = (arr[tree.left[nodes] >= 0] for arr in (low, high, shares))
    columns = list(map(np.concatenate, zip(*level_boxes, strict=True)))
    sort_idx = np.argsort(preorder[columns[0]])
    nodes, *bounds = (column[sort_idx] for column in columns)
    return _Boxes(
        deltas[nodes],
        np.minimum.reduceat(depths, np.append(0, preorder[nodes] + 1))[:-1],
        *bounds,
    )


def _add_runs(
    pending: list[_Boxes], ranks: np.ndarray, out: Sequence[np.ndarray]
) -> None:
    """Add the SHAP values of the pending runs to ``out``, which has one array per feature, like ``ranks``."""
    n_rows = ranks.shape[1]
    while pending:
        boxes = pending.pop()
        n_boxes = len(boxes.value)
        if n_boxes * n_rows <= _PAIRS_PER_BATCH:
            for feature_out, values in zip(
                out, _compute_shap_values(boxes, ranks), strict=True
            ):
                feature_out += values
            continue
        axes = boxes.axes()
        n_cells = _n_cells(axes)
        max_cells = _TABULATED_CELLS_PER_ROW * n_rows
        if n_cells <= max_cells:
            shared, others = _split_shared_axes(boxes, axes)
            if n_cells + _BOX_COST * n_boxes * _n_cells(others) <= max_cells:
                _add_from_lookup_tables(
                    _build_lookup_tables(boxes, shared, others),
                    _cell_indices(shared + others, ranks),
                    out,
                )
                continue
        if n_boxes > 1 and n_cells > _SEARCHED_CELLS_PER_ROW * n_rows:
            pending += boxes.halves()
        else:
            _add_by_representative_rows(boxes, axes, ranks, out)


def _add_by_representative_rows(
    boxes: _Boxes, axes: list[_Axis], ranks: np.ndarray, out: Sequence[np.ndarray]
) -> None:
    """Add a run's SHAP values to ``out``, evaluating only one representative row per occupied cell."""
    features = [axis.feature for axis in axes]
    representatives, inverse = _representative_rows(
        _cell_indices(axes, ranks), _n_cells(axes)
    )
    boxes = boxes.only(features)
    cell_ranks = ranks[features].take(representatives, axis=1, mode="wrap")
    if (
        len(boxes.value) == 1
        or len(boxes.value) * len(representatives) <= _PAIRS_PER_BATCH
    ):
        shap_values = _compute_shap_values(boxes, cell_ranks)
    else:
        _add_runs(boxes.halves(), cell_ranks, shap_values := np.zeros(cell_ranks.shape))
    _add_from_lookup_tables(zip(features, shap_values, strict=True), inverse, out)


def _add_from_lookup_tables(
    tables: Iterable[tuple[int, np.ndarray]],
    indices: np.ndarray,
    out: Sequence[np.ndarray],
) -> None:
    for feature, table in tables:
        np.add(out[feature], take_unchecked(table, indices), out=out[feature])


def _n_cells(axes: Sequence[_Axis]) -> int:
    return math.prod(len(axis.starts) for axis in axes)


def _cell_indices(axes: Sequence[_Axis], ranks: np.ndarray) -> np.ndarray:
    """Return each row's flat index in the grid, with the last axis varying fastest."""
    # Pack axes into bytes first, since byte arithmetic is several times faster.
    digits, bases = [], []
    for axis in axes:
        if bases and bases[-1] * len(axis.starts) < 256:
            digits[-1] *= len(axis.starts)
            digits[-1] += axis.cells(ranks)
            bases[-1] *= len(axis.starts)
        else:
            digits.append(axis.cells(ranks))
            bases.append(len(axis.starts))
    indices = digits[0].astype(np.min_scalar_type(min(math.prod(bases), 2**63)))
    for digit, base in zip(digits[1:], bases[1:], strict=True):
        indices *= base
        indices += digit
    return indices.astype(np.intp)


def _representative_rows(
    cell_idx: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per occupied cell, and inverse indices mapping each row to its representative."""
    if n_cells > _MARKED_CELLS_PER_ROW * len(cell_idx):
        return np.unique(cell_idx, return_index=True, return_inverse=True)[1:]
    is_occupied = np.zeros(n_cells, bool)
    table = np.empty(n_cells, np.int32)
    is_occupied[cell_idx], table[cell_idx] = True, np.arange(
        len(cell_idx), dtype=np.int32
    )
    occupied = np.flatnonzero(is_occupied)
    representatives, table[occupied] = table[occupied], np.arange(len(occupied))
    return representatives, take_unchecked(table, cell_idx).astype(np.intp)


@cache
def _gauss_legendre_quadrature(n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1] as column vectors, exact for a path with ``n_features``."""
    points, weights = np.polynomial.legendre.leggauss(math.ceil(n_features / 2))
    return (points[:, None] + 1) / 2, weights[:, None] / 2


def _max_path_features(boxes: _Boxes) -> int:
    return int((boxes.low | ~boxes.high > 0).sum(axis=1).max())


def _compute_shap_values(boxes: _Boxes, ranks: np.ndarray) -> np.ndarray:
    """Compute SHAP values of shape (features, rows) by evaluating every (box, row) pair.

    If each feature joins the coalition with probability ``t``, the probability of reaching a box is
    a product over the features. A Shapley value is the integral over ``t`` of its partial derivative for
    one feature (Owen, 1972). The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    """
    (t, weights), shares = (
        _gauss_legendre_quadrature(_max_path_features(boxes)),
        boxes.shares[:, None],
    )
    outside_factor = shares * (1 - t)
    inside_factor = outside_factor + t
    outside = (
        ranks - boxes.low[..., None] >= (boxes.high - boxes.low)[..., None]
    ).astype(float)
    reach_ratio = np.exp(np.log(outside_factor / inside_factor) @ outside)
    weights = (
        boxes.value[:, None, None] * weights * inside_factor.prod(axis=2, keepdims=True)
    )
    inside_coef = (1 - shares) * weights / inside_factor
    outside *= (inside_coef + weights / (1 - t)).mT @ reach_ratio
    return np.subtract(inside_coef.mT @ reach_ratio, outside, out=outside).sum(axis=0)


def _split_shared_axes(
    boxes: _Boxes, axes: Sequence[_Axis]
) -> tuple[list[_Axis], list[_Axis]]:
    """Split the axes into those identical across all boxes (capped for efficiency) and the rest."""
    low = boxes.low
    high = boxes.high
    shares = boxes.shares
    is_shared = (
        ((low == low[0]) & (high == high[0]) & (shares == shares[0]))
        .all(axis=0)
        .tolist()
    )
    shared = [axis for axis in axes if is_shared[axis.feature]][
        : (len(low) * _n_cells(axes)).bit_length() // 2
    ]
    return shared, [axis for axis in axes if axis not in shared]


def _build_lookup_tables(
    boxes: _Boxes, shared: list[_Axis], others: list[_Axis]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each feature and its table of ``_compute_shap_values`` results, of shape (shared cells, other cells)."""
    t, weights = _gauss_legendre_quadrature(_max_path_features(boxes))
    row_terms = _gradients_and_product(weights[None], boxes, shared, t)
    col_terms = _gradients_and_product(
        np.broadcast_to(boxes.value[:, None, None], (len(boxes.value), *t.shape)),
        boxes,
        others,
        t,
    )
    yield from (
        (axis.feature, gradient.T @ col_terms[-1])
        for axis, gradient in zip(shared, row_terms, strict=False)
    )
    yield from (
        (axis.feature, row_terms[-1].T @ gradient)
        for axis, gradient in zip(others, col_terms, strict=False)
    )


def _gradients_and_product(
    weights: np.ndarray, boxes: _Boxes, axes: list[_Axis], t: np.ndarray
) -> np.ndarray:
    """Return the partial derivatives of the product over ``axes``, then the product, as (axes + 1, points, cells).

    Each is a weighted sum over the first ``len(weights)`` boxes; ``weights`` has shape (boxes, points, 1).
    """
    features = [axis.feature for axis in axes for _ in axis.starts]
    starts = np.array([start for axis in axes for start in axis.starts])
    low, high, shares = (
        arr[: len(weights), None, features]
        for arr in (boxes.low, boxes.high, boxes.shares)
    )
    gradients = ((low <= starts) & (starts < high)) - shares
    factors = (shares + t * gradients)[..., None]
    gradients = gradients[..., None]
    terms, end = weights[None, ..., None], len(starts)
    for axis in reversed(axes):
        axis_slice = slice(end - len(axis.starts), end)
        end = end - len(axis.starts)
        expanded = np.empty(
            (len(terms) + 1, len(weights), len(t), len(axis.starts), terms.shape[-1])
        )
        np.multiply(terms[-1], gradients[:, :, axis_slice], out=expanded[0])
        np.multiply(terms, factors[:, :, axis_slice], out=expanded[1:])
        terms = expanded.reshape(*expanded.shape[:3], 1, -1)
    return terms.sum(axis=1)[:, :, 0]
