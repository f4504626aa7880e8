"""Train deep random forests on Spark, based on PLANET (Panda, Herbach, Basu and Bayardo, 2009).

While a node has too many rows for one task, each partition builds partial histograms, Spark
aggregates them, and the node is split using the totals. Once a node is small enough, its rows are
shuffled to a single task, which grows the subtree locally. Both strategies produce the same tree,
limited only by the forest's settings and a maximum depth of 30. Each tree fragment grown by a task
is stored as one row of the tree table, so no row or task holds an entire large tree.

Spark ML, used for shallow forests on small tables, only has the first strategy and keeps every node in
one process. It is about 100x slower on full-depth trees, which is too slow for a grid search.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.models import splits
from stayline.models.binned_rows import BinnedRows, Block
from stayline.models.splits import LEAF, Draws, Rules
from stayline.models.trees import take_unchecked
from stayline.plans.scratch import released_shuffles
from stayline.plans.workspace import new_shared_path
from stayline.settings import ForestSettings
from stayline.sources import files
from stayline.sources.tables import SCHEMAS, write_table

log = logging.getLogger(__name__)

# Nodes with more rows than this are split using histograms aggregated across the cluster.
TASK_ROWS_SETTING = "spark.stayline.forestTaskRows"
TASK_ROWS = 500_000

# Maximum histogram cells per pass, which also bounds how much is collected to the driver.
_CELLS_PER_PASS = 2**21
# Bootstrap samples per core in each tree batch on large tables. Only one batch's shuffle data is on disk at a time.
_BATCH_SAMPLES_PER_CORE = 4_000_000
# Maximum trees that share passes. Their large nodes are held in memory together, so larger tables use fewer.
_TREES_PER_WAVE = 500
_MIN_TREES_PER_WAVE = 50
_SAMPLES_PER_WAVE = 4_000_000_000
# Maximum trees that share one shuffled copy of a table that fits in a single task.
_TREES_PER_TASK = 32
# Up to this many nodes per tree, building histograms by masking all rows is faster than indexing each node's rows.
_MASKED_NODES = 16
_SAMPLES_PER_CHUNK = 150_000
_BLOCKS_PER_CHUNK = 10
_SAMPLES_PER_PARTITION = 4_000_000

# Maps block ID to row count for a set of concatenated blocks, in order.
Lengths = dict[int, int]


def task_rows(spark: SparkSession) -> int:
    """Return the row limit for growing a node in one task. It affects work distribution, never the trees."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def grow_forests(
    rows: BinnedRows,
    forests: Sequence[ForestSettings],
    n_rows: int,
    held_out_fold: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Train each of ``forests`` on the ``n_rows`` rows outside ``held_out_fold`` and return the tree table.

    ``model_id`` and ``tree_id`` are zero-based. A forest's tree ``t`` depends only on the seed and ``t``,
    so a forest with fewer or shallower trees is a truncation of a larger one. If the rows fit in one task,
    the result is lazy. Otherwise it is written to ``folder`` in tree batches, which are reused on restart.
    """
    spark = rows.blocks.sparkSession
    max_task_rows = task_rows(spark)
    cores = spark.sparkContext.defaultParallelism
    folder = folder or new_shared_path(spark, "forest")
    dfs, first_tree_id = [], 0
    for model_id, forest in enumerate(forests):
        rules = Rules(forest, rows.borders, rows.seed)
        trees = range(forest.n_estimators)
        make_wave = partial(
            _Wave,
            model_id,
            first_tree_id,
            rules,
            rows.features,
            held_out_fold,
            max_task_rows,
        )
        if n_rows <= max_task_rows:
            n_tasks = cores * math.ceil(len(trees) / _TREES_PER_TASK / cores)
            dfs.append(
                _grown(
                    make_wave(
                        math.ceil(len(trees) / n_tasks), splits.roots(trees, n_rows)
                    ),
                    rows.blocks,
                )
            )
        else:
            cache_key = (
                rows.digest,
                rows.features,
                rows.seed,
                held_out_fold,
                forest,
                model_id,
                first_tree_id,
            )
            trees_per_wave = min(
                _TREES_PER_WAVE, max(_MIN_TREES_PER_WAVE, _SAMPLES_PER_WAVE // n_rows)
            )
            for wave_trees in _split_tree_range(trees, trees_per_wave):
                paths = {
                    batch: f"{folder}/{hashlib.sha256(repr((*cache_key, batch)).encode()).hexdigest()[:16]}"
                    for batch in _split_tree_range(
                        wave_trees, math.ceil(cores * _BATCH_SAMPLES_PER_CORE / n_rows)
                    )
                }
                _write_tree_batches(
                    make_wave(1, splits.roots(wave_trees, n_rows)), rows.blocks, paths
                )
                dfs.append(
                    spark.read.schema(SCHEMAS["forest_trees"]).parquet(*paths.values())
                )
        first_tree_id += len(trees)
    return reduce(DataFrame.union, dfs)


def grow_level_wise(rows: BinnedRows, forest: ForestSettings, n_rows: int) -> DataFrame:
    """Train one shallow forest, matching ``grow_forests``, in about one pass per level without shuffling rows."""
    spark = rows.chunks.sparkSession
    rules = Rules(forest, rows.borders, rows.seed)
    fragments = []
    for trees in _split_tree_range(range(forest.n_estimators), _TREES_PER_WAVE):
        wave = _Wave(
            0,
            0,
            rules,
            rows.features,
            None,
            task_rows=0,
            trees_per_task=1,
            top=splits.roots(trees, n_rows),
        )
        while len(large := wave.large_nodes()):
            needs_values = splits.is_zoomed(wave.top[large], rules).any()
            wave = _split_large(
                wave, large, rows.blocks if needs_values else rows.plain_blocks
            )
        fragments += wave.top_pieces()
    return spark.createDataFrame(
        pa.concat_tables(fragments).combine_chunks(), SCHEMAS["forest_trees"]
    )


def _split_tree_range(trees: range, max_size: int) -> list[range]:
    size = math.ceil(len(trees) / math.ceil(len(trees) / max_size))
    return [trees[start : start + size] for start in range(0, len(trees), size)]


def _write_tree_batches(
    wave: _Wave, blocks: DataFrame, paths: dict[range, str]
) -> None:
    """Train and write the wave's tree batches, skipping those whose output is already complete."""
    spark, pending = blocks.sparkSession, {}
    for batch, path in paths.items():
        if files.is_write_complete(spark, path):
            log.info("reusing trees %d to %d", batch[0], batch[-1])
        else:
            pending[batch] = path
    wave = _split_large_leaves(
        wave.only([tree for batch in pending for tree in batch]), blocks
    )
    for batch, path in pending.items():
        with released_shuffles(spark):
            write_table(_grown(wave.only(batch), blocks), path)


def _split_large_leaves(wave: _Wave, blocks: DataFrame) -> _Wave:
    while len(large := wave.large_nodes()):
        wave = _split_large(wave, large, blocks)
    return wave


def _grown(wave: _Wave, blocks: DataFrame) -> DataFrame:
    """Build a wave's tree table with one pass per level of large nodes, then one shuffle for the remaining nodes."""
    spark = blocks.sparkSession
    schema = SCHEMAS["forest_trees"]
    wave = _split_large_leaves(wave, blocks)
    leaves, tasks = wave.open_leaves()
    cores = spark.sparkContext.defaultParallelism
    target_partitions = cores * max(
        1, math.ceil(splits.sizes(leaves).sum() / _SAMPLES_PER_PARTITION / cores)
    )
    df = (
        blocks.mapInArrow(wave.deal_rows, "task int, rows binary")
        .repartitionById(min(target_partitions, int(tasks.max(initial=0)) + 1), "task")
        .groupBy("task")
        .applyInArrow(lambda task_table: wave.finish(task_table), schema)
    )
    top_fragments = wave.top_pieces()
    return (
        df.union(spark.createDataFrame(pa.concat_tables(top_fragments), df.schema))
        if top_fragments
        else df
    )


def _split_large(wave: _Wave, large: np.ndarray, blocks: DataFrame) -> _Wave:
    """Try to split the nodes at indices ``large`` using aggregated histograms, and return the updated wave."""
    nodes, rules = wave.top[large], wave.rules
    candidates = splits.tried_features(nodes, rules)
    ranges = np.zeros((2, *candidates.shape))
    if splits.is_zoomed(nodes, rules).any():
        partials = blocks.mapInArrow(
            partial(wave.measure, nodes), "place bigint, low double, high double"
        )
        bounds = (
            partials.groupBy("place")
            .agg(F.min("low"), F.max("high"))
            .toArrow()
            .sort_by("place")
        )
        ranges = np.array(bounds.columns[1:]).reshape(ranges.shape)
    partials = blocks.mapInArrow(
        partial(wave.count, nodes, ranges),
        "cell bigint, negatives bigint, positives bigint",
    )
    histograms = (
        partials.groupBy("cell").sum("negatives", "positives").toArrow().sort_by("cell")
    )
    split_result = splits.split_nodes(
        nodes, candidates, ranges, np.array(histograms.columns), rules
    )
    return replace(
        wave,
        top=splits.in_key_order(
            np.delete(wave.top, large), nodes, split_result.children
        ),
    )


@dataclass(frozen=True)
class _Wave:
    """A group of trees from one forest, trained together. ``top`` holds their large nodes and those nodes' children.

    The methods that take Arrow data run as Spark tasks.
    """

    model_id: int
    first_tree_id: int
    rules: Rules
    features: Sequence[str]
    held_out_fold: int | None
    task_rows: int
    trees_per_task: int
    top: np.ndarray

    def only(self, trees: Sequence[int]) -> _Wave:
        return replace(self, top=self.top[np.isin(self.top["key"] >> 32, trees)])

    def large_nodes(self) -> np.ndarray:
        """Return the indices of splittable leaves too large for one task, limited to what fits in one pass."""
        indices = np.flatnonzero(
            splits.is_open(self.top, self.rules)
            & (splits.sizes(self.top) > self.task_rows)
        )
        return indices[
            : max(1, _CELLS_PER_PASS // (self.rules.features_tried * self.rules.bins))
        ]

    def open_leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the splittable leaves and their task IDs. Each task gets under ``2 * task_rows`` rows per tree."""
        leaves = self.top[splits.is_open(self.top, self.rules)]
        sizes = splits.sizes(leaves)
        trees = leaves["key"] >> 32
        offsets = np.cumsum(sizes) - sizes
        buckets = (offsets - offsets[np.searchsorted(trees, trees)]) // self.task_rows
        return (
            leaves,
            np.unique(
                trees // self.trees_per_task << 32 | buckets, return_inverse=True
            )[1],
        )

    def measure(
        self, nodes: np.ndarray, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute one partition's min and max of each candidate feature for the ``nodes`` that need rebinning."""
        candidates = splits.tried_features(nodes, self.rules)
        is_rebinned = splits.is_zoomed(nodes, self.rules)
        low = np.full(candidates.shape, np.inf)
        high = np.full(candidates.shape, -np.inf)
        for idx, samples in self._draws(nodes, blocks):
            chunk_low, chunk_high = splits.extremes(
                samples, is_rebinned[idx], candidates[:, idx]
            )
            low[:, idx], high[:, idx] = np.minimum(low[:, idx], chunk_low), np.maximum(
                high[:, idx], chunk_high
            )
        yield pa.record_batch(
            {
                "place": np.arange(candidates.size),
                "low": low.ravel(),
                "high": high.ravel(),
            }
        )

    def count(
        self, nodes: np.ndarray, ranges: np.ndarray, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute one partition's partial histograms for ``nodes``."""
        use_masking = np.bincount(nodes["key"] >> 32).max() <= _MASKED_NODES
        if use_masking and not splits.is_zoomed(nodes, self.rules).any():
            partials = self._histograms_by_tree(nodes, blocks)
        else:
            partials = self._histograms_by_node(nodes, ranges, blocks)
        totals = np.zeros(
            (2, self.rules.features_tried, len(nodes), self.rules.bins), np.int64
        )
        for idx, counts in partials:
            totals[:, :, idx] += counts
        totals = totals.reshape(2, -1)
        cells = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            {
                "cell": cells,
                "negatives": totals[0, cells],
                "positives": totals[1, cells],
            }
        )

    def _histograms_by_tree(
        self, nodes: np.ndarray, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        candidates = splits.tried_features(nodes, self.rules)
        keys = nodes["key"].tolist()
        tree_spans = np.column_stack(
            np.unique(nodes["key"] >> 32, return_index=True, return_counts=True)
        ).tolist()
        for lengths, block in self._unpacked(blocks):
            sampled = np.empty(len(block), np.intp)
            for tree, start, n_nodes in tree_spans:
                for (block_id, size), end in zip(
                    lengths.items(), accumulate(lengths.values()), strict=True
                ):
                    sampled[end - size : end] = splits.drawn_rows(
                        block_id, size, tree, self.rules.seed, end - size
                    )
                idx = slice(start, start + n_nodes)
                tree_nodes = splits.of_tree(self.top, tree)
                yield idx, splits.leaf_histograms(
                    keys[idx],
                    tree_nodes,
                    candidates[:, idx],
                    block,
                    sampled,
                    self.rules,
                )

    def _histograms_by_node(
        self, nodes: np.ndarray, ranges: np.ndarray, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        candidates = splits.tried_features(nodes, self.rules)
        is_rebinned = splits.is_zoomed(nodes, self.rules)
        for idx, samples in self._draws(nodes, blocks):
            bins = splits.tried_bins(
                samples,
                is_rebinned[idx],
                candidates[:, idx],
                ranges[:, :, idx],
                self.rules,
            )
            yield idx.start, splits.by_class(
                splits.node_histograms(bins, samples.weights, self.rules)
            )

    def deal_rows(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route rows to their tasks, along with task-local leaf indices and per-tree bootstrap counts."""
        leaves, tasks = self.open_leaves()
        route_rows = self._whole_blocks if self.trees_per_task > 1 else self._drawn_rows
        for lengths, block in self._unpacked(blocks):
            for task, payload in route_rows(leaves, tasks, lengths, block):
                yield pa.record_batch(
                    {
                        "task": pa.array([task], pa.int32()),
                        "rows": pa.array([payload], pa.binary()),
                    }
                )

    def _whole_blocks(
        self, roots: np.ndarray, tasks: np.ndarray, lengths: Lengths, block: Block
    ) -> Iterator[tuple]:
        for task in np.unique(tasks).tolist():
            counts = [
                self._times(tree, lengths)
                for tree in (roots["key"][tasks == task] >> 32).tolist()
            ]
            yield task, block.packed(np.zeros(len(block), np.int32), np.stack(counts))

    def _drawn_rows(
        self, leaves: np.ndarray, tasks: np.ndarray, lengths: Lengths, block: Block
    ) -> Iterator[tuple]:
        for task, group in groupby(
            self._reaching(leaves, lengths, block), lambda item: int(tasks[item[0]])
        ):
            leaf_idx, rows, counts = zip(*group, strict=True)
            local_idx = np.repeat(
                (leaf_idx - np.searchsorted(tasks, task)).astype(np.int32),
                list(map(len, rows)),
            )
            yield task, block.take(np.concatenate(rows)).packed(
                local_idx, np.concatenate(counts)[None]
            )

    def finish(self, task_table: pa.Table) -> pa.Table:
        """Grow one task's leaves into subtrees, and return them as one row per tree."""
        leaves, tasks = self.open_leaves()
        block, (leaf_idx, counts) = Block.unpacked(task_table["rows"].to_pylist())
        leaves_by_tree = leaves[tasks == task_table["task"][0].as_py()].reshape(
            len(counts), -1
        )
        fragments = []
        trees_per_chunk = math.ceil(_SAMPLES_PER_CHUNK / len(block))
        for start in range(0, len(counts), trees_per_chunk):
            chunk = leaves_by_tree[start : start + trees_per_chunk]
            idx, rows = np.nonzero(counts[start : start + trees_per_chunk])
            samples = Draws.of(
                block,
                rows,
                counts[start + idx, rows],
                idx * chunk.shape[1] + leaf_idx[rows],
                chunk.size,
            )
            subtrees = splits.grow(chunk.ravel(), samples, self.rules)
            for tree_leaves, tree in zip(
                chunk, (chunk["key"][:, 0] >> 32).tolist(), strict=True
            ):
                path_nodes = splits.ways_to(tree_leaves, splits.of_tree(self.top, tree))
                fragments.append(
                    self._piece(splits.of_tree(subtrees, tree), path_nodes)
                )
        return pa.concat_tables(fragments)

    def top_pieces(self) -> list[pa.Table]:
        """Return the tree table rows for nodes finalized by the distributed passes."""
        trees = (
            splits.of_tree(self.top, tree)
            for tree in np.unique(self.top["key"] >> 32).tolist()
        )
        with_masks = ((nodes, splits.is_open(nodes, self.rules)) for nodes in trees)
        return [
            self._piece(nodes[~is_open], nodes[is_open])
            for nodes, is_open in with_masks
            if not is_open.all()
        ]

    def _piece(self, owned_nodes: np.ndarray, borrowed: np.ndarray) -> pa.Table:
        """Build a tree table row from ``owned_nodes`` plus the ``borrowed`` nodes needed to form a valid tree."""
        nodes = (
            splits.in_key_order(owned_nodes, borrowed) if len(borrowed) else owned_nodes
        )
        left = splits.left_children(nodes).astype(np.int32)
        node_columns = {
            "split_feature": pa.array(["", *self.features]).take(nodes["feature"] + 1),
            "threshold": nodes["threshold"],
            "left_child": left,
            "right_child": left + (nodes["feature"] != LEAF),
            "n_existing": nodes["negatives"],
            "n_attrited": nodes["positives"],
        }
        is_borrowed = np.isin(nodes["key"], borrowed["key"]) if len(borrowed) else None
        return pa.table(
            {
                "tree_id": self.first_tree_id + (nodes["key"][:1] >> 32),
                "model_id": [self.model_id],
            }
            | {"criterion": [self.rules.forest.criterion]}
            | {
                name: pa.ListArray.from_arrays([0, len(nodes)], values)
                for name, values in node_columns.items()
            }
            | {"borrowed": pa.array([is_borrowed], pa.list_(pa.bool_()))}
        )

    def _unpacked(
        self, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[Lengths, Block]]:
        """Deserialize a partition's blocks, drop the held-out rows and concatenate the blocks into chunks."""

        def iter_blocks() -> Iterator[tuple[int, Block]]:
            for batch in blocks:
                for block_id, payload in zip(
                    batch["block"], batch["rows"], strict=True
                ):
                    block, _ = Block.unpacked([payload.as_py()])
                    if self.held_out_fold is not None:
                        block = block.take(
                            np.flatnonzero(block.folds != self.held_out_fold)
                        )
                    if len(block):
                        yield block_id.as_py(), block

        block_iter = iter_blocks()
        while chunk := dict(islice(block_iter, _BLOCKS_PER_CHUNK)):
            combined, _ = Block.unpacked([block.packed() for block in chunk.values()])
            yield {block_id: len(block) for block_id, block in chunk.items()}, combined

    def _times(self, tree: int, lengths: Lengths) -> np.ndarray:
        return np.concatenate(
            [
                splits.bootstrap(*block, tree, self.rules.seed)
                for block in lengths.items()
            ]
        )

    def _reaching(
        self, leaves: np.ndarray, lengths: Lengths, block: Block
    ) -> Iterator[tuple]:
        """Yield (leaf index, row indices, bootstrap counts), in order, for each of ``leaves`` with sampled rows."""
        values = block.comparable(self.rules.borders)
        indexed_keys = enumerate(leaves["key"].tolist())
        for tree, group in groupby(indexed_keys, lambda item: item[1] >> 32):
            index_by_key = {key: idx for idx, key in group}
            counts = self._times(tree, lengths)
            nodes = splits.of_tree(self.top, tree)
            sampled = np.flatnonzero(counts > 0)
            for key, rows in splits.rows_by_leaf(
                list(index_by_key), nodes, values, sampled
            ):
                yield index_by_key[key], rows, take_unchecked(counts, rows)

    def _draws(
        self, leaves: np.ndarray, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[slice, Draws]]:
        """For each block, yield each leaf's slice into ``leaves`` and the bootstrap samples that reach it."""
        for lengths, block in self._unpacked(blocks):
            for idx, rows, counts in self._reaching(leaves, lengths, block):
                yield slice(idx, idx + 1), Draws.of_one_node(block, rows, counts)
