"""Random forests stored as a table of trees: scoring, exact SHAP values and feature importances.

Each table row holds one tree, with one array element per node. A large tree is split into *fragments*
across several rows. Each fragment is a valid tree: it duplicates the path from the root to its own nodes
and flags the duplicates in ``borrowed``. These contribute zero, so a tree is the sum of its fragments.

If the table is measured to be small, it is broadcast and the input rows are scored without a shuffle.
Otherwise it stays distributed: each task holds one block of rows in memory and streams one shard of
trees, and Spark sums the partial results. Blocks and shards are not replicated on disk for the tasks
that share them. Both strategies read the input rows once.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain, groupby, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, try_divide
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from stayline.functions.columns import constant, to_positional_doubles, quoted
from stayline.models.tree_shap import add_shap
from stayline.models.trees import Tree, predict_at_depths, parse_trees
from stayline.plans.joins import broadcast_limit
from stayline.plans.scratch import released_shuffles
from stayline.plans.waves import content_fingerprint, compute_in_batches
from stayline.plans.workspace import new_shared_path, pinned
from stayline.sources.tables import write_table

# Accumulates one tree's contribution into an (outputs, rows) array, given a (features, rows) block.
TreeKernel = Callable[[Tree, np.ndarray, np.ndarray], None]

NODE_BYTES = 64
# Target number of nodes streamed, and rows held in memory, per task.
SHARD_NODES = 100_000_000
BLOCK_ROWS = 500_000
# Each shard emits a partial result for every row, so cap the shards per core and block and let them grow instead.
_MAX_SHARDS_PER_CORE = 4
# SHAP visits every leaf for every row. Smaller shards keep tasks short and cheap to retry.
SHAP_SHARD_NODES = 100_000

# SHAP work (rows times nodes) per wave, i.e. checkpointed batch. The default is about one core-hour.
# Unless set explicitly, the limit is raised so that rows that fit in one kernel call stay in one wave.
WAVE_WORK_SETTING = "spark.stayline.shapWaveWork"
WAVE_WORK = 10**12
# Beyond this count, waves grow in size instead, so that each still saturates a large cluster.
_MAX_WAVES = 64

# Above this size, sharding the trees across cores is faster than broadcasting them.
_SMALL_FOREST_NODES = 100_000
_ROWS_PER_BATCH = 40_000
# Rows in the same SHAP batch share each tree's lookup tables.
_SHAP_ROWS_PER_BATCH = 200_000
# Partial results rounded to multiples of this value sum exactly, so the total is independent of shard order.
_SUM_GRID = 2.0**-38

_NODES_SCHEMA = (
    "model_id bigint, tree_id bigint, node_no bigint, split_feature string, threshold double, "
    "left_child bigint, right_child bigint, n_existing bigint, n_attrited bigint"
)


def _add_probability(tree: Tree, block: np.ndarray, out: np.ndarray) -> None:
    out[0] += predict_at_depths(tree, block)[0]


def _add_explanation(tree: Tree, block: np.ndarray, out: np.ndarray) -> None:
    out[0] += tree.value[0]
    out[1] += predict_at_depths(tree, block)[0]
    add_shap(tree, block, out[2:])


def _serialize_to_batch(content: object) -> pa.RecordBatch:
    """Pickle and compress ``content`` into a single-row batch for transfer between tasks. None maps to null."""
    packed = None
    if content is not None:
        pickled = pickle.dumps(content)
        packed = len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)
    return pa.record_batch({"packed": pa.array([packed], pa.binary())})


def _unpacked(packed: pa.Buffer) -> object:
    return pickle.loads(
        pa.decompress(packed[8:], int.from_bytes(packed[:8].to_pybytes()), "zstd")
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Arrow batches into larger tables to amortise the per-tree setup cost."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= 2 * _ROWS_PER_BATCH:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _split_into_even_batches(rows: pa.Table, max_rows: int) -> list[pa.Table]:
    size = math.ceil(len(rows) / math.ceil(len(rows) / max_rows)) if len(rows) else 1
    return [rows.slice(start, size) for start in range(0, len(rows), size)]


@dataclass(frozen=True)
class _TreeKernelTask:
    """Sums a kernel over trees. Input Arrow rows hold the ``keep`` columns followed by the features."""

    keep: Sequence[str]
    features: Sequence[str]
    outputs: Sequence[str]
    kernel: TreeKernel
    rows_at_once: int
    has_all_trees: bool = False

    def with_broadcast(
        self, table: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        trees = sorted(
            parse_trees(table.value, self.features), key=lambda tree: tree.model_id
        )
        for rows in _coalesce_batches(batches):
            yield from self._sums(trees, rows)

    def pack_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize a block's rows, followed by a null sentinel."""
        return map(_serialize_to_batch, chain(_coalesce_batches(batches), [None]))

    def pack_trees(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize a shard's trees in order, preceded by a null sentinel."""
        rows = (
            pa.table(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
        )
        return map(
            _serialize_to_batch,
            chain(
                [None],
                (
                    vars(tree)
                    for row in rows
                    for tree in parse_trees(row, self.features)
                ),
            ),
        )

    def with_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute partial sums from a serialized stream of a block's rows, a null sentinel and a shard's trees."""
        stream = (
            _unpacked(blob.as_buffer()) if blob.is_valid else None
            for batch in batches
            for blob in batch["packed"]
        )
        tables = list(takewhile(lambda rows: rows is not None, stream))
        if tables:
            yield from self._sums(
                (Tree(**fields) for fields in stream), pa.concat_tables(tables)
            )

    def _sums(self, trees: Iterable[Tree], rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the kernel sums and tree count per row and forest. ``trees`` must be grouped by ``model_id``."""
        for model_id, model_trees in groupby(trees, lambda tree: tree.model_id):
            model_rows = (
                rows.filter(pc.field("model_id") == model_id)
                if "model_id" in self.keep
                else rows
            )
            chunks = [
                (
                    batch.select(self.keep),
                    self._block(batch),
                    np.zeros((len(self.outputs), len(batch))),
                )
                for batch in _split_into_even_batches(model_rows, self.rows_at_once)
            ]
            n_roots = 0
            for tree in model_trees:
                n_roots += int(tree.is_own[0])
                for _, block, out in chunks:
                    self.kernel(tree, block, out)
            for passthrough, block, out in chunks:
                invalid_mask = ~np.isfinite(block).all(axis=0)
                if not self.has_all_trees:
                    out = np.rint(out / _SUM_GRID) * _SUM_GRID
                yield from pa.table(
                    {name: passthrough[name] for name in self.keep}
                    | {
                        "model_id": np.full(len(passthrough), model_id),
                        "_trees": np.full(len(passthrough), n_roots),
                    }
                    | {
                        name: pa.array(values, mask=invalid_mask)
                        for name, values in zip(self.outputs, out, strict=True)
                    }
                ).to_batches(_ROWS_PER_BATCH)

    def _block(self, batch: pa.Table) -> np.ndarray:
        columns = batch.columns[len(self.keep) : len(self.keep) + len(self.features)]
        return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


@dataclass(frozen=True)
class Forests:
    """Random forests backed by a tree table. Set ``node_estimate`` to skip counting nodes when a scan is costly."""

    table: DataFrame
    features: Sequence[str]
    node_estimate: int | None = None

    kind = "forest"
    table_name = "forest_trees"

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> Forests:
        return cls(table, features)

    @property
    def spark(self) -> SparkSession:
        return self.table.sparkSession

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return both class probabilities per row and forest, or nulls unless all features are finite."""
        scores = self.averaged(rows, keep, ["probability_1"], _add_probability)
        return scores.withColumn("probability_0", 1 - col("probability_1"))

    def explain(
        self, rows: DataFrame, keep: Sequence[str], background: DataFrame | None = None
    ) -> DataFrame:
        """Return exact ``shap_<feature>`` values per row and forest. With ``base_value`` they sum to ``probability``.

        The values explain the churn probability; negate them for retention. ``background`` is unused,
        because the trees' training counts serve as the background distribution.
        """
        return self._explained(rows, keep)

    def explain_in_waves(
        self, rows: DataFrame, keep: Sequence[str], folder: str
    ) -> DataFrame:
        """Run ``explain``, checkpointing long jobs to ``folder`` in batches. ``rows`` should be cheap to re-read.

        A restart with the same trees and rows computes only the unfinished batches.
        """
        rows = rows.select(*map(quoted, dict.fromkeys([*keep, *self.features])))
        default_work = max(WAVE_WORK, _SHAP_ROWS_PER_BATCH * self._nodes)
        n_rows = rows.count()
        work_per_batch = int(self.spark.conf.get(WAVE_WORK_SETTING, str(default_work)))
        n_batches = min(math.ceil(n_rows * self._nodes / work_per_batch), _MAX_WAVES)
        if n_batches <= 1:
            return self._explained(rows, keep, n_rows)
        explain = partial(
            self._explained, keep=keep, n_rows=math.ceil(n_rows / n_batches)
        )
        fingerprint = content_fingerprint(
            self.table,
            rows.select(*map(quoted, keep), *to_positional_doubles(self.features)),
        )
        return compute_in_batches(
            rows, keep[0], n_batches, explain, f"{folder}/{fingerprint}"
        )

    def _explained(
        self, rows: DataFrame, keep: Sequence[str], n_rows: int | None = None
    ) -> DataFrame:
        outputs = [
            "base_value",
            "probability",
            *(f"shap_{name}" for name in self.features),
        ]
        return self.averaged(
            rows,
            keep,
            outputs,
            _add_explanation,
            SHAP_SHARD_NODES,
            n_rows,
            _SHAP_ROWS_PER_BATCH,
        )

    def importances(self) -> DataFrame:
        """Return each feature's normalised impurity decrease, averaged over trees with a non-zero decrease."""
        # Impurity weighted by sample count, for a node with class counts a and b.
        gini = "2D * a * b / (a + b)"
        entropy = (
            "if(a > 0, a * log2((a + b) / a), 0) + if(b > 0, b * log2((a + b) / b), 0)"
        )
        impurity = f"zip_with(n_existing, n_attrited, (a, b) -> if(criterion = 'gini', {gini}, {entropy}))"
        gains = (
            self.table.selectExpr("*", f"explode(array({impurity})) AS impurity")
            .selectExpr("*", "posexplode(left_child) AS (node, left)")
            .filter("left >= 0 AND borrowed[node] IS NOT TRUE")
            .groupBy("model_id", "tree_id", expr("split_feature[node] AS feature"))
            .agg(
                expr(
                    "sum(impurity[node] - impurity[left] - impurity[right_child[node]]) AS gain"
                ),
                expr("max(impurity[0]) AS root"),
            )
        )
        shares = (
            gains.withColumn(
                "total", F.sum("gain").over(Window.partitionBy("model_id", "tree_id"))
            )
            # Skip trees whose total gain is only floating-point error.
            .filter("total > 1e-12 * root").selectExpr(
                "model_id", "feature", "greatest(gain / total, 0) AS share"
            )
        )
        zeros = self.table.select(
            "model_id",
            explode(constant(list(self.features), "array<string>")),
            lit(0.0),
        )
        feature_totals = (
            shares.union(zeros)
            .groupBy("model_id", "feature")
            .agg(F.sum("share").alias("share"))
        )
        # Each included tree's shares sum to 1, so the grand total equals the number of included trees.
        importance = try_divide(
            "share", F.sum("share").over(Window.partitionBy("model_id"))
        )
        return feature_totals.select(
            "model_id", "feature", coalesce(importance, lit(0.0)).alias("importance")
        )

    def nodes(self) -> DataFrame:
        """Return one row per node. The root is ``node_no`` 0, and node ``n`` has children ``2n + 1`` and ``2n + 2``."""
        return self.table.mapInArrow(
            partial(_iter_node_batches, list(self.features)), _NODES_SCHEMA
        )

    def averaged(
        self,
        rows: DataFrame,
        keep: Sequence[str],
        outputs: Sequence[str],
        kernel: TreeKernel,
        shard_nodes: int = SHARD_NODES,
        n_rows: int | None = None,
        batch_size: int = _ROWS_PER_BATCH,
    ) -> DataFrame:
        """Average the output of ``kernel`` over the trees, per row and forest.

        ``keep`` must start with a unique id. If it includes ``model_id``, each row is evaluated by that forest only.
        Pass ``n_rows`` to skip counting the rows. Each kernel call receives at most ``batch_size`` rows.
        """
        keep_aliases = {
            name: name if name == "model_id" else f"_k{i}"
            for i, name in enumerate(keep)
        }
        output_aliases = {name: f"_y{i}" for i, name in enumerate(outputs)}
        task = _TreeKernelTask(
            list(keep_aliases.values()),
            list(self.features),
            list(output_aliases.values()),
            kernel,
            batch_size,
        )
        aliased_columns = (
            col(quoted(name)).alias(alias) for name, alias in keep_aliases.items()
        )
        inputs = rows.select(*aliased_columns, *to_positional_doubles(self.features))
        keys = {alias: inputs.schema[alias].dataType for alias in task.keep} | {
            "model_id": LongType()
        }
        types = (
            keys | {"_trees": LongType()} | dict.fromkeys(task.outputs, DoubleType())
        )
        schema = StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

        if self._is_small:
            sums = inputs.mapInArrow(
                partial(
                    replace(task, has_all_trees=True).with_broadcast, self._broadcast
                ),
                schema,
            )
        else:
            if n_rows is None:
                inputs = write_table(inputs, new_shared_path(self.spark, "rows"))
                n_rows = inputs.count()
            blocks = max(1, math.ceil(n_rows / BLOCK_ROWS))
            partial_sums = self._by_shard(
                inputs, task, schema, blocks, self._shard_count(blocks, shard_nodes)
            )
            sums = partial_sums.groupBy(*keys).agg(
                *(F.sum(name).alias(name) for name in ["_trees", *task.outputs])
            )
        return sums.selectExpr(
            *(
                f"{alias} AS {quoted(name)}"
                for name, alias in (keep_aliases | {"model_id": "model_id"}).items()
            ),
            *(
                f"{alias} / _trees AS {quoted(name)}"
                for name, alias in output_aliases.items()
            ),
        )

    @cached_property
    def _nodes(self) -> int:
        return (
            self.node_estimate
            or self.table.agg(F.sum(F.size("threshold"))).first()[0]
            or 0
        )

    @property
    def _is_small(self) -> bool:
        max_nodes = min(_SMALL_FOREST_NODES, broadcast_limit(self.table) // NODE_BYTES)
        return not self.node_estimate and self._nodes <= max_nodes

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.table.toArrow())

    def _shard_count(self, blocks: int, shard_nodes: int) -> int:
        """Choose a shard count that targets ``shard_nodes`` per shard and balances tasks evenly across cores."""
        cores_per_block = max(1, self.spark.sparkContext.defaultParallelism // blocks)
        shards_per_core = math.ceil(self._nodes / shard_nodes / cores_per_block)
        return cores_per_block * min(shards_per_core, _MAX_SHARDS_PER_CORE)

    def _by_shard(
        self,
        inputs: DataFrame,
        task: _TreeKernelTask,
        schema: StructType,
        blocks: int,
        shards: int,
    ) -> DataFrame:
        """Run one task per (row block, tree shard) pair, reading both partitions without replicating them on disk."""
        shard_id = expr(
            f"int(pmod(if(borrowed IS NULL, tree_id, xxhash64(tree_id, threshold)), {shards}))"
        )
        sharded_trees = self.table.repartitionById(
            shards, shard_id
        ).sortWithinPartitions("model_id", "tree_id")
        with released_shuffles(self.spark):
            trees = pinned(
                sharded_trees.mapInArrow(task.pack_trees, "packed binary").toDF("tree")
            )
        rows = (
            inputs.repartition(blocks, task.keep[0])
            .mapInArrow(task.pack_rows, "packed binary")
            .toDF("rows")
        )
        # Each null sentinel matches the other side once, so the rows reach the task first and are not sent per tree.
        joined = trees.join(
            rows.hint("shuffle_replicate_nl"),
            expr("tree IS NULL OR rows IS NULL"),
            "cross",
        )
        return joined.select(coalesce("tree", "rows").alias("packed")).mapInArrow(
            task.with_shard, schema
        )


def _iter_node_batches(
    features: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    feature_names = pa.array(["", *features])
    for batch in batches:
        for tree in parse_trees(pa.table(batch), features):
            heap_indices = tree.places()
            is_split = tree.left >= 0
            positives = np.rint(tree.value * tree.size).astype(np.int64)
            columns = {
                "model_id": np.full(len(heap_indices), tree.model_id),
                "tree_id": np.full(len(heap_indices), tree.tree_id),
                "node_no": heap_indices - 1,
                "split_feature": feature_names.take((tree.feature + 1) * is_split),
                "threshold": tree.threshold,
                "left_child": np.where(is_split, 2 * heap_indices - 1, -1),
                "right_child": np.where(is_split, 2 * heap_indices, -1),
                "n_existing": tree.size - positives,
                "n_attrited": positives,
            }
            yield pa.record_batch(columns).filter(tree.is_own)
