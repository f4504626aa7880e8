"""Distributed connected components for graphs of any size.

Each iteration contracts the edges within each partition, then applies the large-star and small-star
steps of Kiveris et al., "Connected components in MapReduce and beyond" (2014). Each step is an
aggregation and a join, so no task has to hold all neighbours of a node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from stayline.llm.documents import make_batch_builder
from stayline.plans.workspace import pinned

EDGES_PER_TASK = 1_000_000
_EDGES_SCHEMA = "high long, low long"


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node) for each node connected to a smaller one.

    ``edges_df`` must have two non-null long columns, ``high`` and ``low``, with ``high > low``.
    """
    while True:
        edges_df = pinned(edges_df)
        n_partitions = edges_df.count() // edges_per_task + 1
        edges_df = pinned(
            _contract_edges(edges_df.coalesce(n_partitions), edges_per_task)
        )
        if _is_star_forest(edges_df):
            return edges_df.toDF("node", "component")
        edges_df = _small_star(pinned(_large_star(edges_df)))


def _contract_edges(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    """Replace each size-bounded chunk of edges with star graphs that preserve its connectivity."""
    build_batch = make_batch_builder(_EDGES_SCHEMA)

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.column_stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
            )
            if sum(map(len, buffer)) >= edges_per_task:
                yield build_batch(_build_star_edges(np.concatenate(buffer)))
                buffer = []
        if buffer:
            yield build_batch(_build_star_edges(np.concatenate(buffer)))

    return edges_df.mapInArrow(contract_partition, _EDGES_SCHEMA)


def _build_star_edges(edges: np.ndarray) -> list[np.ndarray]:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_leaf = nodes[parent] != nodes
    return [nodes[is_leaf], nodes[parent][is_leaf]]


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.select("high", "low")
        .union(edges_df.select("low", "high"))
        .toDF("node", "neighbour")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return degrees_df.filter("least < node AND degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = pinned(
        edges_df.groupBy("high").agg(F.min("low")).toDF("low", "least")
    )
    return (
        edges_df.join(min_neighbour_df, "low", "left")
        .select("high", coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbour_df = pinned(edges_df.groupBy("high").agg(F.min("low").alias("least")))
    rewired_df = (
        edges_df.join(min_neighbour_df, "high")
        .filter("low > least")
        .select("low", "least")
    )
    return min_neighbour_df.union(rewired_df).toDF("high", "low").distinct()
