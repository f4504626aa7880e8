"""Find all pairs of 64-bit fingerprints within a Hamming distance, using the generalized pigeonhole principle.

The bits are split into ``m`` partitions, with thresholds of at least -1 that sum to
``max_distance - m + 1``. Any two fingerprints within ``max_distance`` are then within the threshold on
at least one partition (Qin et al., "GPH: similarity search in Hamming space", 2018).

Correlated bits are grouped to confine their skew to a few partitions. Each fingerprint is then assigned
its lowest-cost thresholds, so it avoids partitions in which its value is frequent. If its value is
frequent in every partition, it probes its entire Hamming ball instead, which bounds its cost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from stayline.llm import arrays
from stayline.llm.documents import make_batch_builder

FINGERPRINT_BITS = 64
# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 20.0

# Hash bins in each bit partition's histogram. A fixed count bounds the broadcast size.
_HISTOGRAM_BINS = 2**18
_MAX_PARTITION_PROBES = 2**10
_MAX_BALL_PROBES = 2**16
_PROBES_PER_BATCH = 2**18
_FINGERPRINTS_PER_TASK = 1_000_000
_PROBES_SCHEMA = "part int, value long, high long, probe long"


@dataclass(frozen=True)
class BitPartition:
    """A subset of the 64 bit positions."""

    bits: tuple[int, ...]

    @property
    def mask(self) -> np.uint64:
        return np.uint64(sum(1 << bit for bit in self.bits))

    def flips(self, n_flips: int) -> np.ndarray:
        """Return every XOR mask that flips exactly ``n_flips`` of the partition's bits."""
        return np.array(
            [
                sum(1 << bit for bit in subset)
                for subset in combinations(self.bits, n_flips)
            ],
            np.uint64,
        )


def find_pairs_within_distance(
    fingerprints_df: DataFrame, max_distance: int, probe_cost: float = PROBE_COST
) -> DataFrame:
    """Return all node pairs ``high > low`` whose fingerprints differ in at most ``max_distance`` bits.

    A pair may appear more than once. ``fingerprints_df`` has the long columns ``node`` and ``fingerprint``,
    is scanned several times, and should contain distinct fingerprints. ``probe_cost`` only tunes the plan
    and never changes which pairs are found.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("distance must lie between 0 and 15 bits")
    n_rows = fingerprints_df.count()
    sc = fingerprints_df.sparkSession.sparkContext
    fingerprints_df = fingerprints_df.coalesce(
        max(sc.defaultParallelism, n_rows // _FINGERPRINTS_PER_TASK)
    )
    cooccurrences = _aggregate_counts(
        fingerprints_df, _count_bit_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    partitions = group_correlated_bits(
        cooccurrences, n_rows, _choose_partition_count(n_rows, max_distance, probe_cost)
    )
    bucket_sizes = sc.broadcast(
        _estimate_bucket_sizes(fingerprints_df, partitions, n_rows)
    )
    all_bits = BitPartition(tuple(range(FINGERPRINT_BITS)))
    build_batch = make_batch_builder(_PROBES_SCHEMA)

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            values = _fingerprints_as_uint64(batch)
            thresholds, cost = allocate_thresholds(
                _estimate_costs(
                    values, partitions, bucket_sizes.value, max_distance, probe_cost
                )
            )
            ball_size = _hamming_ball_size(FINGERPRINT_BITS, max_distance)
            use_full_ball = (cost > ball_size * probe_cost) & (
                ball_size <= _MAX_BALL_PROBES
            )
            thresholds = np.vstack(
                [
                    np.where(use_full_ball, -1, thresholds),
                    np.where(use_full_ball, max_distance, -1),
                ]
            )
            for partition_index, (partition, partition_thresholds) in enumerate(
                zip([*partitions, all_bits], thresholds, strict=True)
            ):
                for n_flips in range(partition_thresholds.max(initial=-1) + 1):
                    active_rows = np.flatnonzero(partition_thresholds >= n_flips)
                    for rows, keys in _iter_neighbour_batches(
                        values, active_rows, partition, n_flips
                    ):
                        rows = np.repeat(rows, keys.shape[1])
                        keys = keys.ravel().view(np.int64)
                        probes = values[rows].view(np.int64)
                        yield build_batch(
                            [
                                np.full(len(rows), partition_index),
                                keys,
                                nodes[rows],
                                probes,
                            ]
                        )

    join_keys = [
        col("fingerprint").bitwiseAND(int(partition.mask.view(np.int64)))
        for partition in (*partitions, all_bits)
    ]
    index_df = fingerprints_df.select(
        posexplode(array(*join_keys)).alias("part", "value"), "node", "fingerprint"
    )
    return (
        fingerprints_df.mapInArrow(generate_probes, _PROBES_SCHEMA)
        .join(index_df.hint("merge"), ["part", "value"])
        .filter(f"high > node AND bit_count(probe ^ fingerprint) <= {max_distance}")
        .select("high", col("node").alias("low"))
    )


def group_correlated_bits(
    cooccurrences: np.ndarray, n_rows: int, n_partitions: int
) -> list[BitPartition]:
    """Greedily group correlated bits into ``n_partitions`` partitions of near-equal width, given co-occurrence counts."""
    frequencies = cooccurrences / max(n_rows, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    correlation = np.abs(covariance) / np.maximum(std_products, 1e-12)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for n_remaining in range(n_partitions, 0, -1):
        width = math.ceil(len(unassigned) / n_remaining)
        bits = []
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, bits or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(BitPartition(tuple(sorted(bits))))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds ``[partition, query]`` and their cost, using dynamic programming.

    ``costs[partition, threshold + 1, query]`` covers thresholds from -1 to the maximum distance. For each
    query, the values of ``threshold + 1`` sum to a budget of the maximum distance plus one.
    """
    n_partitions, n_levels, n_queries = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        candidate_costs = np.full((n_levels, n_levels, n_queries), np.inf)
        for allocation in range(n_levels):
            candidate_costs[allocation, allocation:] = (
                min_costs[: n_levels - allocation] + partition_costs[allocation]
            )
        min_costs = candidate_costs.min(axis=0)
        choices.append(candidate_costs.argmin(axis=0))
    allocation = np.empty((n_partitions, n_queries), np.int64)
    remaining = np.full(n_queries, n_levels - 1)
    for partition in range(n_partitions - 1, 0, -1):
        allocation[partition] = choices[partition - 1][remaining, np.arange(n_queries)]
        remaining = remaining - allocation[partition]
    allocation[0] = remaining
    return allocation - 1, min_costs[-1]


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, n_flips) for n_flips in range(radius + 1))


def _choose_partition_count(n_rows: int, max_distance: int, probe_cost: float) -> int:
    """Choose the lowest-cost bit partition count for uniform data. Larger tables get fewer, wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        ball_sizes = [
            _hamming_ball_size(
                math.ceil(FINGERPRINT_BITS / n_partitions),
                (max_distance + 1 + i) // n_partitions - 1,
            )
            for i in range(n_partitions)
        ]
        cost_per_probe = probe_cost + n_rows / 2 ** (FINGERPRINT_BITS // n_partitions)
        return (
            sum(ball_sizes) * cost_per_probe
            if max(ball_sizes) <= _MAX_PARTITION_PROBES
            else math.inf
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def _estimate_bucket_sizes(
    fingerprints_df: DataFrame, partitions: Sequence[BitPartition], n_rows: int
) -> np.ndarray:
    """Estimate, for each bit partition and hash bin, how many fingerprints share a single value in that bin."""

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(
                    _hash_to_bin(values & partition.mask), minlength=_HISTOGRAM_BINS
                )
                for partition in partitions
            ]
        )

    counts = _aggregate_counts(
        fingerprints_df, compute_histograms, len(partitions) * _HISTOGRAM_BINS
    ).reshape(-1, _HISTOGRAM_BINS)
    # Subtract the median: each bin's baseline count comes from hash collisions, not from the probed value.
    excess = np.maximum(counts - np.median(counts, axis=1, keepdims=True), 0)
    return (
        excess + [[n_rows / 2 ** len(partition.bits)] for partition in partitions]
    ).astype(np.float32)


def _estimate_costs(
    values: np.ndarray,
    partitions: Sequence[BitPartition],
    bucket_sizes: np.ndarray,
    max_distance: int,
    probe_cost: float,
) -> np.ndarray:
    """Build the cost array for ``allocate_thresholds``: estimated candidate count plus probe cost."""
    costs = np.full((len(partitions), max_distance + 2, len(values)), np.inf)
    costs[:, 0] = 0
    for partition_costs, partition, sizes in zip(
        costs, partitions, bucket_sizes, strict=True
    ):
        for n_flips in range(max_distance + 1):
            if (
                _hamming_ball_size(len(partition.bits), n_flips)
                <= _MAX_PARTITION_PROBES
            ):
                for rows, keys in _iter_neighbour_batches(
                    values, np.arange(len(values)), partition, n_flips
                ):
                    partition_costs[n_flips + 1, rows] = partition_costs[
                        n_flips, rows
                    ] + (sizes[_hash_to_bin(keys)] + probe_cost).sum(axis=1)
    return costs


def _iter_neighbour_batches(
    values: np.ndarray, rows: np.ndarray, partition: BitPartition, n_flips: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-bounded batches of ``rows`` with all keys exactly ``n_flips`` bits from each row's masked value."""
    flip_masks = partition.flips(n_flips)
    for batch_rows in np.array_split(
        rows, len(rows) * len(flip_masks) // _PROBES_PER_BATCH + 1
    ):
        yield batch_rows, (values[batch_rows, None] & partition.mask) ^ flip_masks


def _hash_to_bin(values: np.ndarray) -> np.ndarray:
    return (arrays.mix64(values) & (_HISTOGRAM_BINS - 1)).view(np.int64)


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    bits = (
        (values[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64)) & 1
    ).astype(np.float64)
    return (bits.T @ bits).astype(np.int64).ravel()


def _aggregate_counts(
    fingerprints_df: DataFrame,
    count_func: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``count_func`` to each batch of fingerprints and sum the resulting vectors of length ``size``."""
    build_batch = make_batch_builder("cell long, amount long")

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_func(_fingerprints_as_uint64(batch)) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield build_batch([np.flatnonzero(counts), counts[counts != 0]])

    partial_counts_df = fingerprints_df.select("fingerprint").mapInArrow(
        compute_partial_counts, "cell long, amount long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    counts = np.zeros(size, np.int64)
    counts[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return counts
