"""Exact, reproducible train/test splits and cross-validation folds.

Rows are ordered by a hash of their id, so a split depends only on the ids and the seed. With a
small number of classes, only each class's cutoff hash is computed, and input rows are never shuffled.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, shiftright, struct, when

from stayline.errors import InvalidDataError
from stayline.functions.columns import is_in_sample, seeded_hash
from stayline.plans.joins import lookup_join
from stayline.plans.ordered import RangePartitionedRows, with_row_number
from stayline.plans.selection import (
    build_value_ranges,
    group_positions_by_range,
    select_order_statistics,
)
from stayline.plans.small import collect_if_small
from stayline.plans.workspace import pinned

MAX_CLASSES = 100

_LEADING_BITS = 10


def compute_test_size(num_rows: int, test_fraction: float) -> int:
    """Return ``test_fraction`` of ``num_rows``, rounded up, using exact arithmetic (0.3 is 3/10)."""
    return math.ceil(Fraction(str(test_fraction)) * num_rows)


def apportion(total: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``total`` in proportion to ``sizes`` by largest remainder; ties go to later entries."""
    shares = [divmod(total * size, sum(sizes)) for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda i: (shares[i][1], i), reverse=True
    )
    rounded_up = by_remainder[: total - sum(quotient for quotient, _ in shares)]
    return [quotient + (i in rounded_up) for i, (quotient, _) in enumerate(shares)]


class _ClassKeyIndex:
    """Index for looking up the values of a 64-bit ``key`` by sorted position within each class."""

    def __init__(self, rows: DataFrame, label: Column, key: Column):
        # Bucket by the key's leading bits so this count doubles as the first pass of the search.
        by_bucket = rows.groupBy(
            label.alias("label"), shiftright(key, 64 - _LEADING_BITS)
        )
        stats = collect_if_small(
            by_bucket.agg(F.min(key), F.max(key), F.count("*")),
            MAX_CLASSES << _LEADING_BITS,
        )
        buckets = defaultdict(list)
        for value, _, *bucket in stats or ():
            buckets[value].append(bucket)
        if stats is None or len(buckets) > MAX_CLASSES:
            raise InvalidDataError(
                f"expected at most {MAX_CLASSES} classes; split_many_strata takes any number"
            )

        values = sorted(buckets, key=lambda value: (value is not None, value))
        self.members = [label.eqNullSafe(value) for value in values]
        self.sizes = [sum(count for _, _, count in buckets[value]) for value in values]
        self._spans = [
            build_value_ranges(f"class_{i}", buckets[value])
            for i, value in enumerate(values)
        ]
        self._keys = rows.select(
            *(
                when(mask, key).alias(f"class_{i}")
                for i, mask in enumerate(self.members)
            )
        )

    def keys_at(self, positions_by_class: Sequence[Sequence[int]]) -> list[list[int]]:
        """Return each class's keys at the given zero-based positions in ascending key order."""
        positions_by_range = {}
        for ranges, positions in zip(self._spans, positions_by_class, strict=True):
            positions_by_range |= group_positions_by_range(ranges, positions)
        keys = select_order_statistics(self._keys, positions_by_range)
        return [
            [keys[f"class_{i}", pos] for pos in positions]
            for i, positions in enumerate(positions_by_class)
        ]


def split(
    rows: DataFrame,
    id_column: str,
    test_fraction: float,
    seed: int,
    stratify_by: str | None = None,
) -> DataFrame:
    """Add ``is_test``, true for a random sample whose exact size is given by ``compute_test_size``.

    With ``stratify_by``, test rows are allocated proportionally across that column's classes.
    """
    key = seeded_hash(id_column, seed)
    classes = _ClassKeyIndex(rows, col(stratify_by) if stratify_by else lit(0), key)
    quotas = apportion(
        compute_test_size(sum(classes.sizes), test_fraction), classes.sizes
    )
    cutoffs = classes.keys_at([[quota - 1] if quota else [] for quota in quotas])
    flags = [
        when(mask, key <= cutoff[0])
        for mask, cutoff in zip(classes.members, cutoffs, strict=True)
        if cutoff
    ]
    return rows.withColumn("is_test", coalesce(*flags, lit(False)))


def assign_folds(
    rows: DataFrame, id_column: str, label: str, num_folds: int
) -> DataFrame:
    """Add ``fold`` by splitting each class by ascending integer id into near-equal folds, larger folds first."""
    key = col(id_column).cast("bigint")
    classes = _ClassKeyIndex(rows, col(label), key)

    def get_fold_boundaries(size: int) -> list[int]:
        fold_sizes = (
            size // num_folds + (fold < size % num_folds) for fold in range(num_folds)
        )
        return [start for start in itertools.accumulate(fold_sizes) if start < size]

    boundary_ids = classes.keys_at(
        [get_fold_boundaries(size) for size in classes.sizes]
    )
    folds_by_class = [
        when(
            mask,
            sum(((key >= boundary).cast("int") for boundary in boundaries), lit(0)),
        )
        for mask, boundaries in zip(classes.members, boundary_ids, strict=True)
    ]
    return rows.withColumn("fold", coalesce(*folds_by_class, lit(0)))


def split_many_strata(
    rows: DataFrame,
    id_column: str,
    strata: Sequence[str],
    test_fraction: float,
    seed: int,
) -> DataFrame:
    """Add ``stratum_quota`` and ``is_test`` for any number of strata of any size.

    Test rows are allocated by largest remainder, with ties going to the lowest stratum.
    Null is treated as a distinct stratum value.
    """
    rows = rows.withColumn("_stratum", struct(*strata))
    sizes_df = pinned(rows.groupBy("_stratum").count())
    num_rows = sizes_df.agg(F.sum("count")).first()[0] or 1
    test_size = compute_test_size(num_rows, test_fraction)
    # The product of two row counts can overflow a long.
    numerator = f"cast(count AS decimal(19, 0)) * {test_size}"
    shares_df = sizes_df.selectExpr(
        "_stratum",
        f"{numerator} div {num_rows} AS whole",
        f"bigint({numerator} % {num_rows}) AS remainder",
    )
    quotas_df = (
        RangePartitionedRows.of(shares_df, [], [desc("remainder"), "_stratum"])
        .with_totals({"turn": lit(1), "given": col("whole")})
        .selectExpr(
            "_stratum",
            f"whole + int(turn <= {test_size} - given_total) AS stratum_quota",
        )
    )
    ranked_df = with_row_number(
        rows.withColumn("_key", seeded_hash(id_column, seed)),
        ["_stratum"],
        ["_key"],
        "_draw",
    )
    return (
        lookup_join(ranked_df, quotas_df, ["_stratum"], id_column)
        .withColumn("is_test", col("_draw") <= col("stratum_quota"))
        .drop("_stratum", "_key", "_draw")
    )


def split_by_group(
    rows: DataFrame, group_column: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add ``is_test``, true for about ``test_fraction`` of the groups; assignments are stable as the table grows."""
    return rows.filter(col(group_column).isNotNull()).withColumn(
        "is_test", is_in_sample(group_column, seed, test_fraction)
    )
