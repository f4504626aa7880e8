"""Exact order statistics without sorting or shuffling the table.

Each pass counts the values in a few thousand buckets and keeps only those containing a requested
position, so a trillion values take about four passes. Used to compute exact quartiles, cutoffs
for exact random splits and cross-validation fold boundaries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.columns import to_sql_literal, quoted

DEFAULT_NUM_BUCKETS = 2048

Number = int | float


@dataclass(frozen=True)
class ValueRange:
    """A column's range ``[low, high]``, containing ``count`` values and preceded by ``below`` smaller values."""

    column: str
    count: int
    low: Number
    high: Number
    below: int = 0

    def holds(self, position: int) -> bool:
        return self.below <= position < self.below + self.count


def build_value_ranges(
    column: str, buckets: Iterable[Sequence[Number]], offset: int = 0
) -> list[ValueRange]:
    """Build sorted ranges from disjoint ``(low, high, count)`` buckets preceded by ``offset`` smaller values."""
    ranges = []
    for low, high, count in sorted(buckets):
        ranges.append(ValueRange(column, count, low, high, offset))
        offset += count
    return ranges


def group_positions_by_range(
    ranges: Iterable[ValueRange], positions: Sequence[int]
) -> dict[ValueRange, list[int]]:
    """Map each range to the positions it contains, omitting ranges that contain none."""
    return {
        value_range: matches
        for value_range in ranges
        if (matches := [pos for pos in positions if value_range.holds(pos)])
    }


def select_order_statistics(
    df: DataFrame,
    positions_by_range: Mapping[ValueRange, Iterable[int]],
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> dict[tuple[str, int], Number]:
    """Return the values at zero-based positions of sorted columns, keyed by ``(column, position)``.

    ``positions_by_range`` groups the positions by a range known to contain them, such as the
    column's full range. The columns must be all longs or all finite doubles; nulls are skipped.
    """
    results = {}
    while True:
        pending = {}
        for value_range, positions in positions_by_range.items():
            for position in positions:
                if value_range.low == value_range.high or position == value_range.below:
                    results[value_range.column, position] = value_range.low
                elif position == value_range.below + value_range.count - 1:
                    results[value_range.column, position] = value_range.high
                else:
                    pending.setdefault(value_range, []).append(position)
        if not pending:
            return results
        positions_by_range = {}
        for value_range, subranges in _split_ranges(
            df, list(pending), num_buckets
        ).items():
            positions_by_range |= group_positions_by_range(
                subranges, pending[value_range]
            )


def _split_ranges(
    df: DataFrame, ranges: list[ValueRange], num_buckets: int
) -> dict[ValueRange, list[ValueRange]]:
    """Split each range into non-empty buckets in one pass, collecting about ``num_buckets`` rows per range."""
    cases = defaultdict(list)
    for index, value_range in enumerate(ranges):
        column = quoted(value_range.column)
        cases[value_range.column].append(
            f"WHEN {column} BETWEEN {to_sql_literal(value_range.low)} AND {to_sql_literal(value_range.high)} "
            f"THEN named_struct('span', {index}, 'cell', {_bucket_index_sql(value_range, num_buckets)}, 'value', {column})"
        )
    # A column's ranges never overlap, so each value matches at most one WHEN clause.
    case_sql = ", ".join(f"CASE {' '.join(whens)} END" for whens in cases.values())
    stats_df = (
        df.selectExpr(f"inline(array({case_sql}))")
        .filter("span IS NOT NULL")
        .groupBy("span", "cell")
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .drop("cell")
    )
    buckets_by_range = defaultdict(list)
    for index, *bucket in zip(*stats_df.toArrow().to_pydict().values(), strict=True):
        buckets_by_range[ranges[index]].append(bucket)
    return {
        parent: build_value_ranges(parent.column, buckets, parent.below)
        for parent, buckets in buckets_by_range.items()
    }


def _bucket_index_sql(value_range: ValueRange, num_buckets: int) -> str:
    """Build SQL for a monotonically non-decreasing bucket index that separates ``low`` from ``high``."""
    column = quoted(value_range.column)
    # Halve before subtracting so the width cannot overflow, even across the full range of a double.
    half_low = value_range.low / 2
    half_width = value_range.high / 2 - value_range.low / 2
    if value_range.count <= num_buckets or half_width == 0:
        return column
    return f"floor(({column} / 2 - {to_sql_literal(half_low)}) / {to_sql_literal(half_width)} * {num_buckets})"
