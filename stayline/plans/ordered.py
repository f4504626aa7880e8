"""Ranks and running totals over groups of any size.

A standard window processes each group in a single task. Here the rows are range-partitioned, so
a large group spans many partitions. Windows run within each partition, and a small table of
per-partition sums propagates the totals across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from stayline.plans.workspace import pinned


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows range-partitioned by group and sort order.

    ``_slice`` is the partition id, and ``_position`` increases in sort order within each partition.
    """

    rows: DataFrame
    groups: tuple[str, ...]
    slices: int

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> RangePartitionedRows:
        """Range-partition ``df``. ``order_by`` must be unique within a group; null forms its own group."""
        sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
            *group_by, *order_by
        )
        # Range boundaries are sampled, so checkpoint to keep the partitions stable across reads.
        partitioned_df = pinned(
            sorted_df.withColumns(
                {
                    "_slice": spark_partition_id(),
                    "_position": monotonically_increasing_id(),
                }
            )
        )
        return cls(
            partitioned_df,
            tuple(group_by),
            max(1, partitioned_df.rdd.getNumPartitions()),
        )

    def with_neighbours(self, name: str, value: Column) -> RangePartitionedRows:
        """Add ``is_first`` and ``<name>``, the lead of ``value`` within the group. ``value`` must be non-null."""
        local_window = self._inside()
        group_window = self._across()
        df = self._by_slice().withColumns(
            {
                name: lead(value).over(local_window),
                "is_first": row_number().over(local_window) == 1,
            }
        )
        if self.slices == 1:
            return replace(self, rows=df)

        boundary_cols = {
            "_beyond": lead("_first").over(group_window),
            "_continues": row_number().over(group_window) > 1,
        }
        boundary_df = (
            self.rows.groupBy(*self.groups, "_slice")
            .agg(min_by(value, "_position").alias("_first"))
            .withColumns(boundary_cols)
            .filter("_continues OR _beyond IS NOT NULL")
        )
        merged_cols = {
            name: coalesce(name, "_beyond"),
            "is_first": expr("is_first AND _continues IS NOT TRUE"),
        }
        return replace(
            self,
            rows=self._with_seams(df, boundary_df, list(boundary_cols))
            .withColumns(merged_cols)
            .drop(*boundary_cols),
        )

    def with_totals(self, amounts: Mapping[str, Column]) -> DataFrame:
        """Add each amount's inclusive running total as ``<name>`` and its group total as ``<name>_total``."""
        running_window = self._inside().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_window = self._inside().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding_window = self._across().rowsBetween(Window.unboundedPreceding, -1)
        group_window = self._across().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        local_cols = {}
        boundary_cols = {}
        merged_cols = {}
        for name, amount in amounts.items():
            offset = f"_{name}_before"
            total = f"_{name}_total"
            local_cols |= {
                name: F.sum(amount).over(running_window),
                f"{name}_total": F.sum(amount).over(local_window),
            }
            boundary_cols |= {
                offset: F.sum(name).over(preceding_window),
                total: F.sum(name).over(group_window),
            }
            merged_cols |= {
                name: col(name) + coalesce(offset, lit(0)),
                f"{name}_total": coalesce(total, f"{name}_total"),
            }
        df = self._by_slice().withColumns(local_cols)
        if self.slices == 1:
            return df.drop("_slice", "_position")

        boundary_df = (
            self.rows.groupBy(*self.groups, "_slice")
            .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
            .withColumns(boundary_cols | {"_slices": count("*").over(group_window)})
            .filter("_slices > 1")
        )
        return (
            self._with_seams(df, boundary_df, list(boundary_cols))
            .withColumns(merged_cols)
            .drop("_slice", "_position", *boundary_cols)
        )

    def _by_slice(self) -> DataFrame:
        """Return the rows with one task per ``_slice``; hash partitioning could put large ones in the same task."""
        return (
            self.rows.repartitionById(self.slices, "_slice")
            if self.slices > 1
            else self.rows
        )

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.groups, "_slice").orderBy("_position")

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy("_slice")

    def _with_seams(
        self, df: DataFrame, boundary_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        # Joins treat nulls inside a struct as equal, so a struct makes the join key null-safe.
        join_key = struct(*self.groups, "_slice").alias("_place")
        # Only a partition's first and last groups can cross a boundary, so at most two rows per partition are broadcast.
        return (
            df.select("*", join_key)
            .join(broadcast(boundary_df.select(join_key, *columns)), "_place", "left")
            .drop("_place")
        )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, without forcing each group into a single task."""
    return (
        RangePartitionedRows.of(df, group_by, order_by)
        .with_totals({name: lit(1)})
        .drop(f"{name}_total")
    )
