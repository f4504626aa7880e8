"""Heatmap plot data: the position, colour and marker size of each cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_element_at

from stayline.functions.columns import constant, round_half_even
from stayline.functions.scales import (
    MAX_MARKER_SIZE,
    PALETTE_SIZE,
    color_index,
    marker_size,
)
from stayline.plans.joins import lookup_join
from stayline.plans.ordered import with_row_number
from stayline.plans.workspace import pinned


def heatmap(
    cells: DataFrame,
    color: Column,
    size: Column,
    *,
    color_range: Sequence[float] | None = None,
    size_range: Sequence[float] | None = None,
    x_order: Sequence[str] | None = None,
    y_order: Sequence[str] | None = None,
    colors: int = PALETTE_SIZE,
    largest_marker: float = MAX_MARKER_SIZE,
) -> DataFrame:
    """Add ``x_pos``, ``y_pos``, ``color_index`` and ``marker_size`` to cells with the columns ``x`` and ``y``.

    Scale ranges default to the data's min and max, and axes default to sorted order.
    Values missing from an explicit axis order get a null position.
    """
    if not (color_range and size_range and x_order and y_order):
        cells = pinned(cells)
    if not (color_range and size_range):
        bounds = cells.agg(F.min(color), F.max(color), F.min(size), F.max(size)).first()
        color_range = color_range or bounds[:2]
        size_range = size_range or bounds[2:]
    return _with_positions(cells, {"x": x_order, "y": y_order}).select(
        *cells.columns,
        "x_pos",
        "y_pos",
        color_index(color, *color_range, colors).alias("color_index"),
        marker_size(size, *size_range, largest_marker).alias("marker_size"),
    )


def _with_positions(
    cells: DataFrame, axis_orders: dict[str, Sequence[str] | None]
) -> DataFrame:
    for axis, order in axis_orders.items():
        if order:
            positions = constant(
                {tick: i for i, tick in enumerate(order)}, "map<string, int>"
            )
            cells = cells.withColumn(
                f"{axis}_pos", try_element_at(positions, col(axis))
            )

    if sorted_axes := [axis for axis, order in axis_orders.items() if not order]:
        ticks = cells.unpivot([], sorted_axes, "axis", "tick").distinct()
        ranked_ticks = pinned(with_row_number(ticks, ["axis"], ["tick"], "place"))
        for axis in sorted_axes:
            lookup_df = ranked_ticks.filter(col("axis") == axis).selectExpr(
                f"tick AS {axis}", f"int(place - 1) AS {axis}_pos"
            )
            cells = lookup_join(
                cells, lookup_df, [axis], spread_by="y" if axis == "x" else "x"
            )
    return cells


def correlation_plot(correlations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build heatmap cells ordered by ``columns`` (first at the top), coloured by ``r`` and sized by ``|r|``."""
    return heatmap(
        correlations.select("x", "y", "r"),
        # Round so that a perfect correlation maps to the last colour despite floating-point error.
        round_half_even(col("r"), 12),
        F.abs("r"),
        color_range=(-1.0, 1.0),
        size_range=(0.0, 1.0),
        x_order=columns,
        y_order=columns[::-1],
    )


def rate_heatmap(labelled_df: DataFrame, x: str, y: str, label: str) -> DataFrame:
    """Build a heatmap of two categories' observed value pairs, coloured by mean label and sized by row count."""
    cells = (
        labelled_df.select(col(x).alias("x"), col(y).alias("y"), label)
        .dropna(subset=["x", "y"])
        .groupBy("x", "y")
        .agg(count("*").alias("n"), avg(label).alias("rate"))
    )
    return heatmap(cells, col("rate"), col("n"))
