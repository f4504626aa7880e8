"""Heat map scales that map a value to a palette index or a marker size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, when

# The number of colours in a palette, and the area of the largest marker in square points.
PALETTE_SIZE = 256
MAX_MARKER_SIZE = 500.0


def _clip_to_unit_interval(value: Column) -> Column:
    # least() and greatest() would turn a null into one of the bounds.
    return when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)


def color_index(
    value: Column, low: float, high: float, n_colors: int = PALETTE_SIZE
) -> Column:
    """Map a value to an index in a palette spanning ``low`` to ``high``. Equal bounds give the last index."""
    if low == high:
        return when(value.isNotNull(), n_colors - 1)
    return floor(
        _clip_to_unit_interval((value - low) / (high - low)) * (n_colors - 1)
    ).cast("int")


def marker_size(
    value: Column, low: float, high: float, max_size: float = MAX_MARKER_SIZE
) -> Column:
    """Scale a value from 1% of ``max_size`` at ``low`` to 100% at ``high``. Equal bounds give ``max_size``."""
    if low == high:
        return when(value.isNotNull(), float(max_size))
    return _clip_to_unit_interval((value - low) * 0.99 / (high - low) + 0.01) * float(
        max_size
    )
