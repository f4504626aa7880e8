"""Small numeric and naming helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    rint,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

# Scores are compared at this precision so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9

# Very large values are scaled down by a power of two to keep sums of squares from overflowing.
OVERFLOW_THRESHOLD = 2.0**400
OVERFLOW_SCALE = 2.0**600

_MICROS_PER_DAY = 86_400_000_000


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: int | float) -> str:
    """Format a finite number as a SQL literal without losing precision."""
    return f"({value}L)" if isinstance(value, int) else f"({float(value)!r}D)"


def constant(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a constant column of the given array or map type."""
    return from_json(lit(json.dumps(value)), data_type)


def value_at(
    values: Iterable[Any], data_type: str = "double", index_column: str = "position"
) -> Column:
    """Look up an element of ``values`` by a zero-based index column."""
    return constant(list(values), f"array<{data_type}>")[col(index_column)]


def name_at(names: Iterable[str], index_column: str = "position") -> Column:
    """Look up a name by a zero-based index column."""
    return value_at(names, "string", index_column)


def is_finite_sql(name: str) -> str:
    """Build a SQL predicate that is true for finite values, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double({quoted(name)})) < double('inf')"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinities with null, preserving the column's type."""
    return expr(f"if({is_finite_sql(name)}, {quoted(name)}, NULL) AS {quoted(name)}")


def as_double(name: str) -> Column:
    """Cast the column to double, preserving its name."""
    return expr(f"double({quoted(name)}) AS {quoted(name)}")


def to_positional_doubles(names: Iterable[str]) -> list[Column]:
    """Cast the columns to doubles named ``_x0``, ``_x1``, etc., as Arrow tasks do not support dots in names."""
    # Avoid plain aliases: Catalyst's constraint propagation expands a multi-column predicate for every alias.
    return [
        expr(f"double({quoted(name)}) + 0D AS _x{i}") for i, name in enumerate(names)
    ]


def finite_double(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return expr(
        f"if({is_finite_sql(name)}, double({quoted(name)}), NULL) AS {quoted(name)}"
    )


def all_finite(names: Iterable[str]) -> Column:
    """Return true where none of the columns is null, NaN or infinite, and false otherwise."""
    # Use a plain conjunction: Catalyst's constraint propagation expands a multi-column predicate for every alias.
    predicates = (
        f"{quoted(name)} IS NOT NULL AND {is_finite_sql(name)}" for name in names
    )
    return expr(" AND ".join(predicates) or "true")


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where none of the columns is null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true")


def round_half_even(value: Column, decimals: int | None) -> Column:
    """Round as NumPy does: scale the double, round half to even, scale back. ``decimals=None`` disables rounding.

    Spark's ``bround`` uses the decimal representation instead, and rounds 0.575 to 0.58 rather than 0.57.
    """
    if decimals is None:
        return value
    scale = 10.0**decimals
    return rint(value * scale) / scale


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def seeded_hash(id_column: str, seed: int) -> Column:
    """Return a deterministic, uniformly distributed 64-bit hash of the id; distinct integer ids never collide."""
    return xxhash64(lit(seed).cast("long"), id_column)


def is_in_sample(id_column: str, seed: int, fraction: float) -> Column:
    """Return true for approximately ``fraction`` of all ids, based only on the id and the seed."""
    return shiftrightunsigned(seeded_hash(id_column, seed), 11) < int(fraction * 2**53)


def to_utc_date(timestamp_column: str) -> Column:
    """Convert a timestamp column to its UTC date, regardless of the session time zone."""
    micros = f"unix_micros({quoted(timestamp_column)})"
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"
    )
