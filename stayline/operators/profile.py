"""DataFrame profiling: preview, missing values, numeric summaries and category counts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType

from stayline.functions.columns import (
    OVERFLOW_THRESHOLD,
    OVERFLOW_SCALE,
    finite_or_null,
    finite_double,
    name_at,
    quoted,
)
from stayline.plans.joins import lookup_join
from stayline.plans.ordered import RangePartitionedRows
from stayline.plans.selection import ValueRange, select_order_statistics
from stayline.plans.small import create_local_df
from stayline.plans.workspace import pinned

QUARTILES = (0.25, 0.5, 0.75)


def _float_columns(df: DataFrame) -> set[str]:
    return {
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> tuple[str, ...]:
    """Return the numeric column names not in ``exclude``, for inferring measures from the schema."""
    numeric_names = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return tuple(name for name in numeric_names if name not in exclude)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns({name: finite_or_null(name) for name in _float_columns(df)})


def head(df: DataFrame, id_column: str, n_rows: int = 5) -> DataFrame:
    """Return the ``n_rows`` rows with the lowest ids."""
    return nullify_non_finite(df.orderBy(id_column).limit(n_rows))


def null_counts(df: DataFrame) -> DataFrame:
    """Count null or NaN values per column, alongside the total row and column counts."""
    float_columns = _float_columns(df)
    value_exprs = [
        f"nanvl({quoted(name)}, NULL)" if name in float_columns else quoted(name)
        for name in df.columns
    ]
    missing_sql = ", ".join(f"count(*) - count({value})" for value in value_exprs)
    return (
        df.agg(
            expr(f"array({missing_sql})").alias("missing"), count("*").alias("n_rows")
        )
        .select(posexplode("missing").alias("position", "n_missing"), "n_rows")
        .select(name_at(df.columns).alias("column_name"), "n_missing", "n_rows")
        .withColumn("n_columns", lit(len(df.columns)))
    )


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot measures into (``position``, ``value``) rows, with non-finite values set to null."""
    values = array(*map(finite_double, measures)).cast("array<double>")
    return df.select(*keep, posexplode(values).alias("position", "value"))


def unpivot_categories(
    df: DataFrame, categories: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into (``position``, ``category_value``) rows."""
    values = array(*(col(quoted(name)).cast("string") for name in categories)).cast(
        "array<string>"
    )
    return df.select(*keep, posexplode(values).alias("position", "category_value"))


@dataclass(frozen=True)
class MeasureSummary:
    """Summary statistics of a measure's finite values. If there are none, every statistic except ``n`` is None."""

    name: str
    n: int
    mean: float | None
    std: float | None
    low: float | None
    high: float | None
    quantiles: tuple[float | None, ...] = ()


def summarise(
    df: DataFrame, measures: Sequence[str], probabilities: Sequence[float] = ()
) -> list[MeasureSummary]:
    """Compute moments, min and max in one pass, then exact, linearly interpolated quantiles at ``probabilities``."""
    if not measures:
        return []
    values_df = df.select(*map(finite_double, measures))
    moments = (
        unpivot_measures(df, measures)
        .filter("value IS NOT NULL")
        .groupBy("position")
        .agg(
            count("*"),
            avg("value"),
            stddev_samp("value"),
            F.min("value"),
            F.max("value"),
        )
        .collect()
    )
    stats_by_measure = {measures[position]: stats for position, *stats in moments}
    for name, stats in stats_by_measure.items():
        if max(-stats[-2], stats[-1]) > OVERFLOW_THRESHOLD:
            scaled = col(quoted(name)) / OVERFLOW_SCALE
            stats[1:3] = values_df.agg(
                avg(scaled) * OVERFLOW_SCALE, stddev_samp(scaled) * OVERFLOW_SCALE
            ).first()
    target_ranks = {
        ValueRange(name, n, low, high): {
            round_fn(p * (n - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        }
        for name, (n, _, _, low, high) in stats_by_measure.items()
    }
    order_stats = select_order_statistics(values_df, target_ranks)

    def interpolate_quantile(name: str, position: float) -> float:
        lower = order_stats[name, math.floor(position)]
        upper = order_stats[name, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    def build_summary(name: str) -> MeasureSummary:
        if name not in stats_by_measure:
            return MeasureSummary(
                name, 0, None, None, None, None, (None,) * len(probabilities)
            )
        n, mean, std, low, high = stats_by_measure[name]
        quantiles = tuple(
            interpolate_quantile(name, p * (n - 1)) for p in probabilities
        )
        return MeasureSummary(
            name, n, mean, 0.0 if n > 1 and low == high else std, low, high, quantiles
        )

    return [build_summary(name) for name in measures]


def numeric_summary(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each measure."""
    summaries = summarise(df, measures, QUARTILES)
    return create_local_df(
        df.sparkSession,
        [
            (
                stats.name,
                stats.n,
                stats.mean,
                stats.std,
                stats.low,
                *stats.quantiles,
                stats.high,
            )
            for stats in summaries
        ],
        "feature string, n bigint, mean double, std double, min_value double, "
        "p25 double, p50 double, p75 double, max_value double",
    )


def approximate_summary(
    df: DataFrame, measures: Sequence[str], group_by: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute the count, min, max and approximate quartiles per measure and group in a single pass.

    A quartile's rank is off by at most ``rank_error`` times the count.
    """
    quartiles = percentile_approx("value", list(QUARTILES), math.ceil(2 / rank_error))
    return (
        unpivot_measures(df, measures, [group_by])
        .filter("value IS NOT NULL")
        .groupBy("position", group_by)
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            quartiles.alias("quartiles"),
            F.max("value").alias("max_value"),
        )
        .select(
            name_at(measures).alias("feature"),
            group_by,
            "n",
            "min_value",
            *(
                col("quartiles")[i].alias(f"p{p * 100:.0f}")
                for i, p in enumerate(QUARTILES)
            ),
            "max_value",
        )
    )


def category_counts(
    df: DataFrame, categories: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per category (``feature``), non-null value and ``group_by`` columns in one scan."""
    return (
        unpivot_categories(df, categories, group_by)
        .filter("category_value IS NOT NULL")
        .groupBy("position", "category_value", *group_by)
        .agg(count("*").alias("n"))
        .select(name_at(categories).alias("feature"), "category_value", *group_by, "n")
    )


def category_shares(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute each value's count, share of the category's non-null rows and frequency rank."""
    ordered_counts = RangePartitionedRows.of(
        category_counts(df, categories), ["feature"], [desc("n"), "category_value"]
    )
    return ordered_counts.with_totals({"rank": lit(1), "rows": col("n")}).selectExpr(
        "feature",
        "category_value",
        "n",
        "n / rows_total AS share",
        "int(rank) AS frequency_rank",
    )


def category_by_outcome(
    df: DataFrame, categories: Sequence[str], outcome: str
) -> DataFrame:
    """Cross-tabulate each category's values against its observed outcomes, filling missing combinations with zero."""
    counts = pinned(
        category_counts(df.filter(col(outcome).isNotNull()), categories, [outcome])
    )
    values = counts.select("feature", "category_value").distinct()
    outcomes = counts.select("feature", outcome).distinct()
    join_keys = ["feature", "category_value", outcome]
    return (
        lookup_join(values, outcomes, ["feature"], "category_value", "inner")
        .join(counts, join_keys, "left")
        .fillna(0, ["n"])
        .withColumn(
            "share",
            col("n") / F.sum("n").over(Window.partitionBy("feature", "category_value")),
        )
    )
