"""Profiling of arbitrary CSV files: counts for every column, plus statistics and correlations for numeric ones.

The number of files is unbounded and their sizes may be heavily skewed, so moments use partial aggregation
and quartiles use cumulative counts over range-partitioned values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
)

from stayline.functions.columns import OVERFLOW_THRESHOLD, OVERFLOW_SCALE
from stayline.operators.profile import QUARTILES
from stayline.plans.joins import lookup_join
from stayline.plans.ordered import RangePartitionedRows
from stayline.plans.workspace import pinned
from stayline.sources.inference import accepted_lines, file_schemas

_COLUMN_KEYS = ["file_name", "column_no"]


def profile_files(lines: DataFrame) -> DataFrame:
    """Profile the files that have accepted lines, returning one row per file, column and ``statistic``.

    Every column has ``rows`` and ``missing``. Numeric columns also have ``count``, ``mean``, ``std``, ``min``, exact
    quartiles, ``max``, and Pearson's ``r`` with each numeric ``other_column_no`` (-1 for all other statistics).
    """
    schemas = pinned(file_schemas(lines))
    # NaN is a sentinel for non-null strings, so one array can distinguish nulls, strings and numbers.
    values = expr(
        "zip_with(cells, types, (text, type) -> if(type = 'string' AND text IS NOT NULL, 'NaN', text))"
    )
    values = values.cast("array<double>").alias("values")
    parsed_df = pinned(
        accepted_lines(lines, schemas).select("line_id", "file_name", values)
    )
    cells = parsed_df.select(
        "file_name", posexplode("values").alias("column_no", "value")
    )
    column_stats = pinned(
        cells.groupBy(_COLUMN_KEYS).agg(
            count("*").alias("rows"),
            count("value").alias("count"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            when(F.max(F.abs("value")) > OVERFLOW_THRESHOLD, OVERFLOW_SCALE)
            .otherwise(1.0)
            .alias("unit"),
        )
    )
    numeric_stats = column_stats.filter("NOT isnan(max)")
    pair_stats = pinned(_pairwise_moments(parsed_df, numeric_stats))
    summary_df = numeric_stats.join(
        pair_stats.filter("column_no = other_column_no"), _COLUMN_KEYS
    ).join(
        _quartiles(cells.filter("value IS NOT NULL AND NOT isnan(value)")),
        _COLUMN_KEYS,
        "left",
    )
    summary_exprs = {
        name: col(name)
        for name in ("count", "min", *map(_quartile_name, QUARTILES), "max")
    }
    summary_exprs |= {
        "mean": expr("mean * unit"),
        "std": expr("if(count > 1 AND min = max, 0, std * unit)"),
    }
    statistics = (
        _unpivot_statistics(
            column_stats, {"rows": col("rows"), "missing": expr("rows - count")}
        )
        .union(_unpivot_statistics(summary_df, summary_exprs))
        .union(pair_stats.select(*_COLUMN_KEYS, lit("r"), "other_column_no", "r"))
    )
    column_names = schemas.select(
        "file_name", posexplode("names").alias("column_no", "column_name")
    )
    return column_names.join(statistics, _COLUMN_KEYS)


def _pairwise_moments(parsed_df: DataFrame, numeric_stats: DataFrame) -> DataFrame:
    """Compute ``r`` and the first column's scaled moments per file and numeric column pair, where both are non-null."""
    file_columns = numeric_stats.groupBy("file_name").agg(
        collect_list(struct("column_no", "unit")).alias("numeric")
    )
    x, y = (f"values[{side}.column_no] / {side}.unit" for side in ("one", "other"))
    r = "greatest(-1, least(1, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))))"
    return (
        lookup_join(parsed_df, file_columns, ["file_name"], "line_id", "inner")
        .select("file_name", "values", "numeric", explode("numeric").alias("one"))
        .select("file_name", "values", "one", explode("numeric").alias("other"))
        .selectExpr(
            "file_name",
            "one.column_no",
            "other.column_no AS other_column_no",
            f"nvl2({y}, {x}, NULL) AS x",
            f"nvl2({x}, {y}, NULL) AS y",
        )
        .groupBy(*_COLUMN_KEYS, "other_column_no")
        .agg(
            avg("x").alias("mean"),
            stddev_samp("x").alias("std"),
            expr(f"if(min(x) < max(x) AND min(y) < max(y), {r}, NULL) AS r"),
        )
    )


def _quartiles(values_df: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated quartiles for each column."""
    counts = values_df.groupBy(*_COLUMN_KEYS, "value").agg(count("*").alias("n"))
    cumulative_counts = RangePartitionedRows.of(
        counts, _COLUMN_KEYS, ["value"]
    ).with_totals({"rows": col("n")})

    def interpolate_quartile(share: float) -> Column:
        position = share * (col("rows_total") - 1)
        lower, upper = (
            F.min(when(col("rows") > round_fn(position), col("value")))
            for round_fn in (floor, ceil)
        )
        return (lower + (upper - lower) * F.max(position % 1)).alias(
            _quartile_name(share)
        )

    return cumulative_counts.groupBy(_COLUMN_KEYS).agg(
        *map(interpolate_quartile, QUARTILES)
    )


def _quartile_name(share: float) -> str:
    return f"{share:.0%}"


def _unpivot_statistics(df: DataFrame, statistics: Mapping[str, Column]) -> DataFrame:
    structs = [
        struct(lit(name), lit(-1), value.cast("double").alias("value"))
        for name, value in statistics.items()
    ]
    return df.select(
        *_COLUMN_KEYS,
        inline(array(*structs)).alias("statistic", "other_column_no", "value"),
    )
