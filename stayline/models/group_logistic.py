"""Fit one logistic model per group, for many groups with highly skewed sizes.

Spark ML fits one model at a time. This module instead packs each group into blocks of bounded size.
A single-block group is fitted within one task. Larger groups run the same Newton steps together:
each pass aggregates the loss, gradient and Hessian of their blocks across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, replace
from functools import partial

import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from stayline.functions.columns import all_finite, quoted
from stayline.models.newton import NewtonSearch
from stayline.plans.joins import lookup_join
from stayline.plans.workspace import pinned
from stayline.settings import LogisticSettings

BLOCK_ROWS = 50_000

_SEARCH_SCHEMA = "centre array<double>, best array<double>, objective double, trial array<double>, is_done boolean"
_SEARCH_FIELDS = ["centre", "best", "objective", "trial", "is_done"]


def _read_searches(pdf: pd.DataFrame) -> list[NewtonSearch]:
    return [
        NewtonSearch(*fields) for fields in pdf[_SEARCH_FIELDS].itertuples(index=False)
    ]


def _with_searches(pdf: pd.DataFrame, searches: list[NewtonSearch]) -> pd.DataFrame:
    states = pd.DataFrame(
        map(astuple, searches), columns=_SEARCH_FIELDS, index=pdf.index
    )
    return pdf[["group", "n_rows"]].join(states)


def _init_searches(
    settings: LogisticSettings, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Initialise a Newton search per group, and run it to completion if ``values`` holds the group's rows."""
    for pdf in frames:
        searches = []
        for means, values in zip(pdf["means"], pdf["values"], strict=True):
            search = NewtonSearch.from_means(means)
            for _ in range(0 if values is None else settings.max_iterations):
                search = search.advanced(search.terms(values), settings.c)
                if search.is_done:
                    break
            searches.append(search if values is None else replace(search, is_done=True))
        yield _with_searches(pdf, searches)


def _compute_block_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        terms = [
            search.terms(values)
            for search, values in zip(_read_searches(pdf), pdf["values"], strict=True)
        ]
        yield pdf[["group"]].assign(terms=terms)


def _advance_searches(
    c: float, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        steps = zip(_read_searches(pdf), pdf["terms"], strict=True)
        yield _with_searches(
            pdf,
            [
                search if terms is None else search.advanced(terms, c)
                for search, terms in steps
            ],
        )


def _run_distributed_searches(
    blocks: DataFrame, initial_searches: DataFrame, settings: LogisticSettings
) -> DataFrame:
    """Run the Newton searches of multi-block groups to completion, with one pass over the blocks per iteration."""
    searches = pinned(initial_searches)
    terms_schema = (
        f"group {searches.schema['group'].dataType.simpleString()}, terms array<double>"
    )
    for _ in range(settings.max_iterations):
        active = searches.where("NOT is_done")
        if active.isEmpty():
            break
        terms = (
            lookup_join(blocks, active, ["group"], "block", "inner")
            .mapInPandas(_compute_block_terms, terms_schema)
            .groupBy("group")
            .agg(
                vector_to_array(Summarizer.sum(array_to_vector("terms"))).alias("terms")
            )
        )
        searches_with_terms = searches.join(terms, "group", "left")
        searches = pinned(
            searches_with_terms.mapInPandas(
                partial(_advance_searches, settings.c), searches.schema
            )
        )
    return searches


def _to_coefficient_rows(searches: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per group and term, with the intercept adjusted for uncentred features."""
    weights = f"slice(best, 2, {len(features)})"
    intercept = f"best[0] - aggregate(zip_with({weights}, centre, (w, c) -> w * c), 0D, (sum, part) -> sum + part)"
    terms = map_from_arrays(
        lit(["intercept", *features]), F.expr(f"array_prepend({weights}, {intercept})")
    )
    return searches.select(
        "group", explode(terms).alias("term", "coefficient"), "n_rows", "objective"
    )


def fit_by_group(
    rows: DataFrame,
    group_column: str,
    id_column: str,
    features: Sequence[str],
    label: str,
    settings: LogisticSettings,
    min_rows: int = 100,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fit a model per group and return its coefficients, row count and objective (as in ``fit_logistic``).

    Only non-null groups with both classes and at least ``min_rows`` valid rows are fitted.
    """
    value_exprs = [f"double({quoted(name)})" for name in (label, *features)]
    valid_rows = rows.where(
        col(group_column).isNotNull() & all_finite(features)
    ).withColumn("group", col(group_column))
    groups = pinned(
        valid_rows.groupBy("group")
        .agg(
            count("*").alias("n_rows"),
            array(*(F.expr(f"avg({expr})") for expr in value_exprs)).alias("means"),
        )
        .where(f"n_rows >= {min_rows} AND means[0] > 0 AND means[0] < 1")
        .withColumn("blocks", ceil(col("n_rows") / block_rows))
    )
    blocks = (
        lookup_join(
            valid_rows, groups.select("group", "blocks"), ["group"], id_column, "inner"
        )
        .groupBy(
            "group", "blocks", pmod(xxhash64(id_column), col("blocks")).alias("block")
        )
        .agg(
            F.expr(f"flatten(collect_list(array({', '.join(value_exprs)}))) AS values")
        )
    )
    large_groups = groups.where("blocks > 1").withColumn(
        "values", lit(None).cast("array<double>")
    )
    has_large_groups = not large_groups.isEmpty()
    if has_large_groups:
        blocks = pinned(blocks)

    schema = f"group {rows.schema[group_column].dataType.simpleString()}, n_rows bigint, {_SEARCH_SCHEMA}"
    init_fn = partial(_init_searches, settings)
    searches = (
        blocks.where("blocks = 1")
        .join(groups, ["group", "blocks"])
        .mapInPandas(init_fn, schema)
    )
    if has_large_groups:
        searches = searches.union(
            _run_distributed_searches(
                blocks, large_groups.mapInPandas(init_fn, schema), settings
            )
        )
    return _to_coefficient_rows(searches, features).withColumnRenamed(
        "group", group_column
    )
