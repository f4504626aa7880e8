"""Deduplication and ranking: the latest record per customer and the top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

# Sort keys for updates. Nulls sort first, so a missing timestamp counts as the oldest.
UPDATE_ORDER = ("changed_at", "update_id")


def latest_per_customer(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per non-null customer id by ``order_by``, using partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name != "customer_id"]
    return (
        df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(max_by(struct(*value_columns), struct(*order_by)).alias("newest"))
        .select("customer_id", "newest.*")
    )


def latest_accounts(extract: DataFrame) -> DataFrame:
    """Return the extract row with the highest ``row_id`` for each customer."""
    return latest_per_customer(extract, ["row_id"])


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each customer, regardless of arrival order."""
    return latest_per_customer(updates, UPDATE_ORDER)


def is_newer_than(stored_column: str) -> Column:
    """Check whether an update is newer than the struct in ``stored_column``, which is null if nothing is stored."""
    stored_version = struct(
        *(col(stored_column)[name].alias(name) for name in UPDATE_ORDER)
    )
    return struct(*UPDATE_ORDER) > stored_version


def deduplicate_by_id(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Select the id and ``columns`` and drop duplicates, assuming rows with the same id are identical."""
    return df.select(id_column, *columns).distinct()


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group. Spark keeps only ``k`` per group and task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= k)
