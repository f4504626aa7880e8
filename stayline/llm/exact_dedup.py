"""Exact deduplication that handles heavy hitters separately to avoid skew.

A Misra-Gries summary finds candidate frequent digests. A second pass counts them exactly and picks
the row to keep for each. These heavy hitters (at most ``n_counters``) are broadcast, so duplicates
of a frequent text are resolved without a shuffle. Only the remaining rows are shuffled by digest,
and none of their digests accounts for more than ``1 / (n_counters + 1)`` of the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    lower,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
)

from stayline.llm.documents import make_batch_builder, to_keyed_texts
from stayline.plans.workspace import pinned

DEFAULT_COUNTERS = 10_000
# Keeps the heavy-hitter broadcast (about 80 bytes per row) under 32 MiB.
MAX_COUNTERS = 400_000


def find_exact_duplicates(
    docs_df: DataFrame, n_counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are compared by SHA-256 without normalization, and null is treated as empty. The row with the
    largest id is kept; null ids rank last. Identical rows are all counted, and exactly one row per group
    is kept. Other columns are ignored, and empty input produces an empty result.
    """
    numbered_df = pinned(
        _with_digest(docs_df).select(
            "doc_id", "digest", monotonically_increasing_id().alias("row_no")
        )
    )
    digests_df = numbered_df.withColumn("rank", struct("doc_id", "row_no"))
    heavy_hitters_df = broadcast(find_heavy_hitters(digests_df, n_counters, by="rank"))
    window = Window.partitionBy("digest")
    infrequent_df = digests_df.join(heavy_hitters_df, "digest", "left_anti")
    shuffled_df = infrequent_df.withColumns(
        {"winner": F.max("rank").over(window), "group_size": F.count("*").over(window)}
    )
    return shuffled_df.unionByName(digests_df.join(heavy_hitters_df, "digest")).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("winner.row_no")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, n_counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with their original columns."""
    digests_df = _with_digest(docs_df)
    heavy_hitters_df = find_heavy_hitters(pinned(digests_df.drop("row")), n_counters)
    window = Window.partitionBy("digest").orderBy(desc_nulls_last("doc_id"))
    # When rows tie for a heavy hitter's largest id, Spark shuffles only the first one from each task.
    return (
        digests_df.join(broadcast(heavy_hitters_df), "digest", "left")
        .filter("group_size IS NULL OR doc_id <=> winner")
        .withColumn("place", row_number().over(window))
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(
    digests_df: DataFrame, n_counters: int, by: str = "doc_id"
) -> DataFrame:
    """Find each duplicated ``digest`` that occurs in more than ``1 / (n_counters + 1)`` of the rows.

    The result also has ``winner``, the group's maximum value of the column ``by``, and ``group_size``.
    """
    if not 1 <= n_counters <= MAX_COUNTERS:
        raise ValueError(f"counters must lie between 1 and {MAX_COUNTERS}")
    schema = "digest binary, weight long, undercount long"
    build_batch = make_batch_builder(schema)

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = MisraGries(n_counters)
        for batch in batches:
            summary.add(batch["digest"].to_pylist())
        yield build_batch(
            [
                list(summary.counts),
                list(summary.counts.values()),
                [0] * len(summary.counts),
            ]
        )
        # A sentinel row with a null digest holds the partition totals.
        yield build_batch([[None], [summary.seen], [summary.undercount]])

    summaries_df = pinned(
        digests_df.select("digest").mapInArrow(summarize_partition, schema)
    )
    n_rows, undercount = (
        summaries_df.filter("digest IS NULL")
        .agg(F.sum("weight"), F.sum("undercount"))
        .first()
    )
    threshold = max(1, (n_rows or 0) // (n_counters + 1))
    # The counts sum to at most n_rows - (n_counters + 1) * undercount, so at most n_counters digests pass the filter.
    candidates_df = (
        summaries_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") + (undercount or 0) > threshold)
    )
    return pinned(
        digests_df.join(broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max(by).alias("winner"), F.count("*").alias("group_size"))
        .filter(col("group_size") > threshold)
    )


class MisraGries:
    """Streaming frequent-items summary of at most ``n_counters`` counts, each underestimated by at most ``undercount``."""

    def __init__(self, n_counters: int) -> None:
        self.counters = n_counters
        self.counts = Counter()
        self.seen = 0
        self.undercount = 0

    def add(self, items: list) -> None:
        self.counts.update(items)
        self.seen += len(items)
        if len(self.counts) > self.counters:
            decrement = int(np.sort(list(self.counts.values()))[-self.counters - 1])
            self.counts = Counter(
                {
                    item: count - decrement
                    for item, count in self.counts.items()
                    if count > decrement
                }
            )
            self.undercount += decrement


def _with_digest(docs_df: DataFrame) -> DataFrame:
    return to_keyed_texts(docs_df).select(
        "doc_id", unhex(sha2("text", 256)).alias("digest"), "row"
    )
