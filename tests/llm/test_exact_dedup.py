"""Tests for exact deduplication and heavy hitter detection."""

import hashlib
from collections import Counter

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayline.llm import queries
from stayline.llm.exact_dedup import (
    MisraGries,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from tests.llm.corpus import EDGE_CASE_ROWS, assert_rows_preserved, bag, documents
from tests.support import assert_same_table

ROWS = [
    *EDGE_CASE_ROWS,
    *((i, "hot" if i % 3 else f"text {i % 40}") for i in range(300)),
    (299, "hot"),
    (None, "hot"),
]


@pytest.mark.parametrize("counters", [1, 10_000])
def test_keeps_highest_doc_id_per_text(spark, counters):
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(text or "", []).append((doc_id, text))
    expected, retained_rows = [], []
    for text, rows in groups.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0]), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (row[0], rows[0][0], len(rows), i == 0, digest)
            for i, row in enumerate(rows)
        ]
        retained_rows.append(rows[0])
    assert bag(
        find_exact_duplicates(documents(spark, ROWS), counters).collect()
    ) == bag(expected)
    assert_rows_preserved(
        drop_exact_duplicates(documents(spark, ROWS), counters), retained_rows
    )


def test_only_verified_frequent_digests_are_broadcast(spark):
    digest_expr = "binary(string(CASE WHEN id % 3 = 0 THEN -1 WHEN id < 160 THEN -2 WHEN id > 880 THEN -3 ELSE id END))"
    digests = spark.range(0, 1000, 1, 5).selectExpr(
        "id AS doc_id", f"{digest_expr} AS digest"
    )
    assert bag(find_heavy_hitters(digests, 9).collect()) == bag(
        [(b"-1", 999, 334), (b"-2", 158, 106)]
    )


@given(st.lists(st.lists(st.integers(0, 12))), st.integers(1, 5))
def test_misra_gries_satisfies_size_and_error_bounds(batches, counters):
    summary = MisraGries(counters)
    exact_counts = Counter(item for batch in batches for item in batch)
    for batch in batches:
        summary.add(batch)
    assert len(summary.counts) <= counters
    assert (
        summary.counts.total() + (counters + 1) * summary.undercount
        <= exact_counts.total()
    )
    assert all(
        0 <= count - summary.counts[item] <= summary.undercount
        for item, count in exact_counts.items()
    )


def test_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'")
    expected = connection.sql(queries.EXACT_DEDUP_SQL).to_arrow_table()
    assert_same_table(queries.run_exact_dedup(spark, medium_dir).toArrow(), expected)


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
