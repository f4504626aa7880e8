"""Test helpers for running SQL on a data directory and comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from stayline.sources.tables import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by exact-valued columns first, so floating-point error does not change the order."""
    is_inexact = [
        pa.types.is_floating(field.type) or pa.types.is_list(field.type)
        for field in table.schema
    ]
    column_order = sorted(range(table.num_columns), key=is_inexact.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(labels, scores) -> float:
    """Compute the exact ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )
