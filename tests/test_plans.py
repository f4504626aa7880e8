"""Tests that execution strategies for large tables match the built-in Spark operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, row_number, spark_partition_id

from stayline.errors import InvalidDataError
from stayline.plans import workspace
from stayline.plans.joins import lookup_join, salted_join
from stayline.plans.ordered import RangePartitionedRows, with_row_number
from stayline.plans.parallel import run_concurrently
from stayline.plans.selection import ValueRange, select_order_statistics
from stayline.plans.small import collect_bounded, collect_if_small
from tests.support import assert_same_table, physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed DataFrame in which half the rows share one hot key and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN NULL ELSE string(id % 100) END AS key"
    return spark.range(0, 4000, 1, 3).selectExpr(
        "id", key_expr, "pmod(hash(id), 7) AS amount"
    )


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("groups", [["key"], []])
def test_running_totals_span_partition_boundaries(skewed, as_if_large, groups):
    partitioned = RangePartitionedRows.of(skewed, groups, [desc("id")])
    actual_df = partitioned.with_neighbours("next", col("amount")).with_totals(
        {"sum": col("amount")}
    )
    window = Window.partitionBy(*groups).orderBy(desc("id"))
    expected_df = skewed.select(
        "*",
        lead("amount").over(window).alias("next"),
        (row_number().over(window) == 1).alias("is_first"),
        F.sum("amount").over(window).alias("sum"),
        F.sum("amount").over(Window.partitionBy(*groups)).alias("sum_total"),
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())
    assert max_partition_rows(partitioned.rows) < 800


def test_with_row_number_matches_window_function(skewed, as_if_large):
    expected_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("amount", "id"))
    )
    assert_same_table(
        with_row_number(skewed, ["key"], ["amount", "id"], "rank").toArrow(),
        expected_df.toArrow(),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_regular_join_and_reduces_skew(skewed, as_if_large, how):
    lookup_df = (
        skewed.filter("key != '3'").groupBy("key").agg(F.sum("amount").alias("total"))
    )
    actual_df = salted_join(skewed, lookup_df, ["key"], "id", how, rows_per_salt=50)
    assert_same_table(actual_df.toArrow(), skewed.join(lookup_df, "key", how).toArrow())
    assert max_partition_rows(actual_df) < 1000


def test_lookup_join_broadcasts_only_below_size_threshold(skewed, configure):
    lookup_df = skewed.groupBy("key").count()
    assert "SortMergeJoin" not in physical_plan(
        lookup_join(skewed, lookup_df, ["key"], "id")
    )
    configure({"spark.stayline.broadcastBytes": "100"})
    assert "SortMergeJoin" in physical_plan(
        lookup_join(skewed, lookup_df, ["key"], "id")
    )


def assert_order_statistics(spark, values, cells):
    df = spark.createDataFrame(pa.table({"value": [*values, None]}))
    ordered = sorted(values)
    ranks = sorted({0, len(values) // 3, len(values) // 2, len(values) - 1})
    actual = select_order_statistics(
        df, {ValueRange("value", len(values), ordered[0], ordered[-1]): ranks}, cells
    )
    assert actual == {("value", rank): ordered[rank] for rank in ranks}


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=3, max_size=30)
    | st.lists(st.integers(-(2**63), 2**63 - 1), min_size=3, max_size=30)
)
def test_order_statistics_of_arbitrary_values(spark, values):
    assert_order_statistics(spark, values, cells=4)


@pytest.mark.parametrize(
    "values",
    [
        [2**62 + step for step in range(40)],
        [5e-324 * step for step in range(-9, 9)],
        [-1.7e308, 1.7e308, -0.0, 0.0, 0.0, 1.0, 2.0],
        np.random.default_rng(0).lognormal(0, 4, 3000).round(2).tolist(),
    ],
)
def test_order_statistics_of_clustered_and_extreme_values(spark, values):
    assert_order_statistics(spark, values, cells=4)


def test_collect_enforces_row_limit(spark):
    assert len(collect_if_small(spark.range(3), 3)) == 3
    assert collect_if_small(spark.range(4), 3) is None
    with pytest.raises(InvalidDataError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(9).count())]
        )
    assert results == [9]


def test_job_output_dir_is_unique_unless_configured(spark, configure):
    first, second = (workspace.get_job_output_dir(spark, "job") for _ in range(2))
    assert first != second and first.startswith(workspace.get_shared_dir(spark))
    configure({workspace.OUTPUT_SETTING: "s3a://bucket/churn/"})
    assert workspace.get_job_output_dir(spark, "job") == "s3a://bucket/churn/job"
