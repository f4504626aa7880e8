"""Tests for expected values and error bounds of the profiling, encoding and evaluation operators."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stayline.functions.scales import color_index, marker_size
from stayline.operators import encoding, heatmaps, profile
from stayline.plans.small import create_local_df
from stayline.settings import CHURNED_OUTCOME, RETAINED_OUTCOME, RunSettings, Target
from tests.support import assert_same_table


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_encoding_with_custom_column_names(spark):
    accounts_df = make_df(
        spark,
        id=range(5),
        Status=["Married", "Single", "Married", "Unknown", "Married"],
        **{"Card holder": ["M", "F", "M", "F", "M"]},
        Outcome=[
            RETAINED_OUTCOME,
            RETAINED_OUTCOME,
            RETAINED_OUTCOME,
            CHURNED_OUTCOME,
            CHURNED_OUTCOME,
        ],
    )
    settings = RunSettings(
        "id", ("Status", "Card holder"), (), Target("Outcome", "Left")
    )
    encoded_df = encoding.encode(accounts_df, settings, keep_categories=True).orderBy(
        "id"
    )
    assert encoded_df.columns == [
        "id",
        "Status",
        "Card holder",
        "Left",
        "Status_Left",
        "Card holder_Left",
    ]
    expected = [
        (0, 0.33, 0.33),
        (0, 0.0, 0.5),
        (0, 0.33, 0.33),
        (1, 1.0, 0.5),
        (1, 0.33, 0.33),
    ]
    assert [row[3:] for row in encoded_df.collect()] == expected


def test_with_label_applies_all_mapping_entries(spark):
    target = Target("flag", "code", {"a": 2, "b": 0, "c": 1}, unmapped=-1)
    labelled_df = encoding.with_label(
        make_df(spark, flag=["a", "b", "c", "C", None]), target
    )
    assert [row.code for row in labelled_df.collect()] == [2, 0, 1, -1, -1]


def test_rates_round_half_to_even_on_scaled_double(spark):
    df = make_df(
        spark,
        kind=["eighth"] * 8 + ["fortieth"] * 40,
        churn=[1] + [0] * 7 + [1] * 23 + [0] * 17,
    )
    rates = encoding.TargetEncoding.learn(df, RunSettings(categories=("kind",)))
    assert {row.category_value: row.rate for row in rates.table.collect()} == {
        "eighth": 0.12,
        "fortieth": 0.57,
    }


@pytest.mark.parametrize("broadcast_bytes", ["10000000", "0"])
def test_high_cardinality_join_matches_inlined_encoding(
    spark, configure, monkeypatch, broadcast_bytes
):
    df = spark.range(600).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, 'hot', string(nullif(id % 40, 1))) AS kind",
        "int(id % 7 = 0) AS churn",
        "int(id % 5) AS fold",
    )
    settings = RunSettings(categories=("kind",), measures=())

    def compute_encodings():
        in_sample_df = encoding.TargetEncoding.learn(df, settings).apply(
            df, settings.rate_columns, "row_id"
        )
        return (
            in_sample_df.toArrow(),
            encoding.encode_out_of_fold(df, settings, 5).toArrow(),
        )

    expected_tables = compute_encodings()
    configure({"spark.stayline.broadcastBytes": broadcast_bytes})
    monkeypatch.setattr(encoding, "INLINED_RATES", 5)
    for actual, expected in zip(compute_encodings(), expected_tables, strict=True):
        assert_same_table(actual, expected)


def test_numeric_summary_with_one_or_no_finite_values(spark):
    actual = profile.numeric_summary(
        make_df(spark, one=[2.5, np.inf], none=[np.nan, None]), ["one", "none"]
    ).collect()
    assert actual == [
        ("one", 1, 2.5, None, 2.5, 2.5, 2.5, 2.5, 2.5),
        ("none", 0, *[None] * 7),
    ]


def test_approximate_quartiles_are_within_rank_error_bound(spark):
    values = np.random.default_rng(1).lognormal(size=60_000)
    df = make_df(spark, x=values, side=np.arange(60_000) % 2).repartition(6)
    for row in profile.approximate_summary(df, ["x"], "side").collect():
        group = np.sort(values[row.side :: 2])
        assert (row.n, row.min_value, row.max_value) == (30_000, group[0], group[-1])
        assert np.searchsorted(
            group, [row.p25, row.p50, row.p75]
        ) / 29_999 == pytest.approx([0.25, 0.5, 0.75], abs=0.001)


def test_scales_clamp_values_and_preserve_nulls(spark):
    value = col("value")
    df = make_df(spark, value=[-2.0, 0.0, 1.0, 3.0, None])
    scales = [
        color_index(value, -1.0, 1.0),
        marker_size(value, 0.0, 1.0),
        color_index(value, 1.0, 1.0),
    ]
    actual = df.select(scales).collect()
    assert actual == [
        (0, 0.0, 255),
        (127, 5.0, 255),
        (255, 500.0, 255),
        (255, 500.0, 255),
        (None, None, None),
    ]


def test_heatmap_with_single_cell(spark):
    actual_df = heatmaps.rate_heatmap(
        make_df(spark, a=["p", "p", None], b=["q"] * 3, churn=[0, 1, 1]),
        "a",
        "b",
        "churn",
    )
    assert actual_df.collect() == [("p", "q", 2, 0.5, 0, 0, 255, 500.0)]


def test_heatmap_with_custom_order_range_and_palette(spark):
    cells_df = make_df(
        spark, x=["low", "high", "other"], y=["b", "a", "b"], value=[1.0, 5.0, 3.0]
    )
    value = col("value")
    options = {
        "color_range": (0.0, 4.0),
        "x_order": ["low", "high"],
        "colors": 5,
        "largest_marker": 100,
    }
    actual = (
        heatmaps.heatmap(cells_df, value, value, **options)
        .orderBy("value")
        .drop("x", "y", "value")
        .collect()
    )
    assert actual == [(0, 1, 1, 1.0), (None, 1, 3, 50.5), (1, 0, 4, 100.0)]


def make_predictions_df(spark, confusion_matrix):
    cells = [
        (actual, predicted, n)
        for actual, row in enumerate(confusion_matrix)
        for predicted, n in enumerate(row)
    ]
    counts_df = create_local_df(spark, cells, "true_label int, prediction int, n int")
    return counts_df.selectExpr(
        "'m' AS model", "true_label", "prediction", "explode(array_repeat(0, n))"
    )
