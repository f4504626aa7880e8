"""Test that the SHAP summaries of the saved models are consistent with the row-level SHAP values."""

import numpy as np
import pandas as pd
import pytest

from stayline.jobs.evaluation import build_labelled_features
from stayline.models.store import ModelSet
from stayline.queries import saved_models
from stayline.settings import DEFAULTS
from stayline.sources.tables import read_table
from tests import brute_force
from tests.support import run_sql

FEATURES = list(DEFAULTS.features)


def melt_shap_values(shap_pdf):
    rename_map = {f"shap_{name}": name for name in FEATURES}
    id_columns = [name for name in shap_pdf.columns if name not in rename_map]
    return shap_pdf.rename(columns=rename_map).melt(
        id_columns, FEATURES, "feature", "shap"
    )


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return build_labelled_features(
        read_table(spark, odd_dir, "card_accounts"), ModelSet.read(spark, odd_dir)
    )


@pytest.fixture(scope="module")
def forest_shap(spark, odd_dir, rows):
    feature_values = rows.toPandas().melt(
        "row_id", FEATURES, "feature", "feature_value"
    )
    return melt_shap_values(saved_models.tree_shap(spark, odd_dir).toPandas()).merge(
        feature_values
    )


def assert_same_frame(actual, expected, sort_keys):
    actual, expected = (
        pdf.sort_values(sort_keys).reset_index(drop=True)
        for pdf in (actual, expected[actual.columns])
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-9, atol=1e-12
    )


def test_saved_forest_shap_values_are_exact(spark, odd_dir, rows, forest_shap):
    totals = forest_shap.groupby(["model_id", "row_id"]).agg(
        {"shap": "sum", "base_value": "max", "probability": "max"}
    )
    scores = (
        saved_models.forest_scores(spark, odd_dir)
        .toPandas()
        .dropna()
        .sort_values(["model_id", "row_id"])
    )
    assert (totals.shap + totals.base_value).tolist() == pytest.approx(
        scores.probability_1.tolist(), abs=1e-12
    )
    assert totals.probability.tolist() == pytest.approx(
        scores.probability_1.tolist(), abs=1e-12
    )

    forest = ModelSet.read(spark, odd_dir).models["forest"]
    row = rows.first().asDict()
    fewest_features_sql = (
        "FROM forest_trees ORDER BY len(list_distinct(split_feature)), tree_id LIMIT 1"
    )
    (tree,) = run_sql(odd_dir, fewest_features_sql).to_pylist()
    single_tree_model = type(forest)(
        forest.table.where(f"tree_id = {tree['tree_id']}"), FEATURES
    )
    actual = single_tree_model.explain(
        rows.where(f"row_id = {row['row_id']}"), ["row_id"]
    ).first()
    expected = brute_force.forest_shapley([tree], row, FEATURES)
    assert {name: actual[f"shap_{name}"] for name in FEATURES} == pytest.approx(
        expected, abs=1e-12
    )


def test_ranks_features_by_mean_absolute_shap(spark, odd_dir, forest_shap):
    linear_shap = melt_shap_values(saved_models.linear_shap(spark, odd_dir).toPandas())
    all_shap = pd.concat(
        [
            linear_shap.assign(model_kind="logistic"),
            forest_shap.assign(model_kind="forest"),
        ]
    )
    keys = ["model_kind", "model_id", "feature"]
    expected = (
        all_shap.assign(shap=all_shap.shap.abs())
        .groupby(keys)
        .shap.agg(n="size", mean_abs_shap="mean")
        .reset_index()
    )
    expected["shap_rank"] = (
        expected.round(9)
        .groupby(keys[:2])
        .mean_abs_shap.rank(method="first", ascending=False)
    )
    assert_same_frame(
        saved_models.shap_ranking(spark, odd_dir).toPandas(), expected, keys
    )


def test_aggregates_shap_by_value_bin(spark, odd_dir, forest_shap):
    feature_values = forest_shap.groupby("feature").feature_value
    min_value = feature_values.transform("min")
    max_value = feature_values.transform("max")
    bin_index = np.floor(
        (forest_shap.feature_value - min_value) * 10 / (max_value - min_value)
    )
    binned = forest_shap.assign(bin=bin_index.clip(upper=9).fillna(0))
    keys = ["model_id", "feature", "bin"]
    expected = (
        binned.groupby(keys)
        .shap.agg(n="size", mean_shap="mean", min_shap="min", max_shap="max")
        .reset_index()
    )
    assert_same_frame(
        saved_models.shap_by_value_bin(spark, odd_dir).toPandas(), expected, keys
    )


@pytest.mark.parametrize("broadcast_bytes", ["10000000", "0"])
def test_churn_reasons_are_top_positive_contributions(
    spark, odd_dir, forest_shap, configure, broadcast_bytes
):
    configure({"spark.stayline.broadcastBytes": broadcast_bytes})
    contributions = forest_shap.assign(push=forest_shap.shap.round(9)).query(
        "probability > 0.5 and push > 0"
    )
    contributions = contributions.sort_values(
        ["push", "feature"], ascending=[False, True]
    )
    contributions["reason_rank"] = (
        contributions.groupby(["model_id", "row_id"]).cumcount() + 1
    )
    actual = saved_models.churn_reasons(spark, odd_dir).toPandas()
    assert len(actual) > 100
    assert_same_frame(
        actual,
        contributions.query("reason_rank <= 3"),
        ["model_id", "row_id", "reason_rank"],
    )


@pytest.mark.parametrize(
    "name",
    [
        "tree_shap",
        "shap_ranking",
        "shap_ranking_approx",
        "shap_by_value_bin",
        "churn_reasons",
    ],
)
def test_empty_accounts_table_returns_no_rows(spark, empty_dir, name):
    assert getattr(saved_models, name)(spark, empty_dir).collect() == []
