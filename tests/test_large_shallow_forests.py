"""Tests for shallow forests on synthetic tables whose bootstrap samples are too large to materialise."""

import numpy as np
import pytest

from stayline.jobs import training
from stayline.models import forest_growth
from stayline.settings import ForestSettings, RunSettings


def make_interaction_df(spark, n_rows):
    """Build a DataFrame labelled by the interaction of a and b; c is noise."""
    feature_exprs = [
        f"double(pmod(xxhash64(id, {salt}), 50)) AS {name}"
        for salt, name in enumerate("abc")
    ]
    return spark.range(n_rows).selectExpr(
        "id", *feature_exprs, "int(a > 20 AND b > 30) AS churn"
    )


def test_large_table_uses_one_pass_per_level_without_materialising_samples(
    spark, monkeypatch
):
    original_split_large = forest_growth._split_large
    nodes_per_pass = []

    def spy_split_large(tree_batch, large_nodes, blocks):
        nodes_per_pass.append(len(large_nodes))
        return original_split_large(tree_batch, large_nodes, blocks)

    monkeypatch.setattr(forest_growth, "_split_large", spy_split_large)
    monkeypatch.setattr(forest_growth, "_grown", None)
    monkeypatch.setattr(training, "fit_shallow_forest", None)
    settings = RunSettings(
        "id", (), tuple("abc"), forest=ForestSettings("gini", 2, "all", 200)
    )
    forest = training.fit_forest(
        training.PreparedData(make_interaction_df(spark, 600_000), None, "churn"),
        settings,
    )
    assert nodes_per_pass == [200, 200]
    assert [
        tree.n_existing[0] + tree.n_attrited[0] for tree in forest.table.collect()
    ] == [600_000] * 200
    importance = dict(forest.importances().select("feature", "importance").collect())
    assert (
        importance["a"] + importance["b"] == pytest.approx(1) and importance["c"] == 0
    )
