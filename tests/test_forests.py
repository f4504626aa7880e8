"""Tests for random forest training, scoring and SHAP explanations."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from stayline.models import forests, tree_shap, trees
from stayline.models.forests import Forests
from stayline.models.tree_shap import add_shap
from stayline.operators.splitting import assign_folds
from stayline.plans.small import create_local_df
from stayline.settings import ForestGrid, RunSettings
from stayline.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_same_table, physical_plan

FEATURES = ["a", "b", "c", "d", "e"]
SETTINGS = RunSettings(
    id_column="id",
    categories=(),
    measures=tuple(FEATURES),
    grid=ForestGrid(
        folds=3,
        max_depth=(2, 100),
        max_features=("auto", "sqrt", 3),
        n_estimators=(3, 7),
    ),
)


@pytest.fixture(scope="module")
def planted():
    """Synthetic data labelled by the interaction of a and b; c is noise, d is constant and e is near-constant."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"id": np.arange(1500) * 7})
    pdf = pdf.assign(a=rng.normal(size=1500), b=rng.integers(0, 6, 1500) * 1.0)
    pdf = pdf.assign(c=rng.random(1500), d=3.0, e=(rng.random(1500) < 0.03) * 1e12)
    return pdf.assign(
        churn=(((pdf.a > 0) & (pdf.b >= 2)) ^ (rng.random(1500) < 0.05)).astype("int32")
    )


@pytest.fixture(scope="module")
def rows(spark, planted):
    return spark.createDataFrame(pa.Table.from_pandas(planted)).repartition(3)


def collect_nodes(trees_df, features=FEATURES):
    return (
        Forests(trees_df, features)
        .nodes()
        .toPandas()
        .sort_values(["tree_id", "node_no"], ignore_index=True)
    )


def make_forests(spark, tree_rows, features=FEATURES):
    return Forests(
        create_local_df(
            spark, [tuple(tree.values()) for tree in tree_rows], SCHEMAS["forest_trees"]
        ),
        features,
    )


def impurity(negatives, positives, criterion):
    probs = np.array([negatives, positives]) / (negatives + positives)
    probs = probs[probs > 0]
    return (negatives + positives) * (
        1 - probs @ probs if criterion == "gini" else -probs @ np.log2(probs)
    )


@pytest.mark.parametrize("way", ["one broadcast", "cogroup", "cogroup of many blocks"])
def test_scores_and_shap_values_match_brute_force(spark, configure, monkeypatch, way):
    monkeypatch.setattr(forests, "BLOCK_ROWS", 15)
    if way != "one broadcast":
        configure({"spark.stayline.broadcastBytes": "0"})
    if way == "cogroup of many blocks":
        monkeypatch.setattr(forests, "BLOCK_ROWS", 1)
    rng = np.random.default_rng(2)
    trees_by_model = {
        5: [
            brute_force.random_tree(rng, FEATURES[:4], 7, tree_id, 5)
            for tree_id in range(-2, 2)
        ],
        -1: [
            brute_force.random_tree(rng, FEATURES, depth, 10 + depth, -1)
            for depth in (0, 1, 3)
        ],
    }
    pdf = pd.DataFrame(rng.integers(0, 5, (40, 5)) * 1.0, columns=FEATURES).assign(
        id=range(40)
    )
    pdf.loc[0, "a"], pdf.loc[1, "e"] = np.nan, np.inf
    forest = make_forests(
        spark, [tree for model_trees in trees_by_model.values() for tree in model_trees]
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))

    results = (
        forest.explain(df, ["id"])
        .join(forest.score(df, ["id"]), ["id", "model_id"])
        .collect()
    )
    assert len(results) == 80
    for result in results:
        if result.id < 2:
            assert set(result[2:]) == {None}
            continue
        row, model_trees = pdf.loc[result.id].to_dict(), trees_by_model[result.model_id]
        shap = {name: result[f"shap_{name}"] for name in FEATURES}
        assert shap == pytest.approx(
            brute_force.forest_shapley(model_trees, row, FEATURES), abs=1e-11
        )
        expected = brute_force.forest_probability(model_trees, row)
        probabilities = [
            result.probability,
            result.probability_1,
            result.base_value + sum(shap.values()),
        ]
        assert probabilities == pytest.approx([expected] * 3, abs=1e-10)


def test_large_forest_scans_input_once_and_is_not_collected(
    spark, rows, configure, monkeypatch, tmp_path
):
    configure({"spark.stayline.broadcastBytes": "0"})
    rows.write.parquet(str(tmp_path / "rows"))
    rng = np.random.default_rng(4)
    forest = make_forests(
        spark,
        [
            brute_force.random_tree(rng, FEATURES, 6, tree_id, 0)
            for tree_id in range(40)
        ],
    )
    monkeypatch.setattr(Forests, "_broadcast", None)
    monkeypatch.setattr(forests, "BLOCK_ROWS", 10)
    input_df = spark.read.parquet(str(tmp_path / "rows"))
    plan = physical_plan(
        forest.averaged(
            input_df,
            ["id"],
            ["p"],
            forests._add_probability,
            shard_nodes=20,
            n_rows=1500,
        )
    )
    assert plan.count("FileScan") == 1 and "Broadcast" not in plan
    assert (
        physical_plan(forest.explain(input_df, ["id"])).count("Scan ExistingRDD") == 1
    )


def test_rows_and_trees_are_not_shuffled_once_per_task(
    spark, rows, configure, monkeypatch
):
    rng = np.random.default_rng(5)
    tree_rows = [
        brute_force.random_tree(rng, FEATURES, 6, tree_id, tree_id % 2)
        for tree_id in range(40)
    ]
    expected = (
        make_forests(spark, tree_rows)
        .score(rows, ["id"])
        .drop("probability_0")
        .toArrow()
    )
    configure({"spark.stayline.broadcastBytes": "0"})
    monkeypatch.setattr(forests, "BLOCK_ROWS", 750)
    forest = make_forests(spark, tree_rows)
    scores_df = forest.averaged(
        rows, ["id"], ["probability_1"], forests._add_probability, n_rows=1500
    )
    assert "explode" not in physical_plan(scores_df)
    assert_same_table(scores_df.toArrow(), expected)
    assert forest._shard_count(blocks=10_000, shard_nodes=1) == 4


def test_shap_additivity_on_path_with_many_features():
    features = [f"x{i}" for i in range(25)]
    unbalanced_tree = {
        "tree_id": [0],
        "model_id": [0],
        "borrowed": [[False] * 51],
        "split_feature": [
            [name for feature in features for name in (feature, "")] + [""]
        ],
        "threshold": [[0.0] * 51],
        "left_child": [[child for i in range(25) for child in (2 * i + 1, -1)] + [-1]],
        "right_child": [[child for i in range(25) for child in (2 * i + 2, -1)] + [-1]],
        "n_existing": [[count for i in range(25) for count in (25 - i, 1)] + [0]],
        "n_attrited": [[count for i in range(25) for count in (30 - i, 1)] + [5]],
    }
    (tree,) = trees.parse_trees(pa.table(unbalanced_tree), features)
    block = np.random.default_rng(3).normal(1.5, size=(25, 200))
    shap = np.zeros_like(block)
    add_shap(tree, block, shap)
    assert shap.sum(axis=0) + tree.value[0] == pytest.approx(
        trees.predict_at_depths(tree, block)[0], abs=1e-12
    )


@pytest.mark.parametrize("depth", [2, 3, 5, 9])
def test_large_block_shap_values_match_brute_force(depth):
    rng = np.random.default_rng(depth)
    tree_row = brute_force.random_tree(rng, FEATURES, depth, 0, 0)
    (tree,) = trees.parse_trees(pa.Table.from_pylist([tree_row]), FEATURES)
    block = rng.integers(0, 5, (5, 20_000)) * 1.0
    shap = np.zeros_like(block)
    add_shap(tree, block, shap)
    assert shap.sum(axis=0) + tree.value[0] == pytest.approx(
        trees.predict_at_depths(tree, block)[0], abs=1e-12
    )
    for i in range(0, 20_000, 1000):
        expected = brute_force.forest_shapley(
            [tree_row], dict(zip(FEATURES, block[:, i], strict=True)), FEATURES
        )
        assert shap[:, i] == pytest.approx(list(expected.values()), abs=1e-12)


def assert_exact_shap(tree_row, block):
    features = FEATURES[: len(block)]
    shap = np.zeros_like(block)
    (tree,) = trees.parse_trees(pa.Table.from_pylist([tree_row]), features)
    add_shap(tree, block, shap)
    np.testing.assert_allclose(
        shap.sum(axis=0) + tree.value[0],
        trees.predict_at_depths(tree, block)[0],
        0,
        1e-12,
    )
    for i in range(min(5, block.shape[1])):
        expected = brute_force.forest_shapley(
            [tree_row], dict(zip(features, block[:, i], strict=True)), features
        )
        assert shap[:, i] == pytest.approx(list(expected.values()), abs=1e-12)
