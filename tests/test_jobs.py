"""Tests for training jobs and end-to-end runs: return values, output files and error handling."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from stayline.__main__ import main
from stayline.errors import MissingInputError, InvalidDataError
from stayline.jobs import training
from stayline.models.forest_growth import TASK_ROWS_SETTING
from stayline.models.forests import Forests
from stayline.models.store import ModelSet, load_model, save_model
from stayline.operators.encoding import TargetEncoding
from stayline.plans.workspace import OUTPUT_SETTING
from stayline.queries import saved_models, sql
from stayline.queries import training as queries
from stayline.queries.features import prepare_train_test
from stayline.settings import DEFAULTS, FOUR_FIELDS, ForestGrid, ForestSettings
from stayline.sources.tables import read_table
from tests.brute_force import forest_probability, forest_shapley, fit_logistic_irls
from tests.support import assert_same_table, pairwise_auc, run_sql

FEATURES = list(DEFAULTS.features)
FAST_SETTINGS = replace(
    DEFAULTS,
    grid=ForestGrid(enabled=False),
    forest=ForestSettings(max_depth=4, n_estimators=5),
)


@pytest.fixture
def output(configure, tmp_path):
    configure({OUTPUT_SETTING: str(tmp_path)})
    return tmp_path


def list_visible_names(directory):
    return {
        path.name
        for path in directory.iterdir()
        if not path.name.startswith(("_", "."))
    }


def read_valid_lines(data_dir, settings):
    accounts = run_sql(data_dir, sql.build_statement("csv_import")).to_pandas()
    return accounts.dropna(subset=[*settings.categories, *settings.measures])


def load_saved_trees(spark, job_dir, settings=DEFAULTS):
    return (
        load_model(spark, str(job_dir / "models"), "forest", settings)
        .models["forest"]
        .table.toArrow()
        .to_pylist()
    )


def read_complete_accounts(data_dir):
    return (
        run_sql(data_dir, sql.build_statement("encode_accounts"))
        .to_pandas()
        .dropna(subset=FEATURES)
    )


def assert_predicts(scores, prefix, min_auc):
    probability = scores[f"{prefix}probability"]
    assert (scores[f"{prefix}prediction"] == (probability > 0.5)).all()
    assert (
        pairwise_auc(scores.churn[scores.is_test], probability[scores.is_test])
        >= min_auc
    )


def test_study_run(spark, medium_dir, output):
    scores = (
        queries.churn_study_run(spark, medium_dir)
        .toPandas()
        .merge(read_valid_lines(medium_dir, DEFAULTS), how="outer")
    )
    assert (scores.churn == (scores.attrition_flag != "Existing Customer")).all()
    for kind in ("logistic", "forest"):
        assert_predicts(scores, f"{kind}_", 0.85)
    results_dir = output / "churn_study_run" / "results"
    expected_reports = {
        f"model={kind}_0_{split}"
        for kind in ("logistic", "forest")
        for split in ("train", "test")
    }
    assert list_visible_names(results_dir / "reports") == expected_reports
    assert {
        "null_counts",
        "summary",
        "histograms",
        "correlations",
    } <= list_visible_names(results_dir / "profile")
    assert (
        spark.read.parquet(str(results_dir / "shap_ranking" / "forest")).count() == 19
    )


def test_probability_run(spark, medium_dir, output):
    accounts = run_sql(medium_dir, sql.build_statement("csv_import")).to_pandas()
    accounts["left"] = (accounts.attrition_flag == "Attrited Customer").astype(int)
    for category, rate_column in FOUR_FIELDS.rate_columns.items():
        accounts[rate_column] = (
            accounts.groupby(category).left.transform("mean").round(2)
        )
    features = list(FOUR_FIELDS.features)
    scores = queries.churn_probability_run(spark, medium_dir).toPandas()
    assert sorted(scores.line_id) == sorted(accounts.dropna(subset=features).line_id)
    scores = scores.merge(accounts)
    train = scores[~scores.is_test]
    test = scores[scores.is_test]
    assert (scores.churn == scores.left).all() and len(test) == -(
        -3 * len(scores) // 10
    )
    assert test.churn.sum() == int(len(test) * scores.churn.mean() + 0.5)
    assert (
        train[["probability_0", "probability_1", "logistic_prediction"]]
        .isna()
        .all(axis=None)
    )

    coefficients = fit_logistic_irls(
        train[features].to_numpy(float), train.churn.to_numpy()
    )
    log_odds = coefficients[0] + test[features].to_numpy(float) @ coefficients[1:]
    assert (test.logistic_prediction == (log_odds > 0)).all()
    job_dir = output / "churn_probability_run"
    saved_scores = spark.read.parquet(
        str(job_dir / "results" / "predictions" / "model_kind=logistic")
    ).toPandas()
    probabilities = saved_scores.set_index("line_id").probability[test.line_id]
    assert probabilities.tolist() == pytest.approx(
        1 / (1 + np.exp(-log_odds)), abs=1e-5
    )

    trees = load_saved_trees(spark, job_dir, FOUR_FIELDS)
    for row in test.head(10).to_dict("records"):
        churn_probability = forest_probability(trees, row)
        assert (row["probability_0"], row["probability_1"]) == pytest.approx(
            (1 - churn_probability, churn_probability)
        )
    assert pairwise_auc(test.churn, test.probability_1) >= 0.52

    exploration_df = (
        spark.read.parquet(str(job_dir / "results" / "exploration"))
        .select("feature")
        .distinct()
    )
    assert {row.feature for row in exploration_df.collect()} == {
        *FOUR_FIELDS.categories,
        *FOUR_FIELDS.measures,
    }
    for table in (
        "reports",
        "roc_curves",
        "feature_ranking",
        "shap_values",
        "shap_summary",
        "shap_ranking",
    ):
        assert len(list_visible_names(job_dir / "results" / table)) == 2
    for kind in ("logistic", "forest"):
        summary = spark.read.parquet(
            str(job_dir / "results" / "shap_summary" / kind)
        ).toPandas()
        assert summary.groupby("feature").n.sum().to_dict() == dict.fromkeys(
            features, len(test)
        )


def test_train_logistic_fits_on_training_set_only(spark, medium_dir):
    encoded = run_sql(medium_dir, sql.build_statement("encode_accounts")).to_pandas()
    scores = (
        queries.train_logistic(spark, medium_dir)
        .toPandas()
        .merge(encoded, on=["row_id", "churn"])
    )
    train = scores[~scores.is_test]
    coefficients = fit_logistic_irls(
        train[FEATURES].to_numpy(float), train.churn.to_numpy()
    )
    expected = 1 / (
        1
        + np.exp(-coefficients[0] - scores[FEATURES].to_numpy(float) @ coefficients[1:])
    )
    assert scores.probability.tolist() == pytest.approx(expected, abs=1e-4)
    assert_predicts(scores, "", 0.87)


def test_trained_logistic_shap_uses_training_set_as_background(spark, odd_dir):
    encoded = (
        run_sql(odd_dir, sql.build_statement("encode_accounts"))
        .to_pandas()
        .dropna(subset=FEATURES)
        .set_index("row_id")
    )
    actual = queries.trained_logistic_shap(spark, odd_dir).toPandas()
    train = encoded.drop(actual.row_id)
    test = encoded.loc[actual.row_id]
    assert len(test) == -(-3 * len(encoded) // 10)
    coefficients = fit_logistic_irls(
        train[FEATURES].to_numpy(float), train.churn.to_numpy()
    )
    expected = (test[FEATURES] - train[FEATURES].mean()).to_numpy(float) * coefficients[
        1:
    ]
    shap = actual.filter(like="shap_")
    assert shap.to_numpy() == pytest.approx(expected, rel=1e-3, abs=1e-3)
    assert (actual.base_value + shap.sum(axis=1)).tolist() == pytest.approx(
        actual.log_odds.tolist(), abs=1e-9
    )


def test_forest_fit_is_accurate_deterministic_and_matches_distributed_fit(
    spark, medium_dir, configure
):
    baseline = queries.forest_fit(spark, medium_dir).orderBy("row_id").toPandas()
    assert baseline.equals(
        queries.forest_fit(spark, medium_dir).orderBy("row_id").toPandas()
    )
    configure({TASK_ROWS_SETTING: "4000"})
    distributed = queries.forest_fit(spark, medium_dir).orderBy("row_id").toPandas()
    pd.testing.assert_frame_equal(baseline, distributed, rtol=0, atol=1e-11)
    assert_predicts(baseline.rename(columns={"probability_1": "probability"}), "", 0.89)
    assert (baseline.prediction == baseline.churn)[baseline.is_test].mean() >= 0.9


def test_grid_search_selects_and_saves_best_model(spark, medium_dir, output):
    cv_results = (
        queries.train_forest_grid(spark, medium_dir).orderBy("cell_no").toPandas()
    )
    assert (cv_results.mean_accuracy >= 0.87).all()
    assert (
        cv_results.groupby(
            ["criterion", "max_depth", "n_estimators"]
        ).mean_accuracy.nunique()
        == 1
    ).all()
    (best,) = cv_results[cv_results.is_best].itertuples()
    assert (
        best.cell_no == cv_results.mean_accuracy.idxmax() and best.test_accuracy >= 0.9
    )
    assert cv_results.test_accuracy.count() == 1
    forest = load_model(
        spark, str(output / "train_forest_grid" / "models"), "forest"
    ).models["forest"]
    assert forest.table.groupBy("criterion").count().collect() == [
        (best.criterion, best.n_estimators)
    ]


def test_trained_forest_shap_explains_test_set_with_best_model(
    spark, small_dir, output
):
    explanations = queries.trained_forest_shap(spark, small_dir).toPandas()
    job_dir = output / "trained_forest_shap"
    test = prepare_train_test(spark, small_dir).where("is_test").toPandas()
    assert sorted(explanations.row_id) == sorted(test.row_id)
    totals = explanations.base_value + explanations.filter(like="shap_").sum(axis=1)
    assert totals.tolist() == pytest.approx(explanations.probability.tolist(), abs=1e-9)

    trees = load_saved_trees(spark, job_dir)
    best = spark.read.parquet(f"{job_dir}/results/grid_search").where("is_best").first()
    assert [tree["criterion"] for tree in trees] == [best.criterion] * best.n_estimators
    for row in (
        explanations.merge(read_complete_accounts(small_dir))
        .head(10)
        .to_dict("records")
    ):
        assert row["probability"] == pytest.approx(
            forest_probability(trees, row), abs=1e-9
        )


def test_trained_forest_shap_values_match_brute_force(
    spark, small_dir, output, monkeypatch
):
    small_grid = ForestGrid(
        folds=2, criterion=("gini",), max_depth=(2, 3), n_estimators=(4,)
    )
    monkeypatch.setattr(queries, "DEFAULTS", replace(DEFAULTS, grid=small_grid))
    explanations = (
        queries.trained_forest_shap(spark, small_dir)
        .toPandas()
        .merge(read_complete_accounts(small_dir))
    )
    trees = load_saved_trees(spark, output / "trained_forest_shap")
    for row in explanations.head(5).to_dict("records"):
        actual = {name: row[f"shap_{name}"] for name in FEATURES}
        assert actual == pytest.approx(forest_shapley(trees, row, FEATURES), abs=1e-12)


def test_published_forest_is_fully_grown_on_full_size_bootstrap_samples(
    spark, small_dir, output
):
    nodes = (
        queries.publish_forest(spark, small_dir)
        .toPandas()
        .set_index(["tree_no", "node_no"])
    )
    counts = nodes[["n_existing", "n_attrited"]]
    assert nodes.index.is_unique and counts.sum(axis=1).min() > 0
    assert (
        counts.xs(0, level="node_no").sum(axis=1).tolist()
        == [len(read_complete_accounts(small_dir))] * 100
    )
    split_nodes = nodes[nodes.left_child >= 0]
    tree_ids = split_nodes.index.get_level_values("tree_no")
    left, right = (
        counts.loc[zip(tree_ids, split_nodes[side], strict=True)]
        for side in ("left_child", "right_child")
    )
    assert (
        left.to_numpy() + right.to_numpy() == counts.loc[split_nodes.index].to_numpy()
    ).all()
    assert len(nodes) == 2 * len(split_nodes) + 100
    assert (
        read_complete_accounts(small_dir).groupby(FEATURES).churn.nunique().max() == 1
    )
    assert (counts[nodes.left_child < 0].min(axis=1) == 0).all()
    assert sum(
        len(tree["threshold"])
        for tree in load_saved_trees(spark, output / "publish_forest")
    ) == len(nodes)


def test_uses_all_remaining_numeric_columns_as_features(
    spark, medium_dir, output, caplog
):
    scores = queries.train_remaining_columns(spark, medium_dir).toPandas()
    scores = scores.merge(read_complete_accounts(medium_dir), how="outer")
    feature_names = ["row_id", "customer_id", *FEATURES]
    assert scores.is_test.isna().equals(scores.customer_id.isna())
    scores = scores.dropna(subset="customer_id").astype({"is_test": bool})
    assert (np.stack(scores.features) == scores[feature_names].to_numpy(float)).all()
    assert "are no features: branch_code" in caplog.text
    train = scores[~scores.is_test]
    test = scores[scores.is_test]
    coefficients = fit_logistic_irls(np.stack(train.features), train.churn.to_numpy())
    expected = 1 / (
        1 + np.exp(-coefficients[0] - np.stack(scores.features) @ coefficients[1:])
    )
    assert scores.logistic_probability.tolist() == pytest.approx(expected, abs=1e-4)
    settings = replace(DEFAULTS, measures_from="table")
    for kind in ("logistic", "forest"):
        assert pairwise_auc(test.churn, test[f"{kind}_probability"]) >= 0.87
        loaded = load_model(
            spark, str(output / "train_remaining_columns" / "models"), kind, settings
        )
        assert list(loaded.settings.features) == feature_names


def test_tuning_saves_best_model_per_estimator(spark, small_dir, output):
    cv_results = (
        queries.estimator_grid_search(spark, small_dir).orderBy("cell_no").toPandas()
    )
    linear, forest = (
        cv_results[cv_results.model_kind == kind] for kind in ("logistic", "forest")
    )
    assert (
        linear.c.tolist() == [0.0001, 0.01, 1, 100]
        and linear.smallest_leaf.isna().all()
        and forest.c.isna().all()
    )
    assert forest.filter(like="min_samples").to_numpy().tolist() == [
        [2, 1],
        [2, 20],
        [100, 1],
        [100, 20],
    ]
    assert forest.filter(like="smallest").to_numpy().tolist() == [
        [2, 1],
        [40, 20],
        [100, 1],
        [100, 20],
    ]
    assert (cv_results.n_rows == len(read_complete_accounts(small_dir))).all() and (
        cv_results.mean_accuracy > 0.85
    ).all()
    for candidates in (linear, forest):
        assert candidates.index[candidates.is_best].tolist() == [
            candidates.mean_accuracy.idxmax()
        ]
    job_dir = output / "estimator_grid_search"
    assert list_visible_names(job_dir / "models") == {"logistic", "forest"}
    min_node_sizes = [
        np.add(tree["n_existing"], tree["n_attrited"]).min()
        for tree in load_saved_trees(spark, job_dir)
    ]
    assert min(min_node_sizes) == forest.min_samples_leaf[forest.is_best].item()


@pytest.mark.parametrize(
    "query", [queries.trained_forest_importance, queries.model_save_reload]
)
def test_shallow_forests_are_independent_of_file_layout(
    spark, small_dir, tmp_path, query
):
    table = pq.read_table(f"{small_dir}/card_accounts.parquet")
    table_dir = tmp_path / "card_accounts.parquet"
    table_dir.mkdir()
    for part, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(table)), 6)
    ):
        pq.write_table(table.take(row_indices), table_dir / f"{part}.parquet")
    assert_same_table(
        query(spark, str(tmp_path)).toArrow(), query(spark, small_dir).toArrow()
    )


def test_importance_is_high_for_transactions_and_low_for_target_encodings(
    spark, medium_dir
):
    ranking = (
        queries.trained_forest_importance(spark, medium_dir)
        .toPandas()
        .set_index("feature")
    )
    transactions = ranking.loc[["total_trans_amt", "total_trans_ct"]]
    assert (
        transactions.importance.sum() > 0.3 and transactions.importance_rank.max() <= 4
    )
    assert ranking.filter(like="_churn", axis=0).importance.max() < 0.03
    assert ranking.importance.sum() == pytest.approx(1)


def test_save_and_reload_preserves_predictions(spark, medium_dir):
    scores = queries.model_save_reload(spark, medium_dir).toPandas()
    assert (scores.probability_before - scores.probability_after).abs().max() <= 1e-12
    for _, group in scores.groupby("model_kind"):
        assert (
            len(group) * 2 == len(scores)
            and pairwise_auc(group.churn, group.probability_after) >= 0.87
        )


def test_loading_missing_or_partially_saved_model_raises(spark, tmp_path):
    (tmp_path / "forest" / "content=forest_trees").mkdir(parents=True)
    for kind in ("logistic", "forest"):
        with pytest.raises(MissingInputError, match=f"no saved {kind} model"):
            load_model(spark, str(tmp_path), kind)


def test_save_overwrites_model_and_target_encoding_together(spark, small_dir, tmp_path):
    saved = ModelSet.read(spark, small_dir)
    forests = saved.models["forest"]
    encoding_subset = TargetEncoding.of(saved.rates.table.where("category = 'gender'"))
    forest_subset = Forests(forests.table.where("tree_id % 2 = 0"), FEATURES)
    save_model(forests, saved.rates, str(tmp_path))
    save_model(forest_subset, encoding_subset, str(tmp_path))
    with pytest.raises(InvalidDataError, match="no rates for .*marital_status"):
        load_model(spark, str(tmp_path), "forest")
    loaded = load_model(
        spark, str(tmp_path), "forest", replace(DEFAULTS, categories=("gender",))
    )
    assert_same_table(
        loaded.models["forest"].table.toArrow(), forest_subset.table.toArrow()
    )
    assert_same_table(loaded.rates.table.toArrow(), encoding_subset.table.toArrow())

    failing_forest = Forests(
        forests.table.where("assert_true(tree_id IS NULL, 'stopped') IS NULL"), FEATURES
    )
    with pytest.raises(PySparkException, match="stopped"):
        save_model(failing_forest, saved.rates, str(tmp_path))
    with pytest.raises(MissingInputError):
        load_model(spark, str(tmp_path), "forest")


def test_evaluation_writes_results_per_model_and_overwrites_on_rerun(
    spark, small_dir, empty_dir, output
):
    metrics = saved_models.evaluate_saved_models(spark, small_dir).collect()
    partitions = {f"model={row.model_kind}_{row.model_id}" for row in metrics}
    results_dir = output / "evaluate_saved_models" / "results"
    assert (
        len(partitions) == 4
        and list_visible_names(results_dir / "reports") == partitions
    )
    assert spark.read.parquet(str(results_dir / "feature_ranking")).count() == 4 * 19
    saved_models.evaluate_saved_models(spark, empty_dir)
    assert (
        list_visible_names(results_dir / "reports")
        == list_visible_names(results_dir / "roc_curves")
        == set()
    )


def test_training_on_single_class_raises(spark, small_dir, tmp_path):
    settings = FAST_SETTINGS.under(str(tmp_path))
    retained_df = read_table(spark, small_dir, "card_accounts").where(
        "attrition_flag LIKE 'Existing%'"
    )
    prepared = training.prepare(retained_df, settings)
    for train_fn in (training.train_logistic, training.train_forest):
        with pytest.raises(InvalidDataError, match="both classes"):
            train_fn(prepared, settings)


def test_cli_trains_on_and_scores_csv_files(spark, small_dir, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_name, lines in (
        run_sql(small_dir, "FROM account_csv ORDER BY line_no")
        .to_pandas()
        .groupby("file_name")
    ):
        (input_dir / file_name.split("/")[-1]).write_text(
            "\n".join(lines.line_text), encoding="utf-8"
        )
    (tmp_path / "quick.toml").write_text(
        "[grid]\nenabled = false\n[forest]\nn_estimators = 5\n"
    )
    options = [
        str(input_dir),
        "--settings",
        str(tmp_path / "quick.toml"),
        "--output",
        str(tmp_path),
    ]

    assert (
        main(["check", str(input_dir), "--settings", str(tmp_path / "absent.toml")])
        == 1
    )
    assert "cannot use the settings" in capsys.readouterr().err
    assert main(["score", *options]) == 1
    assert "no saved forest model" in capsys.readouterr().err
    assert [main([command, *options]) for command in ("check", "run", "score")] == [
        0,
        0,
        0,
    ]
    scores_df = spark.read.parquet(str(tmp_path / "results" / "export_scores"))
    assert scores_df.where("probability IS NOT NULL").count() == len(
        read_valid_lines(small_dir, DEFAULTS)
    )
    assert main(["query", "null_counts", small_dir]) == main(["list"]) == 0
    assert "n_missing" in capsys.readouterr().out


def test_cli_infers_numeric_features(spark, tmp_path):
    # Synthetic data: members with few visits churn.
    records = [
        f'{"ab"[i % 2]},{i % 20},{i % 7}.5,"a\nb",{"gone" if i % 20 < 6 else "here"}'
        for i in range(200)
    ]
    (tmp_path / "members.csv").write_text(
        "\n".join(["Plan,Visits,Avg. fee,Note,Status", *records])
    )
    (tmp_path / "members.toml").write_text(
        'categories = ["Plan"]\nmeasures_from = "table"\ngrid.enabled = false\nforest.n_estimators = 5\n'
        'target = { column = "Status", mapping = { gone = 1 } }\n'
        'tuning = { folds = 2, logistic = "none", forest = { max_features = [1, "all"] } }\n'
    )
    options = [
        f"{tmp_path}/members.csv",
        "--settings",
        f"{tmp_path}/members.toml",
        "--output",
        str(tmp_path),
    ]
    for command in ("profile", "run", "tune", "score"):
        assert main([command, *options, "--multi-line"]) == 0

    def read_result(name):
        return spark.read.parquet(str(tmp_path / "results" / name)).toPandas()

    assert set(read_result("export_profile").query("statistic == 'r'").column_name) == {
        "Visits",
        "Avg. fee",
    }
    assert set(read_result("feature_ranking").feature) == {
        "Visits",
        "Avg. fee",
        "Plan_churn",
    }
    assert read_result("tuning").max_features.tolist() == ["1", "all"]
    assert read_result("export_scores").prediction.sum() == 60
