"""Model training queries on ``card_accounts``, and end-to-end pipelines that start from ``account_csv``."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, when

from stayline.jobs import comparison, evaluation, runs, training, tuning
from stayline.models import logistic
from stayline.models.explanations import rank_importances
from stayline.models.group_logistic import fit_by_group
from stayline.models.store import ModelSet
from stayline.operators.encoding import with_label
from stayline.operators.splitting import assign_folds
from stayline.plans.parallel import run_concurrently
from stayline.plans.workspace import get_job_output_dir, pinned
from stayline.settings import (
    DEFAULTS,
    FOUR_FIELDS,
    MEASURES,
    STUDY,
    ForestGrid,
    ForestSettings,
    RunSettings,
)
from stayline.sources.tables import read_table, write_table


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_accounts")


def _prepare_training_data(
    spark: SparkSession, data_dir: str, job: str
) -> tuple[training.PreparedData, RunSettings]:
    settings = DEFAULTS.under(get_job_output_dir(spark, job))
    return training.prepare(_accounts(spark, data_dir), settings), settings


def churn_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate both churn models from the raw exports, and return their test predictions."""
    return runs.churn_run(
        read_table(spark, data_dir, "account_csv"),
        DEFAULTS.under(get_job_output_dir(spark, "churn_run")),
    )


def churn_probability_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the churn pipeline on two categorical and two numeric features, and return class probabilities."""
    settings = FOUR_FIELDS.under(get_job_output_dir(spark, "churn_probability_run"))
    return runs.churn_run(read_table(spark, data_dir, "account_csv"), settings)


def churn_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploratory study: profile the exports, then train, reload and compare both models."""
    return runs.study_run(
        read_table(spark, data_dir, "account_csv"),
        STUDY.under(get_job_output_dir(spark, "churn_study_run")),
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model on the training set, save it, and score all complete accounts."""
    dataset, settings = _prepare_training_data(spark, data_dir, "train_logistic")
    scores = training.predict(
        training.train_logistic(dataset, settings), dataset.rows, settings
    )
    return scores.selectExpr(
        "row_id", "churn", "is_test", "probability_1 AS probability", "prediction"
    )


def trained_logistic_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model and write log-odds SHAP values for the test set, with the training set as background."""
    dataset, settings = _prepare_training_data(spark, data_dir, "trained_logistic_shap")
    model = training.train_logistic(dataset, settings)
    shap_values = model.explain(
        dataset.test, ["row_id", "churn"], background=dataset.train
    ).drop("model_id")
    return write_table(shap_values, f"{settings.results_dir}/shap_values/{model.kind}")


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model to convergence on all complete accounts and return its coefficients."""
    encoded_accounts = training.encode_all(_accounts(spark, data_dir), DEFAULTS).rows
    return logistic.fit_coefficients(
        encoded_accounts, DEFAULTS.features, DEFAULTS.label, DEFAULTS.logistic
    )


def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's per-fold accuracy and AUC from stratified five-fold cross-validation."""
    encoded_accounts = training.encode_all(_accounts(spark, data_dir), DEFAULTS).rows
    n_folds = DEFAULTS.grid.folds
    accounts_with_folds = assign_folds(
        pinned(encoded_accounts), "row_id", DEFAULTS.label, n_folds
    )
    return logistic.cross_validate(
        accounts_with_folds,
        DEFAULTS.features,
        DEFAULTS.label,
        n_folds,
        DEFAULTS.logistic,
    )


def logistic_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model on the measures for each branch with at least 100 valid rows and both classes."""
    labelled_accounts = with_label(_accounts(spark, data_dir), DEFAULTS.target)
    return fit_by_group(
        labelled_accounts,
        "branch_code",
        "row_id",
        MEASURES,
        DEFAULTS.label,
        DEFAULTS.logistic,
    )


def retrain_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a retrained logistic model with the saved ones by AUC on customers added after the extract."""
    saved = ModelSet.read(spark, data_dir, ["logistic"])
    updates = read_table(spark, data_dir, "account_updates")
    return comparison.retrain_and_compare(_accounts(spark, data_dir), updates, saved)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest of 100 fully grown trees without grid search, save it, and return class probabilities."""
    dataset, settings = _prepare_training_data(spark, data_dir, "forest_fit")
    forest, _ = training.train_forest(
        dataset, replace(settings, grid=ForestGrid(enabled=False))
    )
    return training.predict(forest, dataset.rows, settings).drop("model_id")


def train_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cross-validated grid search, then refit, save and test the best forest; return one row per candidate."""
    dataset, settings = _prepare_training_data(spark, data_dir, "train_forest_grid")
    forest, grid_search = training.train_forest(dataset, settings)
    test_predictions = write_table(
        training.predict(forest, dataset.test, settings),
        f"{settings.results_dir}/predictions",
    )
    accuracy = test_predictions.agg(expr("avg(int(prediction = churn))")).first()[0]
    return grid_search.table(spark).withColumn(
        "test_accuracy", when(col("is_best"), lit(accuracy).cast("double"))
    )


def estimator_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the logistic penalty and forest node sizes on all complete accounts, and save the best model of each kind."""
    settings = DEFAULTS.under(get_job_output_dir(spark, "estimator_grid_search"))
    return tuning.tune(_accounts(spark, data_dir), settings)


def train_remaining_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on every numeric column left after encoding, including IDs, and score all complete accounts."""
    # row_id is itself a feature here, so use a copy of it as the row identifier.
    accounts = _accounts(spark, data_dir).withColumn("account", col("row_id"))
    settings = replace(
        DEFAULTS,
        id_column="account",
        measures_from="table",
        grid=ForestGrid(enabled=False),
    )
    settings = training.resolve_measures(
        accounts, settings.under(get_job_output_dir(spark, "train_remaining_columns"))
    )
    dataset = training.prepare(accounts, settings)
    training_tasks = [
        partial(train_fn, dataset, settings)
        for train_fn in (training.train_logistic, training.train_forest)
    ]
    logistic_model, (forest, _) = run_concurrently(spark, training_tasks)
    evaluation.write_feature_ranking(
        {logistic_model.kind: logistic_model, forest.kind: forest}, settings
    )

    passthrough_columns = ["account", "churn", "is_test", *settings.features]
    forest_scores = forest.score(dataset.rows, passthrough_columns).selectExpr(
        *passthrough_columns, "probability_1 AS forest_probability"
    )
    return logistic_model.score(forest_scores, forest_scores.columns).select(
        col("account").alias("row_id"),
        "churn",
        "is_test",
        array(*settings.features).alias("features"),
        col("probability_1").alias("logistic_probability"),
        "forest_probability",
    )


def publish_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fully grown forest on all complete accounts, save it with its encoding rates, and read back its nodes."""
    settings = replace(DEFAULTS, grid=ForestGrid(enabled=False)).under(
        get_job_output_dir(spark, "publish_forest")
    )
    forest, _ = training.train_forest(
        training.encode_all(_accounts(spark, data_dir), settings), settings
    )
    return forest.nodes().selectExpr(
        "int(tree_id) AS tree_no", "* EXCEPT (model_id, tree_id)"
    )


def trained_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance using a forest of 200 trees of depth 5 fitted on all complete accounts."""
    settings = replace(DEFAULTS, forest=ForestSettings(max_depth=5, n_estimators=200))
    dataset = training.encode_all(_accounts(spark, data_dir), settings)
    importances = training.fit_forest(dataset, settings).importances()
    n_rows = lit(dataset.classes.total).cast("bigint").alias("n_rows")
    ranking = rank_importances(importances, ["model_id"], decimals=None)
    return ranking.select("feature", n_rows, "importance", "importance_rank")


def trained_forest_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best forest by grid search and write its exact per-feature SHAP values for the test set."""
    dataset, settings = _prepare_training_data(spark, data_dir, "trained_forest_shap")
    forest, _ = training.train_forest(dataset, settings)
    shap_values = evaluation.shap_values(
        forest, dataset.test, ["row_id", "churn"], dataset.train, settings
    )
    return write_table(
        shap_values.drop("model_id"),
        f"{settings.results_dir}/shap_values/{forest.kind}",
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's predicted probability before saving and after reloading, for both model kinds."""
    settings = replace(DEFAULTS, forest=ForestSettings(max_depth=4, n_estimators=200))
    output_dir = get_job_output_dir(spark, "model_save_reload")
    return comparison.compare_reloaded(
        _accounts(spark, data_dir), settings.under(output_dir)
    )
