"""Scoring, evaluation and explanation queries for the saved models on ``card_accounts``.

An account is *scorable* if its measures are finite and all its category values have a saved target-encoding rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayline.functions.columns import SCORE_DECIMALS, round_half_even
from stayline.functions.labels import predict_class
from stayline.jobs import evaluation
from stayline.models import explanations
from stayline.models.store import (
    MODEL_KINDS,
    MODEL_KEYS,
    ModelSet,
    read_models,
    union_by_model_kind,
)
from stayline.operators import roc
from stayline.operators.accounts import latest_accounts, top_k_per_group
from stayline.plans.parallel import repartition_small_input
from stayline.plans.workspace import get_job_output_dir
from stayline.settings import DEFAULTS, RETAINED_OUTCOME
from stayline.sources.tables import read_table

_FEATURES = DEFAULTS.features


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_accounts")


def _read_scorable_accounts(
    spark: SparkSession, data_dir: str, saved: ModelSet, reused: bool = False
) -> DataFrame:
    """Read scorable accounts, repartitioning small inputs so expensive forest computations use all cores."""
    return repartition_small_input(
        evaluation.build_labelled_features(_accounts(spark, data_dir), saved),
        "row_id",
        reused,
    )


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's log-odds, class probabilities and predicted class for each logistic model."""
    saved = ModelSet.read(spark, data_dir, ["logistic"])
    scores = saved.models["logistic"].score(
        saved.features_of(_accounts(spark, data_dir), ["row_id"]), ["row_id"]
    )
    return scores.selectExpr(
        "model_id",
        "row_id",
        "log_odds",
        "probability_0",
        "probability_1",
        "int(log_odds > 0) AS prediction",
    )


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's class probabilities and predicted class for each random forest."""
    saved = ModelSet.read(spark, data_dir, ["forest"])
    features = saved.features_of(
        repartition_small_input(_accounts(spark, data_dir), "row_id"), ["row_id"]
    )
    prediction = predict_class(col("probability_1"), SCORE_DECIMALS).alias("prediction")
    scores = saved.models["forest"].score(features, ["row_id"])
    return scores.select(
        "model_id", "row_id", "probability_0", "probability_1", prediction
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved model's report, ROC curve, SHAP values and feature ranking; return reports and AUC."""
    settings = DEFAULTS.under(get_job_output_dir(spark, "evaluate_saved_models"))
    return evaluation.evaluate_saved(
        _accounts(spark, data_dir), ModelSet.read(spark, data_dir), settings
    )


def roc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all saved models' ROC curves to compare their true positive rates at each false positive rate."""
    saved = ModelSet.read(spark, data_dir)
    probabilities = saved.probabilities(
        _read_scorable_accounts(spark, data_dir, saved), ["row_id", DEFAULTS.label]
    )
    return roc.compare_curves(
        roc.as_scores(probabilities, DEFAULTS.label, "probability"), MODEL_KEYS
    )


def auc_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC for each logistic model and branch."""
    saved = ModelSet.read(spark, data_dir, ["logistic"])
    accounts = evaluation.build_labelled_features(
        _accounts(spark, data_dir), saved, ("branch_code",)
    )
    scores = saved.models["logistic"].score(accounts, ["branch_code", DEFAULTS.label])
    return roc.roc_auc(
        roc.as_scores(scores, DEFAULTS.label, "log_odds"), ["model_id", "branch_code"]
    )


def at_risk_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten active customers with the highest churn risk for each branch and logistic model."""
    saved = ModelSet.read(spark, data_dir, ["logistic"])
    passthrough_columns = ["row_id", "customer_id", "branch_code", "attrition_flag"]
    latest_records = latest_accounts(
        saved.features_of(_accounts(spark, data_dir), passthrough_columns)
    )
    active_accounts = latest_records.filter(col("attrition_flag") == RETAINED_OUTCOME)
    scores = (
        saved.models["logistic"]
        .score(active_accounts, ["customer_id", "branch_code"])
        .filter("log_odds IS NOT NULL")
    )
    order_by = [round_half_even(col("log_odds"), SCORE_DECIMALS).desc(), "customer_id"]
    return top_k_per_group(
        scores, ["model_id", "branch_code"], order_by, 10, "risk_rank"
    ).selectExpr(
        "model_id",
        "branch_code",
        "risk_rank",
        "customer_id",
        "probability_1 AS probability",
    )


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by coefficient (logistic models) or impurity decrease (forests)."""
    return evaluation.feature_ranking(
        {kind: read_models(spark, data_dir, kind, _FEATURES) for kind in MODEL_KINDS}
    )


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature SHAP values for each scorable account's logistic score."""
    saved = ModelSet.read(spark, data_dir, ["logistic"])
    accounts = evaluation.build_labelled_features(_accounts(spark, data_dir), saved)
    shap_values = saved.models["logistic"].explain(accounts, ["row_id"])
    return shap_values.select("model_id", *shap_values.drop("model_id").columns)


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature SHAP values for each scorable account's forest score."""
    saved = ModelSet.read(spark, data_dir, ["forest"])
    shap_values = saved.models["forest"].explain(
        _read_scorable_accounts(spark, data_dir, saved), ["row_id"]
    )
    return shap_values.select("model_id", *shap_values.drop("model_id").columns)


def shap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by mean absolute SHAP value over all scorable accounts."""
    saved = ModelSet.read(spark, data_dir)
    accounts = _read_scorable_accounts(spark, data_dir, saved, reused=True)
    return union_by_model_kind(
        {
            kind: explanations.shap_ranking(
                models.explain(accounts, ["row_id"]), ["model_id"], _FEATURES
            )
            for kind, models in saved.models.items()
        }
    )


def shap_ranking_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the forests' mean absolute SHAP values from a fixed-size sample, to within 5% of the largest value."""
    saved = ModelSet.read(spark, data_dir, ["forest"])
    accounts = _read_scorable_accounts(spark, data_dir, saved, reused=True)
    return explanations.estimate_shap_ranking(
        saved.models["forest"], accounts, "row_id", DEFAULTS.seed
    )


def shap_by_value_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each forest's SHAP values by feature value bin for the SHAP summary plot."""
    saved = ModelSet.read(spark, data_dir, ["forest"])
    accounts = _read_scorable_accounts(spark, data_dir, saved, reused=True)
    shap_values = saved.models["forest"].explain(accounts, ["row_id", *_FEATURES])
    return explanations.shap_by_value_bin(
        shap_values, accounts, ["model_id"], _FEATURES
    ).drop("mean_value")


def logistic_shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a SHAP summary of how low and high feature values affect each logistic model's log-odds."""
    saved = ModelSet.read(spark, data_dir, ["logistic"])
    accounts = _read_scorable_accounts(spark, data_dir, saved, reused=True)
    shap_values = saved.models["logistic"].explain(accounts, _FEATURES)
    settings = DEFAULTS.under(get_job_output_dir(spark, "logistic_shap_summary"))
    return evaluation.write_shap_summary("logistic", shap_values, accounts, settings)


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three churn reasons for each account that a saved forest predicts will churn."""
    saved = ModelSet.read(spark, data_dir, ["forest"])
    return explanations.churn_reasons(
        saved.models["forest"],
        _read_scorable_accounts(spark, data_dir, saved),
        "row_id",
    )
