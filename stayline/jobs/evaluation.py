"""Write model evaluation outputs: classification reports, ROC curves, SHAP values and feature rankings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from stayline.functions.columns import SCORE_DECIMALS
from stayline.functions.labels import predict_class
from stayline.models.explanations import (
    rank_importances,
    shap_by_value_bin,
    shap_ranking,
)
from stayline.models.forests import Forests
from stayline.models.store import MODEL_KEYS, Models, ModelSet, union_by_model_kind
from stayline.operators import metrics, roc
from stayline.operators.encoding import filter_scorable, with_label
from stayline.plans.parallel import run_concurrently, repartition_small_input
from stayline.plans.workspace import pinned
from stayline.settings import RunSettings
from stayline.sources.reports import write_reports
from stayline.sources.tables import write_table


def feature_ranking(models: Mapping[str, Models]) -> DataFrame:
    """Rank each model's features by signed coefficient or by decrease in impurity."""
    return rank_importances(
        union_by_model_kind(
            {kind: group.importances() for kind, group in models.items()}
        ),
        MODEL_KEYS,
    )


def write_classification_reports(
    scores: DataFrame, settings: RunSettings, by_split: bool = False
) -> DataFrame:
    """Write ``reports``: a CSV file per model, or per model and split, named like ``forest_0_test``."""
    name_parts: list[Column | str] = list(MODEL_KEYS)
    if by_split:
        name_parts.append(when(col("is_test"), "test").otherwise("train"))
    named_scores = scores.withColumn("model", concat_ws("_", *name_parts))
    reports = pinned(
        metrics.classification_report(named_scores, ["model", *MODEL_KEYS])
    )
    write_reports(reports, "model", f"{settings.results_dir}/reports")
    return reports.drop("model")


def write_roc_curves(scores: DataFrame, settings: RunSettings) -> DataFrame:
    """Write ``roc_curves``, partitioned by model, and ``roc_auc``. Return the AUC table."""
    curves_df, auc_df = roc.curve_and_auc(scores, MODEL_KEYS)
    write_tasks = [
        partial(
            write_table, curves_df, f"{settings.results_dir}/roc_curves", MODEL_KEYS
        ),
        partial(write_table, auc_df, f"{settings.results_dir}/roc_auc"),
    ]
    return run_concurrently(scores.sparkSession, write_tasks)[-1]


def write_feature_ranking(
    models: Mapping[str, Models], settings: RunSettings
) -> DataFrame:
    """Write the ``feature_ranking`` table, partitioned by model."""
    return write_table(
        feature_ranking(models), f"{settings.results_dir}/feature_ranking", MODEL_KEYS
    )


def shap_values(
    models: Models,
    rows: DataFrame,
    keep: Sequence[str],
    background: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Compute SHAP values for every row. For forests, a restart reuses the rows checkpointed in ``shap_waves``."""
    if isinstance(models, Forests):
        return models.explain_in_waves(rows, keep, f"{settings.results_dir}/shap_waves")
    return models.explain(rows, keep, background)


def write_shap(
    models: Models, rows: DataFrame, background: DataFrame, settings: RunSettings
) -> DataFrame:
    """Write a model kind's ``shap_values`` with the feature columns, then ``shap_summary`` and ``shap_ranking``."""
    shap_df = shap_values(
        models, rows, [settings.id_column, *settings.features], background, settings
    )
    shap_df = write_table(shap_df, f"{settings.results_dir}/shap_values/{models.kind}")
    ranking = shap_ranking(shap_df, ["model_id"], settings.features)
    write_tasks = [
        partial(write_shap_summary, models.kind, shap_df, rows, settings),
        partial(
            write_table, ranking, f"{settings.results_dir}/shap_ranking/{models.kind}"
        ),
    ]
    return run_concurrently(rows.sparkSession, write_tasks)[-1]


def write_shap_summary(
    kind: str, explained: DataFrame, rows: DataFrame, settings: RunSettings
) -> DataFrame:
    """Write a model kind's ``shap_summary``: SHAP values aggregated by feature value bin, partitioned by model."""
    summary = shap_by_value_bin(explained, rows, ["model_id"], settings.features)
    return write_table(
        summary, f"{settings.results_dir}/shap_summary/{kind}", ["model_id"]
    )


def evaluate(
    models: Mapping[str, Models],
    scores: DataFrame,
    rows: DataFrame,
    background: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Write every model's report, ROC curve, feature ranking and SHAP values; return reports and AUC.

    ``scores`` holds the models' saved predictions for ``rows``, in the ``roc.as_scores`` schema.
    """
    reports, auc_df, *_ = run_concurrently(
        rows.sparkSession,
        [
            partial(write_classification_reports, scores, settings),
            partial(write_roc_curves, scores, settings),
            partial(write_feature_ranking, models, settings),
            *(
                partial(write_shap, group, rows, background, settings)
                for group in models.values()
            ),
        ],
    )
    return reports.join(auc_df.select(*MODEL_KEYS, "auc"), list(MODEL_KEYS), "left")


def build_labelled_features(
    accounts: DataFrame, saved_models: ModelSet, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return the id, label, ``keep`` columns and features of the accounts that the saved models can score."""
    settings = saved_models.settings
    labelled = with_label(accounts, settings.target)
    return filter_scorable(
        saved_models.features_of(labelled, [settings.id_column, settings.label, *keep]),
        settings,
    )


def evaluate_saved(
    accounts: DataFrame, saved_models: ModelSet, settings: RunSettings
) -> DataFrame:
    """Evaluate saved models on labelled accounts, writing their ``predictions`` and all ``evaluate`` outputs."""
    rows = repartition_small_input(
        build_labelled_features(accounts, saved_models), settings.id_column, reused=True
    )
    probabilities = saved_models.probabilities(
        rows, [settings.id_column, settings.label]
    )
    predictions = probabilities.withColumn(
        "prediction", predict_class(col("probability"), SCORE_DECIMALS)
    )
    saved_predictions = write_table(predictions, f"{settings.results_dir}/predictions")
    return evaluate(
        saved_models.models,
        roc.as_scores(saved_predictions, settings.label, "probability"),
        rows,
        rows,
        settings,
    )
