"""Pre-deployment model validation: comparison against saved models, and a save/load round-trip check."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stayline.functions.columns import all_not_null
from stayline.jobs import training
from stayline.models.store import Models, ModelSet, union_by_model_kind
from stayline.operators.accounts import UPDATE_ORDER, latest_updates
from stayline.operators.encoding import filter_scorable, with_label
from stayline.operators.roc import as_scores, roc_auc
from stayline.plans.parallel import run_concurrently, repartition_small_input
from stayline.plans.small import create_local_df
from stayline.plans.workspace import pinned
from stayline.settings import RunSettings


def retrain_and_compare(
    extract: DataFrame, updates: DataFrame, saved_models: ModelSet
) -> DataFrame:
    """Return the holdout AUC of each saved logistic model and of a retrained one (null ``model_id``).

    The new model is fitted on the extract with a refitted target encoding. The test set is the latest
    update of each customer not in the extract, limited to rows that both the saved and new encodings cover.
    """
    spark = extract.sparkSession
    settings = saved_models.settings
    old_models = saved_models.models["logistic"]
    prepared = training.encode_all(extract, settings)
    new_rate_columns = {
        category: f"new_{name}" for category, name in settings.rate_columns.items()
    }

    def build_test_set() -> DataFrame:
        columns = [
            "customer_id",
            *UPDATE_ORDER,
            settings.label,
            *settings.categories,
            *settings.measures,
        ]
        latest = latest_updates(with_label(updates, settings.target).select(columns))
        rows = latest.join(
            extract.select("customer_id").distinct(), "customer_id", "anti"
        )
        rows = saved_models.rates.apply(rows, settings.rate_columns, "customer_id")
        rows = prepared.rates.apply(rows, new_rate_columns, "customer_id")
        return pinned(
            filter_scorable(rows, settings).filter(
                all_not_null(new_rate_columns.values())
            )
        )

    def fit_new_model() -> Models | None:
        return (
            training.fit_logistic_model(prepared, settings)
            if prepared.classes.has_both
            else None
        )

    test_df, new_model = run_concurrently(spark, [build_test_set, fit_new_model])
    scores = old_models.score(test_df, [settings.label])
    if new_model:
        reencoded = test_df.withColumns(
            {
                settings.rate_columns[category]: col(name)
                for category, name in new_rate_columns.items()
            }
        )
        scores = scores.union(
            new_model.score(reencoded, [settings.label]).withColumn(
                "model_id", lit(None)
            )
        )
    auc_df = roc_auc(
        as_scores(scores, settings.label, "log_odds"), ["model_id"]
    ).select("model_id", "auc")

    # Emit a row for every model, even if the test set is empty.
    model_ids = [model.model_id for model in old_models.models] + [None]
    placeholders = create_local_df(
        spark,
        [(model_id, None) for model_id in model_ids],
        "model_id bigint, auc double",
    )
    n_test = lit(test_df.count()).cast("bigint").alias("n_test")
    return (
        placeholders.union(auc_df)
        .groupBy("model_id")
        .agg(n_test, F.max("auc").alias("auc"))
    )


def compare_reloaded(accounts: DataFrame, settings: RunSettings) -> DataFrame:
    """Fit and save both model kinds on all complete accounts; return probabilities before and after reloading."""
    prepared = training.encode_all(accounts, settings)
    rows = repartition_small_input(prepared.rows, settings.id_column)
    keep = [settings.id_column, settings.label]

    def score_round_trip(
        fit_fn: Callable[[training.PreparedData, RunSettings], Models],
    ) -> tuple[str, DataFrame]:
        fitted = fit_fn(prepared, settings)
        reloaded = training.save_and_reload(fitted, prepared.rates, settings)
        before_df = fitted.score(rows, [*keep, *settings.features]).drop("model_id")
        before_df = before_df.withColumnRenamed("probability_1", "probability_before")
        after_df = reloaded.score(before_df, [*keep, "probability_before"])
        return fitted.kind, after_df.select(
            *keep, "probability_before", col("probability_1").alias("probability_after")
        )

    fit_fns = [training.fit_logistic_model, training.fit_forest]
    scores = union_by_model_kind(
        dict(
            run_concurrently(
                accounts.sparkSession,
                [partial(score_round_trip, fit_fn) for fit_fn in fit_fns],
            )
        )
    )
    return scores.select(
        settings.id_column,
        "model_kind",
        settings.label,
        "probability_before",
        "probability_after",
    )
