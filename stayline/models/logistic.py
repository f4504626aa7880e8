"""Logistic regression: fitting with Spark ML, and scoring and SHAP values as native column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, expr, inline, when

from stayline.errors import InvalidDataError
from stayline.functions.columns import (
    all_finite,
    constant,
    to_sql_literal,
    to_positional_doubles,
    quoted,
)
from stayline.models.newton import NewtonSearch
from stayline.models.training_rows import ClassCounts, to_labelled_vectors
from stayline.operators.roc import as_scores, roc_auc
from stayline.plans.parallel import run_concurrently
from stayline.plans.small import collect_bounded, create_local_df
from stayline.plans.workspace import pinned
from stayline.settings import LogisticSettings
from stayline.sources.tables import SCHEMAS

MAX_MODELS = 1_000


@dataclass(frozen=True)
class LogisticModel:
    """A model whose churn log-odds are ``intercept`` plus the weighted sum of the features.

    ``objective`` holds the final training objective and is only set on freshly fitted models.
    """

    model_id: int | None
    intercept: float
    weights: Mapping[str, float]
    objective: float | None = None

    def log_odds_at(self, point: Mapping[str, float]) -> float:
        return self.intercept + sum(
            weight * point[name] for name, weight in self.weights.items()
        )


def fit_logistic(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: LogisticSettings,
    classes: ClassCounts | None = None,
) -> LogisticModel:
    """Fit on unscaled features, minimising total log-loss plus the L2 penalty ``sum(weights**2) / (2c)``.

    The intercept is not penalised. Pass precomputed ``classes`` to skip the counting pass.
    """
    classes = (classes or ClassCounts.of(rows, label)).require_both()
    estimator = LogisticRegression(
        # Spark averages the loss, so divide the penalty by the row count.
        regParam=1 / (settings.c * classes.total),
        standardization=False,
        maxIter=settings.max_iterations,
        family="binomial",
    )
    spark_model = estimator.fit(to_labelled_vectors(rows, features, label))

    # Spark ML stops near the minimum, but splits weight arbitrarily among collinear features,
    # which would affect rankings and SHAP values. Refine the solution with a few Newton steps.
    search = NewtonSearch.from_coefficients(
        np.r_[spark_model.intercept, spark_model.coefficients.toArray()]
    )
    values = rows.select(to_positional_doubles([label, *features]))
    for _ in range(
        max(1, settings.max_iterations - spark_model.summary.totalIterations)
    ):
        search = search.advanced(_aggregate_terms(values, search.terms), settings.c)
        if search.is_done:
            break
    intercept, *weights = search.best.tolist()
    return LogisticModel(
        0, intercept, dict(zip(features, weights, strict=True)), float(search.objective)
    )


def _aggregate_terms(
    values: DataFrame, compute_terms: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``compute_terms`` over rows of doubles in one pass, first within and then across partitions."""

    def sum_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_terms = [
            compute_terms(np.column_stack(batch.columns)) for batch in batches
        ]
        if batch_terms:
            yield pa.record_batch(
                {"position": np.arange(len(batch_terms[0])), "term": sum(batch_terms)}
            )

    sums = (
        values.mapInArrow(sum_partition_terms, "position bigint, term double")
        .groupBy("position")
        .sum("term")
    )
    return np.array([term for _, term in sorted(sums.collect())])


def fit_coefficients(
    rows: DataFrame, features: Sequence[str], label: str, settings: LogisticSettings
) -> DataFrame:
    """Fit a model and return each term's coefficient, along with the row count and objective.

    The result is empty unless both classes are present.
    """
    classes, terms = ClassCounts.of(rows, label), []
    if classes.has_both:
        model = fit_logistic(rows, features, label, settings, classes)
        coefficients = [("intercept", model.intercept), *model.weights.items()]
        terms = [
            (term, coefficient, classes.total, model.objective)
            for term, coefficient in coefficients
        ]
    return create_local_df(
        rows.sparkSession,
        terms,
        "term string, coefficient double, n_rows bigint, objective double",
    )


def _model_to_record(
    model: LogisticModel, features: Sequence[str]
) -> dict[str, float | None]:
    weights = {
        f"_weight{i}": model.weights.get(name, 0.0) for i, name in enumerate(features)
    }
    return {"model_id": model.model_id, "_intercept": model.intercept} | weights


def _to_array_literal(
    records: Sequence[Mapping[str, float | None]], features: Sequence[str]
) -> Column:
    """Encode the models as one array literal, so the generated code is independent of the model count."""
    weight_fields = ", ".join(f"_weight{i}: double" for i in range(len(features)))
    return constant(
        records,
        f"array<struct<model_id: bigint, _intercept: double, _base: double, {weight_fields}>>",
    )


def _log_odds(features: Sequence[str]) -> Column:
    products = (f"_weight{i} * {quoted(name)}" for i, name in enumerate(features))
    return expr(" + ".join(["_intercept", *products])).alias("log_odds")


def cross_validate(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    n_folds: int,
    settings: LogisticSettings,
) -> DataFrame:
    """Return held-out accuracy and AUC per fold, or nulls if its train or test split lacks a class."""
    spark = rows.sparkSession
    counts = ClassCounts.by_fold(rows, label, n_folds)
    valid_folds = {
        fold: train
        for fold, (train, test) in enumerate(counts)
        if train.has_both and test.has_both
    }
    fit_tasks = [
        partial(
            fit_logistic,
            rows.filter(col("fold") != fold),
            features,
            label,
            settings,
            train,
        )
        for fold, train in valid_folds.items()
    ]
    models = dict(zip(valid_folds, run_concurrently(spark, fit_tasks), strict=True))
    fold_records = [
        _model_to_record(models[fold], features) if fold in models else {}
        for fold in range(n_folds)
    ]
    held_out = (
        rows.select(
            "*", inline(array(_to_array_literal(fold_records, features)[col("fold")]))
        )
        .select("fold", label, _log_odds(features))
        .transform(as_scores, label, "log_odds")
    )
    accuracy = held_out.groupBy("fold").agg(
        expr("avg(int(int(log_odds > 0) = true_label)) AS accuracy")
    )
    auc = roc_auc(held_out, ["fold"])
    sizes = [
        (fold, train.total, test.total) for fold, (train, test) in enumerate(counts)
    ]
    return (
        create_local_df(spark, sizes, "fold int, n_train bigint, n_test bigint")
        .join(accuracy, "fold", "left")
        .join(auc.select("fold", "auc"), "fold", "left")
    )


def compute_fold_accuracies(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    n_folds: int,
    param_grid: Sequence[LogisticSettings],
) -> list[list[float]]:
    """Return the held-out accuracy for each hyperparameter setting and fold.

    All models share the same Newton passes over the data: about a dozen, regardless of the model count.
    """
    values = pinned(rows.select(to_positional_doubles(["fold", label, *features])))
    means = np.array(values.agg(*map(avg, values.columns[1:])).first())
    searches = {
        (params, fold): NewtonSearch.from_means(means)
        for params in param_grid
        for fold in range(n_folds)
    }
    for step in range(max(params.max_iterations for params in param_grid)):
        active = {
            key: state
            for key, state in searches.items()
            if not state.is_done and step < key[0].max_iterations
        }
        if not active:
            break
        sums = np.split(
            _aggregate_terms(values, partial(_compute_training_terms, active)),
            len(active),
        )
        for ((params, fold), search), terms in zip(active.items(), sums, strict=True):
            searches[params, fold] = search.advanced(terms, params.c)
    n_correct, n_test = (
        _aggregate_terms(values, partial(_count_held_out_correct, searches))
        .reshape(-1, 2)
        .T
    )
    accuracies = dict(zip(searches, (n_correct / n_test).tolist(), strict=True))
    return [
        [accuracies[params, fold] for fold in range(n_folds)] for params in param_grid
    ]


def _compute_training_terms(
    searches: Mapping[tuple[LogisticSettings, int], NewtonSearch], table: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            search.terms(table[table[:, 0] != fold, 1:])
            for (_, fold), search in searches.items()
        ]
    )


def _count_held_out_correct(
    searches: Mapping[tuple[LogisticSettings, int], NewtonSearch], table: np.ndarray
) -> np.ndarray:
    counts = []
    for (_, fold), search in searches.items():
        held_out = table[table[:, 0] == fold]
        predictions = (
            search.best[0] + (held_out[:, 2:] - search.centre) @ search.best[1:] > 0
        )
        counts += [np.sum(predictions == held_out[:, 1]), len(held_out)]
    return np.array(counts, float)


@dataclass(frozen=True)
class LogisticModels:
    """Logistic models over the same features, applied together in one scan."""

    spark: SparkSession
    models: Sequence[LogisticModel]
    features: Sequence[str]

    kind = "logistic"
    table_name = "linear_models"

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> LogisticModels:
        models = [
            LogisticModel(
                row.model_id,
                row.intercept,
                dict(zip(row.feature_names, row.coefficients, strict=True)),
            )
            for row in collect_bounded(table, MAX_MODELS, "logistic models")
        ]
        if unknown := {name for model in models for name in model.weights} - set(
            features
        ):
            raise InvalidDataError(
                f"the logistic models take features that the settings lack: {sorted(unknown)}"
            )
        return cls(table.sparkSession, models, features)

    @property
    def table(self) -> DataFrame:
        rows = [
            (
                model.model_id,
                model.intercept,
                list(model.weights),
                list(model.weights.values()),
            )
            for model in self.models
        ]
        return create_local_df(self.spark, rows, SCHEMAS[self.table_name])

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return ``log_odds`` and class probabilities per row and model, or nulls unless all features are finite."""
        records = [_model_to_record(model, self.features) for model in self.models]
        return (
            self._beside(rows, records)
            .select(*map(quoted, keep), "model_id", _log_odds(self.features))
            .selectExpr(
                "*",
                "1 / (1 + exp(log_odds)) AS probability_0",
                "1 / (1 + exp(-log_odds)) AS probability_1",
            )
        )

    def explain(
        self, rows: DataFrame, keep: Sequence[str], background: DataFrame | None = None
    ) -> DataFrame:
        """Return ``shap_<feature>`` values per row and model, in log-odds, relative to the background means.

        ``base_value`` and the SHAP values sum to ``log_odds``. ``background`` defaults to ``rows``.
        """
        valid_rows = (rows if background is None else background).filter(
            all_finite(self.features)
        )
        means_row = valid_rows.selectExpr(
            *(f"coalesce(avg({quoted(name)}), 0D)" for name in self.features)
        ).first()
        means = dict(zip(self.features, means_row, strict=True))
        records = [
            _model_to_record(model, self.features) | {"_base": model.log_odds_at(means)}
            for model in self.models
        ]
        shap_columns = (
            expr(
                f"_weight{i} * ({quoted(name)} - {to_sql_literal(mean)}) AS {quoted(f'shap_{name}')}"
            )
            for i, (name, mean) in enumerate(means.items())
        )
        base_value = col("_base").alias("base_value")
        with_models = self._beside(rows, records)
        return with_models.select(
            *map(quoted, keep),
            "model_id",
            base_value,
            _log_odds(self.features),
            *shap_columns,
        )

    def importances(self) -> DataFrame:
        """Return each model's signed coefficients as feature importances."""
        rows = [
            (model.model_id, name, model.weights.get(name, 0.0))
            for model in self.models
            for name in self.features
        ]
        return create_local_df(
            self.spark, rows, "model_id bigint, feature string, importance double"
        )

    def _beside(
        self, rows: DataFrame, records: Sequence[Mapping[str, float | None]]
    ) -> DataFrame:
        """Explode each row into one per model, adding its coefficients (null unless all features are finite)."""
        ids_only = _to_array_literal(
            [{"model_id": model.model_id} for model in self.models], self.features
        )
        models = when(
            all_finite(self.features), _to_array_literal(records, self.features)
        ).otherwise(ids_only)
        return rows.select("*", inline(models))
