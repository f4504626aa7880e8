"""Prepare training and test sets from accounts, then fit and save logistic and forest models."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayline.functions.columns import all_finite, all_not_null
from stayline.functions.labels import predict_class
from stayline.models.binned_rows import BinnedRows
from stayline.models.forest_growth import grow_level_wise, grow_forests, task_rows
from stayline.models.forests import Forests
from stayline.models.logistic import LogisticModels, fit_logistic
from stayline.models.search import SearchResult, search_grid
from stayline.models.shallow_forests import (
    fit_shallow_forest,
    has_few_draws,
    is_shallow,
)
from stayline.models.store import Models, load_model, save_model
from stayline.models.training_rows import ClassCounts
from stayline.operators.encoding import TargetEncoding, build_model_input, with_label
from stayline.operators.profile import numeric_columns
from stayline.operators.splitting import split
from stayline.plans.parallel import run_concurrently, repartition_small_input
from stayline.plans.workspace import pinned
from stayline.settings import ForestSettings, RunSettings
from stayline.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedData:
    """Encoded rows (id, label, features and, if split, ``is_test``) and their target encoding."""

    rows: DataFrame
    rates: TargetEncoding
    label: str

    @cached_property
    def classes(self) -> ClassCounts:
        """Class counts of the training set."""
        return ClassCounts.of(self.train, self.label)

    @property
    def train(self) -> DataFrame:
        return (
            self.rows.filter("NOT is_test")
            if "is_test" in self.rows.columns
            else self.rows
        )

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("is_test")


def resolve_measures(accounts: DataFrame, settings: RunSettings) -> RunSettings:
    """Return the settings with measures inferred from the table schema, unless they are listed explicitly.

    Use the numeric columns in schema order, excluding id, target and categories. Log skipped non-numeric columns.
    """
    if settings.measures_from == "list":
        return settings
    reserved = {
        name.lower()
        for name in (
            settings.id_column,
            settings.target.column,
            settings.label,
            *settings.categories,
        )
    }
    candidates = [name for name in accounts.columns if name.lower() not in reserved]
    measures = tuple(name for name in numeric_columns(accounts) if name in candidates)
    if non_numeric := [name for name in candidates if name not in measures]:
        log.warning(
            "columns that are not numeric are no features: %s", ", ".join(non_numeric)
        )
    return replace(settings, measures=measures, measures_from="list")


def _drop_incomplete_rows(labelled: DataFrame, settings: RunSettings) -> DataFrame:
    return labelled.filter(
        all_finite(settings.measures) & all_not_null(settings.categories)
    )


def encode_all(accounts: DataFrame, settings: RunSettings) -> PreparedData:
    """Encode all complete accounts without splitting. The target encoding is fitted before any row is dropped."""
    labelled = with_label(accounts, settings.target)
    encoding = TargetEncoding.learn(labelled, settings)
    keep = [settings.id_column, settings.label]
    return PreparedData(
        build_model_input(
            _drop_incomplete_rows(labelled, settings), encoding, settings, keep
        ),
        encoding,
        settings.label,
    )


def with_test_flag(labelled: DataFrame, settings: RunSettings) -> DataFrame:
    """Add the ``is_test`` column using the configured train/test split."""
    stratify_by = settings.label if settings.stratify else None
    return split(
        labelled, settings.id_column, settings.test_share, settings.seed, stratify_by
    )


def prepare(accounts: DataFrame, settings: RunSettings) -> PreparedData:
    """Encode and split the accounts that have all features, and write them to ``prepared``.

    If the target encoding is fitted on the training set only, unseen categories in the test set encode to null.
    """
    labelled = with_label(accounts, settings.target)
    split_fn = partial(
        with_test_flag, _drop_incomplete_rows(labelled, settings), settings
    )
    if settings.rates_from == "all":
        split_df, encoding = run_concurrently(
            accounts.sparkSession,
            [split_fn, partial(TargetEncoding.learn, labelled, settings)],
        )
    else:
        split_df = split_fn()
        encoding = TargetEncoding.learn(split_df.filter("NOT is_test"), settings)
    rows = build_model_input(
        split_df, encoding, settings, [settings.id_column, settings.label, "is_test"]
    )
    return PreparedData(
        write_table(rows, f"{settings.results_dir}/prepared", ["is_test"]),
        encoding,
        settings.label,
    )


def fit_logistic_model(prepared: PreparedData, settings: RunSettings) -> LogisticModels:
    """Fit a logistic regression model on the training set."""
    model = fit_logistic(
        prepared.train,
        settings.features,
        settings.label,
        settings.logistic,
        prepared.classes,
    )
    return LogisticModels(prepared.rows.sparkSession, [model], settings.features)


def fit_forest(prepared: PreparedData, settings: RunSettings) -> Forests:
    """Fit ``settings.forest`` on the training set, using Spark ML for shallow forests on small datasets."""
    forest = settings.forest
    if not is_shallow(forest):
        return grown_forest(prepared, forest, settings)
    n_rows = prepared.classes.require_both().total
    columns = (settings.features, settings.label, settings.id_column)
    if has_few_draws(forest, n_rows):
        trees = fit_shallow_forest(
            prepared.train, *columns, forest, settings.seed, prepared.classes
        )
    else:
        binned = BinnedRows.of(
            prepared.train, *columns, n_rows, forest.max_bins, settings.seed
        )
        trees = grow_level_wise(binned, forest, n_rows)
    return Forests(pinned(trees), settings.features)


def grown_forest(
    prepared: PreparedData, forest: ForestSettings, settings: RunSettings
) -> Forests:
    """Fit a forest of any depth. On a large training set, a restart reuses trees checkpointed in ``forest_waves``."""
    n_rows = prepared.classes.require_both().total
    columns = (settings.features, settings.label, settings.id_column)
    binned = BinnedRows.of(
        prepared.train, *columns, n_rows, forest.max_bins, settings.seed
    )
    trees = grow_forests(
        binned, [forest], n_rows, folder=f"{settings.results_dir}/forest_waves"
    )
    return Forests(
        trees if n_rows > task_rows(trees.sparkSession) else pinned(trees),
        settings.features,
    )


def save_and_reload(
    models: Models, encoding: TargetEncoding, settings: RunSettings
) -> Models:
    """Save the models under their model kind and return the reloaded models."""
    save_model(models, encoding, settings.models_dir)
    return load_model(models.spark, settings.models_dir, models.kind, settings).models[
        models.kind
    ]


def train_logistic(prepared: PreparedData, settings: RunSettings) -> LogisticModels:
    """Fit the logistic model on the training set and save it."""
    return save_and_reload(
        fit_logistic_model(prepared, settings), prepared.rates, settings
    )


def train_forest(
    prepared: PreparedData, settings: RunSettings
) -> tuple[Forests, SearchResult | None]:
    """Fit and save the best forest found by grid search, or ``settings.forest`` if grid search is disabled."""
    if not settings.grid.enabled:
        return (
            save_and_reload(fit_forest(prepared, settings), prepared.rates, settings),
            None,
        )
    search = search_grid(prepared.train, settings, f"{settings.results_dir}/grid_folds")
    write_table(
        search.table(prepared.rows.sparkSession).coalesce(1),
        f"{settings.results_dir}/grid_search",
    )
    # Refit with the best hyperparameters using the same trainer as the grid search, regardless of depth.
    best_model = grown_forest(prepared, search.cells[search.best_cell], settings)
    return save_and_reload(best_model, prepared.rates, settings), search


def predict(models: Models, rows: DataFrame, settings: RunSettings) -> DataFrame:
    """Score prepared rows, returning their non-feature columns, both class probabilities and the ``prediction``."""
    keep = [name for name in rows.columns if name not in settings.features]
    scores = models.score(repartition_small_input(rows, settings.id_column), keep)
    prediction = predict_class(col("probability_1")).alias("prediction")
    return scores.select(
        *keep, "model_id", "probability_0", "probability_1", prediction
    )
