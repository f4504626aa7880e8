"""Save and load models, always together with the target encoding they were trained with."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stayline.errors import MissingInputError, InvalidDataError
from stayline.functions.columns import SCORE_DECIMALS
from stayline.functions.labels import predict_class
from stayline.models.forests import Forests
from stayline.models.logistic import LogisticModels
from stayline.operators.encoding import TargetEncoding, build_model_input
from stayline.plans.parallel import run_concurrently
from stayline.plans.small import create_local_df
from stayline.settings import DEFAULTS, RunSettings
from stayline.sources import files
from stayline.sources.tables import SCHEMAS, read_table, write_table

Models = LogisticModels | Forests

MODEL_KINDS = {kind.kind: kind for kind in (LogisticModels, Forests)}
MODEL_KEYS = ("model_kind", "model_id")

_RATES_TABLE = "saved_rates"
_FEATURES_TABLE = "model_features"
_FEATURES_SCHEMA = "features array<string>"


def union_by_model_kind(dfs_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, adding each one's key as a leading ``model_kind`` column."""
    tagged_dfs = [
        df.select(lit(kind).alias("model_kind"), "*")
        for kind, df in dfs_by_kind.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def read_models(
    spark: SparkSession, folder: str, kind: str, features: Sequence[str]
) -> Models:
    """Read the models of one kind from their table in ``folder``: ``linear_models`` or ``forest_trees``."""
    return MODEL_KINDS[kind].from_table(
        read_table(spark, folder, MODEL_KINDS[kind].table_name), features
    )


@dataclass(frozen=True)
class ModelSet:
    """Models of one or more kinds that share a feature set, and the target encoding used to build it."""

    rates: TargetEncoding
    models: dict[str, Models]
    settings: RunSettings

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        kinds: Sequence[str] = tuple(MODEL_KINDS),
        settings: RunSettings = DEFAULTS,
    ) -> ModelSet:
        """Read the ``saved_rates`` table and each kind's model table from ``folder``."""
        encoding_loader = partial(
            TargetEncoding.of, read_table(spark, folder, _RATES_TABLE)
        )
        model_loaders = [
            partial(read_models, spark, folder, kind, settings.features)
            for kind in kinds
        ]
        encoding, *loaded_models = run_concurrently(
            spark, [encoding_loader, *model_loaders]
        )
        return cls(encoding, dict(zip(kinds, loaded_models, strict=True)), settings)

    def features_of(self, accounts: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the model features. ``keep`` must start with a unique id."""
        return build_model_input(accounts, self.rates, self.settings, keep)

    def probabilities(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the churn ``probability`` per feature row and model, or null if the row cannot be scored."""
        columns = [*keep, "model_id", col("probability_1").alias("probability")]
        return union_by_model_kind(
            {
                kind: models.score(rows, keep).select(columns)
                for kind, models in self.models.items()
            }
        )

    def predictions(self, accounts: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``probability`` and ``prediction`` per raw account and model."""
        scores = self.probabilities(self.features_of(accounts, keep), keep)
        return scores.withColumn(
            "prediction", predict_class(col("probability"), SCORE_DECIMALS)
        )


def save_model(models: Models, encoding: TargetEncoding, models_dir: str) -> None:
    """Overwrite ``<models_dir>/<kind>`` with the models, their feature names and their target encoding.

    All are partitions of a single write, so an interruption cannot pair a model with another model's encoding.
    """
    tables = {
        models.table_name: models.table,
        _RATES_TABLE: (
            encoding.table if encoding.inlined is None else encoding.table.coalesce(1)
        ),
        _FEATURES_TABLE: create_local_df(
            models.spark, [(list(models.features),)], _FEATURES_SCHEMA
        ),
    }
    tagged_dfs = [
        table.withColumn("content", lit(name)) for name, table in tables.items()
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    write_table(combined, f"{models_dir}/{models.kind}", ["content"])


def load_model(
    spark: SparkSession, models_dir: str, kind: str, settings: RunSettings = DEFAULTS
) -> ModelSet:
    """Load the output of ``save_model`` for one kind. An incomplete write is treated as a missing model.

    If ``settings.measures_from`` is ``"table"``, the measures are set to those the model was trained on.
    """
    folder = f"{models_dir}/{kind}"
    if not files.is_write_complete(spark, folder):
        raise MissingInputError(f"no saved {kind} model in {models_dir}")

    def read_partition(name: str, schema: str) -> DataFrame:
        df = spark.read.schema(f"{schema}, content string").parquet(folder)
        return df.filter(col("content") == name).drop("content")

    if settings.measures_from == "table":
        features = read_partition(_FEATURES_TABLE, _FEATURES_SCHEMA).first().features
        measures = tuple(
            name for name in features if name not in settings.rate_columns.values()
        )
        settings = replace(settings, measures=measures, measures_from="list")
    encoding = TargetEncoding.of(read_partition(_RATES_TABLE, SCHEMAS[_RATES_TABLE]))
    if missing := set(settings.categories) - encoding.categories():
        raise InvalidDataError(
            f"the saved {kind} model has no rates for {sorted(missing)}; use the settings of its run"
        )
    name = MODEL_KINDS[kind].table_name
    models = MODEL_KINDS[kind].from_table(
        read_partition(name, SCHEMAS[name]), settings.features
    )
    return ModelSet(encoding, {kind: models}, settings)
