"""Streaming jobs that consume the account update feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_samp,
    try_divide,
)

from stayline.functions.columns import name_at, quoted, round_half_even, to_utc_date
from stayline.jobs.refresh import AccountTable, get_rows_to_upsert
from stayline.models.store import MODEL_KEYS, ModelSet
from stayline.operators.accounts import UPDATE_ORDER, latest_updates
from stayline.operators.encoding import with_label
from stayline.operators.profile import unpivot_categories, unpivot_measures
from stayline.plans.parallel import run_concurrently
from stayline.plans.workspace import pinned
from stayline.settings import DEFAULTS, RunSettings
from stayline.sources.batches import BatchTable, KeyedTable, SeenIdStore
from stayline.streaming.job import StreamJob, accumulate_counts


class AccountUpsert(StreamJob):
    """Upserts each customer's latest update into the ``accounts`` table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._accounts = AccountTable(spark, f"{folder}/accounts")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._accounts.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._accounts.read().drop("action")


class CategoryRates(StreamJob):
    """Maintains the churn rate per category value in ``rates``, counting each customer once.

    A newer update retracts the customer's previous values from the counts, so the cost of a batch
    scales with its changes rather than with the total number of customers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: RunSettings = DEFAULTS
    ):
        super().__init__(spark, folder)
        self._settings = settings
        fields = ", ".join(f"{quoted(name)} string" for name in settings.categories)
        schema = f"customer_id bigint, changed_at timestamp, update_id bigint, {quoted(settings.label)} int, {fields}"
        self._customers = KeyedTable(
            spark, f"{folder}/customers", schema, ["customer_id"]
        )
        rate_schema = "feature string, category_value string, n bigint, n_churn bigint, rate double"
        self._rates = KeyedTable(
            spark, f"{folder}/rates", rate_schema, ["feature", "category_value"]
        )

    def narrowed(self, stream: DataFrame) -> DataFrame:
        labelled = with_label(stream, self._settings.target)
        return labelled.select(
            "customer_id",
            *UPDATE_ORDER,
            self._settings.label,
            *self._settings.categories,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        tracked_cols = [self._settings.label, *self._settings.categories]
        changes = pinned(
            get_rows_to_upsert(
                self._customers, latest_updates(batch_df), batch_id, stored=tracked_cols
            )
        )
        writes = [
            partial(self._customers.merge, changes.drop("stored"), batch_id),
            partial(self._recount, changes, batch_id),
        ]
        run_concurrently(self.spark, writes)

    def _recount(self, changes: DataFrame, batch_id: int) -> None:
        label = self._settings.label
        categories = self._settings.categories
        additions = changes.select(label, *categories, lit(1).alias("sign"))
        retractions = (
            changes.filter("stored IS NOT NULL")
            .select("stored.*")
            .select(label, *categories, lit(-1))
        )
        deltas = (
            unpivot_categories(
                additions.union(retractions), categories, [label, "sign"]
            )
            .filter("category_value IS NOT NULL")
            .groupBy(name_at(categories).alias("feature"), "category_value")
            .agg(
                F.sum("sign").alias("n"),
                F.sum(col("sign") * col(label)).alias("n_churn"),
            )
        )
        counts = accumulate_counts(self._rates, deltas, ["n", "n_churn"], batch_id)
        rate = round_half_even(try_divide("n_churn", "n"), self._settings.rate_decimals)
        self._rates.merge(counts.withColumn("rate", rate), batch_id)

    def result(self) -> DataFrame:
        return self._rates.read().filter("n > 0")


class UpdateScoring(StreamJob):
    """Appends every model's score for each update to ``scores``, deduplicating updates by ``update_id``."""

    def __init__(self, spark: SparkSession, folder: str, models: ModelSet):
        super().__init__(spark, folder)
        self._models = models
        schema = (
            "update_id bigint, model_kind string, model_id bigint, customer_id bigint, "
            "probability double, prediction int"
        )
        self._scores = BatchTable(spark, f"{folder}/scores", schema)
        self._seen = SeenIdStore(spark, f"{folder}/seen", "update_id")

    def narrowed(self, stream: DataFrame) -> DataFrame:
        settings = self._models.settings
        return stream.select(
            "update_id", "customer_id", *settings.categories, *settings.measures
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._seen.unseen(batch_df, batch_id)
        scores = self._models.predictions(new_df, ["update_id", "customer_id"])
        scores = scores.select(
            "update_id", *MODEL_KEYS, "customer_id", "probability", "prediction"
        )
        run_concurrently(
            self.spark,
            [
                partial(self._scores.write, scores, batch_id),
                partial(self._seen.add, new_df, batch_id),
            ],
        )

    def result(self) -> DataFrame:
        return self._scores.read()


class FeedProfile(StreamJob):
    """Maintains summary statistics per measure and UTC arrival date in ``profile``, without deduplication.

    Spark's state store holds one small entry per date and measure, and only updated entries are emitted.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, settings: RunSettings = DEFAULTS
    ):
        super().__init__(spark, folder)
        self._measures = settings.measures
        schema = (
            "received_day date, feature string, n bigint, n_missing bigint, "
            "mean double, std double, min_value double, max_value double"
        )
        self._profile = KeyedTable(
            spark, f"{folder}/profile", schema, ["received_day", "feature"]
        )

    def narrowed(self, stream: DataFrame) -> DataFrame:
        dated_df = stream.withColumn("received_day", to_utc_date("received_at"))
        return (
            unpivot_measures(dated_df, self._measures, ["received_day"])
            .groupBy("received_day", "position")
            .agg(
                count("value").alias("n"),
                count_if(col("value").isNull()).alias("n_missing"),
                avg("value").alias("mean"),
                stddev_samp("value").alias("std"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
            .withColumn("position", name_at(self._measures))
            .withColumnRenamed("position", "feature")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._profile.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._profile.read()
