"""Incrementally refresh the account and score tables from an update feed.

Each row tracks its source update and is only overwritten by a newer one. Merges are therefore
idempotent, and stale or redelivered updates are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayline.models.store import ModelSet
from stayline.operators.accounts import (
    UPDATE_ORDER,
    is_newer_than,
    latest_accounts,
    latest_updates,
)
from stayline.operators.profile import nullify_non_finite
from stayline.sources.batches import KeyedTable
from stayline.sources.tables import ACCOUNT_FIELDS, ACCOUNT_FIELDS_SCHEMA

_NULL_UPDATE_COLUMNS = ["timestamp(NULL) AS changed_at", "bigint(NULL) AS update_id"]


def get_rows_to_upsert(
    table: KeyedTable, candidates: DataFrame, batch_id: int, stored: Sequence[str] = ()
) -> DataFrame:
    """Return the candidates (one per key) that are new or newer than the table's rows before ``batch_id``.

    The ``stored`` struct holds the requested columns of the existing row, or null if the key is new.
    """
    return table.with_stored(candidates, [*UPDATE_ORDER, *stored], batch_id).filter(
        is_newer_than("stored")
    )


class AccountTable:
    """One current row per customer; ``action`` records whether the row was kept, updated or inserted."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"customer_id bigint, action string, changed_at timestamp, update_id bigint, {ACCOUNT_FIELDS_SCHEMA}"
        self._table = KeyedTable(spark, path, schema, ["customer_id"])

    def load_extract(self, extract: DataFrame) -> None:
        """Fully refresh the table from each customer's latest row in the extract."""
        snapshot = latest_accounts(extract).selectExpr(
            "customer_id", "'kept' AS action", *_NULL_UPDATE_COLUMNS, *ACCOUNT_FIELDS
        )
        self._table.write_snapshot(
            nullify_non_finite(snapshot), self._table.next_batch()
        )

    def merge(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Upsert the latest update for each customer."""
        batch_id = self._table.next_batch() if batch_id is None else batch_id
        latest = latest_updates(
            updates.select("customer_id", *UPDATE_ORDER, *ACCOUNT_FIELDS)
        )
        # A customer that is not in the extract stays 'inserted' across subsequent merges.
        action_expr = "if(stored.action != 'inserted', 'updated', 'inserted') AS action"
        upserts = get_rows_to_upsert(self._table, latest, batch_id, stored=["action"])
        changes = upserts.selectExpr(
            "customer_id", action_expr, *UPDATE_ORDER, *ACCOUNT_FIELDS
        )
        self._table.merge(nullify_non_finite(changes), batch_id)

    def read(self) -> DataFrame:
        """Return the current accounts."""
        return self._table.read().drop("changed_at")


class ScoreTable:
    """The current probability per model and customer, with the baseline probability from the extract."""

    def __init__(self, spark: SparkSession, path: str, models: ModelSet):
        schema = (
            "model_kind string, model_id bigint, customer_id bigint, changed_at timestamp, update_id bigint, "
            "old_probability double, probability double"
        )
        self._table = KeyedTable(
            spark, path, schema, ["model_kind", "model_id", "customer_id"]
        )
        self._models = models

    def load_extract(self, extract: DataFrame) -> None:
        """Fully refresh the table by scoring each customer's latest row in the extract."""
        latest = latest_accounts(
            self._models.features_of(extract, ["row_id", "customer_id"])
        )
        scores = self._models.probabilities(latest, ["customer_id"])
        snapshot = scores.selectExpr(
            *self._table.keys,
            *_NULL_UPDATE_COLUMNS,
            "probability AS old_probability",
            "probability",
        )
        self._table.write_snapshot(snapshot, self._table.next_batch())

    def merge(self, updates: DataFrame) -> None:
        """Score only the customers that have updates, and upsert those scores."""
        batch_id = self._table.next_batch()
        latest = latest_updates(
            self._models.features_of(
                updates, ["update_id", "changed_at", "customer_id"]
            )
        )
        scores = self._models.probabilities(latest, ["customer_id", *UPDATE_ORDER])
        upserts = get_rows_to_upsert(
            self._table, scores, batch_id, stored=["old_probability"]
        )
        columns = [
            *self._table.keys,
            *UPDATE_ORDER,
            "stored.old_probability",
            "probability",
        ]
        self._table.merge(upserts.select(columns), batch_id)

    def read(self) -> DataFrame:
        """Return the current scores; ``rescored`` flags those computed from an update."""
        return (
            self._table.read()
            .withColumn("rescored", col("update_id").isNotNull())
            .drop(*UPDATE_ORDER)
        )
