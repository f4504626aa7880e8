"""Incremental table updates from feeds, as a batch merge or a stream that processes available data and stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.jobs.refresh import AccountTable, ScoreTable
from stayline.models.store import ModelSet
from stayline.plans.workspace import get_job_output_dir
from stayline.sources.tables import read_table, stream_table
from stayline.streaming.accounts import (
    AccountUpsert,
    CategoryRates,
    FeedProfile,
    UpdateScoring,
)
from stayline.streaming.exports import ExportImport
from stayline.streaming.predictions import DailyReport


def accounts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the extract, so the next training run reads one current row per customer."""
    table = AccountTable(spark, get_job_output_dir(spark, "accounts_upsert"))
    table.load_extract(read_table(spark, data_dir, "card_accounts"))
    table.merge(read_table(spark, data_dir, "account_updates"))
    return table.read()


def scores_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the extract with the logistic models, then rescore only the customers that changed."""
    table = ScoreTable(
        spark,
        get_job_output_dir(spark, "scores_refresh"),
        ModelSet.read(spark, data_dir, ["logistic"]),
    )
    table.load_extract(read_table(spark, data_dir, "card_accounts"))
    table.merge(read_table(spark, data_dir, "account_updates"))
    return table.read().drop("model_kind")


def stream_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import exports as they arrive, appending valid lines and quarantining the rest; return one row per file."""
    job = ExportImport(spark, get_job_output_dir(spark, "stream_csv_import"))
    return job.catch_up(stream_table(spark, data_dir, "account_csv"))


def stream_account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest account record from the stream, handling late and duplicate rows."""
    job = AccountUpsert(spark, get_job_output_dir(spark, "stream_account_upsert"))
    return job.catch_up(stream_table(spark, data_dir, "account_updates"))


def stream_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the churn rate of every category value as customers are added, change category or churn."""
    job = CategoryRates(spark, get_job_output_dir(spark, "stream_category_rates"))
    return job.catch_up(stream_table(spark, data_dir, "account_updates"))


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming account update once with every saved model."""
    job = UpdateScoring(
        spark,
        get_job_output_dir(spark, "stream_scoring"),
        ModelSet.read(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "account_updates"))


def stream_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile incoming numeric features by day to detect missing data and drift before they affect the models."""
    job = FeedProfile(spark, get_job_output_dir(spark, "stream_feed_profile"))
    return job.catch_up(stream_table(spark, data_dir, "account_updates"))


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's daily accuracy, precision and recall as predictions are logged."""
    job = DailyReport(spark, get_job_output_dir(spark, "stream_daily_report"))
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))
