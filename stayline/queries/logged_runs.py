"""Evaluation queries for past runs in ``prediction_log``. Redelivered predictions are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from stayline.functions.columns import SCORE_DECIMALS, round_half_even
from stayline.operators import metrics, roc
from stayline.operators.accounts import deduplicate_by_id, latest_accounts
from stayline.plans.ordered import with_row_number
from stayline.plans.workspace import get_job_output_dir
from stayline.settings import CATEGORIES
from stayline.sources.reports import read_reports, write_reports
from stayline.sources.tables import read_table

_RUN_KEYS = ["run_id"]
_RUN_SPLIT_KEYS = ["run_id", "data_split"]


def _read_prediction_log(
    spark: SparkSession, data_dir: str, *columns: str, split: str | None = None
) -> DataFrame:
    """Read and deduplicate the prediction log, shuffling only the required columns."""
    predictions = read_table(spark, data_dir, "prediction_log")
    if split:
        predictions = predictions.filter(col("data_split") == split)
    return deduplicate_by_id(
        predictions, "prediction_id", ["run_id", "true_label", *columns]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and averages, for each run and split."""
    return metrics.classification_report(
        _read_prediction_log(spark, data_dir, "data_split", "prediction"),
        _RUN_SPLIT_KEYS,
    )


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's test report to a separate CSV file and return the reports read back from those files."""
    reports_dir = f"{get_job_output_dir(spark, 'report_csv_export')}/reports"
    reports = metrics.classification_report(
        _read_prediction_log(spark, data_dir, "prediction", split="test"), _RUN_KEYS
    )
    write_reports(reports, "run_id", reports_dir)
    return read_reports(spark, reports_dir, "run_id", "bigint")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and split."""
    return metrics.confusion_matrix(
        _read_prediction_log(spark, data_dir, "data_split", "prediction"),
        _RUN_SPLIT_KEYS,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve on the test split, dropping redundant points."""
    return roc.roc_curve(
        _read_prediction_log(spark, data_dir, "score", split="test"), _RUN_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run and split."""
    return roc.roc_auc(
        _read_prediction_log(spark, data_dir, "data_split", "score"), _RUN_SPLIT_KEYS
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's AUC across all splits to within 0.002, without sorting the log by score."""
    return roc.approximate_auc(
        _read_prediction_log(spark, data_dir, "score"), _RUN_KEYS
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximises each run's test F1 for the churn class."""
    return roc.best_threshold(
        _read_prediction_log(spark, data_dir, "score", split="test"), _RUN_KEYS
    )


def train_test_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's training and test metrics to detect overfitting."""
    gaps = metrics.split_gap(
        _read_prediction_log(spark, data_dir, "data_split", "prediction"), _RUN_KEYS
    )
    runs = read_table(spark, data_dir, "scoring_runs").select(
        "run_id", "model_kind", "params.max_depth"
    )
    return gaps.join(runs, "run_id", "left").select(*runs.columns, *gaps.columns[1:])


def grid_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each logged grid search's candidates by cross-validated accuracy; rank 1 is the one to refit."""
    accuracies = metrics.fold_accuracy(
        _read_prediction_log(spark, data_dir, "fold", "prediction", split="cv"),
        _RUN_KEYS,
    )
    candidates = read_table(spark, data_dir, "scoring_runs").filter(
        "search_id IS NOT NULL"
    )
    leaderboard = candidates.select("run_id", "search_id", "cell_no", "params.*").join(
        accuracies, "run_id"
    )
    order_by = [
        round_half_even(col("mean_accuracy"), SCORE_DECIMALS).desc(),
        asc_nulls_last("cell_no"),
        "run_id",
    ]
    return with_row_number(
        leaderboard, ["search_id"], order_by, "cell_rank"
    ).withColumn("cell_rank", col("cell_rank").cast("int"))


def report_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test metrics by customer segment to show where a model underperforms."""
    accounts = read_table(spark, data_dir, "card_accounts").select(
        "customer_id", "row_id", *CATEGORIES
    )
    predictions = _read_prediction_log(
        spark, data_dir, "customer_id", "prediction", split="test"
    )
    return metrics.segment_report(
        predictions, _RUN_KEYS, latest_accounts(accounts), CATEGORIES
    )
