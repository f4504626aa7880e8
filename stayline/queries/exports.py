"""Queries that validate, import and score the raw export files in ``account_csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.jobs import imports
from stayline.models.store import ModelSet
from stayline.plans.workspace import get_job_output_dir
from stayline.settings import DEFAULTS
from stayline.sources import exports, inference
from stayline.sources.tables import read_table


def csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports to one typed account table, matching columns by header and parsing common null tokens."""
    settings = DEFAULTS.under(get_job_output_dir(spark, "csv_import"))
    return imports.import_exports(read_table(spark, data_dir, "account_csv"), settings)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each malformed export line with its rejection reason."""
    settings = DEFAULTS.under(get_job_output_dir(spark, "csv_rejected_lines"))
    return imports.quarantine_exports(
        read_table(spark, data_dir, "account_csv"), settings
    )


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before a run that each export has valid lines and all required fields."""
    return exports.check_files(read_table(spark, data_dir, "account_csv"), DEFAULTS)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from all of their values."""
    return inference.infer_types(read_table(spark, data_dir, "account_csv"))


def csv_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema for all exports, listing each column's name, source files and type."""
    return inference.merged_schema(read_table(spark, data_dir, "account_csv"))


def csv_inferred_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each export cell by cell using schema inference, accounting for every line."""
    settings = DEFAULTS.under(get_job_output_dir(spark, "csv_inferred_import"))
    return imports.import_cells(read_table(spark, data_dir, "account_csv"), settings)


def csv_inferred_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all exports into one typed table using schema inference, and quarantine malformed lines."""
    settings = DEFAULTS.under(get_job_output_dir(spark, "csv_inferred_table"))
    return imports.import_inferred(read_table(spark, data_dir, "account_csv"), settings)


def csv_inferred_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export: row and missing value counts, plus numeric summary statistics and correlations."""
    settings = DEFAULTS.under(get_job_output_dir(spark, "csv_inferred_profile"))
    return imports.profile_exports(read_table(spark, data_dir, "account_csv"), settings)


def score_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid export lines with every saved model, and write the predictions by model."""
    settings = DEFAULTS.under(get_job_output_dir(spark, "score_csv_exports"))
    return imports.score_exports(
        read_table(spark, data_dir, "account_csv"),
        ModelSet.read(spark, data_dir),
        settings,
    )
