"""Feature engineering queries for accounts: labels, target encoding, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from stayline.functions.columns import round_half_even
from stayline.functions.labels import encode_label, is_mapped
from stayline.jobs import training
from stayline.operators import encoding, splitting, validation
from stayline.operators.accounts import deduplicate_by_id
from stayline.operators.encoding import TargetEncoding, with_label
from stayline.plans.workspace import get_job_output_dir
from stayline.settings import CATEGORIES, DEFAULTS, STUDY
from stayline.sources.tables import read_table

_RATE_COLUMNS = tuple(DEFAULTS.rate_columns.values())


def _read_labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(read_table(spark, data_dir, "card_accounts"), DEFAULTS.target)


def target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare explicitly mapped labels with labels that treat every non-retained status as churn."""
    return read_table(spark, data_dir, "card_accounts").select(
        "row_id",
        encode_label(DEFAULTS.target).alias("churn_mapped"),
        encode_label(STUDY.target).alias("churn_not_base"),
        is_mapped(DEFAULTS.target).alias("is_mapped"),
    )


def category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the target encoding lookup table, with the churn rate of every category value."""
    rates_df = encoding.category_rates(
        _read_labelled_accounts(spark, data_dir), CATEGORIES, DEFAULTS.label
    )
    rounded_rate = round_half_even(col("rate"), DEFAULTS.rate_decimals)
    return rates_df.withColumnRenamed("category", "feature").withColumn(
        "rounded_rate", rounded_rate
    )


def encode_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every account's target as 0/1 and replace each category with its churn rate."""
    return encoding.encode(
        read_table(spark, data_dir, "card_accounts").drop("branch_code"), DEFAULTS
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label and an ordered feature array for each complete account, using the ``STUDY`` settings."""
    encoded_df = training.encode_all(
        read_table(spark, data_dir, "card_accounts"), STUDY
    ).rows
    return encoded_df.select(
        "row_id", STUDY.label, array(*STUDY.features).alias("features")
    )


def encode_with_saved_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate account updates and encode them with the rates saved at training time."""
    updates_df = deduplicate_by_id(
        read_table(spark, data_dir, "account_updates"),
        "update_id",
        ["customer_id", *CATEGORIES],
    )
    encoded_df = TargetEncoding.of(read_table(spark, data_dir, "saved_rates")).apply(
        updates_df, DEFAULTS.rate_columns, "update_id"
    )
    n_unseen = validation.count_unseen_categories(DEFAULTS).alias("n_unseen")
    return encoded_df.select("update_id", "customer_id", *_RATE_COLUMNS, n_unseen)


def branch_rate_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the skewed, high-cardinality ``branch_code`` column with its churn rate."""
    encoded_df = encoding.encode_wide_category(
        _read_labelled_accounts(spark, data_dir), "branch_code", DEFAULTS, "branch_rows"
    )
    return encoded_df.select(
        "row_id", "branch_code", "churn", "branch_rows", "branch_code_churn"
    )


def encode_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split first, then encode with rates fitted only on training rows to avoid target leakage."""
    split_df = training.with_test_flag(
        _read_labelled_accounts(spark, data_dir), DEFAULTS
    )
    encoded_df = TargetEncoding.learn(split_df.filter("NOT is_test"), DEFAULTS).apply(
        split_df, DEFAULTS.rate_columns, "row_id"
    )
    return encoded_df.select("row_id", "churn", "is_test", *_RATE_COLUMNS)


def encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each account with rates from the other four cross-validation folds."""
    folds_df = splitting.assign_folds(
        _read_labelled_accounts(spark, data_dir), "row_id", "churn", DEFAULTS.grid.folds
    )
    encoded_df = encoding.encode_out_of_fold(folds_df, DEFAULTS, DEFAULTS.grid.folds)
    return encoded_df.select("row_id", "churn", "fold", *_RATE_COLUMNS)


def rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved and current churn rates to detect drift that calls for retraining."""
    return encoding.rate_drift(
        _read_labelled_accounts(spark, data_dir),
        read_table(spark, data_dir, "saved_rates"),
        DEFAULTS,
    )


def unusable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field that is invalid for the saved models and every unmapped target value."""
    saved_encoding = TargetEncoding.of(read_table(spark, data_dir, "saved_rates"))
    return validation.find_invalid_fields(
        read_table(spark, data_dir, "card_accounts"), saved_encoding, DEFAULTS
    )


def prepare_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the complete accounts, apply an exact split stratified by label, and write both sets."""
    settings = DEFAULTS.under(get_job_output_dir(spark, "prepare_train_test"))
    return training.prepare(read_table(spark, data_dir, "card_accounts"), settings).rows


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 30% of the rows, rounded up, without stratification."""
    accounts_df = read_table(spark, data_dir, "card_accounts").select("row_id")
    n_test = splitting.compute_test_size(accounts_df.count(), DEFAULTS.test_share)
    split_df = splitting.split(
        accounts_df, "row_id", DEFAULTS.test_share, DEFAULTS.seed
    )
    return split_df.withColumn("n_test", lit(n_test).cast("bigint"))


def split_stratified_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 30% of the rows, stratified by branch and churn label."""
    accounts_df = _read_labelled_accounts(spark, data_dir).select(
        "row_id", "branch_code", "churn"
    )
    return splitting.split_many_strata(
        accounts_df,
        "row_id",
        ["branch_code", "churn"],
        DEFAULTS.test_share,
        DEFAULTS.seed,
    )


def split_by_customer_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 30% of the customers; assignments are stable as the table grows."""
    accounts_df = read_table(spark, data_dir, "card_accounts").select(
        "row_id", "customer_id"
    )
    return splitting.split_by_group(
        accounts_df, "customer_id", DEFAULTS.test_share, DEFAULTS.seed
    )


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to one of five stratified, unshuffled cross-validation folds."""
    accounts_df = _read_labelled_accounts(spark, data_dir).select("row_id", "churn")
    return splitting.assign_folds(accounts_df, "row_id", "churn", DEFAULTS.grid.folds)
