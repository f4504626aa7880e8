"""Read Parquet tables from a data directory with explicit schemas, and write result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stayline.functions.columns import quoted
from stayline.settings import CATEGORIES, MEASURES
from stayline.sources import files

BATCH_BYTES_SETTING = "spark.stayline.batchBytes"
DEFAULT_BATCH_BYTES = 4 * 2**30

_FLOAT_MEASURES = (
    "credit_limit",
    "avg_open_to_buy",
    "total_amt_chng_q4_q1",
    "total_ct_chng_q4_q1",
    "avg_utilization_ratio",
)

# Customer attribute columns, excluding customer_id.
ACCOUNT_FIELDS = ("branch_code", "attrition_flag", *CATEGORIES, *MEASURES)
ACCOUNT_FIELDS_SCHEMA = ", ".join(
    f"{name} {'double' if name in _FLOAT_MEASURES else 'bigint' if name in MEASURES else 'string'}"
    for name in ACCOUNT_FIELDS
)

SCHEMAS = {
    "card_accounts": f"row_id bigint, customer_id bigint, {ACCOUNT_FIELDS_SCHEMA}",
    "account_updates": (
        f"update_id bigint, changed_at timestamp, received_at timestamp, customer_id bigint, {ACCOUNT_FIELDS_SCHEMA}"
    ),
    "account_csv": "line_id bigint, file_name string, line_no bigint, line_text string",
    "prediction_log": (
        "prediction_id bigint, run_id bigint, customer_id bigint, data_split string, fold int, true_label int, "
        "prediction int, score double, scored_at timestamp, logged_at timestamp"
    ),
    "scoring_runs": (
        "run_id bigint, model_kind string, search_id bigint, cell_no int, "
        "params struct<criterion: string, max_depth: int, max_features: string, n_estimators: int>, "
        "started_at timestamp"
    ),
    "saved_rates": "category string, category_value string, rate double",
    "linear_models": "model_id bigint, intercept double, feature_names array<string>, coefficients array<double>",
    "forest_trees": (
        "tree_id bigint, model_id bigint, criterion string, split_feature array<string>, threshold array<double>, "
        "left_child array<int>, right_child array<int>, n_existing array<bigint>, n_attrited array<bigint>, "
        "borrowed array<boolean>"
    ),
}


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return files.require_path(spark, f"{data_dir}/{name}.parquet", f"table {name}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(spark, data_dir, name))


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that limits micro-batches to ``spark.stayline.batchBytes`` (minimum one file)."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, ingesting new files as they are added to its directory."""
    path = _table_path(spark, data_dir, name)
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return stream_reader(spark).schema(SCHEMAS[name]).parquet(path)


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``frame`` and return a DataFrame that reads it back."""
    (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*map(quoted, frame.columns))
    )
