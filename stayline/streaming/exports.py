"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from stayline.functions.columns import all_not_null
from stayline.functions.labels import encode_label
from stayline.plans.joins import lookup_join
from stayline.plans.parallel import run_concurrently
from stayline.plans.workspace import pinned
from stayline.settings import DEFAULTS, RunSettings
from stayline.sources import files
from stayline.sources.batches import BatchTable, KeyedTable
from stayline.sources.exports import (
    IS_DATA_LINE,
    ExportLayout,
    good_lines,
    numbered_lines,
    parse_lines,
    placed_lines,
    rejected_lines,
)
from stayline.sources.tables import SCHEMAS, stream_reader
from stayline.streaming.job import StreamJob


def stream_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of CSV files moved into ``folder``, reading each file once and in full."""
    return placed_lines(
        stream_reader(spark).text(files.require_path(spark, folder, "CSV exports"))
    )


class ExportImport(StreamJob):
    """Appends valid lines to ``accounts`` and invalid data lines to ``quarantine``.

    Accepts ``stream_export_files`` or a stream of a lines table. With the latter, an export may span
    batches, so headers are persisted and lines that arrive before their header are buffered in ``waiting``.
    Buffered lines count as rejected until their header arrives.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: RunSettings = DEFAULTS
    ):
        super().__init__(spark, folder)
        self._settings = settings
        self._layout = ExportLayout.covering(settings)
        self.accounts = BatchTable(
            spark,
            f"{folder}/accounts",
            f"line_id bigint, file_name string, {self._layout.schema}",
        )
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            "line_id bigint, file_name string, line_no bigint, reason string, bad_field string, line_text string",
        )
        self.files = BatchTable(
            spark, f"{folder}/files", "file_name string, last_line_id bigint"
        )
        self.waiting = BatchTable(spark, f"{folder}/waiting", SCHEMAS["account_csv"])
        self._headers = KeyedTable(
            spark, f"{folder}/headers", SCHEMAS["account_csv"], ["file_name"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if "line_no" in batch_df.columns:
            lines = batch_df
            ready_lines = self._with_headers(batch_df, batch_id)
        else:
            lines = ready_lines = numbered_lines(
                batch_df, self._last_line_id(before=batch_id)
            )
        parsed = pinned(parse_lines(ready_lines, self._layout))
        writes = [
            partial(self.accounts.write, good_lines(parsed), batch_id),
            partial(self.quarantine.write, rejected_lines(parsed), batch_id),
            partial(
                self.files.write,
                lines.groupBy("file_name").agg(F.max("line_id").alias("last_line_id")),
                batch_id,
            ),
        ]
        run_concurrently(self.spark, writes)

    def _with_headers(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return new and buffered lines whose header has arrived, plus those headers. Buffer the remaining lines."""
        lines = batch_df.unionByName(self._waiting_lines(before=batch_id))
        self._headers.merge(batch_df.filter("line_no = 1"), batch_id)
        header_lookup = self._headers.with_stored(
            lines.select("file_name").distinct(), batch_df.columns, batch_id + 1
        )
        headers = pinned(header_lookup.filter("stored IS NOT NULL").select("stored.*"))
        joined = lookup_join(
            lines,
            headers.selectExpr("file_name", "true AS has_header"),
            ["file_name"],
            "line_id",
        )
        self.waiting.write(
            joined.filter("has_header IS NULL").select(batch_df.columns), batch_id
        )
        return (
            joined.filter("has_header AND line_no != 1")
            .select(batch_df.columns)
            .unionByName(headers)
        )

    def _waiting_lines(self, before: int) -> DataFrame:
        return self.waiting.rows_of([before - 1] if before else []).drop("batch")

    def _last_line_id(self, before: int) -> int:
        """Return the highest line ID so far, read from the latest non-empty batch, or 0 if there is none."""
        previous_batches = (
            self.files.rows_of([batch_id]) for batch_id in reversed(range(before))
        )
        return next(
            filter(
                None,
                (df.agg(F.max("last_line_id")).first()[0] for df in previous_batches),
            ),
            0,
        )

    def result(self) -> DataFrame:
        """Return per-file counts of valid and rejected lines, and of valid records that are churned or complete."""
        count_conditions = {
            "n_good": col("is_good"),
            "n_rejected": ~col("is_good"),
            "n_attrited": col("is_good") & (encode_label(self._settings.target) == 1),
            "n_complete": all_not_null(
                [*self._settings.categories, *self._settings.measures]
            ),
        }
        buffered = self.waiting.rows_of(self.waiting.batches()[-1:]).filter(
            IS_DATA_LINE
        )
        rejected = (
            self.quarantine.read()
            .select("file_name")
            .union(buffered.select("file_name"))
        )
        return (
            self.accounts.read()
            .withColumn("is_good", lit(True))
            .unionByName(rejected.withColumn("is_good", lit(False)), True)
            .unionByName(self.files.read(), True)
            .groupBy("file_name")
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                )
            )
        )
