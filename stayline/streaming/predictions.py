"""Daily quality monitoring for logged predictions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.columns import to_utc_date
from stayline.operators.metrics import (
    IS_BINARY,
    OUTCOMES,
    outcome_counts,
    with_binary_scores,
)
from stayline.plans.parallel import run_concurrently
from stayline.sources.batches import KeyedTable, SeenIdStore
from stayline.streaming.job import StreamJob, accumulate_counts


class DailyReport(StreamJob):
    """Maintains confusion matrix counts and metrics per run and UTC scoring date in ``report``.

    Late predictions count towards their scoring date, and redelivered predictions are deduplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counted = SeenIdStore(spark, f"{folder}/counted", "prediction_id")
        schema = (
            "run_id bigint, scored_day date, tp bigint, fp bigint, fn bigint, tn bigint, "
            "accuracy double, precision double, recall double, f1_score double"
        )
        self._report = KeyedTable(
            spark, f"{folder}/report", schema, ["run_id", "scored_day"]
        )

    def narrowed(self, stream: DataFrame) -> DataFrame:
        return stream.filter(f"scored_at IS NOT NULL AND {IS_BINARY}").select(
            "prediction_id",
            "run_id",
            to_utc_date("scored_at").alias("scored_day"),
            "true_label",
            "prediction",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._counted.unseen(batch_df, batch_id)

        def update_report() -> None:
            counts = accumulate_counts(
                self._report,
                outcome_counts(new_df, self._report.keys),
                OUTCOMES,
                batch_id,
            )
            self._report.merge(with_binary_scores(counts), batch_id)

        run_concurrently(
            self.spark, [update_report, partial(self._counted.add, new_df, batch_id)]
        )

    def result(self) -> DataFrame:
        return self._report.read()
