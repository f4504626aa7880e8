"""Base class for streaming jobs and a helper for maintaining running counts."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from stayline.errors import InvalidDataError
from stayline.plans.workspace import OUTPUT_SETTING
from stayline.sources import files
from stayline.sources.batches import KeyedTable

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """An idempotent streaming job: ``process`` writes batch ``n`` using only its input and table state before ``n``.

    On restart, Spark replays the uncommitted batch with the same batch ID and rows, which gives
    exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def narrowed(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to ``process``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. It stops after the available data unless given an interval such as ``"1 minute"``."""
        self._claim_folder(stream)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.narrowed(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _claim_folder(self, stream: DataFrame) -> None:
        """Record the stream's source in the job directory, raising if it holds state from a different source."""
        sources = stream._jdf.queryExecution().analyzed().collectLeaves().mkString(", ")
        metadata = {"source": sources}
        path = f"{self.folder}/source.json"
        existing = files.read_json(self.spark, path)
        if existing is None:
            files.write_json(self.spark, path, metadata)
        elif existing != metadata:
            raise InvalidDataError(
                f"{self.folder} holds the state of {existing['source']}; choose another folder"
            )
        log.info(
            "the stream's state is in %s; to resume, use that folder again or set %s",
            self.folder,
            OUTPUT_SETTING,
        )


def accumulate_counts(
    table: KeyedTable, deltas: DataFrame, count_cols: Sequence[str], batch_id: int
) -> DataFrame:
    """Return running totals for the keys in ``deltas`` by adding the ``count_cols`` stored before ``batch_id``."""
    totals = {
        name: col(name) + coalesce(col("stored")[name], lit(0)) for name in count_cols
    }
    return (
        table.with_stored(deltas, count_cols, batch_id)
        .withColumns(totals)
        .drop("stored")
    )
