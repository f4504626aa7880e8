"""Parquet tables written in numbered batches, so that an interrupted job can be retried safely.

Each batch has its own directory, which becomes visible to readers only after the write commits.
Retrying a batch overwrites only that directory. A job that derives batch ``n`` from ``read(before=n)``
is therefore idempotent.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from stayline.errors import MissingInputError
from stayline.plans.joins import fits_broadcast
from stayline.plans.small import create_local_df
from stayline.plans.workspace import pinned
from stayline.sources import files
from stayline.sources.tables import write_table

# Config key for the bucket count of a new keyed table; defaults to the number of shuffle partitions.
BUCKETS_SETTING = "spark.stayline.stateBuckets"


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by batch."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch, overwriting any previous attempt."""
        return write_table(rows, f"{self.path}/batch={batch_id}")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``."""
        success_markers = files.glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        batch_ids = sorted(
            int(marker.split("/")[-2].removeprefix("batch="))
            for marker in success_markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def rows_of(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch ID in the ``batch`` column."""
        schema = f"{self.schema}, batch bigint"
        if not batches:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/batch={batch_id}" for batch_id in batches)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        return self.rows_of(self.batches(before)).drop("batch")


@dataclass(frozen=True)
class _Manifest:
    """The IDs of the batches that hold each bucket's data files in a keyed table, oldest first."""

    batches: list[list[int]]

    def parts(self, buckets: Iterable[int]) -> list[tuple[int, int]]:
        return [
            (batch_id, bucket)
            for bucket in buckets
            for batch_id in self.batches[bucket]
        ]


class KeyedTable:
    """A merge-on-read table with one row per key, where later batches supersede rows from earlier ones.

    Keys are hashed into buckets. A merge appends its changed rows to the affected buckets, and
    compacts an affected bucket once it spans ``most_parts`` batches. Each batch commits by writing a
    manifest of all buckets, so reads need no directory listing. Batch IDs are consecutive from 0.
    This class never deletes files; those not referenced by the latest two manifests may be expired externally.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        most_parts: int = 16,
    ):
        self.keys = list(keys)
        self._spark = spark
        self._path = path
        self._schema = schema
        self._most_parts = most_parts

    def write_snapshot(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows``, which must have one row per key, as a full snapshot of the table at ``batch_id``."""
        self._commit(rows, self._manifest(before=0), batch_id)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes``, which must have one row per key."""
        manifest = self._manifest(batch_id)
        if buckets_to_compact := {
            bucket
            for bucket, batch_ids in enumerate(manifest.batches)
            if len(batch_ids) >= self._most_parts
        }:
            changes = pinned(changes)
            buckets_to_compact &= self._touched(changes, manifest)
            changes = (
                self._resolved(manifest, buckets_to_compact)
                .join(changes, self.keys, "anti")
                .unionByName(changes)
            )
            manifest = _Manifest(
                [
                    [] if bucket in buckets_to_compact else batch_ids
                    for bucket, batch_ids in enumerate(manifest.batches)
                ]
            )
        self._commit(changes, manifest, batch_id)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, found by binary search."""

        def is_uncommitted(batch_id: int) -> bool:
            return files.read_json(self._spark, self._manifest_path(batch_id)) is None

        upper_bound = 0
        while not is_uncommitted(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect.bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_uncommitted
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch ``before``."""
        manifest = self._manifest(self.next_batch() if before is None else before)
        return self._resolved(manifest, range(len(manifest.batches)))

    def with_stored(
        self, rows: DataFrame, columns: Sequence[str], before: int
    ) -> DataFrame:
        """Add a ``stored`` struct of the table's ``columns`` prior to batch ``before``, or null for unmatched keys.

        ``rows`` must have unique keys. Only the buckets for those keys are read. If the keys are small
        enough to broadcast, a semi join filters those buckets before any shuffle.
        """
        manifest = self._manifest(before)
        buckets = set()
        key_filter = None
        if any(manifest.batches):
            rows = pinned(rows)
            buckets = self._touched(rows, manifest)
            key_filter = (
                broadcast(rows.select(self.keys))
                if fits_broadcast(rows.select(self.keys))
                else None
            )
        stored_rows = self._resolved(manifest, buckets, key_filter).select(
            *self.keys, struct(*columns).alias("stored")
        )
        return rows.join(stored_rows, self.keys, "left")

    def _bucket(self, manifest: _Manifest) -> Column:
        return (
            pmod(self._spread(), lit(len(manifest.batches))).cast("int").alias("bucket")
        )

    def _spread(self) -> Column:
        """Return the hash used to assign a row to a bucket."""
        return xxhash64(*self.keys)

    def _touched(self, rows: DataFrame, manifest: _Manifest) -> set[int]:
        return {
            row.bucket
            for row in rows.select(self._bucket(manifest)).distinct().collect()
        }

    def _manifest_path(self, batch_id: int) -> str:
        return f"{self._path}/manifests/{batch_id}.json"

    def _manifest(self, before: int) -> _Manifest:
        if before == 0:
            n_buckets = self._spark.conf.get(
                BUCKETS_SETTING, self._spark.conf.get("spark.sql.shuffle.partitions")
            )
            return _Manifest([[] for _ in range(int(n_buckets))])
        manifest_data = files.read_json(self._spark, self._manifest_path(before - 1))
        if manifest_data is None:
            raise MissingInputError(
                f"batch {before - 1} of the table at {self._path} is missing"
            )
        return _Manifest(**manifest_data)

    def _commit(self, rows: DataFrame, base_manifest: _Manifest, batch_id: int) -> None:
        """Write ``rows`` partitioned by bucket, then commit a manifest that adds them to ``base_manifest``."""
        batch_dir = f"{self._path}/rows/batch={batch_id}"
        bucketed_rows = rows.select("*", self._bucket(base_manifest)).hint(
            "rebalance", "bucket"
        )
        write_table(
            bucketed_rows.sortWithinPartitions("bucket", *self.keys),
            batch_dir,
            ["bucket"],
        )
        written_buckets = {
            int(path.rpartition("=")[2])
            for path in files.glob_paths(self._spark, f"{batch_dir}/bucket=*")
        }
        batches = [
            [*batch_ids, batch_id] if bucket in written_buckets else batch_ids
            for bucket, batch_ids in enumerate(base_manifest.batches)
        ]
        files.write_json(
            self._spark, self._manifest_path(batch_id), {"batches": batches}
        )

    def _rows_of(
        self, parts: Sequence[tuple[int, int]], key_filter: DataFrame | None
    ) -> DataFrame:
        schema = f"{self._schema}, batch bigint"
        if not parts:
            return create_local_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._path}/rows"
        )
        rows = reader.parquet(
            *(
                f"{self._path}/rows/batch={batch_id}/bucket={bucket}"
                for batch_id, bucket in parts
            )
        )
        return (
            rows if key_filter is None else rows.join(key_filter, self.keys, "semi")
        ).drop("bucket")

    def _resolved(
        self,
        manifest: _Manifest,
        buckets: Iterable[int],
        key_filter: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key in ``buckets``. Each bucket's base part, most of its data, skips aggregation."""
        parts = manifest.parts(buckets)
        delta_parts = [
            (batch_id, bucket)
            for batch_id, bucket in parts
            if batch_id > manifest.batches[bucket][0]
        ]
        base_rows = self._rows_of(sorted(set(parts) - set(delta_parts)), key_filter)
        changes = self._rows_of(delta_parts, key_filter)
        unchanged_rows = base_rows.join(changes, self.keys, "anti")
        if len({batch_id for batch_id, _ in delta_parts}) > 1:
            changes = (
                changes.groupBy(self.keys)
                .agg(max_by(struct("*"), "batch").alias("row"))
                .select("row.*")
            )
        return unchanged_rows.unionByName(changes).drop("batch")


class SeenIdStore(KeyedTable):
    """State store of ingested IDs, used to deduplicate a stream without dropping late-arriving rows.

    Adjacent IDs share a bucket, so a batch touches few buckets when IDs increase over time.
    """

    def __init__(self, spark: SparkSession, path: str, id_column: str):
        super().__init__(spark, path, f"{id_column} bigint", [id_column])

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct rows whose ID is not in an earlier batch; rows sharing an ID must be exact duplicates."""
        return pinned(
            self.with_stored(rows.distinct(), self.keys, batch_id)
            .filter("stored IS NULL")
            .drop("stored")
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Record the IDs of a batch's ``unseen`` rows."""
        self.merge(rows.select(self.keys), batch_id)

    def _spread(self) -> Column:
        return xxhash64(shiftright(self.keys[0], 16))
