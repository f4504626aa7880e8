"""Test that streams and merges match batch results regardless of ordering, batching and restarts."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from stayline.errors import InvalidDataError
from stayline.jobs.refresh import AccountTable, ScoreTable
from stayline.models.store import ModelSet
from stayline.plans.workspace import OUTPUT_SETTING
from stayline.queries import feeds, sql
from stayline.sources import batches
from stayline.sources.batches import BUCKETS_SETTING, KeyedTable
from stayline.sources.tables import read_table
from stayline.streaming.accounts import (
    AccountUpsert,
    CategoryRates,
    FeedProfile,
    UpdateScoring,
)
from stayline.streaming.exports import ExportImport, stream_export_files
from stayline.streaming.predictions import DailyReport
from tests.support import assert_same_table, run_sql

JOBS = {
    "stream_csv_import": ("account_csv", ExportImport),
    "stream_account_upsert": ("account_updates", AccountUpsert),
    "stream_category_rates": ("account_updates", CategoryRates),
    "stream_scoring": ("account_updates", UpdateScoring),
    "stream_feed_profile": ("account_updates", FeedProfile),
    "stream_daily_report": ("prediction_log", DailyReport),
}


def split_into_batches(data_dir, table_name):
    """Split a table into three random batches; CSV exports are split by file to keep their lines together."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    batch_ids = np.random.default_rng(0).integers(0, 3, len(table))
    if table_name == "account_csv":
        batch_ids = (
            pc.index_in(table["file_name"], pc.unique(table["file_name"])).to_numpy()
            % 3
        )
    return [table.filter(batch_ids == batch_id) for batch_id in range(3)]


def test_stream_resumes_same_source_and_rejects_different_source(
    spark, small_dir, medium_dir, tmp_path, configure
):
    configure({OUTPUT_SETTING: str(tmp_path)})
    first_result = feeds.stream_account_upsert(spark, small_dir).toArrow()
    with pytest.raises(InvalidDataError, match="holds the state of .*sf0.001"):
        feeds.stream_account_upsert(spark, medium_dir)
    assert_same_table(
        feeds.stream_account_upsert(spark, small_dir).toArrow(), first_result
    )


def test_small_batch_reads_and_rewrites_only_affected_bucket(
    spark, tmp_path, configure
):
    configure({BUCKETS_SETTING: "16"})
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], most_parts=1
    )
    table.write_snapshot(spark.range(1000).selectExpr("id", "0 AS value"), 0)
    update_df = spark.range(7, 8).selectExpr("id", "1 AS value")
    joined_df = table.with_stored(update_df, ["value"], 1)
    (bucket,) = {path.split("/")[-2] for path in joined_df.inputFiles()}
    assert joined_df.collect() == [(7, 1, (0,))]
    table.merge(update_df, 1)
    assert [path.name for path in tmp_path.glob("rows/batch=1/bucket=*")] == [bucket]
    assert sorted(table.read().collect()) == [
        (key, int(key == 7)) for key in range(1000)
    ]
    assert len(table.read().inputFiles()) == 16


def test_csv_files_in_input_dir_are_imported_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = ExportImport(spark, str(tmp_path / "job"))
    # Synthetic exports, one with a malformed line.
    (input_dir / "a.csv").write_text(
        "Attrition_Flag,Credit_Limit\nAttrited Customer,5\n\nx,12k\n"
    )
    job.catch_up(stream_export_files(spark, str(input_dir)))
    (input_dir / "b.csv").write_text("credit_limit\n7\n8\n")
    actual = (
        job.catch_up(stream_export_files(spark, str(input_dir)))
        .orderBy("file_name")
        .collect()
    )
    assert [row[1:] for row in actual] == [(1, 1, 1, 0), (2, 0, 0, 0)]
    assert job.quarantine.read().select("line_no", "reason").collect() == [
        (4, "bad_number")
    ]
    assert sorted(row.line_id for row in job.accounts.read().collect()) == [2, 6, 7]


def test_keyed_table_handles_compaction_and_incomplete_writes(
    spark, tmp_path, configure
):
    configure({BUCKETS_SETTING: "1"})
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], most_parts=2
    )
    expected, history = {}, []
    for batch_id in range(5):
        history.append(dict(expected))
        table.merge(
            spark.range(batch_id, 10, batch_id + 1).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )
        expected |= dict.fromkeys(range(batch_id, 10, batch_id + 1), batch_id)
    assert [
        len(table.read(before_batch).inputFiles()) for before_batch in range(6)
    ] == [0, 1, 2, 1, 2, 1]
    assert [
        dict(table.read(before_batch).collect()) for before_batch in range(5)
    ] == history

    uncommitted_dir = tmp_path / "rows" / "batch=5" / "bucket=0"
    uncommitted_dir.mkdir(parents=True)
    (tmp_path / "manifests" / "5.json").write_text('{"batches": [[4')
    (uncommitted_dir / "part-0.parquet").write_text("cut short")
    assert dict(table.read().collect()) == expected and table.next_batch() == 5


def test_merge_is_order_independent_idempotent_and_recoverable(
    spark, odd_dir, tmp_path, monkeypatch
):
    extract_df, updates_df = (
        read_table(spark, odd_dir, name)
        for name in ("card_accounts", "account_updates")
    )
    accounts = AccountTable(spark, str(tmp_path / "accounts"))
    scores = ScoreTable(
        spark, str(tmp_path / "scores"), ModelSet.read(spark, odd_dir, ["logistic"])
    )

    def fail_after_partial_write(df, path, partition_by):
        df.limit(3).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
        raise RuntimeError("stopped")

    for table in (accounts, scores):
        table.load_extract(extract_df)
        table.merge(updates_df.filter("update_id % 2 = 0"))
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(batches, "write_table", fail_after_partial_write)
            table.merge(updates_df)
        table.merge(updates_df)
        table.merge(updates_df)
    assert_same_table(
        accounts.read().toArrow(),
        run_sql(odd_dir, sql.build_statement("accounts_upsert")),
    )
    assert_same_table(
        scores.read().drop("model_kind").toArrow(),
        run_sql(odd_dir, sql.build_statement("scores_refresh")),
    )
