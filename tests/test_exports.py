"""Tests for reading real CSV files with synthetic contents."""

import csv
import gzip
import io

import pytest
from hypothesis import settings
from stayline.plans.small import create_local_df
from stayline.plans.workspace import OUTPUT_SETTING
from stayline.queries import sql
from stayline.queries.exports import csv_inferred_table
from stayline.sources.tables import SCHEMAS
from tests.support import run_sql


def make_lines_df(spark, files):
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return create_local_df(
        spark,
        [(line_id, *line) for line_id, line in enumerate(lines)],
        SCHEMAS["account_csv"],
    )


def test_every_data_line_is_loaded_or_quarantined(spark, odd_dir, tmp_path, configure):
    configure({OUTPUT_SETTING: str(tmp_path)})
    inferred_pdf = (
        csv_inferred_table(spark, odd_dir)
        .toPandas()
        .rename(columns=str.lower)
        .set_index("line_id")
    )
    quarantine_pdf = spark.read.parquet(
        f"{tmp_path}/csv_inferred_table/results/quarantine"
    ).toPandas()
    data_lines_pdf = run_sql(
        odd_dir, "FROM account_csv WHERE line_no > 1 AND line_text != ''"
    ).to_pandas()
    assert len(quarantine_pdf) and sorted(
        [*inferred_pdf.index, *quarantine_pdf.line_id]
    ) == sorted(data_lines_pdf.line_id)
    explicit_schema_pdf = run_sql(
        odd_dir, sql.build_statement("csv_import")
    ).to_pandas()
    assert (
        inferred_pdf.gender[explicit_schema_pdf.line_id].tolist()
        == explicit_schema_pdf.gender.tolist()
    )
