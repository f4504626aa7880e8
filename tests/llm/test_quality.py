"""Tests for the attention-based quality classifier."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from stayline.llm import attention, quality, queries
from stayline.llm.attention import GatedAttention
from stayline.plans.small import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    bag,
    documents,
    generate_text,
)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(attention, "_STEPS", 2)
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 4))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1.0, 0.0, 1.0])
    model = GatedAttention.fit(instances, offsets, labels, 0)

    def compute_loss(name, delta):
        perturbed_model = GatedAttention(
            model.centre, model.weights | {name: model.weights[name] + delta}
        )
        return -np.mean(
            np.log(np.abs(1 - labels - perturbed_model.predict(instances, offsets)[0]))
        )

    for name, gradient in model.gradients(instances, offsets, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx(np.sum(gradient * delta), rel=1e-4)


def test_attention_focuses_on_trailing_low_quality_passage(spark):
    # Every second text ends with synthetic spam.
    rows = [
        (i, generate_text(i, 300 + 5 * i) + " BUY NOW!!! $$$" * 25 * (i % 2))
        for i in range(160)
    ]
    model = quality.fit_quality(
        documents(spark, rows),
        make_labels_df(spark, [(i, 1 - i % 2) for i in range(120)]),
    )
    for row in quality.score_quality(documents(spark, rows[120:]), model).collect():
        assert (row.score < quality.THRESHOLD) == row.doc_id % 2
        assert sum(row.attention) == pytest.approx(1, abs=1e-5)
        assert row.doc_id % 2 == 0 or sum(row.attention[-2:]) > 0.5


def test_handles_edge_case_rows_and_invalid_labels(spark):
    invalid_labels = [(904, None), (905, 7), (None, 1), (5, 0), (909, 0), (909, 1)]
    labels_df = make_labels_df(
        spark, [(901, 0), (902, 0), (906, 1), (906, 1), (907, 1), *invalid_labels]
    )
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = quality.fit_quality(docs_df, labels_df)
    scores = quality.score_quality(docs_df, model).drop("attention").collect()
    assert bag((row.doc_id,) for row in scores) == bag(
        row[:1] for row in EDGE_CASE_ROWS
    )
    by_id = dict(scores)
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and by_id[901] == by_id[902] < 0.3
        and by_id[906] > 0.7
    )

    refitted = quality.fit_quality(documents(spark, EDGE_CASE_ROWS[::-1], 1), labels_df)
    indexed_df = quality.score_quality(
        documents(spark, [(i, row[1]) for i, row in enumerate(EDGE_CASE_ROWS)], 1),
        refitted,
    )
    by_index = dict(indexed_df.drop("attention").collect())
    assert bag((EDGE_CASE_ROWS[i][0], score) for i, score in by_index.items()) == bag(
        scores
    )
    high_quality_rows = [
        EDGE_CASE_ROWS[i] for i, score in by_index.items() if score >= 0.7
    ]
    assert_rows_preserved(quality.drop_low_quality(docs_df, model), high_quality_rows)


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        GatedAttention,
        "fit",
        lambda instances, offsets, labels, seed: (len(labels), len(instances)),
    )
    docs_df = documents(spark, [(i, "x" * 1000) for i in range(50)])
    labels_df = make_labels_df(spark, [(i, i % 2) for i in range(500)])
    assert quality.fit_quality(docs_df, labels_df, most_documents=20) == (20, 60)
    assert quality.fit_quality(docs_df, labels_df, most_passages=31) == (10, 30)


def test_model_without_labels_keeps_all_rows_and_handles_empty_table(spark):
    model = quality.fit_quality(documents(spark, []), make_labels_df(spark, []))
    assert_rows_preserved(
        quality.drop_low_quality(documents(spark, EDGE_CASE_ROWS), model),
        EDGE_CASE_ROWS,
    )
    assert quality.score_quality(documents(spark, []), model).collect() == []


def test_quality_query_is_accurate_on_held_out_documents(spark, medium_dir):
    actual = queries.run_quality_scoring(spark, medium_dir).toPandas()
    assert actual.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in actual.doc_id
    ]
    assert (actual.predicted == (actual.score >= 0.7)).all()
    holdout_pdf = actual[actual.held_out].merge(
        pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    )
    assert (holdout_pdf.predicted == holdout_pdf.quality).groupby(
        holdout_pdf.quality
    ).mean().min() > 0.9
