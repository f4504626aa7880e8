"""Tests that each corpus pipeline stage correctly transforms the previous stage's output."""

import pytest

import corpus_pipeline
from stayline.plans.small import create_local_df
from stayline.plans.workspace import OUTPUT_SETTING
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    generate_text,
)


@pytest.fixture
def run(spark, configure, tmp_path):
    """Return a function that runs the pipeline and collects each stage's output rows."""

    def run_pipeline(data_dir):
        configure({OUTPUT_SETTING: str(tmp_path)})
        chunks = corpus_pipeline.run(spark, data_dir)
        outputs = [
            spark.read.parquet(f"{tmp_path}/corpus_pipeline/{name}")
            for name, _ in corpus_pipeline.STAGES[:-1]
        ]
        assert all(
            df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
            for df in outputs
        )
        return [df.collect() for df in (*outputs, chunks)]

    return run_pipeline


def test_each_stage_produces_expected_output(spark, medium_dir, run):
    filtered, exact_deduped, near_deduped, span_deduped, chunks = run(medium_dir)
    labels = dict(
        spark.read.parquet(f"{medium_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    retained_ids = {row.doc_id for row in filtered}
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in labels.items()
    ) > 0.98 * len(labels)

    assert sorted(exact_deduped) == sorted(
        {row.text: row for row in sorted(filtered)}.values()
    )
    fingerprints = {row.doc_id: brute_force.simhash(row.text) for row in exact_deduped}
    component_ids = brute_force.components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 2)
    )
    assert sorted(near_deduped) == sorted(
        row for row in exact_deduped if component_ids[row.doc_id] == row.doc_id
    )

    expected = brute_force.remove_duplicate_bytes(
        [(row.doc_id, row.text) for row in near_deduped], 400
    )
    remaining = {row[0]: row[-1].decode(errors="ignore") for row in expected}
    assert (
        {row.doc_id: row.text for row in span_deduped}
        == brute_force.remove_duplicate_spans(remaining, 50)
        != remaining
    )
    assert any(row[2] for row in expected) and all(
        row.n_chars == len(row.text) for row in span_deduped
    )
    assert sorted(chunk.doc_id for chunk in chunks if chunk.start == 0) == sorted(
        row.doc_id for row in span_deduped
    )


def test_removes_duplicate_passages_with_short_words_or_different_line_breaks(spark):
    short = generate_text("short", 51, 90)
    long = generate_text("long", 120)
    too_short = generate_text("too short", 49, 90)
    rewrapped = long.replace(" w", "\nw")
    copied = generate_text("copied", 120)
    assert len(short.encode()) < 400 < len(long.encode())
    unchanged = [
        (1, f"{short} a\n\n{long} b {too_short}"),
        (2, f" c\t{too_short}  d\n"),
        (3, None),
        (None, short),
    ]
    rows = [
        (4, f" e\n{short} f  g"),
        (4, f"h {rewrapped}\ni"),
        (5, short),
        (6, f"<{copied}>"),
        (7, f"[{copied}]"),
    ]
    deduped_df = corpus_pipeline.cut_repeated_text(
        spark, documents(spark, [*unchanged, *rows]), ""
    )
    assert_rows_preserved(
        deduped_df,
        [*unchanged, (4, " e\nf  g"), (4, "h i"), (5, ""), (6, "<>"), (7, "[]")],
    )


@pytest.mark.parametrize(
    ("rows", "counts"), [(EDGE_CASE_ROWS, [15, 11, 10, 10]), ([], [0, 0, 0, 0])]
)
def test_edge_case_and_empty_tables(spark, tmp_path, run, rows, counts):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    *stage_outputs, chunks = run(str(tmp_path))
    assert list(map(len, stage_outputs)) == counts
    assert sum(chunk.start == 0 for chunk in chunks) == counts[-1]
