"""Tests for FracMinHash (scaled MinHash) sketches: hashing, merging and similarity estimates."""

import re

import pytest
import xxhash
from pyspark.sql.functions import lit

from stayline.llm import sketches
from stayline.plans.small import create_local_df
from tests.llm.brute_force import split_words
from tests.llm.corpus import EDGE_CASE_ROWS, bag, documents, generate_text
from tests.support import physical_plan


def reference_sketch(text, scale=8):
    words, hashes = split_words(text), set()
    for start in range(max(len(words) - 4, 1) if words else 0):
        value = 42
        for word in words[start : start + 5]:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        hashes.add(value >> 1)
    return tuple(sorted(value for value in hashes if value < 2**63 / scale))


def reference_fingerprint(text):
    return reference_sketch(text) or reference_sketch(text, 1)[:1]


@pytest.mark.parametrize("scale", [1, 8])
def test_sketch_contains_all_hashes_below_threshold(spark, scale):
    sketches_df = sketches.sketch_documents(
        documents(spark, EDGE_CASE_ROWS), scale=scale
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(sketches_df))
    expected = [
        (doc_id, reference_sketch(text, scale)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert bag((row.doc_id, tuple(row.sketch)) for row in sketches_df.collect()) == bag(
        expected
    )


def test_sketches_merge_and_downsample_without_source_text(spark):
    text_a = generate_text(1, 400)
    text_b = generate_text(2, 400)
    union_col = sketches.union_sketches(
        sketches.sketch(lit(text_a)), sketches.sketch(lit(text_b))
    )
    merged, downsampled = (
        spark.range(1)
        .select(union_col, sketches.downsample_sketch(union_col, 32))
        .first()
    )
    assert merged == sorted({*reference_sketch(text_a), *reference_sketch(text_b)})
    assert downsampled == sorted(
        {*reference_sketch(text_a, 32), *reference_sketch(text_b, 32)}
    )


def test_containment_detects_short_text_within_long_text(spark):
    page = generate_text("page", 1000)
    book = f"{generate_text('front', 20_000)} {page} {generate_text('back', 20_000)}"
    rows = [
        (0, page, book),
        (1, f"{page} {generate_text('new', 1000)}", book),
        (2, page, page),
        (3, page, None),
        (4, "", None),
    ]
    comparison_df = sketches.compare_texts(
        create_local_df(spark, rows, "id int, text string, book string"),
        ["book"],
        ["id"],
    )
    actual = comparison_df.orderBy("id").collect()
    assert [row.within_book for row in actual] == [
        1,
        pytest.approx(0.5, abs=0.1),
        1,
        0,
        None,
    ]
    assert [row.near_book for row in actual] == pytest.approx(
        [1 / 41, 1 / 42, 1, 0, 1], abs=0.01
    )
    assert (
        actual[2].fingerprint
        == actual[2].book_fingerprint
        == "".join(f"{value:016x}" for value in reference_sketch(page))
    )


def test_distinguishes_short_texts_with_empty_sketches(spark):
    text_a, text_b, *_ = (
        text for i in range(20) if not reference_sketch(text := generate_text(i, 6))
    )
    pairs_df = create_local_df(
        spark,
        [(0, text_a, text_a), (1, text_a, text_b), (2, text_a, None)],
        "id int, text string, other string",
    )
    actual = sketches.compare_texts(pairs_df, ["other"], ["id"]).orderBy("id").collect()
    assert [(row.near_other, row.within_other) for row in actual] == [
        (1, None),
        (0, None),
        (0, None),
    ]
    assert (int(actual[0].fingerprint, 16),) == reference_fingerprint(text_a)


def test_containment_in_a_merged_corpus(spark):
    corpus_df = sketches.sketch_documents(
        documents(spark, [(i, generate_text(i, 300)) for i in range(20)])
    )
    probes_df = sketches.sketch_documents(
        documents(
            spark,
            [(1, generate_text(3, 200)), (2, generate_text(99, 200)), (None, None)],
        )
    )
    result_df = sketches.estimate_containment(
        probes_df, sketches.merge_sketches(corpus_df)
    )
    assert {row.doc_id: row.containment for row in result_df.collect()} == {
        1: 1,
        2: 0,
        None: None,
    }


def test_empty_table(spark):
    empty_df = sketches.sketch_documents(documents(spark, []))
    assert (
        sketches.estimate_containment(
            empty_df, sketches.merge_sketches(empty_df)
        ).collect()
        == []
    )
