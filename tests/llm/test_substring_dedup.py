"""Tests for removing passages that appear in earlier documents, checked against brute force."""

import hashlib
import random

import pytest

from stayline.llm import queries
from stayline.llm.substring_dedup import remove_duplicate_passages
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, bag, documents, generate_text


def check(spark, rows, window):
    actual = remove_duplicate_passages(documents(spark, rows), window).collect()
    expected = brute_force.without_earlier_passages(rows, window)
    assert bag(
        (row.doc_id, row.n_words, row.n_removed, row.text) for row in actual
    ) == bag(expected)
    assert all(
        sum(end - start for start, end in row.spans) == row.n_removed for row in actual
    )
    return {row.doc_id: row for row in actual}


def test_deduplicates_passages_at_every_alignment_and_edge_case_rows(
    spark, as_if_large
):
    rows = list(EDGE_CASE_ROWS)
    for offset in range(26):
        for length, first_id in ((49, 0), (50, 100)):
            passage = generate_text(f"{offset} {length}", length)
            rows.append(
                (
                    first_id + offset,
                    f"{generate_text(first_id + offset, offset)} {passage}",
                )
            )
            rows.append(
                (
                    first_id + 50 + offset,
                    f"{passage.replace(' ', chr(10) + ' ')} {generate_text(-offset - 1, 7)}",
                )
            )
        rows.append(
            (
                200 + offset,
                f"{generate_text(200 + offset, offset % 3)} {generate_text('common', 80)} {generate_text(300 + offset, 9)}",
            )
        )
    rows += [
        (400, "la " * 300),
        (401, "la " * 60),
        (402, f"{generate_text('twice', 60)} " * 2),
        (403, generate_text("no id", 100)),
    ]

    by_id = check(spark, rows, 50)
    assert {by_id[50 + offset].n_removed for offset in range(26)} == {0}
    assert {tuple(by_id[150 + offset].spans) for offset in range(26)} == {((0, 50),)}
    assert [by_id[doc_id].n_removed for doc_id in (200, 225, 400, 401, 402, 403)] == [
        0,
        80,
        0,
        60,
        0,
        0,
    ]


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 400), (7, 30), (12, 3)])
def test_randomly_overlapping_texts_match_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    texts = [generate_text(0, 40, vocabulary).split()]
    for i in range(1, 120):
        excerpts = [
            rng.choice(texts)[rng.randrange(20) :][: rng.randrange(25)]
            for _ in range(2)
        ]
        texts.append(
            [
                *excerpts[0],
                *generate_text(i, rng.randrange(30), vocabulary).split(),
                *excerpts[1],
            ]
        )
    rng.shuffle(texts)
    check(spark, list(enumerate(map(" ".join, texts))), window)


def test_substring_dedup_query_matches_brute_force(spark, medium_dir, given_rows):
    expected = brute_force.without_earlier_passages(given_rows, 50)
    actual = queries.run_substring_dedup(spark, medium_dir).drop("spans").collect()
    assert bag(actual) == bag(
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    )


def test_empty_table(spark):
    assert check(spark, [], 50) == {}
