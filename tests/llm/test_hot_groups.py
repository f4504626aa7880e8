"""Skew handling: a row or turn number that makes up a third of a table is not concentrated in one task."""

import pytest

from stayline.llm import chat, exact_dedup, simhash, substring_dedup, suffix_dedup
from stayline.plans.small import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import assert_rows_preserved, bag, documents, generate_text

HOT_TEXT = generate_text("hot", 200)
OTHER_ROWS = [(i, generate_text(i, 90)) for i in range(10, 410)]
ROWS = [
    *[(7, HOT_TEXT)] * 200,
    (8, f"{generate_text('before', 300)} {HOT_TEXT}"),
    *OTHER_ROWS,
]


@pytest.fixture
def rows_given_to(monkeypatch):
    """Spy on a module's function and collect the rows of each DataFrame passed as its first argument."""

    def spy_on(module, name):
        rows, original = [], getattr(module, name)

        def wrapper(df, *args):
            rows.extend(df.collect())
            return original(df, *args)

        monkeypatch.setattr(module, name, wrapper)
        return rows

    return spy_on


def shuffle_row_counts(df):
    """Return the number of rows written by each shuffle. The DataFrame must already have been collected."""
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def test_duplicates_tied_on_max_id_are_resolved_without_shuffle(spark):
    result_df = exact_dedup.find_exact_duplicates(documents(spark, ROWS))
    actual = bag(row[:4] for row in result_df.collect())
    assert (actual[7, 7, 200, True], actual[7, 7, 200, False]) == (1, 199)
    assert shuffle_row_counts(result_df) == [len(ROWS) - 200]


def test_near_dedup_shuffles_duplicate_row_once_per_task(spark, as_if_large, tmp_path):
    documents(spark, ROWS, partitions=3).write.parquet(str(tmp_path / "documents"))
    deduplicated_df = simhash.drop_near_duplicates(
        spark.read.parquet(str(tmp_path / "documents"))
    )
    assert_rows_preserved(deduplicated_df, set(ROWS))
    assert max(shuffle_row_counts(deduplicated_df)) <= len(set(ROWS)) + 2


def test_duplicate_rows_emit_one_excerpt_for_later_document(spark, rows_given_to):
    excerpt_rows = rows_given_to(substring_dedup, "pinned")
    rows = [*[(7, HOT_TEXT)] * 200, (8, HOT_TEXT), *OTHER_ROWS]
    actual = (
        substring_dedup.remove_duplicate_passages(documents(spark, rows))
        .drop("spans")
        .collect()
    )
    assert bag(actual) == bag(brute_force.without_earlier_passages(rows, 50))
    assert [len(row.excerpts) for row in excerpt_rows] == [1]


def test_segments_of_duplicate_rows_are_merged_once(spark, rows_given_to):
    segments = rows_given_to(suffix_dedup, "_merged_repeats")
    actual = suffix_dedup.remove_repeated_bytes(documents(spark, ROWS)).collect()
    expected = brute_force.remove_duplicate_bytes(ROWS, 400)
    assert bag((*row[:3], len(row.spans), row.kept) for row in actual) == bag(expected)
    assert len(segments) == len({(row.anchor, row.digest) for row in segments}) > 0


def test_periodic_text_emits_bounded_rows_regardless_of_length(spark, rows_given_to):
    occurrences = rows_given_to(suffix_dedup, "_distinct_segments")
    # Synthetic texts that repeat a short pattern.
    rows = [
        (
            i,
            f"{generate_text(i, 20)} {'Is it so. ' * (40 + i**3)}{generate_text(-i, 20)}",
        )
        for i in range(1, 13)
    ]
    rows += [
        (20, "x" * 5000),
        (21, "x" * 400),
        (22, "y" * 401),
        (23, "z" * 400),
        (24, "ab" * 900 + "|" + "ab" * 900),
    ]
    actual = suffix_dedup.remove_repeated_bytes(documents(spark, rows)).collect()
    expected = brute_force.remove_duplicate_bytes(rows, 400)
    assert bag((*row[:3], len(row.spans), row.kept) for row in actual) == bag(expected)
    assert max(bag((row.id_key, row.text_key) for row in occurrences).values()) <= 10


def test_conversation_part_size_is_bounded_with_duplicate_or_null_turn_numbers(
    spark, as_if_large
):
    # Synthetic conversation turns.
    rows = [
        *[(None, 0, "user", "again")] * 100,
        *((1, None, "assistant", f"turn {i}") for i in range(100)),
    ]
    rows += [(1, i, "user", f"turn {i}") for i in range(20)] + [
        (2, i % 3, None, f"{i}") for i in range(40)
    ]
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    split_df, unsplit_df = (
        chat.format_conversations(turns_df, turns_per_part=max_turns)
        for max_turns in (16, 1000)
    )
    parts = split_df.orderBy("part").collect()
    assert [part.n_turns for part in parts if part.conv_id is None] == [16] * 6 + [4]
    assert [part.n_turns for part in parts if part.conv_id == 1] == [16, 4] + [
        16
    ] * 6 + [4]
    assert [part.part for part in parts if part.conv_id == 2] == [0, 1, 2]
    assert bag(chat.audit_conversations(split_df).collect()) == bag(
        chat.audit_conversations(unsplit_df).collect()
    )
