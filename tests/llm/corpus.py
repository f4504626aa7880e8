"""Small document tables for tests. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from stayline.plans.small import create_local_df

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "id_key",
    "text_key",
    "digest",
    "keep_id",
    "fingerprint",
    "spans",
    "score",
    "ids",
    "place",
    "a.b",
)


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(str(seed))
    return " ".join(
        f"{rng.choice('wWé')}{rng.randrange(vocab_size)}" for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r "),
    (904, "one"),
    (905, "Zwei WÖRTER 日本語 🙂 \x00 İ ▁ <|endoftext|>"),
    (906, generate_text("repeated row", 120)),
    (906, generate_text("repeated row", 120)),
    (907, generate_text("one of two", 90)),
    (907, generate_text("other of two", 90)),
    (None, generate_text("no id", 100)),
    (None, None),
    (-(2**63), generate_text("smallest id", 80)),
    (2**63 - 1, generate_text("smallest id", 80)),
    (908, generate_text("long", 60_000)),
    (909, "x" * 3000),
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) rows and add ``CONFLICTING_COLUMNS``."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def bag(rows):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(bytes(value) if isinstance(value, bytearray) else value for value in row)
        for row in rows
    )


def assert_rows_preserved(result_df, expected_rows):
    """Assert that ``result_df`` contains exactly ``expected_rows``, with ``CONFLICTING_COLUMNS`` unchanged."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert bag(result_df.collect()) == bag(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )
