"""Document fingerprinting with FracMinHash sketches, using only built-in Spark functions.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range (Broder, "On the
resemblance and containment of documents", 1997; Irber et al., "FracMinHash", 2022). Sketch size grows
with the text, and all sketches sample the same shingles. The union of sketches is therefore the sketch
of the union, and containment can be estimated for a paragraph in a book or in an entire corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stayline.llm.documents import text_or_empty
from stayline.plans.workspace import pinned

SHINGLE_WORDS = 5
SCALE = 8


def sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Return the text's distinct 63-bit shingle hashes below the threshold, in ascending order.

    Words are split on ASCII whitespace and are not normalized. A text shorter than ``shingle_words``
    is a single shingle. Null or blank text yields an empty sketch, and short text may as well.
    """
    return _select_shingle_hashes(
        text, shingle_words, lambda hashes: downsample_sketch(hashes, scale)
    )


def fingerprint(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Return the text's ``sketch``, falling back to its minimum hash if none is below the threshold.

    The fallback prevents unrelated short texts from matching because both sketches are empty. Their
    minimum hashes match with probability equal to their Jaccard similarity. Use ``downsample_sketch``
    to convert a fingerprint back to a sketch.
    """

    def sample_with_min_hash(hashes: Column) -> Column:
        return array_append(downsample_sketch(hashes, scale), array_min(hashes))

    return _select_shingle_hashes(text, shingle_words, sample_with_min_hash)


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a coarser ``scale`` without rereading the text."""
    if scale < 1:
        raise ValueError("scale must be positive")
    return F.filter(hashes, lambda value: value <= (2**63 - 1) // scale)


def union_sketches(left: Column, right: Column) -> Column:
    """Return the sketch of the union of two shingle sets."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query``'s shingles found in ``reference``; null if ``query`` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two sketches; 1 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, size(left) + size(right) - intersection_size),
        lit(1.0),
    )


def as_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Return ``doc_id`` and ``sketch`` for every row.

    Rows are processed independently, so ids may be null or duplicated, and identical texts get identical
    sketches. Other columns are ignored, and empty input produces an empty result.
    """
    return docs.select(
        "doc_id", sketch(text_or_empty(), shingle_words, scale).alias("sketch")
    )


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    keep: Sequence[str],
    shingle_words: int = SHINGLE_WORDS,
    scale: int = SCALE,
) -> DataFrame:
    """Compare each row's ``text`` with the text columns listed in ``other_cols``.

    The result has the ``keep`` columns, the text's ``fingerprint`` and, for each compared column,
    ``<name>_fingerprint``, ``near_<name>`` (Jaccard similarity) and ``within_<name>`` (containment
    of ``text`` in that column).
    """
    fingerprint_cols = [
        fingerprint(col(name), shingle_words, scale).alias(name)
        for name in ("text", *other_cols)
    ]
    text_fingerprint = col("text")
    comparison_cols = []
    for name in other_cols:
        comparison_cols += [
            as_hex(col(name)).alias(f"{name}_fingerprint"),
            estimate_jaccard(text_fingerprint, col(name)).alias(f"near_{name}"),
            containment(downsample_sketch(text_fingerprint, scale), col(name)).alias(
                f"within_{name}"
            ),
        ]
    fingerprints = df.select(struct(*keep).alias("_kept"), *fingerprint_cols)
    return fingerprints.select(
        "_kept.*", as_hex(text_fingerprint).alias("fingerprint"), *comparison_cols
    )


def merge_sketches(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge sketches per group, or globally, returning one row per ``hash`` so that groups can be of any size."""
    return sketches.select(*by, explode("sketch").alias("hash")).distinct()


def estimate_containment(sketches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return each ``doc_id``'s ``n_hashes`` and ``containment`` in ``corpus``, the output of ``merge_sketches``.

    Rows that share an id are merged. The containment of an empty sketch is null.
    """
    corpus_hashes = pinned(corpus.select("hash", lit(True).alias("known")).distinct())
    return (
        sketches.select("doc_id", explode_outer("sketch").alias("hash"))
        .distinct()
        .join(corpus_hashes, "hash", "left")
        .groupBy("doc_id")
        .agg(
            count("hash").alias("n_hashes"),
            try_divide(count("known"), count("hash")).alias("containment"),
        )
    )


def _select_shingle_hashes(
    text: Column, shingle_words: int, selector: Callable[[Column], Column]
) -> Column:
    """Hash the text's shingles, apply ``selector``, and return the distinct hashes in ascending order."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda pos: shiftrightunsigned(
                xxhash64(F.slice(words, pos, shingle_words)), 1
            ),
        )
        return when(size(words) > 0, _bind_once(hashes, selector)).otherwise(array())

    words = array_remove(split(coalesce(text, lit("")), r"[ \t-\r]"), "")
    return sort_array(array_distinct(_bind_once(words, hash_shingles)))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``; inside a lambda, Spark would recompute it per element."""
    return transform(array(value), func)[0]
