"""Exact substring deduplication against earlier documents, using fixed-size blocks as anchors.

Every document is split into non-overlapping blocks of half a window, so any duplicate window
contains a complete block of the earlier document.

1. *Index.* Each block is indexed by its signature: its minimizer n-gram and that n-gram's offset.
2. *Probe.* Every block-length sliding window is looked up by signature. Adjacent windows that share
   a minimizer are collapsed into one row, which reduces shuffle volume about tenfold.
3. *Extend.* Hits on the same diagonal are chained. The earlier document's words around each chain are
   joined to the later document and compared word by word to find maximal exact matches.

A signature is *skewed* (the ``crowded`` column) if it maps to more than two blocks whose contexts differ,
as at the edges of boilerplate. Extending every hit against each of those blocks would be quadratic, so
both hits and blocks are expanded to their surrounding windows, which are matched by 128-bit digest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from stayline.llm import arrays
from stayline.llm.documents import DOC_KEY_COLUMNS, map_batches, to_keyed_texts
from stayline.plans.scratch import scratch_tables
from stayline.plans.workspace import pinned

WINDOW_WORDS = 50
# Maximum blocks per chain, which bounds the number of words shuffled for any one chain.
_CHAIN_BLOCKS = 40

_RUNS_SCHEMA = "id_key long, text_key long, gram long, minimizer int, first int, last int, surroundings long"
_EXCERPTS_SCHEMA = (
    "id_key long, text_key long, start int, end int, crowded boolean, content binary"
)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text binary"


@dataclass(frozen=True)
class _MatchLengths:
    """Lengths, in words, of the minimum match, a block, and the n-gram used as a block's index key."""

    window: int
    block: int
    gram: int

    @classmethod
    def of(cls, window: int) -> _MatchLengths:
        if window < 1:
            raise ValueError("window must be at least one word")
        block_size = (window + 1) // 2
        return cls(window, block_size, max(1, block_size // 3))


def remove_duplicate_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and are not normalized. For every input row, the result has
    ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (maximal removed ranges as word offsets, end
    exclusive) and ``text`` (the remaining words, joined by single spaces).

    Null or empty text has no words. Rows that share an id are not deduplicated against each other, and
    rows with a null id are excluded from matching on both sides. Other columns are ignored, and
    empty input produces an empty result.
    """
    lengths = _MatchLengths.of(window)
    result = map_batches(
        _with_match_candidates(docs, lengths).drop("row"),
        partial(_extend_and_remove, lengths),
        _RESULT_SCHEMA,
    )
    return result.withColumn("text", col("text").cast("string"))


def drop_duplicate_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the spans found by ``remove_duplicate_passages`` from ``text``, keeping all rows and columns.

    Each word is removed with its trailing whitespace; all other whitespace is preserved. Null texts
    and texts without duplicate passages are unchanged.
    """
    lengths = _MatchLengths.of(window)

    @arrow_udf("binary")
    def remove_passages_udf(
        texts: pa.Array, excerpts: pa.Array, window_starts: pa.Array
    ) -> pa.Array:
        rows = zip(
            texts.to_pylist(),
            excerpts.to_pylist(),
            window_starts.to_pylist(),
            strict=True,
        )
        return pa.array(
            [
                text and _remove_duplicate_words(lengths, text, *candidates)
                for text, *candidates in rows
            ],
            pa.binary(),
        )

    candidate_text = when(col("excerpts").isNotNull(), col("text"))
    deduped_text = coalesce(
        remove_passages_udf(candidate_text, "excerpts", "repeated_windows").cast(
            "string"
        ),
        col("row.text"),
    )
    return (
        _with_match_candidates(docs, lengths)
        .select(col("row").withField("text", deduped_text).alias("row"))
        .select("row.*")
    )


def _with_match_candidates(docs: DataFrame, lengths: _MatchLengths) -> DataFrame:
    """Return ``to_keyed_texts(docs)`` with ``excerpts`` from earlier documents and each row's ``repeated_windows``.

    Both columns are null for documents without match candidates.
    """
    texts = to_keyed_texts(docs)
    texts_with_id = texts.filter("doc_id IS NOT NULL").drop("doc_id", "row")

    with scratch_tables(docs.sparkSession, "substring-dedup") as stage:
        runs = stage(
            map_batches(
                texts_with_id, partial(_compute_window_runs, lengths), _RUNS_SCHEMA
            )
        )
        runs = runs.withColumn("block", col("last") - col("last") % lengths.block)
        hits = stage(_probe_block_index(runs, stage(_build_block_index(runs))))
        chains = stage(_chain_hits(hits.filter("NOT crowded"), lengths))
        requested_texts = texts_with_id.join(
            stage(_build_excerpt_requests(chains, hits.filter("crowded"), lengths)),
            DOC_KEY_COLUMNS,
        )
        excerpts = stage(
            map_batches(
                requested_texts, partial(_extract_excerpts, lengths), _EXCERPTS_SCHEMA
            )
        )

        skewed_windows = excerpts.filter("crowded")
        id_ranges = skewed_windows.groupBy("content").agg(
            F.min("id_key").alias("earliest"), F.max("id_key").alias("latest")
        )
        repeated_windows = skewed_windows.join(
            stage(id_ranges.filter("earliest < latest")), "content"
        ).filter("earliest < id_key")
        source_excerpts = excerpts.filter("NOT crowded").withColumnsRenamed(
            {"id_key": "source_id", "text_key": "source_text"}
        )
        # Duplicate input rows produce identical excerpts, so deduplicate before joining.
        chain_excerpts = chains.join(
            source_excerpts.distinct(), ["source_id", "source_text", "start", "end"]
        )
        candidates = pinned(
            chain_excerpts.select(
                *DOC_KEY_COLUMNS,
                struct(expr("start + shift AS start"), "content").alias("excerpt"),
            )
            .unionByName(
                repeated_windows.select(*DOC_KEY_COLUMNS, "start"),
                allowMissingColumns=True,
            )
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(
                collect_list("excerpt").alias("excerpts"),
                collect_set("start").alias("repeated_windows"),
            )
        )
    return texts.join(candidates, DOC_KEY_COLUMNS, "left")


def _compute_window_runs(lengths: _MatchLengths, batch: pa.RecordBatch) -> list:
    """Group sliding windows into runs by minimizer. For runs that contain a block, also hash the block's context."""
    doc_words = [text.split() for text in batch["text"].to_pylist()]
    doc_words = [words if len(words) >= lengths.window else [] for words in doc_words]
    offsets = arrays.lengths_to_offsets([len(words) for words in doc_words])
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(doc_words)),
        np.uint64,
        offsets[-1],
    )
    ngram_hashes = arrays.hash_ngrams(word_hashes, lengths.gram)
    runs = arrays.find_window_runs(ngram_hashes, offsets, lengths.block, lengths.gram)

    doc_start = offsets[runs.row]
    block_start = runs.last - (runs.last - doc_start) % lengths.block
    has_block = block_start >= runs.first
    context_start = np.maximum(block_start - lengths.block + 1, doc_start)
    context_end = np.minimum(block_start + lengths.window, offsets[runs.row + 1])
    context_hashes = np.zeros(len(block_start), np.uint64)
    context_hashes[has_block] = [
        xxhash.xxh3_64_intdigest(word_hashes[start:end], block_offset)
        for start, end, block_offset in np.column_stack(
            [context_start, context_end, block_start - context_start]
        )[has_block].tolist()
    ]
    return [
        *(batch[name].take(runs.row) for name in DOC_KEY_COLUMNS),
        ngram_hashes[runs.minimizer].view(np.int64),
        *(position - doc_start for position in (runs.minimizer, runs.first, runs.last)),
        pa.array(context_hashes.view(np.int64), mask=~has_block),
    ]


def _build_block_index(runs: DataFrame) -> DataFrame:
    """Build one fixed-size row per n-gram with its earliest block and a skew flag.

    The second block is included only if there are exactly two and their contexts differ.
    """
    location = struct(
        *DOC_KEY_COLUMNS, "block", (col("minimizer") - col("block")).alias("offset")
    )
    contexts_differ = F.min("surroundings") != F.max("surroundings")
    return (
        runs.filter("surroundings IS NOT NULL")
        .groupBy("gram")
        .agg(
            F.min(location).alias("earliest"),
            when(contexts_differ & (count("*") == 2), F.max(location)).alias("other"),
            (contexts_differ & (count("*") > 2)).alias("crowded"),
        )
    )


def _probe_block_index(runs: DataFrame, index: DataFrame) -> DataFrame:
    """Return runs whose n-gram indexes a block in an earlier document, plus all runs with a skewed n-gram."""
    return (
        runs.select(*DOC_KEY_COLUMNS, "gram", "minimizer", "first", "last")
        .join(index, "gram")
        .filter("crowded OR earliest.id_key < id_key")
        .select(
            *DOC_KEY_COLUMNS,
            "minimizer",
            "first",
            "last",
            "crowded",
            "earliest",
            "other",
        )
    )


def _chain_hits(hits: DataFrame, lengths: _MatchLengths) -> DataFrame:
    """Chain hits by document, source and diagonal, returning the source word range their windows can cover."""
    return (
        hits.withColumn("source", explode(array("earliest", "other")))
        .withColumn("position", expr("minimizer - source.offset"))
        .filter("source.id_key < id_key AND position BETWEEN first AND last")
        .groupBy(
            *DOC_KEY_COLUMNS,
            col("source.id_key").alias("source_id"),
            col("source.text_key").alias("source_text"),
            expr("position - source.block").alias("shift"),
            floor(col("source.block") / (lengths.block * _CHAIN_BLOCKS)).alias(
                "stretch"
            ),
        )
        .agg(
            greatest(F.min("source.block") - lengths.block + 1, lit(0)).alias("start"),
            (F.max("source.block") + lengths.window).alias("end"),
        )
        .drop("stretch")
    )


def _build_excerpt_requests(
    chains: DataFrame, skewed_hits: DataFrame, lengths: _MatchLengths
) -> DataFrame:
    """Collect the distinct word ranges to extract from each document.

    The number of ranges is bounded by the document's length, regardless of how often it is duplicated.
    """
    source_ranges = chains.select(
        "source_id", "source_text", "start", "end", lit(False)
    )
    skewed_ranges = skewed_hits.select(
        *DOC_KEY_COLUMNS,
        greatest(col("first") - lengths.block + 1, lit(0)).alias("start"),
        (col("last") + lengths.window).alias("end"),
        "crowded",
    )
    requested_ranges = collect_set(struct("start", "end", "crowded")).alias("wanted")
    return (
        skewed_ranges.union(source_ranges)
        .distinct()
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(requested_ranges)
    )


def _extract_excerpts(lengths: _MatchLengths, batch: pa.RecordBatch) -> list:
    """Extract the words in each chain's range, and compute a digest for each window in a skewed range."""
    excerpts = []
    for row, (text, requested_ranges) in enumerate(
        zip(batch["text"].to_pylist(), batch["wanted"].to_pylist(), strict=True)
    ):
        words = text.split()
        normalized_text = b" ".join(words)
        offsets = arrays.lengths_to_offsets([len(word) + 1 for word in words]).tolist()
        is_window_start = np.zeros(len(words) - lengths.window + 1, bool)
        for start, end, is_skewed in map(dict.values, requested_ranges):
            if is_skewed:
                is_window_start[start : end - lengths.window + 1] = True
            else:
                excerpts.append((row, start, end, False, b" ".join(words[start:end])))
        for start in np.flatnonzero(is_window_start).tolist():
            window_text = normalized_text[
                offsets[start] : offsets[start + lengths.window] - 1
            ]
            excerpts.append(
                (row, start, None, True, xxhash.xxh3_128_digest(window_text))
            )
    rows, *columns = zip(*excerpts, strict=True) if excerpts else [()] * 5
    return [
        *(batch[name].take(np.array(rows, np.int64)) for name in DOC_KEY_COLUMNS),
        *columns,
    ]


def _extend_and_remove(lengths: _MatchLengths, batch: pa.RecordBatch) -> list:
    results = []
    for text, excerpts, window_starts in zip(
        *(batch[name].to_pylist() for name in ("text", "excerpts", "repeated_windows")),
        strict=True,
    ):
        words = remaining_words = text.split()
        spans = []
        if excerpts or window_starts:
            removal_mask = _build_removal_mask(lengths, words, excerpts, window_starts)
            remaining_words = list(compress(words, (~removal_mask).tolist()))
            spans = list(map(tuple, arrays.find_true_runs(removal_mask).tolist()))
        results.append(
            (
                len(words),
                len(words) - len(remaining_words),
                spans,
                b" ".join(remaining_words),
            )
        )
    return [batch["doc_id"], *zip(*results, strict=True)]


def _remove_duplicate_words(
    lengths: _MatchLengths, text: bytes, excerpts: list[dict], window_starts: list[int]
) -> bytes:
    removal_mask = _build_removal_mask(lengths, text.split(), excerpts, window_starts)
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    return leading_whitespace + b"".join(
        compress(re.findall(rb"\S+\s*", text), (~removal_mask).tolist())
    )


def _build_removal_mask(
    lengths: _MatchLengths,
    words: list[bytes],
    excerpts: list[dict],
    window_starts: list[int],
) -> np.ndarray:
    """Flag words that fall in a repeated window or in an excerpt match at least one window long."""
    removal_mask = np.zeros(len(words), bool)
    for start in window_starts:
        removal_mask[start : start + lengths.window] = True
    for excerpt in excerpts:
        for start, end in _find_maximal_matches(
            words, excerpt["content"].split(), excerpt["start"]
        ):
            removal_mask[start:end] |= end - start >= lengths.window
    return removal_mask


def _find_maximal_matches(
    words: list[bytes], source: list[bytes], start: int
) -> list[list[int]]:
    """Return the maximal ranges of ``words`` that match ``source`` aligned at ``start``, which may be negative."""
    source = source[max(0, -start) :]
    start = max(0, start)
    is_match = np.fromiter(
        map(bytes.__eq__, words[start : start + len(source)], source), bool
    )
    return (arrays.find_true_runs(is_match) + start).tolist()
