"""Remove all long repeated byte strings by merging Burrows-Wheeler transforms (BWTs).

A suffix array of the whole corpus is too large for one task, so Spark first partitions it by content.
Consecutive windows with the same minimizer, their *anchor*, form a *segment*. Identical windows have
identical anchors, so each anchor's segments can be indexed independently. Anchors that occur only once
have no duplicates, and identical segments are indexed once, weighted by their copy count. A phrase
repeated back to back produces a chain of identical segments, run-length encoded as one *location*.

Each task splits its segments into shards, computes a BWT per shard, and merges them by interleave
refinement. The merge yields the longest common prefix (LCP) array, which gives the intervals of repeated
windows. Symbols are eight bytes wide and aligned on the anchor, reducing both the number of rounds and
the number of suffixes eightfold. Each window's remaining eight bytes are compared within its interval.

An anchor with more than ``max_segments`` locations is *skewed*: too large for one task. Its segments are
salted into *buckets* (the ``lot`` column) that are merged independently. A 128-bit digest of each bucket's
distinct windows is then hash-partitioned (the ``meeting`` column) to find duplicates across buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    get,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stayline.llm import arrays, burrows_wheeler
from stayline.llm.documents import (
    DOC_KEY_COLUMNS,
    make_batch_builder,
    deduplicate_by_key,
    map_batches,
    to_keyed_texts,
)
from stayline.plans.scratch import scratch_tables
from stayline.plans.workspace import pinned

WINDOW_BYTES = 400
MAX_SEGMENTS = 1000

_SYMBOL_BYTES = 8
_SHARD_SYMBOLS = 2**13
_MERGE_BYTES = 2**18

_SEGMENT_KEY_COLUMNS = ["anchor", "digest"]
_LOCATIONS_SCHEMA = "id_key long, text_key long, anchor long, digest long, start int, length int, lead int, copies int"
_REPEATS_SCHEMA = "anchor long, digest long, first int, last int"
_SHUFFLE_DTYPE = np.dtype(
    [("high", "u8"), ("low", "u8"), ("digest", "i8"), ("start", "i4")]
)


class _WindowIndex(NamedTuple):
    """All windows in a batch of segments, in order. Each set of identical windows has one representative."""

    segment: np.ndarray
    start: np.ndarray
    is_repeated: np.ndarray
    is_representative: np.ndarray


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, max_segments: int = MAX_SEGMENTS
) -> DataFrame:
    """Remove every sequence of ``window`` bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document. Matches never span
    document boundaries. For every input row, the result has ``doc_id``, ``n_bytes``, ``n_removed``, ``spans``
    (maximal removed ranges as UTF-8 byte offsets, end exclusive) and ``kept`` (the remaining bytes).

    Null text is treated as empty. Ids do not affect matching and may be null or duplicated; a duplicate row
    counts as another occurrence of its text. Other columns are ignored, and empty input produces an empty result.
    """
    df = _with_spans(docs, window, max_segments).withColumn(
        "kept", _remove_spans(col("text"), col("spans"))
    )
    n_bytes = length("text").cast("long")
    n_removed = n_bytes - length("kept")
    return df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        "spans",
        "kept",
    )


def drop_repeated_text(
    docs: DataFrame, window: int = WINDOW_BYTES, max_segments: int = MAX_SEGMENTS
) -> DataFrame:
    """Remove the spans found by ``remove_repeated_bytes`` from ``text``, keeping all rows and columns.

    Spans are expanded to character boundaries so the text remains valid UTF-8. Null texts and texts
    without repeats are unchanged, and a fully duplicated text becomes empty.
    """
    text, spans = col("text"), col("spans")

    def align_to_char_boundary(position: Column, step: int) -> Column:
        def is_continuation(offset: int) -> Column:
            return substring(text, position + offset + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )

        shift = (
            when(~is_continuation(0), 0)
            .when(~is_continuation(step), step)
            .when(~is_continuation(2 * step), 2 * step)
        )
        return position + shift.otherwise(3 * step)

    aligned_spans = transform(
        spans,
        lambda span: _make_span(
            align_to_char_boundary(span["start"], -1),
            align_to_char_boundary(span["end"], 1),
        ),
    )
    deduped_text = when(
        size(spans) > 0, _remove_spans(text, aligned_spans).cast("string")
    ).otherwise(col("row.text"))
    df = _with_spans(docs, window, max_segments)
    return df.select(col("row").withField("text", deduped_text).alias("row")).select(
        "row.*"
    )


def _with_spans(docs: DataFrame, window: int, max_segments: int) -> DataFrame:
    """Return ``to_keyed_texts(docs)`` with the maximal ``spans`` covered by repeated windows."""
    if window % _SYMBOL_BYTES or window < 2 * _SYMBOL_BYTES:
        raise ValueError(
            f"window must be a multiple of {_SYMBOL_BYTES} and at least {2 * _SYMBOL_BYTES}"
        )
    texts = to_keyed_texts(docs)
    long_texts = texts.select(*DOC_KEY_COLUMNS, "text").filter(length("text") >= window)

    with scratch_tables(docs.sparkSession, "suffix-dedup") as stage:
        locations = stage(
            map_batches(
                long_texts,
                partial(_locate_segments, window),
                _LOCATIONS_SCHEMA,
                batch_size=2**16,
            )
        )
        if _has_duplicate_rows(locations):
            long_texts = deduplicate_by_key(long_texts)
        n_buckets = when(F.min("digest") == F.max("digest"), 1).otherwise(
            ceil(count("*") / max_segments)
        )
        anchors = locations.groupBy("anchor").agg(
            F.sum("copies").alias("occurrences"), n_buckets.alias("lots")
        )
        locations = stage(
            locations.join(
                stage(anchors.filter("occurrences > 1").drop("occurrences")), "anchor"
            )
        )
        merged = stage(
            _merged_repeats(_distinct_segments(locations, long_texts), window)
        )
        repeats = stage(
            merged.filter("meeting IS NULL")
            .select(*_SEGMENT_KEY_COLUMNS, "first", "last")
            .union(_find_cross_bucket_repeats(merged.filter("meeting IS NOT NULL")))
            .groupBy(*_SEGMENT_KEY_COLUMNS)
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )
        # All windows in a segment overlap, so its repeated windows form one span. In a chain, every window is repeated.
        last_copy_start = col("start") + (col("copies") - 1) * (
            col("length") - window + 1
        )
        span = _make_span(
            col("start") + col("first"), last_copy_start + col("last") + window
        )
        spans = pinned(
            locations.join(repeats, _SEGMENT_KEY_COLUMNS)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(sort_array(collect_set(span)).alias("spans"))
            .withColumn("spans", _merge_spans(col("spans")))
        )
    return texts.join(spans, DOC_KEY_COLUMNS, "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _locate_segments(window: int, batch: pa.RecordBatch) -> list:
    """Return each segment's location, anchor offset (``lead``), anchor and content hashes, and consecutive ``copies``."""
    anchor_bytes = window // 3
    data, offsets = arrays.flatten_bytes(batch["text"])
    runs = arrays.find_window_runs(
        arrays.hash_ngrams(data, anchor_bytes), offsets, window, anchor_bytes
    )
    content = data.tobytes()

    def hash_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slices = map(content.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts)
        ).view(np.int64)

    digests = hash_ranges(runs.first, runs.last + window)
    is_chain_start = np.diff(runs.row, prepend=-1) > 0
    is_chain_start[1:] |= digests[1:] != digests[:-1]
    chain_starts = np.flatnonzero(is_chain_start)
    runs = arrays.WindowRuns(*(column[chain_starts] for column in runs))
    return [
        *(batch[name].take(runs.row) for name in DOC_KEY_COLUMNS),
        hash_ranges(runs.minimizer, runs.minimizer + anchor_bytes),
        digests[chain_starts],
        runs.first - offsets[runs.row],
        runs.last + window - runs.first,
        runs.minimizer - runs.first,
        np.diff(chain_starts, append=len(digests)),
    ]


def _has_duplicate_rows(locations: DataFrame) -> bool:
    """Check for rows with the same id and text by counting first segments, which is far cheaper than sorting the texts."""
    return (
        not locations.filter("start = 0")
        .groupBy(*DOC_KEY_COLUMNS)
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def _distinct_segments(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its copy count and its bytes, read from one of the deduplicated ``texts``."""
    first_location = F.min(
        struct(*DOC_KEY_COLUMNS, "start", "length", "lead", "lots")
    ).alias("place")
    content = substring("text", col("start") + 1, col("length")).alias("text")
    return (
        locations.groupBy(*_SEGMENT_KEY_COLUMNS)
        .agg(F.sum("copies").alias("copies"), first_location)
        .select(*_SEGMENT_KEY_COLUMNS, "copies", "place.*")
        .join(texts, DOC_KEY_COLUMNS)
        .select(*_SEGMENT_KEY_COLUMNS, "copies", "lead", "lots", content)
    )


def _merged_repeats(segments: DataFrame, window: int) -> DataFrame:
    """Merge BWTs to find the ``first`` and ``last`` repeated window of each segment with repeats in its bucket.

    For skewed anchors, additional rows carry the packed ``windows`` to shuffle to each partition (``meeting``).
    """
    schema = f"{_REPEATS_SCHEMA}, meeting long, windows binary"
    build_batch = make_batch_builder(schema)

    def find_bucket_repeats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            windows = _build_window_index(batch, window)
            is_repeated = windows.is_repeated
            rows, first, last = _get_segment_start_ranges(
                windows.segment[is_repeated], windows.start[is_repeated]
            )
            yield build_batch(
                [
                    *(batch[name].take(rows) for name in _SEGMENT_KEY_COLUMNS),
                    first,
                    last,
                    *[pa.nulls(len(rows))] * 2,
                ]
            )
            anchors, partition_ids, packed_windows = _partition_skewed_windows(
                batch, windows, window
            )
            yield build_batch(
                [anchors, *[pa.nulls(len(anchors))] * 3, partition_ids, packed_windows]
            )

    salted = segments.withColumn("lot", xxhash64("anchor", pmod("digest", "lots")))
    return (
        salted.repartition("lot")
        .sortWithinPartitions("lot")
        .mapInArrow(find_bucket_repeats, schema)
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into batches of about ``_MERGE_BYTES`` without splitting a bucket."""
    remainder = None
    for batch in batches:
        batch = pa.concat_batches([remainder, batch]) if remainder else batch
        bucket_ids, (_, offsets) = batch["lot"].to_numpy(), arrays.flatten_bytes(
            batch["text"]
        )
        bucket_starts = np.concatenate(
            [[0], np.flatnonzero(bucket_ids[1:] != bucket_ids[:-1]) + 1]
        )
        split_points = bucket_starts[
            np.diff(offsets[bucket_starts] // _MERGE_BYTES, prepend=-1) > 0
        ]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(split_points)
        )
        remainder = batch.slice(split_points[-1])
    if remainder:
        yield remainder


def _build_window_index(segments: pa.RecordBatch, window: int) -> _WindowIndex:
    """Index the windows in ``segments`` and flag those that occur more than once, counting segment copies."""
    data, offsets = arrays.flatten_bytes(segments["text"])
    lengths = np.diff(offsets)
    padding = -segments["lead"].to_numpy() % _SYMBOL_BYTES
    symbol_offsets = arrays.lengths_to_offsets(
        -(-(padding + lengths) // _SYMBOL_BYTES) + 1
    )
    segment_starts = symbol_offsets[:-1] * _SYMBOL_BYTES + padding
    aligned = np.zeros(symbol_offsets[-1] * _SYMBOL_BYTES, np.uint8)
    aligned[arrays.concat_ranges(segment_starts, lengths)] = data
    raw_symbols = aligned.view(">u8").astype(np.uint64)
    symbols = np.unique(raw_symbols, return_inverse=True)[1] + 1
    symbols[symbol_offsets[1:] - 1] = burrows_wheeler.END

    shard_starts = symbol_offsets[:-1][
        np.diff(symbol_offsets[:-1] // _SHARD_SYMBOLS, prepend=-1) > 0
    ]
    shards = [
        burrows_wheeler.transform(symbols[low:high], low)
        for low, high in pairwise([*shard_starts, None])
    ]
    n_core_symbols = window // _SYMBOL_BYTES - 1
    merged, lcp = burrows_wheeler.merge(shards, n_core_symbols)
    interval_ids = np.empty(len(symbols), np.int64)
    interval_ids[merged.positions] = np.cumsum(lcp < n_core_symbols)

    # Each window is a core of whole symbols plus eight edge bytes from the symbols before and after it.
    window_counts = lengths - window + 1
    segment_ids = arrays.offsets_to_row_indices(
        arrays.lengths_to_offsets(window_counts)
    )
    starts = arrays.concat_ranges(segment_starts, window_counts)
    prefix_bytes = -starts % _SYMBOL_BYTES
    core_starts = (starts + prefix_bytes) // _SYMBOL_BYTES
    prefix_bits = (8 * prefix_bytes).astype(np.uint64)
    edge_bytes = (raw_symbols[core_starts - 1] << (64 - prefix_bits)) | (
        raw_symbols[core_starts + n_core_symbols] >> prefix_bits
    )
    group_keys = interval_ids[core_starts] * _SYMBOL_BYTES + prefix_bytes

    is_repeated = segments["copies"].to_numpy()[segment_ids] > 1
    candidates = np.flatnonzero(
        np.bincount(interval_ids)[interval_ids[core_starts]] > 1
    )
    order = candidates[np.lexsort((edge_bytes[candidates], group_keys[candidates]))]
    matches_next = (group_keys[order[1:]] == group_keys[order[:-1]]) & (
        edge_bytes[order[1:]] == edge_bytes[order[:-1]]
    )
    is_repeated[order[1:][matches_next]] = is_repeated[order[:-1][matches_next]] = True
    is_representative = np.ones(len(segment_ids), bool)
    is_representative[order[1:][matches_next]] = False
    return _WindowIndex(
        segment_ids,
        starts - segment_starts[segment_ids],
        is_repeated,
        is_representative,
    )


def _get_segment_start_ranges(
    segment_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct segment with its first and last window start. Input must be sorted by segment and start."""
    unique_ids, first_indices, counts = np.unique(
        segment_ids, return_index=True, return_counts=True
    )
    return unique_ids, starts[first_indices], starts[first_indices + counts - 1]


def _partition_skewed_windows(
    segments: pa.RecordBatch, windows: _WindowIndex, window: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Partition each skewed anchor's distinct windows by digest, into as many partitions as the anchor has buckets."""
    n_buckets = segments["lots"].to_numpy()
    texts = segments["text"].to_pylist()
    needs_shuffle = windows.is_representative & (n_buckets > 1)[windows.segment]
    segment_ids = windows.segment[needs_shuffle]
    starts = windows.start[needs_shuffle]
    locations = zip(segment_ids.tolist(), starts.tolist(), strict=True)
    digests = b"".join(
        xxhash.xxh3_128_digest(texts[row][start : start + window])
        for row, start in locations
    )
    high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    records = np.rec.fromarrays(
        [high, low, segments["digest"].to_numpy()[segment_ids], starts], _SHUFFLE_DTYPE
    )

    partition_keys = np.column_stack(
        [
            segments["anchor"].to_numpy()[segment_ids],
            low.astype(np.int64) % n_buckets[segment_ids],
        ]
    )
    order = np.lexsort(partition_keys.T)
    partition_starts = np.flatnonzero(
        np.diff(partition_keys[order], axis=0, prepend=[[0, -1]]).any(axis=1)
    )
    offsets = np.append(partition_starts, len(order)) * _SHUFFLE_DTYPE.itemsize
    return *partition_keys[order[partition_starts]].T, arrays.to_binary_array(
        np.frombuffer(records[order].tobytes(), np.uint8), offsets
    )


def _find_cross_bucket_repeats(packed_windows: DataFrame) -> DataFrame:
    """Return each segment's first and last window that also occurs in another bucket, matching by digest."""
    build_batch = make_batch_builder(_REPEATS_SCHEMA)

    def match_digests(table: pa.Table) -> pa.Table:
        windows = np.frombuffer(b"".join(table["windows"].to_pylist()), _SHUFFLE_DTYPE)
        windows = windows[np.lexsort((windows["low"], windows["high"]))]
        matches_next = (windows["high"][1:] == windows["high"][:-1]) & (
            windows["low"][1:] == windows["low"][:-1]
        )
        repeated = windows[
            np.append(matches_next, False) | np.append(False, matches_next)
        ]
        repeated = repeated[np.lexsort((repeated["start"], repeated["digest"]))]
        digests, first, last = _get_segment_start_ranges(
            repeated["digest"], repeated["start"]
        )
        return pa.table(
            build_batch(
                [
                    np.full(len(digests), table["anchor"][0].as_py()),
                    digests,
                    first,
                    last,
                ]
            )
        )

    return (
        packed_windows.select("anchor", "meeting", "windows")
        .groupBy("anchor", "meeting")
        .applyInArrow(match_digests, _REPEATS_SCHEMA)
    )


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1)["end"] < span["start"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["end"] < get(spans, i + 1)["start"], lit(True)),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: _make_span(first["start"], last["end"]),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of ``content`` outside ``spans``, which must be in ascending order."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(content)))
    # Spark concatenates strings as raw bytes, so individual slices do not need to be valid UTF-8.
    slices = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(slices, "").cast("binary")
