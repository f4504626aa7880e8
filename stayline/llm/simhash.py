"""Near-duplicate detection with SimHash: link documents whose fingerprints are within a small Hamming distance."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, struct

from stayline.llm.components import connected_components
from stayline.llm.documents import (
    DOC_KEY_COLUMNS,
    deduplicate_by_key,
    map_batches,
    to_keyed_texts,
)
from stayline.llm.hamming import find_pairs_within_distance
from stayline.plans.workspace import pinned

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.int64:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its shingles, including duplicates.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[start:] for start in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` (a 64-bit long) and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest
    id in the connected component. Null and empty texts have a fingerprint of zero and are linked as usual.
    Duplicate rows are preserved, and rows that share an id are treated as one document. A row with a null
    id inherits the component of an identical fingerprint (null if there is none) and never connects
    components. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clustered = fingerprints.join(
        _cluster_fingerprints(fingerprints, max_distance), "fingerprint", "left"
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns.

    Rows that share that id, and rows without a component, are deduplicated by fingerprint.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    canonical_keys = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min(struct(isnull("doc_id"), "doc_id", *DOC_KEY_COLUMNS)).alias("first"))
        .join(_cluster_fingerprints(fingerprints, max_distance), "fingerprint", "left")
        .filter("first.doc_id <=> component_id")
        .select("first.*")
    )
    return (
        deduplicate_by_key(to_keyed_texts(docs).select(*DOC_KEY_COLUMNS, "row"))
        .join(canonical_keys, DOC_KEY_COLUMNS, "left_semi")
        .select("row.*")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        fingerprints = np.array(
            [fingerprint(text, shingle_words) for text in batch["text"].to_pylist()]
        )
        return [*(batch[name] for name in ("doc_id", *DOC_KEY_COLUMNS)), fingerprints]

    schema = "doc_id long, id_key long, text_key long, fingerprint long"
    return pinned(
        map_batches(to_keyed_texts(docs).drop("row"), fingerprint_batch, schema)
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign a ``component_id`` to each distinct ``fingerprint``, ignoring rows with a null id."""
    # Collapse identical fingerprints into a single node before searching for pairs.
    nodes = pinned(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(find_pairs_within_distance(nodes, max_distance))
    component_id = coalesce("component", "node").alias("component_id")
    return nodes.join(components, "node", "left").select("fingerprint", component_id)
