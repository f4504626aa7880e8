"""Brute-force reference implementations of the corpus operators, over lists of (doc_id, text)."""

import re
from collections import Counter

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_earlier_passages(rows, window):
    """Remove n-grams that occur under a lower doc_id; return (doc_id, n_words, n_removed, remaining text) per row."""

    def get_ngrams(words):
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = []
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed.update(range(start, start + window))
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append((doc_id, len(words), len(removed), remaining_text))
    return results


def remove_duplicate_spans(texts, window):
    """Return {doc_id: text} with n-grams seen in earlier documents removed, including their trailing whitespace."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed = split_words(text), set()
        offsets = [
            match.start() for match in re.finditer(r"[^\x20\x09-\x0D]+", text)
        ] + [len(text)]
        ngrams = [
            " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]
        for i, ngram in enumerate(ngrams):
            if ngram in seen:
                removed.update(range(offsets[i], offsets[i + window]))
        seen.update(ngrams)
        results[doc_id] = "".join(
            character for offset, character in enumerate(text) if offset not in removed
        )
    return results


def remove_duplicate_bytes(rows, window):
    """Remove all repeated byte windows; return (doc_id, n_bytes, n_removed, span count, remaining bytes) per row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removed[start : start + window] = b"\1" * window
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removed, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                sum(removed),
                len(re.findall(b"\1+", removed)),
                remaining_bytes,
            )
        )
    return results


def simhash(text, shingle_size=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64(
            " ".join(words[i : i + shingle_size]).encode(), seed=42
        ).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    """Return the (high_id, low_id) pairs whose fingerprints have a Hamming distance of at most ``max_distance``."""
    return {
        (high_id, low_id)
        for high_id, left_hash in fingerprints.items()
        for low_id, right_hash in fingerprints.items()
        if high_id > low_id and (left_hash ^ right_hash).bit_count() <= max_distance
    }


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
