"""Detect the licenses declared in documents, in a single pass without a shuffle.

An Aho-Corasick automaton matches all license notices and SPDX tags in the normalized text. Each tag
is followed by a license expression, and notices connected by "or" also form an expression. All
expressions in a document are combined with AND and evaluated to determine its license terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayline.llm import arrays
from stayline.llm.documents import map_batches, to_keyed_texts
from stayline.llm.license_expressions import (
    MalformedExpressionError,
    evaluate,
    families_in,
    tokenize_expression,
)

# Notice phrases whose word positions are reported, mapped to their labels.
BASE_NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Additional phrases from common license notices, mapped to their license families.
NOTICES = {
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache licence": "apache",
    "general public licence": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0 1 0": "cc0",
    "into the public domain": "public-domain",
    "all rights reserved": "reserved",
}
_SPDX_TAG = "spdx license identifier"

# Two notices are alternatives if at most this many words separate them and one of those is "or".
_ALTERNATIVE_WORDS = 8
# Words consist of ASCII letters, digits and all non-ASCII characters.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, expression string, terms string, n_tags long, n_malformed long"
)


class _PhraseMatch(NamedTuple):
    """The word span of a matched phrase. ``family`` is None for an SPDX tag."""

    start: int
    end: int
    family: str | None
    is_base: bool


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Detect the licenses declared in each row's text. ``notices`` maps additional phrases to license families.

    The result contains ``doc_id`` and ``n_words``; the number of ``BASE_NOTICES`` matches (``n_base``),
    the start positions of the first and last one (``first_word``, ``last_word``) and their ``base_labels``;
    the ``labels`` of all notices and SPDX tags; the combined license ``expression`` and its ``terms``;
    ``n_tags``, of which ``n_malformed`` failed to parse and count as unknown terms; and a confidence
    ``score`` from 0 to 1 that the document declares a license. Every notice and tag raises the score,
    and valid tags carry the most weight.

    Matching ignores case and punctuation. A text with no notices or tags, including a null or empty one,
    has empty labels and null positions, expression and terms. Rows are processed independently, so ids
    may be null or duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    automaton = ahocorasick.Automaton()
    for phrase, family in {**notices, **BASE_NOTICES, _SPDX_TAG: None}.items():
        words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
        automaton.add_word(
            _join_and_pad(words), (len(words), family, phrase in BASE_NOTICES)
        )
    automaton.make_automaton()

    def scan_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *zip(
                *(_scan_text(automaton, text) for text in batch["text"].to_pylist()),
                strict=True,
            ),
        ]

    return map_batches(
        to_keyed_texts(docs).select("doc_id", "text"), scan_batch, _RESULT_SCHEMA
    )


def _join_and_pad(words: list[bytes]) -> str:
    """Join the words with spaces and pad both ends, so that phrases only match at word boundaries."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan_text(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    hits = sorted(
        _find_phrase_matches(automaton, _join_and_pad(words)),
        key=lambda hit: (hit.start, -hit.end),
    )
    base_notices = [hit for hit in hits if hit.is_base]
    notices = [hit for hit in hits if hit.family]
    tags = list(
        _extract_tag_expressions(
            text, normalized, [hit for hit in hits if not hit.family]
        )
    )
    valid_tags = [tokens for tokens in tags if tokens]

    clauses = {
        " ".join(tokens or ["unknown"])
        for tokens in (*tags, *_build_notice_expressions(words, notices))
    }
    if len(clauses) > 1:
        # "All rights reserved" often precedes a license grant and does not override it.
        clauses.discard("reserved")
    parenthesized = (
        f"({clause})" if " OR " in clause and len(clauses) > 1 else clause
        for clause in sorted(clauses)
    )
    expression = " AND ".join(parenthesized).replace("( ", "(").replace(" )", ")")
    return (
        len(words),
        len(base_notices),
        base_notices[0].start if base_notices else None,
        base_notices[-1].start if base_notices else None,
        ",".join(sorted({hit.family for hit in base_notices})),
        ",".join(
            sorted({hit.family for hit in notices}.union(*map(families_in, valid_tags)))
        ),
        1
        - 0.2 ** len(notices)
        * 0.05 ** len(valid_tags)
        * 0.5 ** (len(tags) - len(valid_tags)),
        expression or None,
        evaluate(tokenize_expression(expression)).name.lower() if expression else None,
        len(tags),
        len(tags) - len(valid_tags),
    )


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, padded_text: str
) -> Iterator[_PhraseMatch]:
    end_word, prev_offset = 0, 0
    for end_offset, (num_words, family, is_base) in automaton.iter(padded_text):
        end_word = end_word + padded_text.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        yield _PhraseMatch(end_word - num_words, end_word, family, is_base)


def _extract_tag_expressions(
    text: bytes, normalized: bytes, tags: list[_PhraseMatch]
) -> Iterator[list[str] | None]:
    """Yield the expression tokens after each SPDX tag in the original text, or None if they are malformed.

    An expression never extends past the next tag, so no byte is read twice even if many tags share a line.
    """
    if not tags:
        return
    word_starts, word_ends = arrays.find_true_runs(
        np.frombuffer(normalized, np.uint8) != ord(" ")
    ).T
    limits = [*(word_starts[tag.start] for tag in tags[1:]), len(text)]
    for tag, limit in zip(tags, limits, strict=True):
        tokens = list(
            tokenize_expression(
                text[word_ends[tag.end - 1] : limit].decode("latin-1").removeprefix(":")
            )
        )
        try:
            evaluate(tokens)
        except MalformedExpressionError:
            tokens = None
        yield tokens


def _build_notice_expressions(
    words: list[bytes], notices: list[_PhraseMatch]
) -> list[list[str]]:
    """Convert notice matches to license expressions, skipping matches contained in a longer one."""
    expressions, prev_end = [], 0
    for notice in notices:
        if notice.start < prev_end:
            continue
        if (
            expressions
            and notice.start - prev_end <= _ALTERNATIVE_WORDS
            and b"or" in words[prev_end : notice.start]
        ):
            expressions[-1] += ["OR", notice.family]
        else:
            expressions.append([notice.family])
        prev_end = notice.end
    return expressions
