"""Tests for license notices, SPDX tags and license expressions. The notices are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayline.llm import queries
from stayline.llm.license_expressions import (
    FAMILIES,
    MalformedExpressionError,
    LicenseTerms,
    evaluate,
    to_postfix,
    tokenize_expression,
)
from stayline.llm.license_scan import scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, bag, documents


def reference_result(doc_id, text):
    lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    matches = {
        i: label
        for label, phrase in phrases.items()
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_scans_notices_tags_and_edge_case_rows(spark):
    cases = {
        "MIT-License mit_license": ("mit", "mit", "permissive"),
        "submit license, mit licenseé, mit license": ("", None, None),
        "é the Apache License, or the GNU General\nPublic License": (
            "apache,gpl",
            "apache OR gpl",
            "permissive",
        ),
        "Apache License and GNU General Public License": (
            "apache,gpl",
            "apache AND gpl",
            "copyleft",
        ),
        "GNU Lesser General Public License": ("gpl,lgpl", "lgpl", "weak_copyleft"),
        "All rights reserved.": ("reserved", "reserved", "reserved"),
        "All rights reserved. MIT License.": ("mit,reserved", "mit", "permissive"),
        "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", "cc-by-nc", "restricted"),
        "ü <!-- SPDX-License-Identifier: (MIT or GPL-3.0+) AND MPL-2.0-->": (
            "gpl,mit,mpl",
            "(MIT OR GPL-3.0+) AND MPL-2.0",
            "weak_copyleft",
        ),
        "(SPDX-License-Identifier: 0BSD OR Own-1) applies\nMIT License": (
            "0bsd,mit,other",
            "(0BSD OR Own-1) AND mit",
            "permissive",
        ),
        "SPDX-License-Identifier: (MIT OR\nApache-2.0)": ("", "unknown", "unknown"),
    }
    rows = [*EDGE_CASE_ROWS, *enumerate(cases)]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert bag(row[:6] for row in actual) == bag(reference_result(*row) for row in rows)
    by_id = {row.doc_id: (row.labels, row.expression, row.terms) for row in actual}
    assert [by_id[i] for i in range(len(cases))] == list(cases.values())
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == (row.terms is not None)
        for row in actual
    )
    assert (
        sum(row.n_tags for row in actual),
        sum(row.n_malformed for row in actual),
    ) == (3, 1)


def test_each_tag_ends_at_next_tag_on_same_line(spark):
    rows = [
        (1, "SPDX-License-Identifier:MIT:" * 20_000),
        (2, "SPDX-License-Identifier:ISC OR " * 20_000 + "MIT"),
    ]
    actual = (
        scan_licenses(documents(spark, rows))
        .select("doc_id", "expression", "n_tags", "n_malformed")
        .collect()
    )
    assert bag(actual) == bag(
        [(1, "MIT", 20_000, 0), (2, "(ISC OR MIT) AND unknown", 20_000, 19_999)]
    )


def test_operator_precedence_and_license_exceptions():
    assert to_postfix(tokenize_expression("a OR b AND c WITH d OR e")) == [
        "a",
        "b",
        "c",
        "d",
        "WITH",
        "AND",
        "OR",
        "e",
        "OR",
    ]
    assert (
        evaluate(tokenize_expression("GPL-2.0-only WITH Classpath-exception-2.0"))
        == LicenseTerms.WEAK_COPYLEFT
    )
    assert (
        evaluate(tokenize_expression("GPLv2 WITH Own-exception"))
        == LicenseTerms.COPYLEFT
    )
    assert (
        evaluate(tokenize_expression("(" * 5000 + "MIT" + ")" * 5000))
        == LicenseTerms.PERMISSIVE
    )


@pytest.mark.parametrize(
    "text",
    ["", "MIT OR", "( MIT", "MIT )", "AND MIT", "( )", "MIT ISC", "( a OR b ) WITH c"],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(MalformedExpressionError):
        evaluate(text.split())


def joined(parts):
    (left, left_terms), op, (right, right_terms) = parts
    return f"({left} {op} {right})", (
        max(left_terms, right_terms) if op == "OR" else min(left_terms, right_terms)
    )


@given(
    st.recursive(
        st.sampled_from(list(FAMILIES.items())),
        lambda children: st.tuples(
            children, st.sampled_from(["AND", "OR"]), children
        ).map(joined),
    )
)
def test_nested_expressions_match_tree_evaluation(case):
    assert evaluate(tokenize_expression(case[0])) == case[1]


def test_license_scan_query_matches_reference(spark, medium_dir, given_rows):
    actual = queries.run_license_scan(spark, medium_dir).collect()
    assert bag(row[:6] for row in actual) == bag(
        reference_result(*row) for row in given_rows
    )
    assert any(row.n_base for row in actual)


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
