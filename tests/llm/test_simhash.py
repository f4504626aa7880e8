"""Tests comparing SimHash fingerprints, Hamming distance search and connected components with brute force."""

import itertools
import random

import numpy as np
import pytest

from stayline.llm import hamming, queries
from stayline.llm.components import connected_components
from stayline.llm.simhash import drop_near_duplicates, find_near_duplicates
from stayline.plans.small import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    bag,
    documents,
    generate_text,
)


def test_near_duplicates_and_edge_case_rows_match_brute_force(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (i, f"{generate_text(i % 3, 700)} {generate_text(i + 10, i // 3)}")
            for i in range(45)
        ),
    ]
    rows += [(50, "ONE"), (51, "two words"), (52, "Two\n\nwords")]
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in rows if doc_id is not None
    }
    component_by_doc = brute_force.components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 2)
    )
    assert len(set(component_by_doc.values())) < len(set(fingerprints.values())) - 5
    component_by_hash = {
        value: component_by_doc[doc_id] for doc_id, value in fingerprints.items()
    }
    expected = [
        (
            doc_id,
            value := brute_force.simhash(text),
            component_by_doc.get(doc_id, component_by_hash.get(value)),
        )
        for doc_id, text in rows
    ]

    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert bag(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == bag(expected)
    deduplicated_rows = {
        row
        for row, (doc_id, _, component) in zip(rows, expected, strict=True)
        if doc_id == component
    }
    assert_rows_preserved(
        drop_near_duplicates(documents(spark, rows)), deduplicated_rows
    )


@pytest.mark.parametrize(
    ("distance", "probe_cost"), [(0, 20), (2, 20), (2, 0.01), (2, 1e-6), (5, 1)]
)
def test_hamming_search_matches_brute_force_for_every_plan(spark, distance, probe_cost):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = (
        sum({1 << rng.randrange(0, 64, 3) for _ in range(rng.randrange(6))})
        for _ in range(600)
    )
    fingerprints = {
        centres[max(0, rng.randrange(-20, 20))] ^ mask for mask in flip_masks
    }
    rows = [
        (node, value - (value >> 63 << 64)) for node, value in enumerate(fingerprints)
    ]
    pairs_df = hamming.find_pairs_within_distance(
        create_local_df(spark, rows, "node long, fingerprint long"),
        distance,
        probe_cost,
    )
    assert set(pairs_df.collect()) == brute_force.find_near_duplicate_pairs(
        dict(enumerate(fingerprints)), distance
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 50)).cumsum(axis=1)
    thresholds, total_costs = hamming.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all() and (thresholds == -1).any()
    allocations = [
        np.array(candidate)
        for candidate in itertools.product(range(5), repeat=3)
        if sum(candidate) == 4
    ]
    for query in range(50):
        min_cost = min(
            costs[range(3), allocation, query].sum() for allocation in allocations
        )
        assert [
            total_costs[query],
            costs[range(3), thresholds[:, query] + 1, query].sum(),
        ] == pytest.approx([min_cost] * 2)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, 3::7] = bits[:, [3]]
    partitions = hamming.group_correlated_bits(bits.T @ bits, 2000, 3)
    assert set(range(3, 64, 7)) <= set(partitions[0].bits)
    assert sorted(bit for partition in partitions for bit in partition.bits) == list(
        range(64)
    )


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_connected_components_of_path_star_and_duplicate_edges(spark, links_per_task):
    nodes = random.Random(0).sample(range(-500, 500), 90)
    edges = [
        *itertools.pairwise(nodes[:40]),
        *((nodes[40], leaf) for leaf in nodes[41:80]),
        *[nodes[80:82]] * 3,
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    ).repartition(5)
    expected = [
        pair
        for pair in brute_force.components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert bag(connected_components(edges_df, links_per_task).collect()) == bag(
        expected
    )


def test_near_dedup_query_matches_brute_force(spark, medium_dir, given_rows):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in given_rows}
    component_by_doc = brute_force.components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{value:016x}", component_by_doc[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert bag(queries.run_near_dedup(spark, medium_dir).collect()) == bag(expected)


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
