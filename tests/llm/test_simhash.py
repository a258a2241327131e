import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm import samples
from tests.support import assert_same_rows, collect_rows, session_settings
from tripcast.llm.bits import make_bitmask
from tripcast.llm.components import connected_components
from tripcast.llm.hamming_join import find_hamming_links
from tripcast.llm.pigeonhole import (
    Partitioning,
    find_min_cost_allocation,
    choose_partition_count,
)
from tripcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tripcast.sources.tables import create_local_table


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), seed=42) for s in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_radius(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [row[:2] for row in samples.make_edge_case_rows()] + [
        (7, "One TWO"),
        (8, "one\x0btwo"),
    ]
    for index in range(90):
        words = samples.generate_words(300, index % 6)
        words[index] = words[2 * index] = "changed"
        rows.append((100 - index, " ".join(words)))
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    labels = samples.reference_connected_components(
        values, find_pairs_within_radius(values, 3)
    )
    assert 6 < len(set(labels.values())) < len(values) - 20

    def get_group_id(value):
        ids = [
            i
            for i, other in fingerprints
            if labels[other] == labels[value] and i is not None
        ]
        return min(ids, default=None)

    expected = [
        (doc_id, f"{value:016x}", get_group_id(value)) for doc_id, value in fingerprints
    ]
    assert_same_rows(
        collect_rows(find_near_duplicate_groups(samples.documents(spark, rows))),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, as_if_large
):
    docs = samples.with_conflicting_columns(
        samples.documents(spark, samples.make_edge_case_rows())
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        collect_rows(deduped_df), [collect_rows(docs)[i] for i in (0, 2, 3, 6, 8, 9)]
    )


@pytest.mark.parametrize("radius, partitions", [(0, None), (3, None), (3, 2), (6, 5)])
def test_hamming_links_yield_same_components_as_brute_force(spark, radius, partitions):
    rng = random.Random(radius)
    centres = [make_bitmask(rng.sample(range(64), 30)) for _ in range(150)]
    centres += centres[:1] * 100
    values = {
        c ^ make_bitmask(rng.sample(range(64), rng.randint(0, 5))) for c in centres * 3
    }
    df = create_local_table(spark, [(value,) for value in values], "value long")
    edges = collect_rows(find_hamming_links(df, radius, partitions, cell_size=8))
    assert samples.reference_connected_components(
        values, edges
    ) == samples.reference_connected_components(
        values, find_pairs_within_radius(values, radius)
    )


def test_correlated_bits_are_grouped_into_one_skipped_partition(spark):
    rng = random.Random(0)
    correlated_bits = range(0, 63, 3)
    mask = make_bitmask(correlated_bits)
    values = [rng.getrandbits(63) & ~mask | mask * (n % 2) for n in range(9000)]
    partitioning = Partitioning.fit(
        create_local_table(spark, [(v,) for v in values], "value long"), radius=3
    )
    assert sorted(partitioning.partitions[0]) == list(correlated_bits)
    thresholds = partitioning.thresholds(np.array(values))
    assert set(thresholds[0]) == {-1} and set(thresholds.sum(axis=0)) == {3 - 3 + 1}


def test_min_cost_allocation_matches_brute_force():
    costs = np.random.default_rng(0).random((3, 50, 5))
    candidates = [alloc for alloc in product(range(5), repeat=3) if sum(alloc) == 4]
    for row, actual in enumerate(find_min_cost_allocation(costs).T):
        assert tuple(actual) == min(
            candidates, key=lambda alloc: costs[range(3), row, alloc].sum()
        )


def test_partition_count_decreases_with_corpus_size():
    assert [choose_partition_count(count, 3) for count in (10**5, 10**10)] == [3, 2]


def test_connected_components_handles_chain_and_star_graphs_across_tasks(
    spark, as_if_large
):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[99], node) for node in nodes[99:]),
    ] * 2
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_rows(
            connected_components(create_local_table(spark, edges, "a long, b long"))
        )
    labels = samples.reference_connected_components(nodes, edges)
    assert_same_rows(
        actual, [(node, root) for node, root in labels.items() if node != root]
    )
