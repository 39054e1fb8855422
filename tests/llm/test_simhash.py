import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from reelwise.llm import hamming, queries
from reelwise.llm.components import find_component_roots
from reelwise.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    load_sample_rows,
    with_colliding_columns,
)
from tests.support import assert_scalable, collect_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    doc_fingerprints = [(doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def make_corpus():
    original = generate_text("original", 600)
    near_duplicates = [(200 + n, f"{original} {'WORD ' * n}") for n in range(4)]
    return [
        *make_edge_case_rows(),
        *near_duplicates,
        (None, original),
        (300, "Two Words"),
        (301, "two\twords "),
        (302, "É"),
        (303, "é"),
    ]


@pytest.mark.parametrize(
    ("radius", "cell_variants"), [(4, 10**6), (3, 10**6), (4, 9000)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, radius, cell_variants
):
    rng = random.Random(radius)
    fingerprints = {0, 2**64 - 1}
    for cluster_size in [40] + [3] * 40:
        center = rng.getrandbits(64)
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(cluster_size)
        }
    fingerprints = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        zip(fingerprints), "simhash bigint"
    ).checkpoint()
    edges = collect_rows(
        hamming.find_hamming_edges(fingerprints_df, radius, cell_variants)
    )
    pairs = find_pairs_within_radius(fingerprints, radius)
    assert set(map(frozenset, edges)) <= set(map(frozenset, pairs)) and len(
        set(edges)
    ) == len(edges)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )


def test_components_of_chain_and_star_graphs(spark, no_broadcast):
    chain = random.Random(1).sample(range(-10, 10), 20)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(100, 200)), (900, 900)]
    roots = collect_rows(
        find_component_roots(spark.createDataFrame(edges, "a bigint, b bigint"))
    )
    assert sorted(roots) == [(node, -10) for node in range(-9, 10)] + [
        (node, 100) for node in (*range(101, 200), 500)
    ]


def test_groups_of_edge_case_rows_match_brute_force(spark, written_plans):
    actual = collect_rows(
        find_near_duplicate_groups(
            with_colliding_columns(
                make_documents_df(spark, make_corpus()), "simhash", "component_id"
            )
        )
    )
    assert Counter(
        (doc_id, simhash % 2**64, component_id)
        for doc_id, simhash, component_id in actual
    ) == Counter(expected_groups(make_corpus()))
    assert_scalable(*written_plans)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    deduplicated_rows = drop_near_duplicates(
        with_colliding_columns(make_documents_df(spark, make_corpus()), "simhash")
    ).collect()
    # Two different documents share id 3, so it is the representative id of two groups.
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [*{component_id for _, _, component_id in expected_groups(make_corpus())}, 3]
    )
    assert_colliding_columns_preserved(deduplicated_rows)


def test_empty_table(spark):
    assert not find_near_duplicate_groups(make_documents_df(spark, [])).collect()
    assert not drop_near_duplicates(make_documents_df(spark, [])).collect()


def test_report_on_sample_data(spark, small_dir):
    expected = [
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, simhash, component_id in expected_groups(
            load_sample_rows(small_dir)
        )
    ]
    assert sorted(collect_rows(queries.simhash_groups(spark, small_dir))) == sorted(
        expected
    )
