import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import collect_list
from xxhash import xxh64

from flightlake.llm import simhash
from flightlake.llm.components import connected_components
from tests.llm.made_up import (
    make_df,
    make_edge_case_documents,
    make_prose,
    with_clashing_columns,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"),
    [(0, 512), (1, 512), (2, 512), (2, 24), (3, 100), (5, 512)],
)
def test_similar_fingerprints_match_all_pairs_comparison(
    spark, max_distance, bucket_limit
):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), i % 5)) for i in range(300)
    )
    values = {rng.choice(centres) ^ mask for mask in flip_masks}
    # These values share their upper 32 bits, which skews the buckets keyed on those bits.
    values |= {centres[2] ^ rng.getrandbits(12) for _ in range(150)}
    fingerprints = sorted(map(signed, values))
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints * 2], "fingerprint long"
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert (
        sorted(
            simhash.find_similar_fingerprints(
                fingerprints_df, max_distance, bucket_limit
            ).collect()
        )
        == expected
    )


def test_connected_components_of_chain_star_and_pair(spark):
    edges = [
        *pairwise(range(200)),
        *((-1, -leaf) for leaf in range(2, 300)),
        (500, 501),
        (501, 500),
    ]
    labels_df = connected_components(make_df(spark, edges, "a long, b long"))
    actual = {
        frozenset(nodes)
        for _, nodes in labels_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    }
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_duplicate_groups_and_deduplicated_rows_match_reference(spark):
    original = make_prose(10, 1_500)
    copies = [
        original,
        original.upper(),
        *(f"{original} {make_prose(seed, seed % 9)}" for seed in range(20, 60)),
    ]
    rows = [*make_edge_case_documents(70_000), *enumerate(copies, 100)]
    fingerprints = {text: reference_fingerprint(text) for _, text in rows}
    edges = [
        pair
        for pair in combinations(set(fingerprints.values()), 2)
        if distance(*pair) <= 2
    ]
    group_by_fingerprint = {
        value: group
        for group in reference_connected_components(fingerprints.values(), edges)
        for value in group
    }
    min_id_by_group = {
        group: min(
            (
                id_
                for id_, text in rows
                if id_ is not None and fingerprints[text] in group
            ),
            default=None,
        )
        for group in group_by_fingerprint.values()
    }
    docs_df = with_clashing_columns(make_df(spark, rows))
    expected = Counter(
        (
            id_,
            fingerprints[text],
            min_id_by_group[group_by_fingerprint[fingerprints[text]]],
        )
        for id_, text in rows
    )
    assert (
        edges
        and Counter(map(tuple, simhash.find_near_duplicates(docs_df).collect()))
        == expected
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (group_by_fingerprint[fingerprints[row.text]], row.doc_id)
        for row in deduplicated_df.collect()
    ) == Counter(min_id_by_group.items())


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_df(spark, [])).collect() == []
