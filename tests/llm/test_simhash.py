import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.building import frame
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import brute_force_components, documents, partition, prose
from tickframe.llm.queries import near_duplicate_groups, read_table
from tickframe.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    find_hamming_components,
    assign_simhash_groups,
)
from tickframe.llm.union_find import LINKS_SCHEMA, connected_components


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def are_near(one: int, other: int) -> bool:
    return ((one ^ other) % 2**64).bit_count() <= 4


@pytest.mark.parametrize("key_length", [1, 2, 3, 4])
def test_four_bit_difference_preserves_a_key_with_chain_within_budget(key_length):
    ring = SegmentRing(4)
    keys = [ring.key_masks(start, key_length) for start in range(5)]
    chains = [
        [(ring.chain_mask(start, n), ring.budget(n)) for n in range(1, 6)]
        for start in range(5)
    ]
    for bits in combinations(range(0, 64, 3), 4):
        diff_mask = sum(1 << bit for bit in bits)
        viable = [
            all((diff_mask & mask).bit_count() <= budget for mask, budget in chain)
            for chain in chains
        ]
        assert any(
            is_viable and not diff_mask & mask
            for is_viable, masks in zip(viable, keys)
            for mask in masks
        )


@pytest.mark.parametrize(("key_length", "block_size"), [(None, 8), (3, 2048)])
def test_hamming_components_match_brute_force(spark, key_length, block_size):
    rng = random.Random(5)
    centers = [rng.getrandbits(64) for _ in range(30)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(700)
    ]
    values = sorted(
        {
            (rng.choice([centers[0], rng.choice(centers)]) ^ mask) - 2**63
            for mask in flip_masks
        }
    )
    fingerprints = frame(spark, [(value,) for value in values], "fingerprint long")
    components = find_hamming_components(fingerprints, 4, key_length, block_size)
    assert partition(to_sorted_tuples(components)) == partition(
        brute_force_components(values, are_near).items()
    )


def test_union_find_merges_path_and_star_graphs_split_across_tasks(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, -node) for node in range(2, 200)
    ]
    random.Random(1).shuffle(edges)
    components = connected_components(
        frame(spark, edges, LINKS_SCHEMA), links_per_task=100
    )
    assert partition(to_sorted_tuples(components)) == {
        frozenset(range(301)),
        frozenset(range(-199, 0)),
    }


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = prose(7, 70_000)
    rows = [
        (1, None),
        (2, " \v"),
        (3, "Few WORDS"),
        (4, "few\nwords"),
        (5, "FÉW\u00a0words"),
    ]
    rows += [(7, long_text), (6, long_text + " x")]
    docs = documents(
        spark,
        [
            *rows,
            (8, "twice"),
            (8, "twice"),
            (8, "same id"),
            (None, "twice"),
            (None, "alone"),
        ],
    )
    groups = to_sorted_tuples(
        assign_simhash_groups(docs), "doc_id", "component_id", "fingerprint"
    )
    assert [group for _, group, _ in groups] == [None, 8, 1, 1, 3, 3, 5, 6, 6, 8, 8, 8]
    assert [value % 2**64 for *_, value in groups[2:8]] == [
        reference_fingerprint(text) for _, text in sorted(rows)[:6]
    ]
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert to_sorted_tuples(deduped, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (5,),
        (6,),
        (8,),
        (8,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_groups_match_brute_force_on_generated_documents(spark, small_dir):
    rows = to_sorted_tuples(read_table(spark, small_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    group_ids = brute_force_components(
        list(fingerprints),
        lambda one, other: are_near(fingerprints[one], fingerprints[other]),
    )
    expected = [
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert to_sorted_tuples(near_duplicate_groups(spark, small_dir)) == expected
