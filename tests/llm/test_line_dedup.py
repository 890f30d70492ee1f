import random
from functools import cache

import numpy as np
import pytest

from tests.building import frame
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    brute_force_components,
    documents,
    apply_random_edits,
    partition,
    prose,
)
from tickframe.llm.line_dedup import deduplicate_lines
from tickframe.llm.minhash import Similarity, find_similar_components
from tickframe.llm.queries import read_table, texts_without_repeated_lines
from tickframe.llm.signatures import compute_signatures


@cache
def shingles(line: str) -> frozenset[str]:
    normalized = " ".join(line.lower().split())
    return frozenset(
        normalized[start : start + 5] for start in range(max(len(normalized) - 4, 1))
    )


def are_alike(one: str, other: str) -> bool:
    smaller, larger = sorted((shingles(one), shingles(other)), key=len)
    return 5 * len(smaller) >= 4 * len(larger) and 5 * len(smaller & larger) >= 4 * len(
        smaller | larger
    )


@pytest.mark.parametrize("union", [5, 20, 60, 250, 1_000])
def test_signatures_estimate_jaccard_and_share_lsh_band_at_threshold(union):
    num_pairs, subset_size = 2_000, union * 4 // 5
    hashes = np.random.default_rng(union).integers(
        2**63, size=(num_pairs, union), dtype=np.uint64
    )
    full_sets = (hashes.ravel(), np.full(num_pairs, union))
    subsets = (hashes[:, :subset_size].ravel(), np.full(num_pairs, subset_size))
    assert (
        compute_signatures(*full_sets, 256) == compute_signatures(*subsets, 256)
    ).mean() == pytest.approx(0.8, abs=0.005)
    assert (Similarity().band_keys(*full_sets) == Similarity().band_keys(*subsets)).any(
        axis=1
    ).mean() >= 0.99


def test_signature_is_independent_of_order_duplicates_and_batching():
    hash_sets = [np.arange(size, dtype=np.uint64) for size in (1, 40, 5_000)]
    batch_signatures = compute_signatures(
        np.concatenate(hash_sets), np.array([1, 40, 5_000]), 96
    )
    individual_signatures = [
        compute_signatures(np.tile(hashes[::-1], 2), np.array([2 * len(hashes)]), 96)
        for hashes in hash_sets
    ]
    assert (batch_signatures == np.hstack(individual_signatures)).all()


def test_components_match_brute_force_with_skewed_buckets(spark):
    rng = random.Random(6)
    lines = [
        apply_random_edits(
            prose(rng.choice([0, rng.randrange(40)]), 14), rng.randint(0, 4), rng
        )
        for _ in range(400)
    ]
    expected = brute_force_components(
        range(len(lines)), lambda one, other: are_alike(lines[one], lines[other])
    )
    components_df = find_similar_components(
        frame(spark, list(enumerate(lines)), "member long, text string"),
        block_shingles=8_192,
    )
    assert partition(to_sorted_tuples(components_df)) == partition(expected.items())


def test_keeps_first_line_per_cluster_and_handles_edge_cases(spark):
    notice = (
        "Subscribe to our newsletter for the latest stories, every single week of {}."
    )
    long_text = prose(8, 60_000)
    rows = [
        (2, f"{notice.format(2024)}\n\nok\n \nown line\nOWN   line"),
        (1, f"ok\n{notice.format(2025)}\n"),
        (None, "own line\nnameless"),
        (3, None),
        (4, ""),
        (5, "ok"),
        *[(6, "twice")] * 2,
        (7, long_text),
        (8, f"{long_text} more\nnew"),
    ]
    assert to_sorted_tuples(deduplicate_lines(documents(spark, rows))) == [
        (None, "nameless", 2, 1),
        (1, rows[1][1], 3, 0),
        (2, "\n \nown line", 6, 3),
        (3, None, 0, 0),
        (4, "", 1, 0),
        (5, "", 1, 1),
        *[(6, "twice", 1, 0)] * 2,
        (7, long_text, 1, 0),
        (8, "new", 2, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()


def test_line_dedup_matches_brute_force_on_generated_documents(spark, small_dir):
    texts = to_sorted_tuples(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    lines = list(dict.fromkeys(line for _, text in texts for line in text.split("\n")))
    unseen = dict.fromkeys(brute_force_components(lines, are_alike).values(), True)
    expected = [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if unseen.pop(line, False)),
        )
        for doc_id, text in texts
    ]
    assert (
        to_sorted_tuples(
            texts_without_repeated_lines(spark, small_dir), "doc_id", "text"
        )
        == expected
    )
