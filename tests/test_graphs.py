import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.building import frame
from tests.comparing import to_sorted_tuples
from tickframe.operators.co_mentions import (
    co_mention_groups,
    ticker_co_mentions,
    ticker_influence,
)

PAIR_COUNT_COLUMNS = ("ticker_a", "ticker_b", "shared_posts", "posts_a", "posts_b")


def make_mentions_df(spark, posts):
    rows = [
        (f"c{i % 2}", f"p{i // 2}", ticker)
        for i, tickers in enumerate(posts)
        for ticker in tickers
    ]
    return frame(spark, rows, "community string, post_id string, ticker string")


@pytest.mark.parametrize("seed", [1, 2])
def test_co_mentions_match_brute_force_pair_counts(spark, seed):
    rng = random.Random(seed)
    tickers = [f"T{i:03}" for i in range(150)]
    posts = [
        sorted(rng.sample(tickers, rng.choice([1, 2, 3, 3, 8, 70]))) for _ in range(40)
    ]
    posts += rng.choices(posts, k=6)
    ticker_counts = Counter(ticker for post in posts for ticker in post)
    pair_counts = Counter(pair for post in posts for pair in combinations(post, 2))
    expected = sorted(
        (a, b, count, ticker_counts[a], ticker_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    )
    assert (
        to_sorted_tuples(
            ticker_co_mentions(make_mentions_df(spark, posts)), *PAIR_COUNT_COLUMNS
        )
        == expected
    )


def test_large_post_is_fully_counted_without_pair_explosion(spark):
    tickers = [f"T{i:05}" for i in range(30_000)]
    posts = [tickers, tickers[:2], *([ticker] for ticker in tickers)]
    assert to_sorted_tuples(
        ticker_co_mentions(make_mentions_df(spark, posts)), *PAIR_COUNT_COLUMNS
    ) == [("T00000", "T00001", 2, 3, 3)]


def test_connected_components_span_long_chains_and_ignore_edges_below_threshold(spark):
    chain = [f"T{i:03}" for i in range(200)]
    edges = [(a, b, 1 / 5) for a, b in zip(chain, chain[1:])] + [
        ("A", "B", 1.0),
        ("B", "T000", 0.199),
    ]
    components_df = co_mention_groups(
        frame(spark, edges, "ticker_a string, ticker_b string, overlap double")
    )
    assert to_sorted_tuples(components_df) == [
        ("A", "A", 2),
        ("B", "A", 2),
        *((ticker, "T000", 200) for ticker in chain),
    ]


def test_influence_matches_exact_pagerank_on_slowly_mixing_graphs(spark):
    rng = random.Random(4)
    star_edges = [(0, leaf, 2) for leaf in range(1, 60)]
    path_edges = [(node, node + 1, rng.choice([2, 3, 500])) for node in range(60, 99)]
    weights = np.zeros((100, 100))
    for a, b, weight in star_edges + path_edges:
        weights[a, b] = weights[b, a] = weight
    exact_scores = np.linalg.solve(
        np.eye(100) - 0.85 * weights / weights.sum(axis=0), np.full(100, 0.15 / 100)
    )

    edges = [
        (f"T{a:02}", f"T{b:02}", weight) for a, b, weight in star_edges + path_edges
    ]
    influence_df = ticker_influence(
        frame(spark, edges, "ticker_a string, ticker_b string, shared_posts bigint")
    )
    _, degrees, weighted_degrees, scores = zip(*to_sorted_tuples(influence_df))
    assert list(degrees) == list((weights > 0).sum(axis=0))
    assert list(weighted_degrees) == list(weights.sum(axis=0))
    assert list(scores) == pytest.approx(list(exact_scores), rel=1e-3)
