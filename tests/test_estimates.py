"""Check that each approximate result is within its error bound of the exact result."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.building import MONDAY, frame, quote
from tests.comparing import to_records, run_sql, to_sorted_tuples
from tickframe.models.peers import find_correlated_peers
from tickframe.operators.quotes import MOVE_QUANTILES, move_quantiles
from tickframe.operators.sketches import (
    estimate_distinct_tickers,
    find_frequent_tickers,
)
from tickframe.queries.models import approx_correlated_peers

MENTIONS_SCHEMA = (
    "community string, created_at timestamp_ntz, ticker string, mentions bigint"
)


def test_move_quantiles_are_observed_values_within_rank_error(spark):
    rng = random.Random(1)
    prices = {
        day: sorted(rng.lognormvariate(4.6, 0.1) for _ in range(size))
        for day, size in enumerate([30_000, 7, 1])
    }
    rows = [
        quote(0, "A", MONDAY + timedelta(day), price, previous_close=100)
        for day in prices
        for price in prices[day]
    ]
    rows += [
        quote(0, "A", MONDAY, price, previous_close=close)
        for price, close in [(None, 1), (1, 0), (1, None)]
    ]
    rng.shuffle(rows)
    daily_quantiles = to_sorted_tuples(
        move_quantiles(frame(spark, rows, "stock_quotes"))
    )
    for (_, count, *estimates), day_prices in zip(
        daily_quantiles, prices.values(), strict=True
    ):
        moves = [(price - 100) / 100 * 100 for price in day_prices]
        assert count == len(moves)
        for estimate, quantile in zip(estimates, MOVE_QUANTILES.values(), strict=True):
            assert (
                abs(moves.index(estimate) + 1 - quantile * count) <= 0.002 * count + 1
            )


def test_distinct_estimate_counts_each_ticker_once_per_trailing_week(spark):
    rng = random.Random(2)
    daily_tickers = {
        day: rng.sample(range(30_000), size)
        for day, size in {0: 12_000, 1: 1, 6: 9_000, 7: 40, 20: 3}.items()
    }
    rows = [
        ("quillpit", MONDAY + timedelta(day), f"T{ticker}", 2)
        for day in daily_tickers
        for ticker in daily_tickers[day]
    ]
    for row, day in zip(
        to_sorted_tuples(
            estimate_distinct_tickers(frame(spark, rows, MENTIONS_SCHEMA))
        ),
        daily_tickers,
        strict=True,
    ):
        week_tickers = {
            ticker
            for other_day in daily_tickers
            if 0 <= day - other_day < 7
            for ticker in daily_tickers[other_day]
        }
        assert row[2] == 2 * len(daily_tickers[day])
        assert row[3:] == pytest.approx(
            (len(daily_tickers[day]), len(week_tickers)), rel=0.05
        )


def test_finds_frequent_tickers_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({f"T{i}": 1 for i in range(20_000)})
    counts.update(HOT=9_551, EDGE=300, LIGHT=149)
    rows = [
        ("quillpit", MONDAY, ticker, 1)
        for ticker in counts.elements()
        if ticker != "HOT"
    ]
    random.Random(3).shuffle(rows)
    rows += [
        ("other", MONDAY, "HOT", counts["HOT"]),
        ("other", MONDAY + timedelta(1), "LONE", 3),
    ]
    actual = to_sorted_tuples(
        find_frequent_tickers(frame(spark, rows, MENTIONS_SCHEMA)),
        "ticker",
        "day_mentions",
        "est_mentions",
    )
    assert actual == [
        ("EDGE", 30_000, pytest.approx(300, abs=150)),
        ("HOT", 30_000, pytest.approx(9_551, abs=150)),
        ("LONE", 3, 3),
    ]


def assert_valid_peers(peers: list[dict], returns: pd.DataFrame) -> None:
    """Check peer correlations and recall against exact values. ``returns`` has one row per eligible symbol."""
    exact_corr = np.corrcoef(returns.to_numpy())
    np.fill_diagonal(exact_corr, -1)
    symbol_index = {symbol: index for index, symbol in enumerate(returns.index)}
    actual_corr = {row["symbol"]: row["correlation"] for row in peers}
    assert len(actual_corr) == len(peers)
    for row in peers:
        assert (
            0.8
            <= row["correlation"]
            == pytest.approx(
                exact_corr[symbol_index[row["symbol"]], symbol_index[row["peer"]]],
                abs=1e-9,
            )
        )
    hits = [
        actual_corr.get(symbol, -1) >= max_corr - 0.05
        for symbol, max_corr in zip(symbol_index, exact_corr.max(axis=1))
        if max_corr >= 0.85
    ]
    assert np.mean(hits) >= 0.9


def test_finds_peers_near_threshold_despite_many_duplicate_series(spark):
    rng = np.random.default_rng(4)
    originals = rng.normal(size=(600, 25))
    noisy_copies = originals + rng.normal(scale=0.55, size=originals.shape)
    duplicates = np.tile(rng.normal(size=25), (2_100, 1))
    eligible_returns = pd.DataFrame(
        np.vstack([originals, noisy_copies, duplicates])
    ).rename(index="S{}".format)
    returns = {
        **dict(eligible_returns.iterrows()),
        "FLAT": [0.0] * 25,
        "SHORT": list(originals[0][:19]),
    }
    rows = [
        (symbol, MONDAY.date() + timedelta(day), value)
        for symbol in returns
        for day, value in enumerate(returns[symbol])
    ]
    assert_valid_peers(
        to_records(
            find_correlated_peers(
                frame(spark, rows, "symbol string, date date, value double")
            )
        ),
        eligible_returns,
    )


@pytest.mark.parametrize("noise", [0, 0.001])
def test_finds_best_peer_for_every_symbol_in_cluster_larger_than_two_blocks(
    spark, noise
):
    rng = np.random.default_rng(5)
    returns = rng.normal(size=25) + rng.normal(size=(2_049, 25)) * noise
    rows = [
        (f"S{i:04}", MONDAY.date() + timedelta(day), value)
        for (i, day), value in np.ndenumerate(returns)
    ]
    peers = to_sorted_tuples(
        find_correlated_peers(
            frame(spark, rows, "symbol string, date date, value double")
        )
    )
    max_corr = (np.corrcoef(returns) - np.eye(len(returns))).max(axis=1)
    assert [
        correlation for symbol, peer, correlation in peers if symbol != peer
    ] == pytest.approx(max_corr, abs=1e-12)


def test_peers_on_generated_quotes(spark, sample_dir):
    closes_sql = """
        SELECT symbol, quoted_at::DATE AS date, last(previous_close ORDER BY quoted_at, quote_id) AS close
        FROM stock_quotes WHERE previous_close > 0 AND isodow(quoted_at) <= 5
        GROUP BY symbol, date ORDER BY symbol, date
    """
    log_closes = np.log(
        run_sql(closes_sql, sample_dir)
        .to_pandas()
        .set_index(["symbol", "date"])["close"]
    )
    returns = log_closes.groupby("symbol").diff().dropna().unstack()
    eligible_returns = returns[returns.count(axis=1) >= 20].fillna(0)
    assert_valid_peers(
        to_records(approx_correlated_peers(spark, sample_dir)),
        eligible_returns[eligible_returns.nunique(axis=1) > 1],
    )
