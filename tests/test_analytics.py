import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.building import (
    MONDAY,
    list_data_files,
    frame,
    override_max_group_rows,
    quote,
    make_quote_series,
)
from tests.comparing import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tickframe import presets
from tickframe.operators.daily import daily_stats, volatility_metrics
from tickframe.operators.features import ml_features, newest_features
from tickframe.operators.indicators import relative_strength_index
from tickframe.operators.quotes import (
    coverage_gaps,
    latest_n_per_symbol,
    restrict_to_universe,
)
from tickframe.plans import merge
from tickframe.plans.rebuild import (
    describe_analytics,
    rebuild_analytics,
    register_analytics,
)
from tickframe.queries import reports, signals
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import RUN_LOG, Lake
from tickframe.sources.tables import DAILY_STATS, ML_FEATURES, VOLATILITY_METRICS


def test_single_day_metrics_match_hand_computed_values(spark):
    rows = [
        quote(
            i,
            "ZQVA",
            MONDAY,
            price,
            volume=10 * i,
            high=price + 1,
            low=price - 1,
            previous_close=100,
        )
        for i, price in enumerate([100, 102, 104], 1)
    ]
    quotes = frame(spark, rows, "stock_quotes")
    assert to_sorted_tuples(daily_stats(quotes))[0][2:] == pytest.approx(
        (102, 100, 104, 2, 60, 3, 4, 3.921569), abs=1e-6
    )
    expected = (0.000272, 0.004316, 5.882353, 3.333333, 10, 2, 1)
    assert to_sorted_tuples(volatility_metrics(quotes))[0][2:] == pytest.approx(
        expected, abs=1e-6
    )


def test_features_start_at_eighth_quote_with_partial_long_windows(spark):
    quotes = make_quote_series("ZQVA", range(100, 109)) + make_quote_series(
        "SEVEN", range(1, 8), first_id=50
    )
    columns = (
        "price",
        "ma_7d",
        "ma_30d",
        "volatility_7d",
        "volatility_30d",
        "price_momentum_7d",
    )
    assert to_sorted_tuples(
        ml_features(frame(spark, quotes, "stock_quotes")), *columns
    ) == [
        pytest.approx((107, 104, 103.5, 2.160247, 2.449490, 7.0), abs=1e-6),
        pytest.approx((108, 105, 104, 2.160247, 2.738613, 6.930693), abs=1e-6),
    ]


def test_latest_features_match_full_computation_with_trailing_null_prices(spark):
    rows = [
        row
        for null_count in (0, 11, 12, 13, 14, 60)
        for length in (9, 42, 43, 44, 100)
        for row in make_quote_series(
            f"S{null_count}-{length}", [*range(1, length + 1), *[None] * null_count]
        )
    ]
    quotes = frame(spark, rows, "stock_quotes")
    with override_max_group_rows(spark, 1_000):
        actual = latest_n_per_symbol(newest_features(quotes, 2), 2)
    assert_same_rows(
        actual, latest_n_per_symbol(ml_features(quotes), 2).select(*actual.columns)
    )


@pytest.mark.parametrize("limit", [4_000, 100_000])
def test_rsi_matches_reference_recurrence_on_long_series(spark, limit):
    rng = random.Random(3)
    prices = [50.0]
    for i in range(20_000):
        prices.append(
            prices[-1]
            if 7_700 < i < 8_400
            else round(prices[-1] * rng.uniform(0.99, 1.01), 4)
        )
    rows = make_quote_series(
        "ZQVA", [None if rng.random() < 0.02 else price for price in prices]
    )
    priced_rows = [row for row in rows if row["price"]]
    expected, gain, loss = {}, 0.0, 0.0
    for change_count, (previous, row) in enumerate(
        zip(priced_rows, priced_rows[1:]), 1
    ):
        change = row["price"] - previous["price"]
        decay = 13 / 14 if change_count > 14 else 1
        gain = gain * decay + max(change, 0) / 14
        loss = loss * decay + max(-change, 0) / 14
        if change_count >= 14:
            expected[row["quote_id"]] = (
                50 if gain + loss < 1e-12 else 100 * gain / (gain + loss)
            )

    quotes = frame(
        spark,
        rows + make_quote_series("SHORT", range(1, 15), first_id=-100),
        "stock_quotes",
    )
    with override_max_group_rows(spark, limit):
        assert dict(
            to_sorted_tuples(relative_strength_index(quotes), "quote_id", "rsi")
        ) == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    ("symbols", "watched", "kept"),
    [
        (" OTHER, ,kwoj", ["KWOJ"], ["OTHER"]),
        (None, ["OTHER", "OTHER"], ["OTHER"]),
        (None, [], ["KWOJ"]),
    ],
)
def test_universe_prefers_explicit_symbols_then_watchlist_then_default(
    spark, symbols, watched, kept
):
    quotes = frame(
        spark,
        [quote(1, "KWOJ", MONDAY, 1), quote(2, "OTHER", MONDAY, 1)],
        "stock_quotes",
    )
    filtered = restrict_to_universe(
        quotes, frame(spark, list(enumerate(watched)), "watchlist"), symbols
    )
    assert [row["symbol"] for row in to_records(filtered)] == kept


def test_weekend_quotes_and_null_prices_do_not_split_coverage_gaps(spark):
    prices = {6: 1, 8: 1, 10: None, 11: 1, 12: None}
    quotes = frame(
        spark,
        [quote(day, "ZQVA", datetime(2025, 3, day), prices[day]) for day in prices],
        "stock_quotes",
    )
    assert to_sorted_tuples(
        coverage_gaps(quotes, frame(spark, [(1, "ZQVA"), (2, "NEVER")], "watchlist"))
    ) == [
        ("NEVER", date(2025, 3, 6), date(2025, 3, 12), 5, True),
        ("ZQVA", date(2025, 3, 7), date(2025, 3, 10), 2, False),
        ("ZQVA", date(2025, 3, 12), date(2025, 3, 12), 1, True),
    ]


def test_failed_table_is_logged_does_not_block_others_and_can_be_rebuilt_alone(
    spark, lake
):
    quotes = frame(spark, make_quote_series("0093107", range(1, 10)), "stock_quotes")
    with pytest.raises(Exception, match="high"):
        rebuild_analytics(lake, quotes.drop("high"))
    statuses = dict(to_sorted_tuples(lake.read(RUN_LOG), "step", "figures.status"))
    assert statuses == {
        "daily_stats": "succeeded",
        "ml_features": "succeeded",
        "volatility_metrics": "failed",
    }
    assert to_sorted_tuples(describe_analytics(lake), "table_name", "row_count") == [
        ("daily_stats", 1),
        ("ml_features", 2),
    ]

    existing_files = list_data_files(lake.root)
    rebuild_analytics(lake, quotes, ["volatility_metrics"])
    assert existing_files < list_data_files(lake.root)
    assert describe_analytics(lake).count() == 3


def test_registered_tables_reflect_rebuilds_and_preserve_edge_case_symbols(
    spark, tmp_path, lake
):
    quotes = frame(
        spark,
        make_quote_series("0093107", range(1, 10))
        + make_quote_series("VXUQ/W", range(1, 9), 50),
        "stock_quotes",
    )
    rebuild_analytics(lake, quotes, feature_layout="symbol")
    register_analytics(lake, "odd_symbols")
    symbol_counts = spark.sql(
        "SELECT symbol, count(*) FROM odd_symbols.ml_features GROUP BY symbol"
    )
    assert to_sorted_tuples(symbol_counts) == [("0093107", 2), ("VXUQ/W", 1)]

    rebuild_analytics(lake, quotes.where("symbol = 'VXUQ/W'"), ["ml_features"])
    assert to_sorted_tuples(
        register_analytics(lake, "odd_symbols").where("table_name = 'ml_features'")
    ) == [("ml_features", "VXUQ/W", 1)]
    with pytest.raises(ValueError, match="already exists"):
        register_analytics(Lake(spark, str(tmp_path / "other")), "odd_symbols")


def test_reports_from_stored_tables_match_reference_sql(spark, small_dir, lake):
    rebuild_analytics(lake, Inputs(spark, small_dir).quotes(), feature_layout="symbol")
    for report, sql in {
        reports.cross_symbol_comparison: reports.CROSS_SYMBOL_COMPARISON_SQL,
        reports.most_volatile: reports.MOST_VOLATILE_SQL,
        reports.portfolio_overview: reports.PORTFOLIO_OVERVIEW_SQL,
        presets.price_ma_series: presets.PRICE_MA_SERIES_SQL,
        reports.newest_analytics_rows: reports.LATEST_ROWS_SQL,
        signals.evening_signal_replay: signals.EVENING_SIGNALS_SQL,
    }.items():
        assert_same_rows(
            report(spark, small_dir, lake_root=lake.root), run_sql(sql, small_dir)
        )


def get_rewritten_days(before: set[str], after: set[str]) -> set[int]:
    return {
        date.fromisoformat(Path(path).parent.name.removeprefix("date=")).day
        for path in before ^ after
    }


@pytest.mark.parametrize(
    ("table", "merge_new", "rebuilt", "days"),
    [
        (DAILY_STATS, merge.merge_daily_stats, daily_stats, {5}),
        (VOLATILITY_METRICS, merge.merge_volatility, volatility_metrics, {5, 6}),
        (ML_FEATURES, merge.merge_features, ml_features, {5, 6, 7, 8}),
    ],
    ids=["stats", "volatility", "features"],
)
def test_late_arriving_quote_rewrites_only_affected_partitions(
    spark, lake, table, merge_new, rebuilt, days
):
    interval = timedelta(hours=2)
    rows = [
        *make_quote_series("ZQVA", [100 + i % 3 for i in range(100)], 0, interval),
        *make_quote_series("KWOJ", [100 + i % 7 for i in range(100)], 100, interval),
        quote(999, "ZQVA", datetime(2025, 3, 5, 23), 150),
    ]
    quotes = frame(spark, rows, "stock_quotes")
    is_new = col("quote_id") == 999
    rebuild_analytics(lake, quotes.where(~is_new), [table.name], feature_layout="date")
    files_before = list_data_files(lake.path(table))
    expected = to_records(rebuilt(quotes).to(table.schema))
    for _ in range(2):
        merge_new(lake, quotes, is_new)
        assert_same_rows(lake.read(table), expected)
    assert get_rewritten_days(files_before, list_data_files(lake.path(table))) == days


def test_late_arriving_null_price_can_empty_a_feature_partition(spark, lake):
    daily_rows = make_quote_series("ZQVA", range(1, 11), step=timedelta(days=1))
    quotes = frame(
        spark,
        [*daily_rows, quote(99, "ZQVA", MONDAY + timedelta(days=8, hours=1), None)],
        "stock_quotes",
    )
    rebuild_analytics(
        lake, quotes.where("quote_id < 99"), [ML_FEATURES.name], feature_layout="date"
    )
    merge.merge_features(lake, quotes, col("quote_id") == 99)
    assert to_sorted_tuples(lake.read(ML_FEATURES), "quote_id") == [(7,), (8,)]


def test_merge_rejects_features_partitioned_by_symbol(spark, lake):
    quotes = frame(spark, make_quote_series("ZQVA", range(1, 11)), "stock_quotes")
    rebuild_analytics(lake, quotes, [ML_FEATURES.name], feature_layout="symbol")
    with pytest.raises(ValueError, match="not partitioned by date"):
        merge.merge_features(lake, quotes, col("quote_id") == 9)
