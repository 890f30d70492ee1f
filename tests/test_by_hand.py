"""Boundary-case query tests with small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from tests.building import MONDAY, frame, append_input_files, quote, make_quote_series
from tests.comparing import to_sorted_tuples
from tickframe.operators.buzz import anomaly_buzz, anomaly_days, detect_mention_spikes
from tickframe.operators.daily import risk_transitions
from tickframe.operators.quotes import price_anomalies
from tickframe.queries import quotes, reports, signals

MOMENT = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


def march_date(day: int) -> date:
    return date(2025, 3, day)


def test_evening_check_includes_quotes_at_cutoff_and_repeats_active_signals(
    spark, tmp_path
):
    cutoff = datetime(2025, 3, 3, 18, 30)
    rows = [
        *make_quote_series("SHARP", [100] * 8),
        quote(8, "SHARP", cutoff, 110),
        quote(9, "SHARP", cutoff + 2 * DAY, 103),
        *make_quote_series("LATE", [100] * 8, first_id=10),
        quote(18, "LATE", cutoff + MOMENT, 100.5),
    ]
    replay = signals.evening_signal_replay(
        spark, append_input_files(tmp_path, stock_quotes=rows)
    )
    assert to_sorted_tuples(
        replay, "symbol", "signal", "check_date", "strength", "is_new"
    ) == [
        ("LATE", "Golden Cross", march_date(4), "strong", True),
        ("LATE", "Golden Cross", march_date(5), "strong", False),
        ("SHARP", "Golden Cross", march_date(3), "strong", True),
        ("SHARP", "Golden Cross", march_date(4), "strong", False),
        ("SHARP", "Momentum Surge", march_date(3), "strong", True),
        ("SHARP", "Momentum Surge", march_date(4), "strong", False),
        ("SHARP", "Momentum Surge", march_date(5), "moderate", False),
    ]


def test_forward_returns_require_row_at_horizon_and_zero_return_is_not_a_hit(
    spark, tmp_path
):
    rows = [
        *make_quote_series("FLAT", [199] * 8 + [200] * 8),
        *make_quote_series("UP", [199] * 8 + [200, 200.5], first_id=20),
    ]
    assert to_sorted_tuples(
        signals.signal_forward_returns(
            spark, append_input_files(tmp_path, stock_quotes=rows)
        )
    ) == [
        pytest.approx(("Golden Cross", "strong", 1, 2, 0.125, 0, 0.25, 0.5)),
        pytest.approx(("Golden Cross", "strong", 7, 1, 0, 0, 0, 0)),
    ]


def test_equal_moving_averages_are_bearish_and_each_reversal_starts_a_trend_period(
    spark, tmp_path
):
    data_dir = append_input_files(
        tmp_path,
        stock_quotes=make_quote_series("ZQVA", [10] * 9 + [12, 11, 1], step=MINUTE),
    )
    assert to_sorted_tuples(reports.trend_spells(spark, data_dir)) == [
        ("ZQVA", 1, "Bearish", MONDAY + 7 * MINUTE, MONDAY + 8 * MINUTE, 10, 10, 2),
        ("ZQVA", 2, "Bullish", MONDAY + 9 * MINUTE, MONDAY + 10 * MINUTE, 12, 11, 2),
        ("ZQVA", 3, "Bearish", MONDAY + 11 * MINUTE, MONDAY + 11 * MINUTE, 1, 1, 1),
    ]


def test_risk_transitions_use_previous_quoted_day_and_inclusive_lower_bounds(spark):
    days = [
        ("A", 3, 0.19),
        ("A", 5, 0.2),
        ("B", 4, 0.1),
        ("B", 5, 0.4),
        ("C", 4, 0.1),
        ("C", 5, None),
        ("D", 5, 0.1),
    ]
    rows = [
        (symbol, march_date(day), volatility)
        for symbol, day, volatility in [*days, ("E", 4, 0.0), ("E", 5, 0.39)]
    ]
    assert to_sorted_tuples(
        risk_transitions(
            frame(spark, rows, "symbol string, date date, annualized_volatility double")
        )
    ) == [
        (march_date(5), "High", "Medium", 1, 1),
        (march_date(5), "Low", "High", 2, 2 / 3),
        (march_date(5), "Low", "Medium", 1, 1 / 3),
    ]


def test_anomaly_buzz_counts_mentions_in_half_open_one_day_windows(spark):
    rows = [
        quote(1, "ZQVA", MONDAY, 125),
        quote(2, "ZQVA", MONDAY + MINUTE, 131),
        quote(3, "KWOJ", MONDAY, 79),
    ]
    anomalies = price_anomalies(
        frame(spark, [{**row, "previous_close": 100} for row in rows], "stock_quotes")
    )
    offsets = [-DAY - MOMENT, -DAY, -MOMENT, 0 * DAY, DAY - MOMENT, DAY]
    posts = [("ZQVA", MONDAY + offset, 2**i) for i, offset in enumerate(offsets)]
    mentions = frame(
        spark, posts, "ticker string, created_at timestamp_ntz, mentions long"
    )
    assert to_sorted_tuples(anomaly_buzz(anomaly_days(anomalies), mentions)) == [
        ("KWOJ", march_date(3), MONDAY, 1, "medium", 0, 0),
        ("ZQVA", march_date(3), MONDAY, 2, "high", 2 + 4, 8 + 16),
    ]


def test_mention_spike_requires_share_three_stddevs_above_prior_seven_days(spark):
    posts = [
        ("NEW", 2, 900),
        ("USUAL", 3, 10),
        ("USUAL", 10, 95),
        ("NEW", 10, 3),
        ("QUIET", 10, 2),
    ]
    rows = [(symbol, march_date(day), count) for symbol, day, count in posts]
    daily_counts = frame(spark, rows, "symbol string, date date, posts long")
    assert to_sorted_tuples(detect_mention_spikes(daily_counts)) == [
        ("NEW", march_date(10), 3, 0, 3),
        ("USUAL", march_date(3), 10, 0, 10),
    ]


def test_daily_bars_skip_null_prices_break_ties_by_id_and_end_at_midnight(
    spark, tmp_path
):
    midnight = datetime(2025, 3, 4)
    rows = [
        quote(1, "ZQVA", MONDAY - MINUTE, None),
        quote(3, "ZQVA", MONDAY, 9),
        quote(2, "ZQVA", MONDAY, 11),
        quote(4, "ZQVA", midnight - MOMENT, 10, volume=700),
        quote(5, "ZQVA", midnight, None, volume=0),
    ]
    assert to_sorted_tuples(
        quotes.daily_bars(spark, append_input_files(tmp_path, stock_quotes=rows))
    ) == [
        ("ZQVA", march_date(3), 11, 11, 9, 10, 700),
        ("ZQVA", march_date(4), None, None, None, None, 0),
    ]


def test_quality_report_counts_each_issue_type(spark, tmp_path):
    rows = [
        quote(1, "SAME", MONDAY, 10, low=10, high=10),
        quote(2, "SAME", MONDAY, 10, low=0, high=5),
        quote(3, "SAME", MONDAY, None),
        quote(
            4,
            "DIFFER",
            MONDAY,
            10,
            low=8,
            high=9.99,
            processed_at=datetime(2025, 3, 4) - MOMENT,
        ),
        quote(5, "DIFFER", MONDAY, 11, processed_at=datetime(2025, 3, 4)),
    ]
    report = quotes.quote_quality_report(
        spark, append_input_files(tmp_path, stock_quotes=rows)
    )
    expected_counts = {
        "quotes": 5,
        "repeats": 3,
        "conflicts": 1,
        "unpriced": 1,
        "stored_late": 1,
        "outside_range": 1,
    }
    assert report.first().asDict() == {"date": march_date(3), **expected_counts}


def test_recent_and_latest_rows_are_relative_to_latest_date(spark, tmp_path, capsys):
    data_dir = append_input_files(
        tmp_path, stock_quotes=make_quote_series("ZQVA", range(1, 29), step=DAY)
    )
    assert to_sorted_tuples(
        reports.recent_daily_stats(spark, data_dir, days=1), "date"
    ) == [(march_date(29),), (march_date(30),)]
    latest = reports.newest_analytics_rows(spark, data_dir, count=2).where(
        "table_name = 'daily_stats'"
    )
    assert to_sorted_tuples(latest, "position", "date", "value") == [
        (1, march_date(30), 28),
        (2, march_date(29), 27),
    ]
    latest.explain("formatted")
    assert "GreaterThanOrEqual(quoted_at,2025-03-27T00:00)" in capsys.readouterr().out
