from datetime import timedelta

import pytest

from tests.building import MONDAY, frame, make_quote_series
from tests.comparing import to_sorted_tuples
from tickframe.operators.signals import buy_signals, signal_summary
from tickframe.plans.alerts import publish_digest, publish_signals
from tickframe.plans.rebuild import rebuild_analytics
from tickframe.settings import DigestSettings, SignalRules
from tickframe.sources.lake import RUN_LOG
from tickframe.sources.tables import DIGEST

CROSS = ("Golden Cross", "strong")
SURGE = ("Momentum Surge", "moderate")
STRONG_SURGE = ("Momentum Surge", "strong")
BOUNCE = ("Oversold Bounce", "moderate")
UPTREND = ("Low Vol Uptrend", "moderate")

# Each case holds (price, short MA, long MA, volatility, momentum) for two days, then the signals expected on day two.
CASES = {
    "RISER": (
        (180, 175, 178, 1.5, 2),
        (185, 182, 179, 1.2, 4),
        [CROSS, SURGE, UPTREND],
    ),
    "FADER": ((400, 405, 402, 3, 0.5), (398, 403, 404, 3.5, -0.5), []),
    "ABOVE": ((100, 105, 100, 1, 1), (102, 106, 101, 1, 1), [UPTREND]),
    "FAST": ((200, 195, 200, 3, 1), (220, 210, 205, 3, 7), [CROSS, STRONG_SURGE]),
    "SLOW": ((50, 49, 50, 1, 0.5), (51, 50, 50, 1, 2), [UPTREND]),
    "BOUNCE": ((95, 96, 100, 2, -1), (102, 98, 100, 2, 5), [SURGE, BOUNCE]),
    "WILD": ((100, 99, 98, 5, 2), (105, 101, 99, 4.5, 3), [SURGE]),
    "HOT": (
        (95, 96, 100, 1, 1),
        (105, 103, 100, 1.125, 4.25),
        [CROSS, SURGE, BOUNCE, UPTREND],
    ),
    "NOISE": (
        (10, 10 + 1e-12, 10, 1, 0),
        (11, 10.5, 10, 2 - 1e-12, 6 - 1e-12),
        [CROSS, STRONG_SURGE],
    ),
    "LONE": (None, (100, 105, 100, 1, 5), []),
}


@pytest.fixture
def features(spark):
    rows = [
        (symbol, MONDAY + timedelta(days=day), *values)
        for symbol, case in CASES.items()
        for day, values in enumerate(case[:2])
        if values
    ]
    feature_schema = "price double, ma_7d double, ma_30d double, volatility_7d double, price_momentum_7d double"
    return frame(
        spark, rows, f"symbol string, quoted_at timestamp_ntz, {feature_schema}"
    )


def test_each_rule_fires_only_when_its_conditions_are_met(features):
    expected = sorted(
        (symbol, *signal) for symbol, case in CASES.items() for signal in case[2]
    )
    assert (
        to_sorted_tuples(buy_signals(features), "symbol", "signal", "strength")
        == expected
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (SignalRules(enabled=False), []),
        (SignalRules(golden_cross=False, low_vol_uptrend=False), [SURGE, BOUNCE]),
        (
            SignalRules(surge_min_momentum=2, uptrend_max_volatility=1),
            [CROSS, STRONG_SURGE, BOUNCE],
        ),
    ],
)
def test_respects_rule_flags_and_thresholds(features, rules, expected):
    assert (
        to_sorted_tuples(
            buy_signals(features.where("symbol = 'HOT'"), rules), "signal", "strength"
        )
        == expected
    )


def test_signal_descriptions_round_half_up(features):
    summary_df = signal_summary(buy_signals(features.where("symbol = 'HOT'")))
    assert to_sorted_tuples(
        summary_df, "description", "total_signals", "total_symbols"
    ) == [
        ("7-day MA crossed above 30-day MA", 4, 1),
        ("7-day momentum at 4.3% (threshold: 3.0%)", 4, 1),
        ("Price recovered above 30-day MA", 4, 1),
        ("Stable uptrend (vol: 1.13, momentum: 4.3%)", 4, 1),
    ]


def test_missing_feature_table_logs_zero_signals(lake):
    assert publish_signals(lake).isEmpty()
    assert to_sorted_tuples(lake.read(RUN_LOG), "step", "figures.signals") == [
        ("buy_signals", "0")
    ]


def test_digest_skips_missing_inputs_and_overwrites_only_target_date(spark, lake):
    quotes = make_quote_series("ZQVA", [10, 12]) + make_quote_series(
        "KWOJ", [10, 11], first_id=5
    )
    rebuild_analytics(lake, frame(spark, quotes, "stock_quotes"), ["daily_stats"])
    monday = MONDAY.date()
    tuesday = MONDAY.date() + timedelta(1)
    digest = to_sorted_tuples(publish_digest(lake), "section", "position", "symbol")
    assert digest == [("movers", 1, "ZQVA"), ("movers", 2, "KWOJ")]
    publish_digest(lake, tuesday, DigestSettings(top_movers=1))
    assert publish_digest(lake, monday, DigestSettings(top_movers=0)).isEmpty()
    assert to_sorted_tuples(lake.read(DIGEST), "date", "symbol", "section_count") == [
        (tuesday, "ZQVA", 1)
    ]
