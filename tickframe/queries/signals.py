"""Queries for active and historical buy signals."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import backtest, signals
from tickframe.plans.alerts import publish_signals
from tickframe.plans.rebuild import rebuild_analytics
from tickframe.queries.analytics import FEATURES_SQL
from tickframe.settings import SignalRules
from tickframe.sources.analytics import open_analytics
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.quotes import read_all_quotes
from tickframe.sources.tables import ML_FEATURES
from tickframe.workspace import materialize

FEATURE_PAIRS_SQL = f"""
SELECT *, price_momentum_7d AS momentum, lag(price) OVER series AS prev_price, lag(ma_7d) OVER series AS prev_ma_7d,
    lag(ma_30d) OVER series AS prev_ma_30d, row_number() OVER series AS row_no,
    lead(quote_id) OVER series IS NULL AS is_newest
FROM ({FEATURES_SQL}) WINDOW series AS (PARTITION BY symbol ORDER BY quoted_at, quote_id)
"""

FIRED_RULES_SQL = f"""
WITH pairs AS (FROM ({FEATURE_PAIRS_SQL}) WHERE row_no > 1)
SELECT *, 'Golden Cross' AS signal, 'strong' AS strength FROM pairs
    WHERE prev_ma_7d - prev_ma_30d <= 1e-9 AND ma_7d - ma_30d > 1e-9
UNION ALL SELECT *, 'Momentum Surge', if(momentum >= 6 - 1e-9, 'strong', 'moderate') FROM pairs
    WHERE momentum >= 3 - 1e-9
UNION ALL SELECT *, 'Oversold Bounce', 'moderate' FROM pairs
    WHERE prev_ma_30d - prev_price > 1e-9 AND price - ma_30d > 1e-9
UNION ALL SELECT *, 'Low Vol Uptrend', 'moderate' FROM pairs
    WHERE volatility_7d < 2 - 1e-9 AND momentum >= 1 - 1e-9
"""

BUY_SIGNALS_SQL = f"""
SELECT symbol, signal, strength, quoted_at, price, CASE WHEN signal = 'Golden Cross' THEN ma_7d END AS ma_7d,
    CASE WHEN signal IN ('Golden Cross', 'Oversold Bounce') THEN ma_30d END AS ma_30d,
    CASE WHEN signal IN ('Momentum Surge', 'Low Vol Uptrend') THEN momentum END AS momentum_7d,
    CASE WHEN signal = 'Low Vol Uptrend' THEN volatility_7d END AS volatility_7d
FROM ({FIRED_RULES_SQL}) WHERE is_newest
"""


def buy_signal_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    rules: SignalRules = SignalRules(),
    rebuild: bool = True,
    feature_layout: str | None = None,
    profile: str | None = None,
) -> DataFrame:
    """Detect and write the active buy signals. A saved ``profile``, if given, overrides ``rules``.

    If ``rebuild`` is false, use the existing features in the lake.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.open(spark, output_root)
    if rebuild:
        rebuild_analytics(
            lake, read_all_quotes(inputs, lake), [ML_FEATURES.name], feature_layout
        )
    if profile is not None:
        rules = signals.get_profile_rules(inputs.signal_settings(), profile)
    return publish_signals(lake, rules)


SIGNAL_SUMMARY_SQL = f"""
SELECT symbol, signal, strength,
    CASE signal WHEN 'Golden Cross' THEN '7-day MA crossed above 30-day MA'
        WHEN 'Momentum Surge' THEN printf('7-day momentum at %.1f%% (threshold: 3.0%%)', round(momentum_7d, 1))
        WHEN 'Oversold Bounce' THEN 'Price recovered above 30-day MA'
        ELSE printf('Stable uptrend (vol: %.2f, momentum: %.1f%%)', round(volatility_7d, 2), round(momentum_7d, 1))
    END AS description,
    count(*) OVER () AS total_signals, count(DISTINCT symbol) OVER () AS total_symbols
FROM ({BUY_SIGNALS_SQL})
"""


def signal_summary(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    rules: SignalRules = SignalRules(),
) -> DataFrame:
    """Return the signal alert content: a description of each active signal, plus total signal and symbol counts."""
    active_signals_df = signals.buy_signals(
        open_analytics(spark, data_dir, lake_root).newest_features(2), rules
    )
    return signals.signal_summary(materialize(active_signals_df), rules)


SIGNALS_BY_PROFILE_SQL = f"""
WITH pairs AS (FROM ({FEATURE_PAIRS_SQL}) WHERE is_newest AND row_no > 1),
profiles AS (
    SELECT profile_name, settings -> 'rules' AS rules
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON -> 'buy_signals' END AS settings FROM signal_settings)
    WHERE (settings -> 'enabled')::VARCHAR = 'true'
), cases AS (
    SELECT *, coalesce((rules ->> '$.momentum_surge.min_momentum_pct')::DOUBLE, 3) AS surge,
        coalesce((rules ->> '$.low_vol_uptrend.min_momentum_pct')::DOUBLE, 1) AS uptrend,
        coalesce((rules ->> '$.low_vol_uptrend.max_volatility_7d_pct')::DOUBLE, 2) AS calm
    FROM profiles, pairs
), fired AS (
    SELECT *, 'golden_cross' AS rule, 'Golden Cross' AS signal, 'strong' AS strength FROM cases
        WHERE prev_ma_7d - prev_ma_30d <= 1e-9 AND ma_7d - ma_30d > 1e-9
    UNION ALL SELECT *, 'momentum_surge', 'Momentum Surge', if(momentum >= 2 * surge - 1e-9, 'strong', 'moderate')
        FROM cases WHERE abs(momentum) > 1e-9 AND momentum >= surge - 1e-9
    UNION ALL SELECT *, 'oversold_bounce', 'Oversold Bounce', 'moderate' FROM cases
        WHERE prev_ma_30d - prev_price > 1e-9 AND price - ma_30d > 1e-9
    UNION ALL SELECT *, 'low_vol_uptrend', 'Low Vol Uptrend', 'moderate' FROM cases
        WHERE volatility_7d < calm - 1e-9 AND abs(momentum) > 1e-9 AND momentum >= uptrend - 1e-9
)
SELECT profile_name, symbol, signal, strength, quoted_at, price FROM fired
WHERE (rules -> rule -> 'enabled')::VARCHAR = 'true'
"""


def signals_by_profile(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Detect the active buy signals for each saved profile, using its enabled rules and thresholds."""
    features_df = open_analytics(spark, data_dir, lake_root).newest_features(2)
    return signals.signals_by_profile(
        features_df, Inputs(spark, data_dir).signal_settings()
    )


SIGNAL_HISTORY_SQL = f"SELECT quote_id, signal, symbol, quoted_at, price, strength FROM ({FIRED_RULES_SQL})"


def signal_history(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    rules: SignalRules = SignalRules(),
) -> DataFrame:
    """Backtest the buy rules over the full history, evaluating each quote as if it were its symbol's latest."""
    history_df = backtest.signal_history(
        open_analytics(spark, data_dir, lake_root).feature_series(), rules
    )
    return history_df.select(
        "quote_id", "signal", "symbol", "quoted_at", "price", "strength"
    )


EVENING_SIGNALS_SQL = f"""
WITH checks AS (
    SELECT unnest(generate_series(min(quoted_at::DATE), max(quoted_at::DATE), INTERVAL 1 DAY))::DATE AS check_date
    FROM stock_quotes
), checked AS (
    SELECT check_date, last(quote_id ORDER BY quoted_at, quote_id) AS quote_id
    FROM checks JOIN ({FEATURES_SQL}) ON quoted_at <= check_date + TIME '18:30:00' GROUP BY check_date, symbol
)
SELECT check_date, symbol, signal, strength, quoted_at, price,
    lag(check_date) OVER (PARTITION BY symbol, signal ORDER BY check_date) IS DISTINCT FROM check_date - 1 AS is_new
FROM checked JOIN ({SIGNAL_HISTORY_SQL}) USING (quote_id)
"""


def evening_signal_replay(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    rules: SignalRules = SignalRules(),
) -> DataFrame:
    """Backfill the daily 18:30 alert and flag signals that were not active the previous evening."""
    analytics = open_analytics(spark, data_dir, lake_root)
    return backtest.evening_signals(
        analytics.feature_series(), analytics.latest_day().last, rules
    )


FORWARD_RETURNS_SQL = f"""
SELECT signal, strength, horizon, count(*) AS cases, avg(return_pct) AS mean_return_pct,
    min(return_pct) AS worst_return_pct, max(return_pct) AS best_return_pct, avg(rose::INT) AS hit_rate
FROM (
    SELECT signal, strength, horizon, (later.price / fired.price - 1) * 100 AS return_pct,
        later.price > fired.price AS rose
    FROM (SELECT *, unnest([1, 7, 30]) AS horizon FROM ({FIRED_RULES_SQL})) fired
    JOIN ({FEATURE_PAIRS_SQL}) later ON later.symbol = fired.symbol AND later.row_no = fired.row_no + horizon
) GROUP BY ALL
"""


def signal_forward_returns(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    rules: SignalRules = SignalRules(),
) -> DataFrame:
    """Compute forward returns per signal type at horizons of 1, 7 and 30 feature rows to evaluate the rules."""
    return backtest.forward_returns(
        open_analytics(spark, data_dir, lake_root).feature_series(), rules
    )
