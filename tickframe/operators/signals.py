"""Evaluate the four buy rules to find active signals.

Rules operate on a *pair*: a feature row with lagged ``prev_`` columns from the preceding feature row.
Each rule returns its signal strength, or null if it is not triggered.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    format_string,
    lag,
    lit,
    struct,
    to_json,
    when,
)

from tickframe.functions.numbers import at_least, exceeds, round_half_away
from tickframe.operators.json_bodies import with_json
from tickframe.operators.quotes import latest_n_per_symbol, quote_order_columns
from tickframe.settings import SignalRules

GOLDEN_CROSS = "Golden Cross"
MOMENTUM_SURGE = "Momentum Surge"
OVERSOLD_BOUNCE = "Oversold Bounce"
LOW_VOL_UPTREND = "Low Vol Uptrend"

# Maps each rule's flag name, as used in ``SignalRules`` and saved settings, to the signal it emits.
SIGNAL_OF_RULE = {
    "golden_cross": GOLDEN_CROSS,
    "momentum_surge": MOMENTUM_SURGE,
    "oversold_bounce": OVERSOLD_BOUNCE,
    "low_vol_uptrend": LOW_VOL_UPTREND,
}

_SAVED_RULE_SCHEMA = (
    "struct<enabled: variant, min_momentum_pct: double, max_volatility_7d_pct: double>"
)
_SAVED_SETTINGS_SCHEMA = (
    f"struct<enabled: variant, rules: map<string, {_SAVED_RULE_SCHEMA}>>"
)


def golden_cross() -> Column:
    """Signal when the short moving average crosses above the long moving average."""
    was_above = exceeds(col("prev_ma_7d"), col("prev_ma_30d"))
    return when(~was_above & exceeds(col("ma_7d"), col("ma_30d")), "strong")


def momentum_surge(min_momentum: Column | float) -> Column:
    """Signal when momentum reaches ``min_momentum``. The signal is strong at twice that threshold or more."""
    strength = when(
        at_least(col("price_momentum_7d"), min_momentum * 2), "strong"
    ).otherwise("moderate")
    return when(_has_momentum(min_momentum), strength)


def oversold_bounce() -> Column:
    """Signal when the price crosses from strictly below the long moving average to strictly above it."""
    was_below = exceeds(col("prev_ma_30d"), col("prev_price"))
    return when(was_below & exceeds(col("price"), col("ma_30d")), "moderate")


def low_vol_uptrend(
    min_momentum: Column | float, max_volatility: Column | float
) -> Column:
    """Signal when momentum reaches ``min_momentum`` and volatility is below ``max_volatility`` (in price units)."""
    return when(
        ~at_least(col("volatility_7d"), max_volatility) & _has_momentum(min_momentum),
        "moderate",
    )


def _has_momentum(threshold: Column | float) -> Column:
    momentum = col("price_momentum_7d")
    return exceeds(F.abs(momentum), 0.0) & at_least(momentum, threshold)


def _signal_strengths(
    surge_min_momentum: Column | float,
    uptrend_min_momentum: Column | float,
    uptrend_max_volatility: Column | float,
) -> dict[str, Column]:
    return {
        GOLDEN_CROSS: golden_cross(),
        MOMENTUM_SURGE: momentum_surge(surge_min_momentum),
        OVERSOLD_BOUNCE: oversold_bounce(),
        LOW_VOL_UPTREND: low_vol_uptrend(uptrend_min_momentum, uptrend_max_volatility),
    }


def previous_row(window: WindowSpec) -> dict[str, Column]:
    """Return the lagged ``prev_`` columns that turn a feature row into a pair."""
    return {
        f"prev_{column}": lag(column).over(window)
        for column in ("price", "ma_7d", "ma_30d")
    }


def latest_pair(features: DataFrame) -> DataFrame:
    """Return each symbol's latest feature row with its ``prev_`` columns. Symbols with only one row are excluded."""
    window = Window.partitionBy("symbol").orderBy(*quote_order_columns(features))
    pairs = latest_n_per_symbol(features, 2).withColumns(previous_row(window))
    return pairs.where(col("prev_price").isNotNull()).drop("position")


def apply_rules(pairs: DataFrame, rules: SignalRules = SignalRules()) -> DataFrame:
    """Evaluate the enabled rules and return one row per pair and triggered rule, with ``signal`` and ``strength``."""
    strengths = _signal_strengths(
        rules.surge_min_momentum,
        rules.uptrend_min_momentum,
        rules.uptrend_max_volatility,
    )
    strength_columns = [
        when(lit(rules.enabled and getattr(rules, rule)), strengths[signal]).alias(
            signal
        )
        for rule, signal in SIGNAL_OF_RULE.items()
    ]
    evaluated = pairs.where(col("prev_price").isNotNull()).unpivot(
        pairs.columns, strength_columns, "signal", "strength"
    )
    return evaluated.where(col("strength").isNotNull())


def buy_signals(features: DataFrame, rules: SignalRules = SignalRules()) -> DataFrame:
    """Return the signals for each symbol's latest feature row, with the indicator values each rule used."""

    def indicator_for_signals(column: str, *signals: str) -> Column:
        return when(col("signal").isin(*signals), col(column))

    return apply_rules(latest_pair(features), rules).select(
        "symbol",
        "signal",
        "strength",
        "quoted_at",
        "price",
        indicator_for_signals("ma_7d", GOLDEN_CROSS).alias("ma_7d"),
        indicator_for_signals("ma_30d", GOLDEN_CROSS, OVERSOLD_BOUNCE).alias("ma_30d"),
        indicator_for_signals(
            "price_momentum_7d", MOMENTUM_SURGE, LOW_VOL_UPTREND
        ).alias("momentum_7d"),
        indicator_for_signals("volatility_7d", LOW_VOL_UPTREND).alias("volatility_7d"),
    )


def signal_summary(signals: DataFrame, rules: SignalRules = SignalRules()) -> DataFrame:
    """Build alert content: a description of each signal, plus overall counts. Scans ``signals`` twice."""
    momentum = round_half_away(col("momentum_7d"), 1)
    volatility = round_half_away(col("volatility_7d"), 2)
    surge_template = (
        f"7-day momentum at %.1f%% (threshold: {float(rules.surge_min_momentum)}%%)"
    )
    description = _value_for_signal(
        {
            GOLDEN_CROSS: lit("7-day MA crossed above 30-day MA"),
            MOMENTUM_SURGE: format_string(surge_template, momentum),
            OVERSOLD_BOUNCE: lit("Price recovered above 30-day MA"),
            LOW_VOL_UPTREND: format_string(
                "Stable uptrend (vol: %.2f, momentum: %.1f%%)", volatility, momentum
            ),
        }
    )
    counts = struct(
        count("*").alias("total_signals"),
        count_distinct("symbol").alias("total_symbols"),
    )
    summary = signals.withColumns(
        {"description": description, "counts": signals.agg(counts).scalar()}
    )
    return summary.select("symbol", "signal", "strength", "description", "counts.*")


def parse_saved_rules(profiles: DataFrame) -> DataFrame:
    """Return one row per saved profile and enabled rule, using defaults for missing thresholds."""
    defaults = SignalRules()
    signal = create_map(
        *[lit(name) for entry in SIGNAL_OF_RULE.items() for name in entry]
    )[col("name")]
    default_momentum = when(signal == MOMENTUM_SURGE, defaults.surge_min_momentum)
    return (
        with_json(profiles, "settings", ".buy_signals", _SAVED_SETTINGS_SCHEMA)
        .where(to_json("settings.enabled") == "true")
        .select("profile_name", explode("settings.rules").alias("name", "rule"))
        .where((to_json("rule.enabled") == "true") & signal.isNotNull())
        .select(
            "profile_name",
            signal.alias("signal"),
            coalesce(
                "rule.min_momentum_pct",
                default_momentum,
                lit(defaults.uptrend_min_momentum),
            ).alias("min_momentum"),
            coalesce(
                "rule.max_volatility_7d_pct", lit(defaults.uptrend_max_volatility)
            ).alias("max_volatility"),
        )
    )


def get_profile_rules(profiles: DataFrame, name: str) -> SignalRules:
    """Return the rules of a saved profile. All rules are disabled if the profile is missing, malformed or disabled."""
    saved = {
        rule.signal: rule
        for rule in parse_saved_rules(
            profiles.where(col("profile_name") == name)
        ).collect()
    }
    rules = SignalRules(
        **{flag: signal in saved for flag, signal in SIGNAL_OF_RULE.items()}
    )
    if surge := saved.get(MOMENTUM_SURGE):
        rules = replace(rules, surge_min_momentum=surge.min_momentum)
    if uptrend := saved.get(LOW_VOL_UPTREND):
        rules = replace(
            rules,
            uptrend_min_momentum=uptrend.min_momentum,
            uptrend_max_volatility=uptrend.max_volatility,
        )
    return rules


def signals_by_profile(features: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the active signals for every saved profile.

    Candidates found with unbounded thresholds are joined to the profiles that enable their rule, then re-evaluated.
    """
    unbounded = float("inf")
    permissive_rules = SignalRules(
        surge_min_momentum=-unbounded,
        uptrend_min_momentum=-unbounded,
        uptrend_max_volatility=unbounded,
    )
    strength = _value_for_signal(
        _signal_strengths(
            col("min_momentum"), col("min_momentum"), col("max_volatility")
        )
    )
    return (
        apply_rules(latest_pair(features), permissive_rules)
        .join(parse_saved_rules(profiles), "signal")
        .select(
            "profile_name",
            "symbol",
            "signal",
            strength.alias("strength"),
            "quoted_at",
            "price",
        )
        .where(col("strength").isNotNull())
    )


def _value_for_signal(values: dict[str, Column]) -> Column:
    """Look up the entry in ``values`` for the row's ``signal``."""
    return coalesce(
        *[when(col("signal") == signal, value) for signal, value in values.items()]
    )
