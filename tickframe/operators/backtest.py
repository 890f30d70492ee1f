"""Backtest the buy rules on historical data to backfill alerts and evaluate the rules."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
)

from tickframe.operators.ranking import latest_per_group
from tickframe.operators.series import Series
from tickframe.operators.signals import apply_rules, previous_row
from tickframe.settings import SignalRules

EVENING_CHECK_TIME = timedelta(hours=18, minutes=30)
HORIZONS = (1, 7, 30)

_PAIR_COLUMNS = (
    "quoted_at",
    "price",
    "ma_7d",
    "ma_30d",
    "volatility_7d",
    "price_momentum_7d",
    "prev_price",
    "prev_ma_7d",
    "prev_ma_30d",
)


def signal_history(features: Series, rules: SignalRules = SignalRules()) -> DataFrame:
    """Return every signal triggered by any feature row, with that row's columns."""
    return apply_rules(features.rolling(previous_row, before=1).to_frame(), rules)


def evening_signals(
    features: Series,
    end_date: date | None,
    rules: SignalRules = SignalRules(),
    check_time: timedelta = EVENING_CHECK_TIME,
) -> DataFrame:
    """Return the signals a daily check at ``check_time`` would have reported through ``end_date``, flagging new ones.

    A feature row is reported from the first check at or after its timestamp until a newer row supersedes it. The
    series is first reduced to one row per symbol and check, so window partitions hold at most one row per calendar day.
    """
    first_check = (
        col("quoted_at") + lit(timedelta(days=1, microseconds=-1) - check_time)
    ).cast("date")
    last_check = lit(end_date).cast("date")
    lagged = (
        features.rolling(previous_row, before=1)
        .to_frame()
        .withColumn("first_check", first_check)
    )
    latest_per_check = latest_per_group(
        lagged, ["symbol", "first_check"], features.order, _PAIR_COLUMNS
    )
    superseded_on = lead("first_check").over(
        Window.partitionBy("symbol").orderBy("first_check")
    )
    validity_intervals = latest_per_check.where(
        col("first_check") <= last_check
    ).withColumn("last_check", coalesce(superseded_on - 1, last_check))
    prev_interval_end = lag("last_check").over(
        Window.partitionBy("symbol", "signal").orderBy("first_check")
    )
    is_new = (col("check_date") == col("first_check")) & ~col("continues")
    return (
        apply_rules(validity_intervals, rules)
        .withColumn("continues", (prev_interval_end + 1).eqNullSafe(col("first_check")))
        .withColumn("check_date", explode(sequence("first_check", "last_check")))
        .select(
            "check_date",
            "symbol",
            "signal",
            "strength",
            "quoted_at",
            "price",
            is_new.alias("is_new"),
        )
    )


def forward_returns(
    features: Series,
    rules: SignalRules = SignalRules(),
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Aggregate forward returns by signal, strength and horizon. Horizons are measured in feature rows."""

    def lead_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            f"price_in_{horizon}": lead("price", horizon).over(window)
            for horizon in horizons
        }

    signals = apply_rules(
        features.rolling(
            previous_row, lead_prices, before=1, after=max(horizons)
        ).to_frame(),
        rules,
    )
    outcomes = [
        struct(lit(horizon).alias("horizon"), col(f"price_in_{horizon}").alias("later"))
        for horizon in horizons
    ]
    return (
        signals.select("signal", "strength", "price", inline(array(*outcomes)))
        .withColumn("return_pct", (try_divide("later", "price") - 1) * 100)
        .where(col("return_pct").isNotNull())
        .groupBy("signal", "strength", "horizon")
        .agg(
            count("*").alias("cases"),
            avg("return_pct").alias("mean_return_pct"),
            F.min("return_pct").alias("worst_return_pct"),
            F.max("return_pct").alias("best_return_pct"),
            avg((col("later") > col("price")).cast("double")).alias("hit_rate"),
        )
    )
