"""Distinguish bad ticks from real price jumps using per-symbol volatility.

The fixed 20% rule misses a 5% error in a low-volatility symbol and cannot tell whether a move was real. Here each
move is scored against the symbol's estimated volatility over the elapsed time and classified by subsequent quotes.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    datediff,
    greatest,
    hypot,
    lag,
    lead,
    lit,
    log,
    percentile_approx,
    sort_array,
    sqrt,
    when,
)

from tickframe.functions.numbers import percent_change
from tickframe.functions.times import date_of
from tickframe.operators.lookup import lookup_join
from tickframe.operators.quotes import filter_priced, quote_series
from tickframe.workspace import materialize

BAD_TICK = "bad_tick"
JUMP = "jump"
UNCONFIRMED = "unconfirmed"

# Volatility is estimated from a high quantile of absolute returns, which is robust to outliers. The z-score converts
# that quantile to a standard deviation, assuming normally distributed returns.
_VOLATILITY_QUANTILE = 0.8
_QUANTILE_Z_SCORE = 1.2816
# Samples about this small may badly underestimate volatility, so the estimate is raised by a fraction of the market's.
_SMALL_SAMPLE_SIZE = 5
# Prices move in discrete ticks, so a move this small is treated as noise.
_TICK_NOISE = 0.002


def detect_quote_outliers(quotes: DataFrame, min_score: float = 6.0) -> DataFrame:
    """Return quotes at least ``min_score`` standard deviations from the previous quote, classified by ``kind``.

    A ``bad_tick`` reverts to the prior price level, a ``jump`` does not, and a symbol's last quote is
    ``unconfirmed``. The reversion after a bad tick is not flagged as an outlier.
    """
    returns = materialize(_moves(quotes))
    log_return, price = col("move"), col("price")
    score = F.abs(log_return) / hypot(col("pace") * sqrt("elapsed"), lit(_TICK_NOISE))
    deviates_from_baseline = (
        _abs_log_ratio(price, col("level_before")) > F.abs(log_return) / 2
    )
    reverts = _abs_log_ratio(
        col("level_after"), col("previous_price")
    ) < _abs_log_ratio(col("level_after"), price)
    kind = (
        when(col("level_after").isNull(), UNCONFIRMED)
        .when(reverts, BAD_TICK)
        .otherwise(JUMP)
    )
    candidates = returns.where(
        (F.abs(log_return) >= min_score * _TICK_NOISE) & deviates_from_baseline
    )
    return (
        lookup_join(
            candidates,
            estimate_volatility(returns),
            ["symbol", "overnight"],
            ["quote_id"],
        )
        .where(score >= min_score)
        .select(
            "quote_id",
            "symbol",
            "quoted_at",
            "previous_price",
            "price",
            col("level_after").alias("later_price"),
            percent_change(price, col("previous_price")).alias("move_pct"),
            score.alias("score"),
            kind.alias("kind"),
        )
    )


def estimate_volatility(returns: DataFrame) -> DataFrame:
    """Estimate each symbol's intraday and overnight log-return volatility per square root of elapsed time."""
    robust_stddev = (
        percentile_approx(F.abs("move") / sqrt("elapsed"), _VOLATILITY_QUANTILE, 1000)
        / _QUANTILE_Z_SCORE
    )
    symbol_stats = returns.groupBy("symbol", "overnight").agg(
        robust_stddev.alias("own_pace"), count("*").alias("moves")
    )
    market_stats = symbol_stats.groupBy("overnight").agg(
        percentile_approx("own_pace", 0.5).alias("market_pace")
    )
    small_sample_weight = _SMALL_SAMPLE_SIZE / (col("moves") + _SMALL_SAMPLE_SIZE)
    volatility = col("own_pace") + small_sample_weight * greatest(
        "own_pace", "market_pace"
    )
    return symbol_stats.join(broadcast(market_stats), "overnight").select(
        "symbol", "overnight", volatility.alias("pace")
    )


def _moves(quotes: DataFrame) -> DataFrame:
    """Compute each quote's log return (``move``) and ``elapsed`` time, in minutes if intraday and days otherwise."""
    days = datediff(date_of("quoted_at"), date_of("previous_at"))
    minutes = (col("quoted_at") - col("previous_at")).cast("long") / 60 + 1
    return (
        quote_series(
            filter_priced(quotes).select("quote_id", "symbol", "quoted_at", "price")
        )
        .rolling(_neighbor_columns, before=3, after=3)
        .to_frame()
        .where(col("previous_price").isNotNull())
        .withColumn("move", log(col("price") / col("previous_price")))
        .withColumns(
            {"overnight": days > 0, "elapsed": when(days > 0, days).otherwise(minutes)}
        )
        .drop("previous_at")
    )


def _neighbor_columns(window: WindowSpec) -> dict[str, Column]:
    lag_prices = [lag("price", offset).over(window) for offset in (1, 2, 3)]
    lead_prices = [lead("price", offset).over(window) for offset in (1, 2, 3)]
    return {
        "previous_price": lag_prices[0],
        "previous_at": lag("quoted_at").over(window),
        "level_before": _median_price(lag_prices),
        "level_after": _median_price(lead_prices),
    }


def _median_price(prices: list[Column]) -> Column:
    """Return the median of three prices, which is robust to one bad tick, or the nearest price at a series boundary."""
    return when(prices[2].isNull(), prices[0]).otherwise(sort_array(array(*prices))[1])


def _abs_log_ratio(price: Column, reference_price: Column) -> Column:
    return F.abs(log(price / reference_price))
