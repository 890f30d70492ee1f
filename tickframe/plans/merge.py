"""Incrementally update the analytics tables without a full rebuild.

Each merge takes all ``quotes`` and an ``is_new`` predicate that marks unmerged quotes, including late arrivals.
Affected rows are recomputed from the quotes rather than from earlier results, so merges are idempotent.
Only the affected partitions are rewritten.
"""

from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lag, lit, when

from tickframe.functions.times import date_of, start_of_day
from tickframe.operators import daily, features
from tickframe.operators.backtest import signal_history
from tickframe.operators.lookup import lookup_join
from tickframe.operators.quotes import (
    quote_order_columns,
    quote_series,
    with_lookback,
    join_symbol_attributes,
)
from tickframe.operators.series import Series
from tickframe.settings import SignalRules
from tickframe.sources.lake import Lake
from tickframe.sources.tables import (
    DAILY_STATS,
    ML_FEATURES_BY_DATE,
    SIGNAL_HISTORY,
    VOLATILITY_METRICS,
)
from tickframe.workspace import materialize

_SYMBOL_DAY_KEY = ["symbol", "date"]


def count_new_quotes_by_day(quotes: DataFrame, is_new: Column) -> DataFrame:
    """Count ``new_quotes`` per symbol and date, omitting groups with none."""
    return daily.aggregate_by_symbol_day(
        quotes.where(is_new), F.count("*").alias("new_quotes")
    )


def earliest_changes(quotes: DataFrame, is_new: Column) -> DataFrame:
    """Return each symbol's earliest new quote timestamp, truncated to the day, as ``since``."""
    since = start_of_day(F.min(date_of("quoted_at")))
    return quotes.where(is_new).groupBy("symbol").agg(since.alias("since"))


def prune_to_lookback(
    df: DataFrame, changes: DataFrame, lookback_rows: int
) -> DataFrame:
    """Prune ``df`` to the latest ``date`` partitions that cover each changed symbol's affected and lookback rows.

    ``changes`` is the output of ``earliest_changes`` plus each symbol's ``first_day``, the lower bound of the search.
    """
    start_date, min_date = changes.agg(
        F.min("since").cast("date"), F.min("first_day")
    ).first()
    if start_date is None:
        return df.limit(0)
    for cutoff in (start_date - timedelta(days=4**exponent) for exponent in count()):
        pruned = df.where(col("date") >= cutoff)
        daily_counts = (
            pruned.groupBy(*_SYMBOL_DAY_KEY)
            .count()
            .join(changes, "symbol")
            .where("date < date(since)")
        )
        covered = (
            daily_counts.groupBy("symbol")
            .agg(F.sum("count").alias("rows"))
            .where(col("rows") >= lookback_rows)
        )
        if (
            cutoff <= min_date
            or changes.where(col("first_day") < cutoff)
            .join(covered, "symbol", "anti")
            .isEmpty()
        ):
            return pruned


def _affected_series(df: DataFrame, changes: DataFrame, lookback_rows: int) -> Series:
    """Return each changed symbol's potentially affected rows, preceded by the lookback rows they depend on."""
    return with_lookback(
        join_symbol_attributes(df, changes), col("since"), lookback_rows
    )


def merge_daily_stats(lake: Lake, quotes: DataFrame, is_new: Column) -> None:
    start_date = quotes.where(is_new).agg(F.min(date_of("quoted_at"))).first()[0]
    if start_date is None:
        return
    recent = quotes.where(col("quoted_at") >= start_of_day(lit(start_date))).withColumn(
        "date", date_of("quoted_at")
    )
    affected = lookup_join(
        recent,
        count_new_quotes_by_day(quotes, is_new),
        _SYMBOL_DAY_KEY,
        quote_order_columns(quotes),
        "left_semi",
    )
    lake.upsert(DAILY_STATS, daily.daily_stats(affected), _SYMBOL_DAY_KEY)


def with_merge_actions(
    stats: DataFrame, quotes: DataFrame, is_new: Column
) -> DataFrame:
    """Label each row of the merged statistics as ``inserted``, ``updated`` or ``unchanged``."""
    new_quotes = col("new_quotes")
    action = when(new_quotes.isNull(), "unchanged").when(
        new_quotes == col("data_points"), "inserted"
    )
    labeled = stats.join(
        count_new_quotes_by_day(quotes, is_new), _SYMBOL_DAY_KEY, "left"
    )
    return labeled.select(
        *stats.columns, action.otherwise("updated").alias("merge_action")
    )


def merge_features(lake: Lake, quotes: DataFrame, is_new: Column) -> None:
    """Upsert features for each new quote and the 29 rows after it, deleting rows whose features become incomplete."""
    if not lake.has(ML_FEATURES_BY_DATE):
        lake.append(ML_FEATURES_BY_DATE, features.ml_features(quotes))
        return
    affected = _affected_series(
        quotes.withColumn("is_new", is_new),
        earliest_changes(quotes, is_new),
        features.LOOKBACK_ROWS,
    )
    recomputed = features.with_features(
        affected,
        lambda window: {
            "is_stale": F.max("is_new").over(
                features.trailing_window(window, features.LONG_ROWS)
            )
        },
    )
    updates = recomputed.to_frame().where("is_stale")
    lake.upsert(
        ML_FEATURES_BY_DATE,
        updates,
        quote_order_columns(quotes),
        deleted=~features.has_all_features(),
    )


def merge_volatility(lake: Lake, quotes: DataFrame, is_new: Column) -> None:
    """Recompute volatility for the dates of each new quote and the quote after it, then re-rank those dates."""
    affected = _affected_series(
        quotes.withColumn("is_new", is_new), earliest_changes(quotes, is_new), 1
    )
    returns = daily.with_log_returns(
        affected, lambda window: {"follows_new": lag("is_new").over(window)}
    )
    is_stale = bool_or(col("is_new") | col("follows_new")).alias("is_stale")
    recomputed = daily.aggregate_by_symbol_day(
        returns.to_frame(), *daily.volatility_measures(), is_stale
    )
    updates = materialize(recomputed.where("is_stale").drop("is_stale"))
    unchanged = lake.read_partitions_of(VOLATILITY_METRICS, updates).join(
        updates, _SYMBOL_DAY_KEY, "left_anti"
    )
    merged_partitions = unchanged.drop("volatility_rank").unionByName(updates)
    lake.replace_partitions(
        VOLATILITY_METRICS, daily.volatility_rank(merged_partitions)
    )


def merge_signal_history(
    lake: Lake, changes: DataFrame, rules: SignalRules = SignalRules()
) -> None:
    """Re-evaluate stored features, inserting new signals and deleting invalidated ones. See ``prune_to_lookback``."""
    required_columns = (
        "symbol",
        "quoted_at",
        "quote_id",
        "date",
        *features.TREND_COLUMNS,
    )
    feature_rows = lake.read(ML_FEATURES_BY_DATE).select(*required_columns)
    if not lake.has(SIGNAL_HISTORY):
        lake.append(SIGNAL_HISTORY, signal_history(quote_series(feature_rows), rules))
        return
    is_affected = col("quoted_at") >= col("since")
    columns = SIGNAL_HISTORY.schema.names
    affected = _affected_series(prune_to_lookback(feature_rows, changes, 1), changes, 1)
    valid_signals = (
        signal_history(affected, rules)
        .where(is_affected)
        .select(*columns, lit(True).alias("holds"))
    )
    (start_date,) = changes.agg(F.min("since").cast("date")).first()
    recent_signals = lake.read(SIGNAL_HISTORY).where(col("date") >= lit(start_date))
    stored_signals = join_symbol_attributes(recent_signals, changes).where(is_affected)
    is_deleted = col("holds").isNull()
    signal_changes = valid_signals.join(stored_signals, columns, "full").where(
        is_deleted | col("since").isNull()
    )
    lake.upsert(
        SIGNAL_HISTORY, signal_changes, ["quote_id", "signal"], deleted=is_deleted
    )
