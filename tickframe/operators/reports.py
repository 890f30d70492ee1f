"""Reports and dashboard views over the three analytics tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    sort_array,
    when,
)

from tickframe.functions.labels import ma_trend, risk_bucket
from tickframe.functions.numbers import descending_sort_key
from tickframe.operators.daily import (
    most_volatile_first,
    aggregate_by_symbol_day,
    volatility_rank,
)
from tickframe.operators.list_edits import distinct_entries
from tickframe.operators.quotes import (
    change_from_close,
    latest_n_per_symbol,
    quote_order_columns,
)
from tickframe.operators.ranking import latest_per_group, with_row_number, top_k
from tickframe.operators.series import Series

_DAY_COLUMNS = ("avg_price", "min_price", "max_price", "volatility", "total_volume")


def day_summary(day_stats: DataFrame) -> DataFrame:
    """Rank a day's statistics by average price."""
    sort_keys = [descending_sort_key(col("avg_price")), "symbol"]
    return with_row_number(
        day_stats.select("symbol", "date", *_DAY_COLUMNS),
        sort_keys,
        per=["date"],
        name="price_rank",
    )


def most_volatile(day_volatility: DataFrame) -> DataFrame:
    """Rank a day's volatility rows by annualized volatility and by average true range."""
    sort_keys = [descending_sort_key(col("atr_approx")), "symbol"]
    return with_row_number(
        volatility_rank(day_volatility.drop("volume_volatility")),
        sort_keys,
        per=["date"],
        name="atr_rank",
    )


def cross_symbol_comparison(
    day_stats: DataFrame, day_volatility: DataFrame
) -> DataFrame:
    """Inner join a day's price statistics and volatility, ranking the most volatile symbols first."""
    joined = day_stats.join(day_volatility, ["symbol", "date"])
    return volatility_rank(
        joined.select(
            "symbol", "date", "avg_price", "volatility", "annualized_volatility"
        )
    )


def symbol_feature_history(features: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest ``limit`` feature rows per symbol."""
    output_columns = (
        "quote_id",
        "quoted_at",
        "price",
        "ma_7d",
        "ma_30d",
        "price_momentum_7d",
        "volatility_7d",
    )
    return latest_n_per_symbol(features, limit).select(
        "symbol", "position", *output_columns
    )


def momentum_trend(features: DataFrame) -> DataFrame:
    """Compute the average, maximum and minimum momentum per symbol and day."""
    return aggregate_by_symbol_day(
        features,
        avg("price_momentum_7d").alias("avg_momentum"),
        F.max("price_momentum_7d").alias("max_momentum"),
        F.min("price_momentum_7d").alias("min_momentum"),
    )


def price_ma_series(features: Series) -> DataFrame:
    """Return prices and moving averages with a per-symbol row number, for charting."""
    numbered = features.numbered("position").to_frame()
    return numbered.select(
        "symbol", "quote_id", "position", "quoted_at", "price", "ma_7d", "ma_30d"
    )


def latest_per_symbol(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each symbol's latest row in a quote, feature or daily table, regardless of age."""
    return latest_per_group(
        df, ["symbol"], quote_order_columns(df) or ["date"], columns
    )


def symbol_detail(
    symbols: DataFrame, stats: DataFrame, features: DataFrame, volatility: DataFrame
) -> DataFrame:
    """Join each distinct symbol to its latest row in all three tables, with nulls where there is no match."""
    return _join_latest_rows(
        symbols.select("symbol").distinct(), stats, features, volatility
    ).drop("volatility_date")


def portfolio_overview(
    watchlist: DataFrame,
    stats: DataFrame,
    features: DataFrame,
    volatility: DataFrame,
    low_risk_below: float = 20.0,
    medium_risk_below: float = 40.0,
) -> DataFrame:
    """Return each watchlist symbol with its list position, latest metrics, and trend and risk labels.

    The thresholds are compared with annualized volatility as a fraction, so the defaults label nearly every
    symbol that has a volatility value ``Low``. Pass 0.20 and 0.40 for thresholds of 20% and 40%.
    """
    risk = risk_bucket(col("annualized_volatility"), low_risk_below, medium_risk_below)
    entries = with_row_number(distinct_entries(watchlist), ["list_position"])
    return _join_latest_rows(entries, stats, features, volatility).select(
        "symbol",
        "position",
        "avg_price",
        "total_volume",
        "price_momentum_7d",
        ma_trend(col("ma_7d"), col("ma_30d")).alias("ma_signal"),
        "annualized_volatility",
        when(col("volatility_date").isNotNull(), risk).alias("risk"),
    )


def _join_latest_rows(
    symbols: DataFrame, stats: DataFrame, features: DataFrame, volatility: DataFrame
) -> DataFrame:
    latest_stats = latest_per_symbol(
        stats, "date", "avg_price", "min_price", "max_price", "total_volume"
    )
    latest_features = latest_per_symbol(
        features, "quoted_at", "ma_7d", "ma_30d", "price_momentum_7d"
    )
    latest_volatility = latest_per_symbol(
        volatility, "date", "daily_volatility", "annualized_volatility", "atr_approx"
    )
    return (
        symbols.join(
            latest_stats.withColumnRenamed("date", "stats_date"), "symbol", "left"
        )
        .join(
            latest_features.withColumnRenamed("quoted_at", "features_at"),
            "symbol",
            "left",
        )
        .join(
            latest_volatility.withColumnRenamed("date", "volatility_date"),
            "symbol",
            "left",
        )
    )


def live_portfolio(
    members: DataFrame,
    quotes: DataFrame,
    gaps: DataFrame,
    overview: DataFrame,
    signals: DataFrame,
) -> DataFrame:
    """Enrich each watchlist member with its latest quote, missed day count, ``overview`` metrics and active signals."""
    latest = latest_per_symbol(quotes, "quoted_at", "price", "previous_close")
    lookups = [
        latest.select(
            "symbol", "quoted_at", "price", change_from_close().alias("change_pct")
        ),
        gaps.groupBy("symbol").agg(F.sum("missed_days").alias("missed_days")),
        overview.select(
            "symbol", "avg_price", "ma_signal", "annualized_volatility", "risk"
        ),
        signals.groupBy("symbol").agg(
            sort_array(collect_list("signal")).alias("signals")
        ),
    ]
    portfolio = members.select("symbol", "position", "source")
    for lookup in lookups:
        portfolio = portfolio.join(lookup, "symbol", "left")
    return portfolio.fillna(0, ["missed_days"]).withColumn(
        "signals", coalesce("signals", array())
    )


def range_movers(stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return the symbols with the widest price range on their latest day."""
    latest = latest_per_symbol(stats, "date", "avg_price", "range_pct", "total_volume")
    return price_movers(
        latest.toDF("symbol", "date", "price", "change_pct", "volume"), limit
    )


def signed_movers(quotes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the symbols whose latest quote moved most from the previous close, in either direction."""
    latest = latest_per_symbol(quotes, "quoted_at", "price", "previous_close", "volume")
    changes = latest.select(
        "symbol",
        "quoted_at",
        "price",
        change_from_close().alias("change_pct"),
        "volume",
    )
    return price_movers(changes, limit)


def price_movers(latest: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by absolute ``change_pct``, excluding rows where it is null."""
    sort_keys = [descending_sort_key(F.abs("change_pct")), "symbol"]
    return top_k(latest.where(col("change_pct").isNotNull()), limit, sort_keys).select(
        "position", *latest.columns
    )


def preview_latest_rows(
    stats: DataFrame, features: DataFrame, volatility: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the latest rows of each table with one key metric, as a sanity check after a rebuild."""

    def preview_table(
        name: str, df: DataFrame, order_by: Sequence[Column | str], value_column: str
    ) -> DataFrame:
        output_columns = [
            "position",
            "symbol",
            "date",
            col(value_column).alias("value"),
        ]
        return top_k(df, limit, order_by).select(
            lit(name).alias("table_name"), *output_columns
        )

    time_desc, *ids_desc = map(desc, quote_order_columns(features))
    volatility_order = [desc("date"), *most_volatile_first()]
    return (
        preview_table("daily_stats", stats, [desc("date"), "symbol"], "avg_price")
        .union(
            preview_table(
                "ml_features",
                features,
                [time_desc, "symbol", *ids_desc],
                "price_momentum_7d",
            )
        )
        .union(
            preview_table(
                "volatility_metrics",
                volatility,
                volatility_order,
                "annualized_volatility",
            )
        )
    )


def table_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, symbol count and latest date of each non-empty table."""
    key_dfs = [
        df.select(lit(name).alias("table_name"), "symbol", "date")
        for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbol_count"),
            F.max("date").alias("latest_date"),
        )
    )


def rebuild_overview(
    stats: DataFrame, features: DataFrame, volatility: DataFrame, new_quotes: DataFrame
) -> DataFrame:
    """Summarize a rebuild per symbol and date, including counts of feature rows and newly ingested quotes."""
    join_keys = ["symbol", "date"]
    return (
        stats.select(*join_keys, "avg_price", "total_volume", "data_points")
        .join(
            volatility.select(*join_keys, "annualized_volatility", "volatility_rank"),
            join_keys,
        )
        .join(
            features.groupBy(*join_keys).agg(count("*").alias("feature_rows")),
            join_keys,
            "left",
        )
        .join(
            aggregate_by_symbol_day(new_quotes, count("*").alias("new_quotes")),
            join_keys,
            "left",
        )
        .fillna(0, ["feature_rows", "new_quotes"])
    )


def backfill_overview(
    legacy_files: DataFrame,
    backfilled: DataFrame,
    stats: DataFrame,
    features: DataFrame,
    volatility: DataFrame,
) -> DataFrame:
    """Summarize a backfill per date: legacy file read status, migrated row count and current table metrics."""
    aggregations = [
        (legacy_files, [F.max("file_status").alias("file_status")]),
        (backfilled, [count("*").alias("migrated_rows")]),
        (stats, [count("*").alias("symbols")]),
        (
            features,
            [count("*").alias("feature_rows"), avg("ma_30d").alias("mean_ma_30d")],
        ),
        (volatility, [avg("annualized_volatility").alias("mean_volatility")]),
    ]
    daily_summaries = [df.groupBy("date").agg(*columns) for df, columns in aggregations]
    joined = reduce(
        lambda left, right: left.join(right, "date", "full"), daily_summaries
    )
    return joined.fillna(0, ["migrated_rows", "symbols", "feature_rows"])
