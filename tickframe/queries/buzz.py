"""Forum mention reports: comparisons with market data, ticker co-mentions and approximate counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import buzz, co_mentions, sketches
from tickframe.operators.quotes import price_anomalies
from tickframe.operators.signals import buy_signals
from tickframe.operators.trending import trending_totals
from tickframe.queries.analytics import DAILY_STATS_SQL, VOLATILITY_SQL
from tickframe.queries.forum import POST_MENTIONS_SQL
from tickframe.queries.quotes import PRICE_ANOMALIES_SQL
from tickframe.queries.reports import LATEST_STATS_SQL, LATEST_VOLATILITY_SQL
from tickframe.queries.signals import BUY_SIGNALS_SQL
from tickframe.queries.trending import LATEST_TOTALS_SQL
from tickframe.sources.analytics import DateRange, open_analytics
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.lists import Lists, open_watchlist
from tickframe.sources.quotes import open_quotes
from tickframe.sources.scans import Scans, open_post_mentions
from tickframe.workspace import materialize

TRENDING_WITH_SIGNALS_SQL = f"""
SELECT ticker, position, mentions, coalesce(signals, []) AS signals, avg_price, annualized_volatility,
    ticker IN (SELECT symbol FROM watchlist) AS in_watchlist
FROM (SELECT *, ticker AS symbol FROM ({LATEST_TOTALS_SQL}))
LEFT JOIN (SELECT symbol, list(signal ORDER BY signal) AS signals FROM ({BUY_SIGNALS_SQL}) GROUP BY ALL) USING (symbol)
LEFT JOIN ({LATEST_STATS_SQL}) USING (symbol)
LEFT JOIN ({LATEST_VOLATILITY_SQL}) USING (symbol)
"""


def trending_with_signals(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Enrich the latest scan's trending tickers with their buy signals and latest price and volatility."""
    inputs = Inputs(spark, data_dir)
    scans = Scans.steered_by(Lists(inputs, Lake.open(spark, lake_root)))
    totals = materialize(trending_totals(scans.only().by_community()))
    analytics = open_analytics(spark, data_dir, lake_root).of_symbols(
        totals.selectExpr("ticker AS symbol")
    )
    signals = buy_signals(analytics.newest_features(2))
    return buzz.trending_with_signals(
        totals,
        signals,
        analytics.daily_stats(),
        analytics.newest_volatility(),
        open_watchlist(inputs, lake_root),
    )


BUZZ_AND_VOLATILITY_SQL = f"""
WITH buzz AS (
    SELECT ticker AS symbol, created_at::DATE AS date, sum(mentions)::BIGINT AS mentions, count(*) AS posts
    FROM ({POST_MENTIONS_SQL}) GROUP BY ALL
), days AS (
    FROM buzz FULL JOIN (FROM ({DAILY_STATS_SQL}) JOIN ({VOLATILITY_SQL}) USING (symbol, date)) USING (symbol, date)
)
SELECT days.symbol, days.date, coalesce(days.mentions, 0) AS mentions, coalesce(days.posts, 0) AS posts,
    coalesce(prior.mentions, 0) AS prior_day_mentions, avg_price, range_pct, total_volume, annualized_volatility
FROM days LEFT JOIN buzz prior ON prior.symbol = days.symbol AND prior.date = days.date - 1
WHERE days.date BETWEEN (SELECT min(date) FROM buzz) AND (SELECT max(date) FROM buzz)
"""


def buzz_and_volatility(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Join each symbol's daily mention counts with its price range, volume and volatility."""
    daily_mentions = materialize(
        buzz.daily_buzz(open_post_mentions(Inputs(spark, data_dir), lake_root))
    )
    date_range = DateRange(*daily_mentions.agg(F.min("date"), F.max("date")).first())
    analytics = open_analytics(spark, data_dir, lake_root)
    return buzz.buzz_and_volatility(
        daily_mentions,
        analytics.daily_stats(date_range),
        analytics.volatility(date_range),
    )


MENTION_SPIKES_SQL = f"""
WITH buzz AS MATERIALIZED (
    SELECT ticker AS symbol, created_at::DATE AS date, sum(mentions)::BIGINT AS mentions, count(*) AS posts
    FROM ({POST_MENTIONS_SQL}) GROUP BY ALL
)
SELECT *, (posts - expected_posts) / sqrt(expected_posts + 1) AS score FROM (
    SELECT today.*, coalesce(sum(other.posts) FILTER (other.symbol = today.symbol AND other.date < today.date), 0)
        * (sum(other.posts) FILTER (other.date = today.date) / sum(other.posts) FILTER (other.date < today.date))
        AS expected_posts
    FROM buzz today JOIN buzz other ON other.date BETWEEN today.date - 7 AND today.date GROUP BY ALL
) WHERE score >= 3
"""


def mention_spikes(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    min_score: float = 3.0,
) -> DataFrame:
    """Detect daily mention spikes against each ticker's prior-week baseline, which a top-N ranking would miss."""
    daily_mentions = materialize(
        buzz.daily_buzz(open_post_mentions(Inputs(spark, data_dir), lake_root))
    )
    return buzz.detect_mention_spikes(daily_mentions, min_score=min_score)


MENTION_PRICES_SQL = f"""
WITH prices AS (
    SELECT symbol, quoted_at, arg_max(price, quote_id) AS price FROM stock_quotes WHERE price > 0 GROUP BY ALL
)
SELECT community, post_id, ticker, created_at, at_post.quoted_at AS priced_at, at_post.price AS price_at_post,
    next_day.price AS price_next_day, (next_day.price / at_post.price - 1) * 100 AS return_pct
FROM ({POST_MENTIONS_SQL})
ASOF LEFT JOIN prices at_post ON ticker = at_post.symbol AND created_at >= at_post.quoted_at
ASOF LEFT JOIN prices next_day ON ticker = next_day.symbol AND created_at + INTERVAL 24 HOUR >= next_day.quoted_at
"""


def mention_prices(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """As-of join each forum mention to the ticker's price at post time and one day later."""
    inputs = Inputs(spark, data_dir)
    return buzz.mention_prices(
        materialize(open_post_mentions(inputs, lake_root)),
        open_quotes(inputs, lake_root),
    )


ANOMALY_BUZZ_SQL = f"""
WITH moves AS (
    SELECT symbol, quoted_at::DATE AS date, min(quoted_at) AS first_at, count(*) AS anomalies,
        if(bool_or(severity = 'high'), 'high', 'medium') AS severity
    FROM ({PRICE_ANOMALIES_SQL}) GROUP BY symbol, date
)
SELECT moves.*, coalesce(sum(mentions) FILTER (created_at < first_at), 0)::BIGINT AS mentions_before,
    coalesce(sum(mentions) FILTER (created_at >= first_at), 0)::BIGINT AS mentions_after
FROM moves LEFT JOIN ({POST_MENTIONS_SQL}) ON ticker = symbol
    AND created_at >= first_at - INTERVAL 24 HOUR AND created_at < first_at + INTERVAL 24 HOUR
GROUP BY ALL
"""


def anomaly_buzz(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count forum mentions in the 24 hours before and after each symbol's first price anomaly of the day."""
    inputs = Inputs(spark, data_dir)
    daily_anomalies = materialize(
        buzz.anomaly_days(price_anomalies(open_quotes(inputs, lake_root)))
    )
    return buzz.anomaly_buzz(
        daily_anomalies, materialize(open_post_mentions(inputs, lake_root))
    )


IGNORE_CANDIDATES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY mentions DESC, ticker)::INT AS position FROM (
    SELECT ticker, sum(mentions)::BIGINT AS mentions, count(*) AS posts, count(DISTINCT community) AS communities
    FROM ({POST_MENTIONS_SQL}) GROUP BY ticker HAVING sum(cashtags) = 0
) WHERE mentions >= 2 AND ticker NOT IN (SELECT symbol FROM stock_quotes UNION SELECT symbol FROM watchlist)
"""


def ignore_candidates(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Suggest ignore list entries: words counted as tickers that have no cashtags, quotes or watchlist entry."""
    inputs = Inputs(spark, data_dir)
    quotes = open_quotes(inputs, lake_root)
    watchlist = open_watchlist(inputs, lake_root)
    return buzz.find_ignore_candidates(
        open_post_mentions(inputs, lake_root), quotes, watchlist
    )


CO_MENTIONS_SQL = f"""
WITH mentions AS (SELECT *, count(*) OVER (PARTITION BY ticker) AS posts FROM ({POST_MENTIONS_SQL}))
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_posts, a.posts AS posts_a, b.posts AS posts_b,
    count(*) / (a.posts + b.posts - count(*)) AS overlap
FROM mentions a JOIN mentions b USING (community, post_id) WHERE a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.posts, b.posts HAVING count(*) >= 2
"""


def ticker_co_mentions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Find ticker pairs that co-occur in at least two posts, including their comments."""
    return co_mentions.ticker_co_mentions(
        open_post_mentions(Inputs(spark, data_dir), lake_root)
    )


CO_MENTION_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS other
    FROM ({CO_MENTIONS_SQL}) WHERE 5 * shared_posts >= posts_a + posts_b - shared_posts
), reached AS (
    SELECT ticker, ticker AS other FROM links
    UNION SELECT reached.ticker, links.other FROM reached JOIN links ON links.ticker = reached.other
)
SELECT ticker, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reached GROUP BY ticker
"""


def co_mention_groups(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Group tickers into connected components of the co-mention graph."""
    return co_mentions.co_mention_groups(ticker_co_mentions(spark, data_dir, lake_root))


def ticker_influence(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Score each ticker by its centrality in the co-mention graph rather than its raw mention count."""
    return co_mentions.ticker_influence(ticker_co_mentions(spark, data_dir, lake_root))


def approx_distinct_tickers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Estimate each community's distinct ticker count per day and per trailing week."""
    return sketches.estimate_distinct_tickers(
        open_post_mentions(Inputs(spark, data_dir), lake_root)
    )


def approx_heavy_tickers(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    min_share: float = 0.01,
) -> DataFrame:
    """Estimate counts for heavy hitters: tickers with at least ``min_share`` of a day's mentions."""
    return sketches.find_frequent_tickers(
        open_post_mentions(Inputs(spark, data_dir), lake_root), min_share
    )
