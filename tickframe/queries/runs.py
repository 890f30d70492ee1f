"""Scheduled pipelines that chain multiple jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.reports import rebuild_overview
from tickframe.operators.signals import get_profile_rules
from tickframe.plans import scheduled
from tickframe.plans.alerts import publish_digest
from tickframe.queries.analytics import DAILY_STATS_SQL, FEATURES_SQL, VOLATILITY_SQL
from tickframe.queries.ingest import CLASSIFIED_RESPONSES_SQL, INGESTED_QUOTES_SQL
from tickframe.queries.reports import RANGE_MOVERS_SQL
from tickframe.queries.signals import BUY_SIGNALS_SQL
from tickframe.queries.trending import (
    EXPANDED_WATCHLIST_SQL,
    LATEST_TOTALS_SQL,
    PROMOTIONS_SQL,
)
from tickframe.settings import DigestSettings, ScanSettings, SignalRules
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.quotes import read_ingested_quotes
from tickframe.sources.tables import DAILY_STATS, ML_FEATURES, VOLATILITY_METRICS

DIGEST_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY section) AS section_count FROM (
    SELECT 'signals' AS section, row_number() OVER (ORDER BY symbol, signal)::INT AS position, symbol, signal,
        strength, price
    FROM ({BUY_SIGNALS_SQL})
    UNION ALL BY NAME SELECT 'movers' AS section, position, symbol, price, change_pct FROM ({RANGE_MOVERS_SQL})
    UNION ALL BY NAME SELECT 'trending' AS section, position, ticker AS symbol, mentions
    FROM ({LATEST_TOTALS_SQL}) WHERE position <= 10
    UNION ALL BY NAME
    SELECT 'additions' AS section, row_number() OVER (ORDER BY scan_at, position)::INT AS position, ticker AS symbol
    FROM ({PROMOTIONS_SQL})
    WHERE decision = 'added' AND scan_at::DATE = (SELECT max(scan_at)::DATE FROM forum_listings)
)
"""


def daily_digest_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    day: date | None = None,
    digest: DigestSettings = DigestSettings(),
    rules: SignalRules = SignalRules(),
    scan: ScanSettings = ScanSettings(),
    rebuild: bool = True,
    feature_layout: str | None = None,
) -> DataFrame:
    """Build and write the daily digest: buy signals, price movers, trending tickers and watchlist additions.

    If ``rebuild`` is false, use only the existing data in the lake.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.open(spark, output_root)
    if rebuild:
        scheduled.prepare_digest(inputs, lake, feature_layout, scan)
    return publish_digest(lake, day, digest, rules)


# Shadows ``stock_quotes`` with the union of historical and ingested quotes in the query that follows.
WITH_INGESTED_QUOTES_CTE = f"""
WITH ingested AS ({INGESTED_QUOTES_SQL}),
enlarged AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY response_id NULLS FIRST, quote_id) AS quote_id)
    FROM (FROM stock_quotes UNION ALL BY NAME FROM ingested)
), stock_quotes AS (FROM enlarged)
"""

REBUILD_OVERVIEW_SQL = f"""
{WITH_INGESTED_QUOTES_CTE}
SELECT symbol, date, avg_price, total_volume, data_points, annualized_volatility, volatility_rank,
    coalesce(feature_rows, 0) AS feature_rows, coalesce(new_quotes, 0) AS new_quotes
FROM ({DAILY_STATS_SQL}) JOIN ({VOLATILITY_SQL}) USING (symbol, date)
LEFT JOIN (SELECT symbol, quoted_at::DATE AS date, count(*) AS feature_rows FROM ({FEATURES_SQL}) GROUP BY ALL)
    USING (symbol, date)
LEFT JOIN (SELECT symbol, quoted_at::DATE AS date, count(*) AS new_quotes FROM ingested GROUP BY ALL)
    USING (symbol, date)
WHERE EXISTS (FROM ingested)
"""


def collect_and_analyze_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    feature_layout: str | None = None,
) -> DataFrame:
    """Ingest new quotes, then rebuild the analytics tables from both historical and new quotes."""
    lake = Lake.open(spark, output_root)
    was_rebuilt = scheduled.collect_and_analyze(
        Inputs(spark, data_dir), lake, feature_layout
    )
    overview_df = rebuild_overview(
        *map(lake.read, (DAILY_STATS, ML_FEATURES, VOLATILITY_METRICS)),
        read_ingested_quotes(lake),
    )
    return overview_df if was_rebuilt else overview_df.limit(0)


EVENING_DIGEST_SQL = f"{WITH_INGESTED_QUOTES_CTE} SELECT * FROM ({DIGEST_SQL}) WHERE EXISTS (FROM ingested)"


def end_of_day_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    day: date | None = None,
    digest: DigestSettings = DigestSettings(),
    rules: SignalRules = SignalRules(),
    scan: ScanSettings = ScanSettings(),
    feature_layout: str | None = None,
) -> DataFrame:
    """Run the end-of-day pipeline: ingest quotes, rebuild analytics, detect signals and build the digest."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.open(spark, output_root)
    return scheduled.end_of_day(inputs, lake, day, feature_layout, scan, digest, rules)


UNIVERSE_INGEST_SQL = f"""
SELECT symbol, added_on IS NOT NULL AS promoted, count(*) FILTER (outcome = 'accepted') AS stored,
    count(*) FILTER (outcome <> 'accepted') AS quarantined,
    max(fetched_at) FILTER (outcome = 'accepted') AS last_quoted_at,
    last(price ORDER BY fetched_at, response_id) FILTER (outcome = 'accepted') AS last_price
FROM ({EXPANDED_WATCHLIST_SQL}) LEFT JOIN ({CLASSIFIED_RESPONSES_SQL}) USING (symbol) GROUP BY ALL
"""


def promoted_universe_ingest(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    scan: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add trending forum tickers to the watchlist, then ingest quotes only for symbols on the expanded watchlist."""
    return scheduled.ingest_promoted_universe(
        Inputs(spark, data_dir), Lake.open(spark, output_root), scan
    )


def live_portfolio_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    profile: str | None = None,
    symbol: str | None = None,
    scan: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Refresh the lake and return quotes, coverage, risk and signals for the watchlist or one ``symbol`` on it.

    All edits and promotions are applied to the watchlist. Signals use the rules of the saved ``profile``, if given.
    """
    inputs = Inputs(spark, data_dir)
    rules = (
        SignalRules()
        if profile is None
        else get_profile_rules(inputs.signal_settings(), profile)
    )
    return scheduled.refresh_portfolio(
        inputs, Lake.open(spark, output_root), rules, symbol, scan
    )
