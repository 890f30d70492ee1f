"""Scheduled end-to-end pipelines, from newly landed data to published results."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickframe.operators.list_edits import WATCHLIST
from tickframe.operators.quotes import coverage_gaps, filter_symbols
from tickframe.operators.reports import live_portfolio, portfolio_overview
from tickframe.operators.responses import ingest_by_symbol
from tickframe.plans.alerts import publish_digest, publish_signals
from tickframe.plans.forum import grow_watchlist, run_new_scans, run_timeline
from tickframe.plans.ingest import ingest_quotes
from tickframe.plans.rebuild import rebuild_analytics
from tickframe.settings import DigestSettings, ScanSettings, SignalRules
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.lists import Lists
from tickframe.sources.quotes import read_all_quotes
from tickframe.sources.scans import Scans
from tickframe.sources.tables import (
    DAILY_STATS,
    DIGEST,
    ML_FEATURES,
    VOLATILITY_METRICS,
)
from tickframe.workspace import run_concurrently


def collect_and_analyze(
    inputs: Inputs, lake: Lake, feature_layout: str | None = None
) -> bool:
    """Ingest landed responses and rebuild the analytics tables if any are accepted. Returns whether the rebuild ran."""
    if not ingest_quotes(lake, inputs.responses()).accepted:
        lake.record(
            "collect_and_analyze", status="stopped", reason="no response was accepted"
        )
        return False
    rebuild_analytics(
        lake, read_all_quotes(inputs, lake), feature_layout=feature_layout
    )
    return True


def prepare_digest(
    inputs: Inputs,
    lake: Lake,
    feature_layout: str | None = None,
    scan_settings: ScanSettings = ScanSettings(),
) -> None:
    """Build the digest's upstream tables: rebuild daily statistics and features while processing new forum scans."""
    tables = [DAILY_STATS.name, ML_FEATURES.name]
    run_concurrently(
        lake.spark,
        partial(
            rebuild_analytics,
            lake,
            read_all_quotes(inputs, lake),
            tables,
            feature_layout,
        ),
        partial(run_new_scans, Lists(inputs, lake), scan_settings),
    )


def end_of_day(
    inputs: Inputs,
    lake: Lake,
    day: date | None = None,
    feature_layout: str | None = None,
    scan_settings: ScanSettings = ScanSettings(),
    digest_settings: DigestSettings = DigestSettings(),
    rules: SignalRules = SignalRules(),
) -> DataFrame:
    """Ingest quotes, run the analytics rebuild and forum scans concurrently, then publish the signals and digest.

    Returns the digest, or stops early with an empty one if the ingest accepts no responses.
    """
    ingest_result = ingest_quotes(lake, inputs.responses())
    if not ingest_result.accepted:
        lake.record("end_of_day", status="stopped", reason="no response was accepted")
        return lake.read(DIGEST).drop("date").limit(0)
    run_concurrently(
        lake.spark,
        partial(
            rebuild_analytics,
            lake,
            read_all_quotes(inputs, lake),
            feature_layout=feature_layout,
        ),
        partial(run_new_scans, Lists(inputs, lake), scan_settings),
    )
    digest = publish_digest(lake, day, digest_settings, rules)
    section_counts = dict(digest.groupBy("section").count().collect())
    lake.record(
        "end_of_day",
        status="succeeded",
        accepted=ingest_result.accepted,
        **section_counts
    )
    return digest


def ingest_promoted_universe(
    inputs: Inputs, lake: Lake, scan_settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Promote tickers from all scans, ingest responses for the saved watchlist only, and return per-symbol counts."""
    lists = Lists(inputs, lake)
    watchlist = grow_watchlist(
        lists, Scans.steered_by(lists, scan_settings).by_community(), scan_settings
    ).watchlist
    ingest_result = ingest_quotes(
        lake, filter_symbols(inputs.responses(), lists.current(WATCHLIST))
    )
    return (
        watchlist.selectExpr("symbol", "source = 'scan' AS promoted")
        .join(ingest_by_symbol(ingest_result.classified), "symbol", "left")
        .fillna(0, ["stored", "quarantined"])
    )


def refresh_portfolio(
    inputs: Inputs,
    lake: Lake,
    rules: SignalRules,
    symbol: str | None = None,
    scan_settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Refresh the lists, quotes, analytics and signals, then build the portfolio report for the watchlist."""
    lists = Lists(inputs, lake)

    def refresh_market() -> DataFrame:
        ingest_quotes(lake, inputs.responses())
        rebuild_analytics(lake, read_all_quotes(inputs, lake))
        return publish_signals(lake, rules)

    def filter_by_symbol(df: DataFrame) -> DataFrame:
        return df if symbol is None else df.where(col("symbol") == symbol)

    (_, promotions), signals = run_concurrently(
        lake.spark, partial(run_timeline, lists, scan_settings), refresh_market
    )
    watchlist = filter_by_symbol(lists.current(WATCHLIST))
    quotes = read_all_quotes(inputs, lake)
    tables = (
        filter_by_symbol(lake.read(table))
        for table in (DAILY_STATS, ML_FEATURES, VOLATILITY_METRICS)
    )
    overview = portfolio_overview(watchlist, *tables)
    gaps = coverage_gaps(quotes, watchlist)
    return live_portfolio(
        filter_by_symbol(promotions.watchlist),
        filter_by_symbol(quotes),
        gaps,
        overview,
        signals,
    )
