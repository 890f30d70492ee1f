"""Compare queries with their reference SQL on generated, edge-case, heavily segmented and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.building import override_max_group_rows, append_input_files, setting
from tests.comparing import assert_same_rows, run_sql
from tickframe import presets
from tickframe.cli import Query, discover_queries
from tickframe.queries import (
    analytics,
    buzz,
    forum,
    ingest,
    lists,
    models,
    quotes,
    reports,
    runs,
    signals,
    streams,
    trending,
)
from tickframe.sources.schemas import SCHEMAS_BY_TABLE

SQL_BY_QUERY = {
    analytics.analytics_refresh_job: analytics.TABLE_FRESHNESS_SQL,
    analytics.catalog_register_job: analytics.PARTITION_COUNTS_SQL,
    analytics.daily_stats_job: analytics.DAILY_STATS_SQL,
    analytics.ml_features_job: analytics.FEATURES_SQL,
    analytics.volatility_metrics_job: analytics.VOLATILITY_SQL,
    buzz.anomaly_buzz: buzz.ANOMALY_BUZZ_SQL,
    buzz.buzz_and_volatility: buzz.BUZZ_AND_VOLATILITY_SQL,
    buzz.co_mention_groups: buzz.CO_MENTION_GROUPS_SQL,
    buzz.ignore_candidates: buzz.IGNORE_CANDIDATES_SQL,
    buzz.mention_prices: buzz.MENTION_PRICES_SQL,
    buzz.mention_spikes: buzz.MENTION_SPIKES_SQL,
    buzz.ticker_co_mentions: buzz.CO_MENTIONS_SQL,
    buzz.trending_with_signals: buzz.TRENDING_WITH_SIGNALS_SQL,
    forum.post_mentions: forum.POST_MENTIONS_SQL,
    forum.scan_comments: forum.COMMENTS_SQL,
    forum.scan_mentions: forum.MESSAGE_MENTIONS_SQL,
    forum.scan_messages: forum.MESSAGES_SQL,
    forum.scan_posts: forum.POSTS_SQL,
    ingest.ingest_run_summary: ingest.RUN_SUMMARIES_SQL,
    ingest.quote_ingest_job: ingest.INGESTED_QUOTES_SQL,
    ingest.raw_zone_export: ingest.RAW_RECORDS_SQL,
    ingest.response_outcomes: ingest.RESPONSE_OUTCOMES_SQL,
    ingest.timestamp_migration_job: ingest.MIGRATED_QUOTES_SQL,
    lists.list_change_history: lists.CHANGE_HISTORY_SQL,
    lists.list_edit_job: lists.EDITED_LISTS_SQL,
    lists.list_membership_periods: lists.MEMBERSHIP_PERIODS_SQL,
    lists.quotes_while_watched: lists.QUOTES_WHILE_WATCHED_SQL,
    models.momentum_models: models.MOMENTUM_MODELS_SQL,
    presets.daily_stats_upsert: presets.MERGED_DAILY_STATS_SQL,
    presets.live_portfolio_job: presets.LIVE_PORTFOLIO_SQL,
    presets.mention_matrix: presets.MENTION_MATRIX_SQL,
    presets.ml_features_upsert: analytics.FEATURES_SQL,
    presets.price_ma_series: presets.PRICE_MA_SERIES_SQL,
    presets.recent_daily_stats: presets.RECENT_DAILY_STATS_SQL,
    presets.volatility_upsert: analytics.VOLATILITY_SQL,
    quotes.daily_bars: quotes.DAILY_BARS_SQL,
    quotes.latest_quotes: quotes.LATEST_QUOTES_SQL,
    quotes.log_returns: quotes.QUOTE_RETURNS_SQL,
    quotes.price_anomalies: quotes.PRICE_ANOMALIES_SQL,
    quotes.quote_coverage_gaps: quotes.COVERAGE_GAPS_SQL,
    quotes.quote_quality_report: quotes.QUOTE_QUALITY_SQL,
    quotes.signed_movers: quotes.SIGNED_MOVERS_SQL,
    quotes.tracked_quotes: quotes.TRACKED_QUOTES_SQL,
    reports.cross_symbol_comparison: reports.CROSS_SYMBOL_COMPARISON_SQL,
    reports.latest_day_summary: reports.LATEST_DAY_SUMMARY_SQL,
    reports.momentum_trend: reports.MOMENTUM_TREND_SQL,
    reports.most_volatile: reports.MOST_VOLATILE_SQL,
    reports.newest_analytics_rows: reports.LATEST_ROWS_SQL,
    reports.portfolio_overview: reports.PORTFOLIO_OVERVIEW_SQL,
    reports.range_movers: reports.RANGE_MOVERS_SQL,
    reports.risk_transitions: reports.RISK_TRANSITIONS_SQL,
    reports.symbol_detail: reports.SYMBOL_DETAIL_SQL,
    reports.symbol_feature_history: reports.FEATURE_HISTORY_SQL,
    reports.trend_spells: reports.TREND_PERIODS_SQL,
    runs.collect_and_analyze_job: runs.REBUILD_OVERVIEW_SQL,
    runs.daily_digest_job: runs.DIGEST_SQL,
    runs.end_of_day_job: runs.EVENING_DIGEST_SQL,
    runs.promoted_universe_ingest: runs.UNIVERSE_INGEST_SQL,
    signals.buy_signal_job: signals.BUY_SIGNALS_SQL,
    signals.evening_signal_replay: signals.EVENING_SIGNALS_SQL,
    signals.signal_forward_returns: signals.FORWARD_RETURNS_SQL,
    signals.signal_history: signals.SIGNAL_HISTORY_SQL,
    signals.signal_summary: signals.SIGNAL_SUMMARY_SQL,
    signals.signals_by_profile: signals.SIGNALS_BY_PROFILE_SQL,
    streams.stream_anomaly_alerts: streams.PRICE_ALERTS_SQL,
    streams.stream_buy_signals: signals.SIGNAL_HISTORY_SQL,
    streams.stream_daily_stats: analytics.DAILY_STATS_SQL,
    streams.stream_latest_quotes: streams.LATEST_QUOTES_WITH_COUNT_SQL,
    streams.stream_list_edits: streams.LIST_MEMBERS_SQL,
    streams.stream_quote_ingest: ingest.INGESTED_QUOTES_SQL,
    streams.stream_scan_counts: streams.SCAN_COUNTS_SQL,
    streams.stream_trending: streams.TRENDING_WINDOWS_SQL,
    trending.community_top_tickers: trending.COMMUNITY_TOP_TICKERS_SQL,
    trending.daily_trending: trending.SNAPSHOT_ROWS_SQL,
    trending.forum_scan_job: trending.LATEST_SCAN_SQL,
    trending.promotion_replay: trending.PROMOTIONS_SQL,
    trending.steered_scan_job: trending.SCANS_WITH_LIST_EDITS_SQL,
    trending.trending_as_of: trending.TRENDING_AS_OF_SQL,
    trending.trending_history: trending.TRENDING_HISTORY_SQL,
    trending.trending_totals: trending.TRENDING_TOTALS_SQL,
    trending.watchlist_additions: trending.WATCHLIST_ADDITIONS_SQL,
    trending.watchlist_merge: trending.EXPANDED_WATCHLIST_SQL,
}

# All commands that depend only on the input tables, using presets for those that require options.
RUNNABLE_QUERIES = {
    name: getattr(presets, name, query)
    for name, query in discover_queries().items()
    if name != "backfill_job"
}

# Queries that apply a window function, ranking or join to potentially large groups.
GROUP_SPLITTING_QUERIES = (
    analytics.ml_features_job,
    analytics.volatility_metrics_job,
    buzz.mention_prices,
    lists.list_change_history,
    lists.list_edit_job,
    lists.quotes_while_watched,
    models.momentum_models,
    presets.ml_features_upsert,
    presets.price_ma_series,
    quotes.quote_coverage_gaps,
    reports.momentum_trend,
    reports.most_volatile,
    reports.symbol_detail,
    reports.symbol_feature_history,
    reports.trend_spells,
    runs.collect_and_analyze_job,
    signals.evening_signal_replay,
    signals.signal_forward_returns,
    signals.signal_history,
    signals.signals_by_profile,
    trending.steered_scan_job,
)


def pytest_generate_tests(metafunc):
    metafunc.parametrize("query", metafunc.cls.queries)


class BaseQueryTests:
    queries = tuple(RUNNABLE_QUERIES.values())
    expects_rows = False

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_dir) -> Iterator[dict[Query, Future]]:
        """Run the selected queries concurrently, since a single query leaves most cores idle."""

        def run_query(query):
            return query(spark, data_dir).toArrow()

        selected_queries = [
            item.callspec.params["query"]
            for item in request.session.items
            if item.cls is cls
        ]
        with ThreadPoolExecutor(6) as pool:
            yield {query: pool.submit(run_query, query) for query in selected_queries}
            pool.shutdown(cancel_futures=True)

    def test_runs_and_matches_its_sql(self, query, results, data_dir):
        actual = results[query].result()
        assert actual.num_rows > 0 or not self.expects_rows
        if query in SQL_BY_QUERY:
            expected = run_sql(SQL_BY_QUERY[query], data_dir)
            assert actual.column_names == expected.column_names
            assert_same_rows(actual, expected)


class TestGeneratedTables(BaseQueryTests):
    queries = tuple(SQL_BY_QUERY)
    expects_rows = True

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, sample_dir):
        return sample_dir


class TestAwkwardTables(BaseQueryTests):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, spark, tmp_path_factory):
        return append_input_files(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        )


class TestCutGroups(BaseQueryTests):
    queries = GROUP_SPLITTING_QUERIES
    expects_rows = True

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, spark, tmp_path_factory):
        with override_max_group_rows(spark, 40), setting(
            spark, "spark.sql.autoBroadcastJoinThreshold", -1
        ):
            yield append_input_files(
                tmp_path_factory.mktemp("cut"), **generate_edge_case_tables(seed=2)
            )


class TestEmptyTables(BaseQueryTests):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, spark, tmp_path_factory):
        return append_input_files(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS_BY_TABLE, ())
        )
