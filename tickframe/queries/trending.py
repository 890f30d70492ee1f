"""Trending ticker queries: per-scan rankings, daily snapshots and watchlist promotions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import trending, watchlist
from tickframe.operators.list_edits import list_changes, initial_members
from tickframe.plans.forum import (
    grow_watchlist,
    run_scans,
    run_timeline,
    write_trending,
)
from tickframe.queries.forum import MESSAGE_MENTIONS_SQL, TICKER_WORDS_SQL
from tickframe.queries.lists import LIST_EVENTS_SQL
from tickframe.settings import ScanSettings
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.lists import Lists, open_watchlist
from tickframe.sources.scans import Scans, open_snapshots
from tickframe.sources.tables import TRENDING, WATCHLIST_ADDITIONS
from tickframe.workspace import materialize

COMMUNITY_TOP_TICKERS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY scan_at, community ORDER BY mentions DESC, ticker)::INT AS position
FROM (SELECT scan_at, community, ticker, sum(mentions)::BIGINT AS mentions FROM ({MESSAGE_MENTIONS_SQL}) GROUP BY ALL)
QUALIFY position <= 50
"""


def community_top_tickers(
    spark: SparkSession, data_dir: str, scan: ScanSettings = ScanSettings()
) -> DataFrame:
    """Return the 50 most mentioned tickers per scan and community."""
    return trending.community_top_k(
        Scans.of(Inputs(spark, data_dir), scan).by_community()
    )


TRENDING_TOTALS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY scan_at ORDER BY mentions DESC, ticker)::INT AS position FROM (
    SELECT scan_at, ticker, sum(mentions)::BIGINT AS mentions, count(DISTINCT community) AS communities
    FROM ({MESSAGE_MENTIONS_SQL}) GROUP BY ALL
) WHERE mentions >= 2
"""


def trending_totals(
    spark: SparkSession, data_dir: str, scan: ScanSettings = ScanSettings()
) -> DataFrame:
    """Sum mentions across communities and rank the tickers within each scan."""
    return trending.trending_totals(
        Scans.of(Inputs(spark, data_dir), scan).by_community(), scan.min_mentions
    )


SNAPSHOT_ROWS_SQL = f"""
SELECT scan_date, coalesce(totals.position, 0) AS position, ticker, coalesce(mentions, 0) AS mentions,
    coalesce(totals.position <= 20, false) AS in_top_20, scan_at,
    count(ticker) OVER (PARTITION BY scan_date) AS total_unique_tickers
FROM (SELECT scan_at::DATE AS scan_date, max(scan_at) AS scan_at FROM forum_listings GROUP BY scan_date)
LEFT JOIN ({TRENDING_TOTALS_SQL}) totals USING (scan_at)
"""


def daily_trending(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    scan: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Write a snapshot of each day's last scan and return all snapshots flattened into rows."""
    lake = Lake.open(spark, output_root)
    scans = Scans.steered_by(
        Lists(Inputs(spark, data_dir), lake), scan
    ).last_of_each_day()
    write_trending(
        lake,
        trending.daily_scans(scans.listings),
        materialize(scans.by_community()),
        scan,
    )
    return trending.snapshot_rows(lake.read(TRENDING))


TRENDING_AS_OF_SQL = f"""
WITH snapshots AS ({SNAPSHOT_ROWS_SQL}),
days AS (
    SELECT unnest(generate_series(min(scan_date), max(scan_date) + 2, INTERVAL 1 DAY))::DATE AS requested_date
    FROM snapshots
), used AS (
    SELECT requested_date, max(scan_date) AS scan_date
    FROM days JOIN snapshots ON scan_date BETWEEN requested_date - 1 AND requested_date GROUP BY ALL
)
SELECT requested_date, position, scan_date, ticker, mentions, ticker IN (SELECT symbol FROM watchlist) AS in_watchlist
FROM used JOIN snapshots USING (scan_date) WHERE in_top_20
"""


def trending_as_of(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return each day's top 20 tickers with a watchlist flag, falling back to the previous day's snapshot."""
    inputs = Inputs(spark, data_dir)
    return trending.trending_as_of(
        open_snapshots(inputs, lake_root), open_watchlist(inputs, lake_root)
    )


def mention_matrix(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    communities: Sequence[str],
) -> DataFrame:
    """Pivot mention counts for each day's top 20 tickers into one column per community in ``communities``."""
    inputs = Inputs(spark, data_dir)
    return trending.mention_matrix(
        open_snapshots(inputs, lake_root),
        open_watchlist(inputs, lake_root),
        communities,
    )


TRENDING_HISTORY_SQL = f"""
WITH week AS (FROM ({SNAPSHOT_ROWS_SQL}) QUALIFY scan_date >= max(scan_date) OVER () - 6)
SELECT scan_date, ticker, coalesce(mentions, 0) AS mentions
FROM (FROM (SELECT DISTINCT scan_date FROM week), (SELECT DISTINCT ticker FROM week WHERE position BETWEEN 1 AND 10))
LEFT JOIN (FROM week WHERE in_top_20) USING (scan_date, ticker)
WHERE (SELECT count(DISTINCT scan_date) FROM week) >= 2
"""


def trending_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, days: int = 7
) -> DataFrame:
    """Return mention counts per daily snapshot for the top tickers of the last ``days`` days."""
    return trending.trending_history(
        open_snapshots(Inputs(spark, data_dir), lake_root, days), days
    )


PROMOTIONS_SQL = f"""
WITH leaders AS (SELECT scan_at, position, ticker, mentions FROM ({TRENDING_TOTALS_SQL}) WHERE position <= 5)
SELECT *, CASE WHEN mentions < 10 THEN 'below_threshold'
    WHEN ticker IN (SELECT symbol FROM watchlist) OR EXISTS (
        FROM leaders earlier
        WHERE earlier.ticker = leaders.ticker AND earlier.scan_at < leaders.scan_at AND earlier.mentions >= 10
    ) THEN 'already_in_watchlist' ELSE 'added' END AS decision
FROM leaders
"""


def promotion_replay(
    spark: SparkSession, data_dir: str, scan: ScanSettings = ScanSettings()
) -> DataFrame:
    """Replay watchlist promotions of trending tickers across all scans without writing any output."""
    inputs = Inputs(spark, data_dir)
    community_mentions_df = Scans.of(inputs, scan).by_community()
    top_tickers_df = materialize(
        trending.top_trending(
            community_mentions_df, scan.promote_top, scan.min_mentions
        )
    )
    members_df = initial_members(inputs.watchlist(), inputs.ignore_list())
    changes = list_changes(
        members_df, promotions=watchlist.promotion_requests(top_tickers_df, scan)
    )
    return watchlist.promotion_decisions(top_tickers_df, changes.to_frame(), scan)


EXPANDED_WATCHLIST_SQL = f"""
SELECT symbol, row_number() OVER (ORDER BY scan_at NULLS FIRST, place)::INT AS position, scan_at::DATE AS added_on,
    mentions
FROM (
    SELECT symbol, min(list_position) AS place FROM watchlist GROUP BY ALL
    UNION ALL BY NAME
    SELECT ticker AS symbol, position AS place, scan_at, mentions FROM ({PROMOTIONS_SQL}) WHERE decision = 'added'
)
"""


def watchlist_merge(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    scan: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Merge promoted tickers from all scans into the saved watchlist and log each day's additions."""
    lists = Lists(Inputs(spark, data_dir), Lake.open(spark, output_root))
    merged_df = grow_watchlist(
        lists, Scans.steered_by(lists, scan).by_community(), scan
    ).watchlist
    return merged_df.selectExpr(
        "symbol",
        "position",
        "IF(source = 'scan', date(added_at), NULL) AS added_on",
        "mentions",
    )


WATCHLIST_ADDITIONS_SQL = f"""
SELECT scan_at, position, ticker, mentions, 'forum' AS source, scan_at::DATE AS date
FROM ({PROMOTIONS_SQL}) WHERE decision = 'added'
"""


def watchlist_additions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return the daily log of tickers added to the watchlist by scans."""
    if lake_root:
        return Lake(spark, lake_root).read(WATCHLIST_ADDITIONS)
    return watchlist.watchlist_additions(promotion_replay(spark, data_dir))


LATEST_TOTALS_SQL = f"FROM ({TRENDING_TOTALS_SQL}) WHERE scan_at = (SELECT max(scan_at) FROM forum_listings)"

LATEST_SCAN_SQL = f"""
SELECT *,
    (SELECT count(DISTINCT symbol) FROM watchlist) + count(*) FILTER (decision = 'added') OVER () AS watchlist_size
FROM (
    SELECT ticker, scan_at, mentions, position,
        CASE WHEN position > 5 THEN NULL WHEN mentions < 10 THEN 'below_threshold'
            WHEN ticker IN (SELECT symbol FROM watchlist) THEN 'already_in_watchlist' ELSE 'added' END AS decision
    FROM ({LATEST_TOTALS_SQL})
)
"""


def forum_scan_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    scan_at: datetime | None = None,
    scan: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Process the raw pages of one scan (default: the latest), write the daily snapshot and update the watchlist."""
    lists = Lists(Inputs(spark, data_dir), Lake.open(spark, output_root))
    return run_scans(lists, Scans.steered_by(lists, scan).only(scan_at))


# CTEs for ``totals`` (filtered by the ignore list as of each scan), watchlist ``changes`` and final ``members``.
TIMELINE_SQL = f"""
events AS MATERIALIZED ({LIST_EVENTS_SQL}),
totals AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY scan_at ORDER BY mentions DESC, ticker)::INT AS position
    FROM (SELECT scan_at, ticker, sum(mentions)::BIGINT AS mentions FROM ({TICKER_WORDS_SQL}) GROUP BY ALL) counts
    WHERE mentions >= 2 AND 'add' IS DISTINCT FROM (
        SELECT op FROM events
        WHERE list_name = 'ignore' AND ticker = counts.ticker AND (edited_at IS NULL OR edited_at <= scan_at)
        ORDER BY edited_at DESC NULLS LAST, edit_id DESC LIMIT 1)
), changes AS MATERIALIZED (
    FROM (
        FROM events WHERE list_name = 'watchlist' UNION ALL BY NAME
        SELECT ticker, 'add' AS op, scan_at AS edited_at, position AS slot FROM totals
        WHERE position <= 5 AND mentions >= 10
    ) QUALIFY op <> lag(op, 1, 'remove') OVER (
        PARTITION BY ticker ORDER BY edited_at NULLS FIRST, slot NULLS FIRST, edit_id)
), members AS MATERIALIZED (
    SELECT ticker AS symbol,
        row_number() OVER (ORDER BY edited_at NULLS FIRST, slot NULLS FIRST, edit_id, place) AS list_position,
        CASE WHEN slot IS NOT NULL THEN 'scan' WHEN edit_id IS NOT NULL THEN 'edit' ELSE 'start' END AS source
    FROM (
        FROM changes QUALIFY row_number() OVER (
            PARTITION BY ticker ORDER BY edited_at DESC NULLS LAST, slot DESC NULLS LAST, edit_id DESC) = 1
    ) WHERE op = 'add'
)
"""

SCANS_WITH_LIST_EDITS_SQL = f"""
WITH {TIMELINE_SQL}
SELECT totals.*,
    CASE WHEN position > 5 THEN NULL WHEN mentions < 10 THEN 'below_threshold'
        WHEN slot IS NULL THEN 'already_in_watchlist' ELSE 'added' END AS decision,
    totals.ticker IN (SELECT symbol FROM members) AS in_watchlist
FROM totals LEFT JOIN changes ON changes.ticker = totals.ticker AND edited_at = scan_at AND slot = position
"""


def steered_scan_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    scan: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Process all scans, promotions and list edits in event-time order, using the lists as of each scan.

    Writes each day's snapshot and additions, saves both lists and appends to their history.
    """
    return run_timeline(
        Lists(Inputs(spark, data_dir), Lake.open(spark, output_root)), scan
    )[0]
