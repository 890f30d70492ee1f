"""Test that streams converge to the batch result regardless of row order, micro-batch boundaries or restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.building import append_input_files
from tests.comparing import assert_same_rows, run_sql
from tickframe.queries import analytics, ingest, signals, streams
from tickframe.settings import StreamSettings

FORUM_TABLES = ["forum_listings", "forum_threads"]
STREAMS = {
    streams.stream_trending: (FORUM_TABLES, streams.TRENDING_WINDOWS_SQL),
    streams.stream_scan_counts: (FORUM_TABLES, streams.SCAN_COUNTS_SQL),
    streams.stream_buy_signals: (["stock_quotes"], signals.SIGNAL_HISTORY_SQL),
    streams.stream_daily_stats: (["stock_quotes"], analytics.DAILY_STATS_SQL),
    streams.stream_latest_quotes: (
        ["stock_quotes"],
        streams.LATEST_QUOTES_WITH_COUNT_SQL,
    ),
    streams.stream_quote_ingest: (["quote_responses"], ingest.INGESTED_QUOTES_SQL),
    streams.stream_anomaly_alerts: (["quote_responses"], streams.PRICE_ALERTS_SQL),
    streams.stream_list_edits: (["list_edits"], streams.LIST_MEMBERS_SQL),
}


def delete_last_checkpoint_commit(lake_root: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    (commits_dir,) = lake_root.glob("streams/*/checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_interrupted(spark, query, folder: Path):
    """Stream shuffled rows in three files, simulating a crash after the second. Return the result and input directory."""
    tables = generate_edge_case_tables(seed=3)
    streamed_tables = {name: tables.pop(name) for name in STREAMS[query][0]}
    for rows in streamed_tables.values():
        random.Random(1).shuffle(rows)
    data_dir = append_input_files(folder, **tables)
    lake_root = folder / "lake"

    def append_and_run(*batch_slices: slice):
        for batch_slice in batch_slices:
            append_input_files(
                folder,
                **{name: rows[batch_slice] for name, rows in streamed_tables.items()},
            )
        return query(spark, data_dir, str(lake_root), StreamSettings(files_per_batch=1))

    append_and_run(slice(30, None), slice(10, 30))
    delete_last_checkpoint_commit(lake_root)
    return append_and_run(slice(0, 10)).toArrow(), data_dir


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Run the selected streams concurrently, since a single stream leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    base_dir = tmp_path_factory.mktemp("streams")
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        yield {
            query: pool.submit(run_interrupted, spark, query, base_dir / query.__name__)
            for query in selected_queries
        }


@pytest.mark.parametrize("query", STREAMS)
def test_restarted_stream_with_out_of_order_rows_matches_batch_result(runs, query):
    result, data_dir = runs[query].result()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(STREAMS[query][1], data_dir))
