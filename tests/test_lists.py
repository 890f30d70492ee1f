from datetime import datetime, timedelta

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.building import (
    MONDAY,
    SCAN_TIME,
    list_data_files,
    frame,
    append_input_files,
    listing,
    post,
)
from tests.comparing import to_sorted_tuples
from tickframe.queries.lists import list_edit_job, list_membership_periods
from tickframe.queries.trending import watchlist_merge
from tickframe.sources.symbol_lists import (
    get_list_path,
    load_symbol_list,
    save_symbol_list,
)
from tickframe.sources.tables import LIST_HISTORY


def load_symbols(spark, path) -> list[str]:
    return [
        symbol for _, symbol in to_sorted_tuples(load_symbol_list(spark, str(path)))
    ]


def replay_edits_sequentially(tables: dict) -> tuple[dict, list, dict]:
    """Replay edits in order and return the final lists, IDs of edits that changed a list, and membership periods."""
    lists = {
        name: list(dict.fromkeys(entry for _, entry in sorted(tables[table])))
        for name, table in (("watchlist", "watchlist"), ("ignore", "ignore_list"))
    }
    periods = {
        (name, ticker): [[None, None]]
        for name, members in lists.items()
        for ticker in members
    }
    applied_edit_ids = []
    for edit_id, name, edited_at, raw_ticker, op in sorted(
        set(tables["list_edits"]), key=lambda edit: (edit[2], edit[0])
    ):
        ticker = (raw_ticker or "").strip().upper()
        if not ticker or name not in lists:
            continue
        if op == "add" and ticker not in lists[name]:
            lists[name].append(ticker)
            periods.setdefault((name, ticker), []).append([edited_at, None])
            applied_edit_ids.append((edit_id,))
        elif op == "remove" and ticker in lists[name]:
            lists[name].remove(ticker)
            periods[name, ticker][-1][1] = edited_at
            applied_edit_ids.append((edit_id,))
    return lists, sorted(applied_edit_ids), periods


def test_lists_history_and_periods_match_sequential_replay(spark, tmp_path, lake):
    tables = generate_edge_case_tables(seed=5)
    data_dir = append_input_files(tmp_path, **tables)
    lists, applied_edit_ids, periods = replay_edits_sequentially(tables)
    for _ in range(2):
        list_edit_job(spark, data_dir, lake.root)
    assert {
        name: load_symbols(spark, get_list_path(lake, name)) for name in lists
    } == lists
    assert to_sorted_tuples(lake.read(LIST_HISTORY), "edit_id") == applied_edit_ids
    assert to_sorted_tuples(list_membership_periods(spark, data_dir)) == [
        (*member, period_number, *bounds)
        for member in sorted(periods)
        for period_number, bounds in enumerate(periods[member], 1)
    ]


def test_missing_lists_start_empty_and_edits_preserve_promotions(spark, tmp_path, lake):
    data_dir = append_input_files(
        tmp_path,
        list_edits=[(1, "watchlist", MONDAY, " nvda ", "add")],
        forum_listings=[listing(1, [post("p", "$KWOJ " * 10)])],
        forum_threads=[],
    )
    watchlist_merge(spark, data_dir, lake.root)
    members_df = list_edit_job(spark, data_dir, lake.root)
    assert to_sorted_tuples(members_df) == [
        ("watchlist", "KWOJ", 2, SCAN_TIME),
        ("watchlist", "NVDA", 1, MONDAY),
    ]


def test_earlier_promotions_are_recovered_after_failed_write(spark, tmp_path, lake):
    def run_scan(ticker: str, scan_at: datetime):
        pages = [
            listing(1, [post("p", f"${ticker} " * 10, created_at=scan_at)], scan_at)
        ]
        return watchlist_merge(
            spark,
            append_input_files(
                tmp_path / ticker, forum_listings=pages, forum_threads=[]
            ),
            lake.root,
        )

    run_scan("ZZ", SCAN_TIME)
    failing_df = spark.range(1).selectExpr("string(raise_error('disk full'))")
    with pytest.raises(Exception, match="disk full"):
        failing_df.write.mode("overwrite").text(get_list_path(lake, "watchlist"))
    assert load_symbols(spark, get_list_path(lake, "watchlist")) == []
    run_scan("AAA", SCAN_TIME + timedelta(days=1))
    assert load_symbols(spark, get_list_path(lake, "watchlist")) == ["ZZ", "AAA"]


@pytest.mark.parametrize(("size", "files"), [(0, 1), (25, 13)])
def test_symbol_list_save_load_round_trip(spark, tmp_path, size, files):
    symbols = [f'0{size - i}/É "\n' for i in range(size)]
    entries_df = frame(
        spark, list(enumerate(symbols, 1)), "position int, symbol string"
    )
    save_symbol_list(entries_df, str(tmp_path / "list"), symbols_per_chunk=2)
    assert load_symbols(spark, tmp_path / "list") == symbols
    assert len(list_data_files(tmp_path / "list")) == files


def test_loads_handwritten_list_and_treats_missing_file_as_empty(spark, tmp_path):
    (tmp_path / "mine.json").write_text('[\n    "ZQVA",\n    "KWOJ"\n]\n')
    assert load_symbols(spark, tmp_path / "mine.json") == ["ZQVA", "KWOJ"]
    assert load_symbols(spark, tmp_path / "absent.json") == []
