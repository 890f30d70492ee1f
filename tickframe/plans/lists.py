"""Apply user edits to the watchlist and the ignore list."""

from functools import partial

from pyspark.sql import DataFrame

from tickframe.operators.list_edits import audit_log
from tickframe.sources.lake import Lake
from tickframe.sources.lists import Lists
from tickframe.sources.tables import LIST_HISTORY
from tickframe.workspace import run_concurrently


def edit_lists(lists: Lists, edits: DataFrame) -> DataFrame:
    """Apply edits in event-time order, including late arrivals, then save both lists. Returns the list members."""
    lists.log_edits(edits)
    lake, changes = lists.lake, lists.changes()
    members, _ = run_concurrently(
        lake.spark, partial(lists.save, changes), partial(extend_history, lake, changes)
    )
    return members


def extend_history(lake: Lake, changes: DataFrame) -> None:
    lake.append_new(LIST_HISTORY, audit_log(changes), ["edit_id"])
