"""Manage a lake's watchlist and ignore list.

The source of truth is an event log: the initial lists, followed by edits and promotions in chronological order.
The saved lists are derived from it, so jobs can be rerun in any order without undoing each other's changes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickframe import filesystem
from tickframe.operators import list_edits
from tickframe.operators.list_edits import IGNORE_LIST, WATCHLIST
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.symbol_lists import (
    get_list_path,
    load_symbol_list,
    save_symbol_list,
)
from tickframe.sources.tables import LIST_EDITS, WATCHLIST_ADDITIONS
from tickframe.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class Lists:
    inputs: Inputs
    lake: Lake

    def log_edits(self, edits: DataFrame) -> None:
        """Append edits that are not already in the event log. Scans the log only within the incoming ID range."""
        new_edits = list_edits.clean_edits(edits).distinct()
        if self.lake.has(LIST_EDITS):
            min_id, max_id = edits.agg(F.min("edit_id"), F.max("edit_id")).first()
            logged_edits = self.lake.read(LIST_EDITS).where(
                col("edit_id").between(lit(min_id), lit(max_id))
            )
            new_edits = new_edits.join(
                logged_edits,
                ["edit_id", "edited_at", *list_edits.MEMBER_KEY],
                "left_anti",
            )
        self.lake.append(LIST_EDITS, new_edits)

    def changes(self, promotions: DataFrame | None = None) -> DataFrame:
        """Return the events that change a list, taking any additional ``promotions`` into account."""
        logged_promotions = self.lake.read(WATCHLIST_ADDITIONS)
        promotions = (
            logged_promotions
            if promotions is None
            else logged_promotions.unionByName(promotions, allowMissingColumns=True)
        )
        initial_members = list_edits.initial_members(
            self.inputs.watchlist(), self.inputs.ignore_list()
        )
        return materialize(
            list_edits.list_changes(
                initial_members, self.lake.read(LIST_EDITS), promotions
            ).to_frame()
        )

    def save(
        self, changes: DataFrame, list_names: Sequence[str] = (WATCHLIST, IGNORE_LIST)
    ) -> DataFrame:
        """Apply ``changes``, save the named lists and return their members."""
        members = list_edits.apply_list_edits(
            changes.where(col("list_name").isin(*list_names))
        )

        def save_list(list_name: str) -> None:
            entries = members.where(col("list_name") == list_name).withColumnRenamed(
                "ticker", "symbol"
            )
            save_symbol_list(entries, get_list_path(self.lake, list_name))

        run_concurrently(
            self.lake.spark,
            *(partial(save_list, list_name) for list_name in list_names)
        )
        return members

    def current(self, list_name: str) -> DataFrame:
        """Return a list's ``list_position`` and ``symbol``, replaying the log unless saved since the last edits."""
        path = get_list_path(self.lake, list_name)
        saved_at = filesystem.get_latest_modification_time(
            self.lake.spark, filesystem.join(path, "chunk=*", "*")
        )
        if saved_at > self.lake.written_at(LIST_EDITS):
            return load_symbol_list(self.lake.spark, path)
        if self.lake.has(LIST_EDITS) or (
            list_name == WATCHLIST and self.lake.has(WATCHLIST_ADDITIONS)
        ):
            members = list_edits.apply_list_edits(
                self.changes().where(col("list_name") == list_name)
            )
            return members.selectExpr(
                "bigint(position) AS list_position", "ticker AS symbol"
            )
        initial_members = (
            self.inputs.watchlist()
            if list_name == WATCHLIST
            else self.inputs.ignore_list()
        )
        return initial_members.toDF("list_position", "symbol")

    def skipped_words(self) -> DataFrame:
        """Return the stop words and the current ignore list as a ``ticker`` column."""
        return (
            self.inputs.stop_words()
            .union(self.current(IGNORE_LIST).select("symbol"))
            .toDF("ticker")
        )


def open_watchlist(inputs: Inputs, lake_root: str | None = None) -> DataFrame:
    """Return the current watchlist from ``lake_root`` if given, otherwise the initial watchlist."""
    return (
        Lists(inputs, Lake(inputs.spark, lake_root)).current(WATCHLIST)
        if lake_root
        else inputs.watchlist()
    )
