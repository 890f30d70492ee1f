"""Streaming job for user edits to the watchlist and ignore list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tickframe import filesystem
from tickframe.operators.list_edits import (
    MEMBER_KEY,
    REMOVE,
    clean_edits,
    initial_members,
)
from tickframe.operators.ranking import latest_per_group
from tickframe.settings import StreamSettings
from tickframe.sources.lists import Lists
from tickframe.sources.tables import LIST_MEMBERS, compute_bucket
from tickframe.streaming.runner import (
    ensure_bucket_count,
    start_stream,
    get_stream_folder,
)
from tickframe.workspace import materialize

_STREAM = "list_edits"


def stream_list_edits(
    edits: DataFrame, lists: Lists, stream_settings: StreamSettings = StreamSettings()
) -> StreamingQuery:
    """Maintain the membership of both lists and record each edit in the log used by scans and reports.

    State holds the latest edit per list and ticker, including removals, so a late-arriving older add has no effect.
    """
    lake = lists.lake
    cleaned_edits = clean_edits(edits)
    ensure_bucket_count(lake, _STREAM, stream_settings.key_buckets)
    bucket = compute_bucket(stream_settings.key_buckets, *MEMBER_KEY)
    if not filesystem.exists(
        lake.spark, filesystem.join(lake.root, get_stream_folder(_STREAM), "checkpoint")
    ):
        members = initial_members(lists.inputs.watchlist(), lists.inputs.ignore_list())
        lake.overwrite(LIST_MEMBERS, members.withColumn("bucket", bucket))
    latest_edits = latest_per_group(
        cleaned_edits,
        MEMBER_KEY,
        ["edited_at", "edit_id"],
        ["op", "edit_id", "edited_at"],
    )
    tagged_edits = latest_edits.withColumn("decides", lit(True)).unionByName(
        cleaned_edits.withColumn("decides", lit(False))
    )

    def log_and_apply_edits(batch: DataFrame, _: int) -> None:
        batch = materialize(batch)
        lists.log_edits(batch.where("NOT decides").drop("decides"))
        member_updates = batch.where("decides").withColumnsRenamed(
            {"edit_id": "last_edit_id", "edited_at": "last_edited_at"}
        )
        lake.upsert(
            LIST_MEMBERS,
            member_updates.withColumn("bucket", bucket),
            MEMBER_KEY,
            deleted=col("op") == REMOVE,
        )

    return start_stream(
        tagged_edits,
        lake,
        _STREAM,
        log_and_apply_edits,
        stream_settings.interval,
        "update",
    )
