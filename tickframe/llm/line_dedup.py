"""Exact and near-duplicate line removal across a corpus, e.g. for boilerplate notices that differ only by date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickframe.llm.documents import document_key
from tickframe.llm.minhash import Similarity, find_similar_components
from tickframe.workspace import materialize_with_cleanup, materialize


def group_similar_lines(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each distinct non-blank ``line`` with its count (``copies``), ``first`` occurrence and ``group``.

    An occurrence is a document ``key`` and a zero-based ``line_no``. Lines connected by ``similarity`` share a group.
    """
    occurrences = documents.select(
        document_key().alias("key"), _split_lines().alias("lines")
    )
    occurrences = occurrences.select(
        "key", posexplode_outer("lines").alias("line_no", "line")
    ).where(~_is_blank(col("line")))
    first_occurrence = F.min(struct("key", "line_no"))
    distinct_lines = occurrences.groupBy("line").agg(
        count("*").alias("copies"), first_occurrence.alias("first")
    )
    # Materialize the generated IDs with their lines so that a task retry cannot reassign them.
    lines = materialize(
        distinct_lines.withColumn("node", monotonically_increasing_id())
    )
    components = find_similar_components(
        lines.selectExpr("node AS member", "line AS text"), similarity
    )
    grouped = lines.join(components, "node", "left")
    return grouped.select(
        "line", "copies", "first", coalesce("component", "node").alias("group")
    )


def deduplicate_lines(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original line count ``n_lines`` and ``n_removed``.

    Only the first line of each group from ``group_similar_lines`` is retained, ordered by ``doc_id`` (nulls last) and
    then line number. Blank lines are always retained. Null text stays null and has zero lines; empty text has one.
    Texts and lines are never truncated. Identical rows are treated as one document and get the same result. Empty
    input returns no rows, and extra columns are ignored.
    """
    retained_lines = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _get_retained_line_numbers(group_similar_lines(documents, similarity)),
    )
    joined = documents.select(document_key().alias("key"), "text").join(
        retained_lines, "key", "left"
    )
    with_lines = joined.select("key.doc_id", "kept", _split_lines().alias("lines"))
    blank_line_numbers = array_compact(
        transform("lines", lambda line, line_no: when(_is_blank(line), line_no))
    )
    with_retained = with_lines.withColumn(
        "kept", sort_array(concat(blank_line_numbers, coalesce("kept", array())))
    )
    return with_retained.select(
        "doc_id",
        array_join(
            transform("kept", lambda line_no: col("lines")[line_no]), "\n"
        ).alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size("lines") - array_size("kept"), lit(0))
        .cast("long")
        .alias("n_removed"),
    )


def _get_retained_line_numbers(groups: DataFrame) -> DataFrame:
    first_occurrences = (
        groups.groupBy("group").agg(F.min("first").alias("first")).select("first.*")
    )
    return first_occurrences.groupBy("key").agg(collect_list("line_no").alias("kept"))


def _split_lines() -> Column:
    return split("text", "\n")


def _is_blank(line: Column) -> Column:
    return btrim(line, lit(" \t\r\v\f")) == ""
