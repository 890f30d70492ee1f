"""Document join keys, used to join operator decisions back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, struct, xxhash64


def document_key(*extra_cols: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``text`` and any ``extra_cols``.

    Keys sort by ID with nulls last and are null-safe in joins. Rows with the same ID but different text are distinct
    documents, while identical rows share a key.
    """
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text", *extra_cols).alias("content"),
    )


def join_decisions(
    documents: DataFrame, decisions: DataFrame, how: str, *extra_cols: str
) -> DataFrame:
    """Join ``decisions``, which has one row per ``key``, to the documents.

    Each document is nested in a ``row`` struct to avoid column name collisions with ``decisions``.
    """
    keyed_documents = documents.select(
        document_key(*extra_cols).alias("key"), struct("*").alias("row")
    )
    return keyed_documents.join(decisions, "key", how)
