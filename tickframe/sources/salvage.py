"""Read Parquet datasets that may contain corrupt files."""

import re
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickframe.sources.schemas import create_empty_df


@dataclass(frozen=True)
class SalvageResult:
    """The ``rows`` recovered from the ``readable`` files, and the ``errors`` for unreadable files keyed by URI."""

    rows: DataFrame
    readable: list[str]
    errors: dict[str, str]


def salvage_parquet(spark: SparkSession, path: str, ddl: str) -> SalvageResult:
    """Read all fully readable files under ``path``. Partially readable files contribute no rows.

    A scan with ``ignoreCorruptFiles`` compares each file's decoded row count with its footer row count. Only files
    with missing rows or no rows are then read individually to capture the error.
    """
    lenient_df = (
        spark.read.schema(ddl)
        .options(ignoreCorruptFiles=True, recursiveFileLookup=True)
        .parquet(path)
    )
    by_file = lenient_df.groupBy(col("_metadata.file_path").alias("file"))
    decoded_counts = by_file.agg(
        count("*").alias("decoded"),
        F.max(F.hash(*lenient_df.columns)).alias("all_columns_read"),
    )
    valid_files = (
        decoded_counts.join(by_file.count(), "file").where("decoded = count").collect()
    )
    valid_paths = {urlsplit(row.file).path for row in valid_files}
    uris = sorted(lenient_df.inputFiles())
    errors = {
        uri: error
        for uri in uris
        if urlsplit(uri).path not in valid_paths
        and (error := _get_read_error(spark, uri, ddl))
    }
    readable_uris = [uri for uri in uris if uri not in errors]
    return SalvageResult(
        (
            _read_parquet_strict(spark, readable_uris, ddl)
            if readable_uris
            else create_empty_df(spark, ddl)
        ),
        readable_uris,
        errors,
    )


def _read_parquet_strict(spark: SparkSession, uris: list[str], ddl: str) -> DataFrame:
    escaped_paths = [re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return (
        spark.read.schema(ddl)
        .option("ignoreCorruptFiles", False)
        .parquet(*escaped_paths)
    )


def _get_read_error(spark: SparkSession, uri: str, ddl: str) -> str | None:
    """Return the file's read error message, or ``None`` if it is readable. Other job failures are re-raised."""
    try:
        _read_parquet_strict(spark, [uri], ddl).write.format("noop").mode(
            "overwrite"
        ).save()
    except (Py4JJavaError, PySparkException) as exc:
        if "FAILED_READ_FILE" not in str(exc):
            raise
        return str(exc).rpartition("Caused by: ")[2].splitlines()[0]
    return None
