"""Join a large, potentially skewed table to a lookup table with few rows per key."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tickframe.session import get_shuffle_partitions
from tickframe.workspace import materialize_with_metric

_SALT = "_lookup_salt"
_ROW_OVERHEAD_BYTES = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, broadcasting the lookup if it is small enough and using ``salted_join`` otherwise.

    ``lookup_df`` is materialized eagerly and its measured size is compared with the session's
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    row_bytes = octet_length(to_json(struct(*lookup_df.columns))) + _ROW_OVERHEAD_BYTES
    lookup_df, size_bytes = materialize_with_metric(lookup_df, F.sum(row_bytes))
    if (size_bytes or 0) <= _get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_columns, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting ``df`` by ``salt_columns`` to spread each key across partitions.

    Each ``lookup_df`` row is replicated only to the salt values that occur for its key, so rare keys add no overhead.
    Reads the join key and salt columns of ``df`` twice.
    """
    salted = df.withColumn(
        _SALT, pmod(xxhash64(*salt_columns), get_shuffle_partitions(df.sparkSession))
    )
    replicated_lookup = (
        salted.select(*join_keys, _SALT).distinct().join(lookup_df, list(join_keys))
    )
    return salted.join(replicated_lookup, [*join_keys, _SALT], how).drop(_SALT)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
