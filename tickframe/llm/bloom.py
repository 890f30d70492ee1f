"""Join prefiltering with a blocked Bloom filter (Putze, Sanders and Singler, 2007), using only DataFrame operations.

The filter is a table with one row per 512-bit block. A key sets one bit in each of its block's eight words, so a
probe reads one row. At two bytes per key, the filter can be broadcast even when the lookup table is far too large.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from tickframe.operators.lookup import lookup_join
from tickframe.workspace import materialize

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def apply_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    bits_per_key: float = 16,
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` may be in ``lookup_df``.

    There are no false negatives, and the false positive rate is about 0.1% at 16 bits per key.
    """
    num_blocks = max(math.ceil(lookup_df.count() * bits_per_key / _BLOCK_BITS), 1)
    hash_cols = {
        "_block": pmod(xxhash64(key), num_blocks),
        "_picks": xxhash64(lit("bits"), key),
    }
    word_aggs = [
        bit_or(_bit_mask(index)).alias(word) for index, word in enumerate(_WORD_COLUMNS)
    ]
    bloom_df = lookup_df.withColumns(hash_cols).groupBy("_block").agg(*word_aggs)
    bit_checks = [
        col(word).bitwiseAND(_bit_mask(index)) != 0
        for index, word in enumerate(_WORD_COLUMNS)
    ]
    joined_df = lookup_join(df.withColumns(hash_cols), bloom_df, ["_block"], salt_cols)
    return joined_df.where(reduce(and_, bit_checks)).select(*df.columns)


def bloom_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    bits_per_key: float = 16,
) -> DataFrame:
    """Run an exact inner join on ``key`` after ``apply_bloom_filter``. Skewed keys are salted using ``salt_cols``."""
    lookup_df = materialize(lookup_df)
    return lookup_join(
        materialize(apply_bloom_filter(df, lookup_df, key, salt_cols, bits_per_key)),
        lookup_df,
        [key],
        salt_cols,
    )


def _bit_mask(word_index: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright(_picks, {6 * word_index}) & 63))")
