"""As-of join: look up the latest known state of a key at a given time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tickframe.operators.series import Series


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """Join each left row to the latest right row with the same ``key`` at or before its time, or nulls if none.

    Each ordering starts with that side's time column, followed by tiebreakers. A right row with a null time is
    treated as valid from the start. The two sides are unioned into one series instead of joined, so the cost is
    linear regardless of how many rows share a key.
    """
    combined = _pack_rows(right, key, right_order, "_state").unionByName(
        _pack_rows(left, key, left_order, "_probe"), allowMissingColumns=True
    )
    # Nulls sort first, so right rows (null _probe) precede left rows with the same timestamp.
    forward_filled = Series.of(
        combined, [key], ["_time", "_probe", "_state"]
    ).carry_forward("_answer", col("_state"))
    return (
        forward_filled.to_frame()
        .where(col("_probe").isNotNull())
        .select(key, "_probe.*", "_answer.*")
    )


def _pack_rows(
    df: DataFrame, key: str, order_cols: Sequence[str], struct_name: str
) -> DataFrame:
    """Select the key, the time and a struct of all non-key columns that sorts by ``order_cols``."""
    row_struct = struct(*order_cols, *df.drop(key, *order_cols).columns)
    return df.select(
        key, col(order_cols[0]).alias("_time"), row_struct.alias(struct_name)
    )
