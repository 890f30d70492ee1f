"""Row numbering, top-k and latest-row operators that avoid shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, max_by, row_number, struct

from tickframe.operators.series import Series


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    per: Sequence[str] = (),
    name: str = "position",
    data_type: str = "int",
) -> DataFrame:
    """Add a 1-based row number within each group.

    ``order_by`` lists ascending sort keys that must uniquely order each group. Negate a number to sort descending.
    """
    sort_columns = {
        f"_by_{index}": col(key) if isinstance(key, str) else key
        for index, key in enumerate(order_by)
    }
    series = Series.of_stored(
        df.withColumns({**sort_columns, "_all": lit(0)}),
        per or ["_all"],
        list(sort_columns),
    )
    return (
        series.numbered(name).to_frame().select(*df.columns, col(name).cast(data_type))
    )


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``position``. Each task shuffles only its local top ``k``."""
    candidates = df if per else df.orderBy(*order_by).limit(k)
    position = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return candidates.withColumn("position", position).where(col("position") <= k)


def latest_per_group(
    df: DataFrame,
    per: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` from each group's last row by ``order_by``. Nulls are not filled from earlier rows."""
    last_row = max_by(struct(*columns), struct(*order_by))
    return df.groupBy(*per).agg(last_row.alias("_newest")).select(*per, "_newest.*")
