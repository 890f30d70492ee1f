"""Skew-tolerant window calculations over ordered groups of any size.

A standard window sorts each group in one task, causing a straggler when one symbol holds a third of a table.
``Series`` splits such groups into segments that exchange only what the calculation needs: a few boundary rows
or one running aggregate. All other groups use a standard window, and the results are the same either way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from tickframe.operators.segments import (
    LAST_SEGMENT,
    SEGMENT,
    split_large_groups,
    get_max_group_rows,
)
from tickframe.workspace import materialize, materialize_with_metric

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

_IS_OVERLAP = "_borrowed"
_CARRY = "_carried"


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys`` and ordered within each group by ``order``, ascending with nulls first.

    ``whole`` holds the unsplit groups that fit in one task. ``cut`` holds the segmented groups, if any.
    """

    whole: DataFrame
    cut: DataFrame | None
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Series:
        """Build a series, splitting large groups into segments. ``order_by`` must uniquely order each group.

        Checking group sizes scans ``df``, so pass a materialized table or a cheap transformation of one. After that,
        any chain of calculations scans it only once for the segmented groups and once for the unsplit ones.
        """
        return cls(
            *split_large_groups(df, keys, order_by), tuple(keys), tuple(order_by)
        )

    @classmethod
    def of_stored(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Series:
        """Like ``of``, but materialize an expensive input first and skip skew detection if it fits in one task."""
        materialized, total_rows = materialize_with_metric(df, count("*"))
        fits_in_one_task = total_rows <= get_max_group_rows(df.sparkSession, total_rows)
        return (cls.of_bounded_groups if fits_in_one_task else cls.of)(
            materialized, keys, order_by
        )

    @classmethod
    def of_bounded_groups(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Series:
        """Build a series without skew detection. The caller must ensure that group sizes are bounded."""
        return cls(df, None, tuple(keys), tuple(order_by))

    def to_frame(self) -> DataFrame:
        return (
            self.whole
            if self.cut is None
            else self.whole.unionByName(self.cut.drop(SEGMENT, LAST_SEGMENT))
        )

    def where(self, condition: Column | str) -> Series:
        """Filter rows. Subsequent calculations treat the remaining rows as adjacent."""
        return self._with(self.whole.where(condition), lambda df: df.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        """Add columns that depend only on the current row."""
        return self._with(
            self.whole.withColumns(dict(columns)),
            lambda df: df.withColumns(dict(columns)),
        )

    def rolling(
        self, *builders: WindowColumns, before: int = 0, after: int = 0
    ) -> Series:
        """Add window columns, which may read at most ``before`` preceding rows and ``after`` following rows."""

        def build_columns(partition_by: Sequence[str]) -> dict[str, Column]:
            return {
                name: column
                for build in builders
                for name, column in build(self._window(partition_by)).items()
            }

        def apply_to_segments(segmented: DataFrame) -> DataFrame:
            padded = segmented.withColumn(_IS_OVERLAP, lit(False))
            if before:
                padded = padded.unionByName(self._lend(before, to_later=True))
            if after:
                padded = padded.unionByName(self._lend(after, to_later=False))
            return (
                padded.withColumns(build_columns(self._segment()))
                .where(~col(_IS_OVERLAP))
                .drop(_IS_OVERLAP)
            )

        return self._with(
            self.whole.withColumns(build_columns(self.keys)), apply_to_segments
        )

    def numbered(self, name: str) -> Series:
        """Add a 1-based row number within each group, as a long."""
        return self._running(
            name,
            lambda window: row_number().over(window).cast("long"),
            count("*"),
            F.sum,
            _add_carry,
        )

    def running_total(self, name: str, value: Column) -> Series:
        """Add the cumulative sum of ``value`` through the current row. ``value`` must not be null."""
        return self._running(name, F.sum(value).over, F.sum(value), F.sum, _add_carry)

    def carry_forward(self, name: str, value: Column) -> Series:
        """Add a forward-filled column holding the last non-null ``value`` at or before the current row."""
        return self._running(
            name,
            within=last(value, ignorenulls=True).over,
            per_segment=max_by(value, when(value.isNotNull(), struct(*self.order))),
            across_segments=lambda column: last(column, ignorenulls=True),
            combine=coalesce,
        )

    def _with(
        self, unsplit: DataFrame, transform_segments: Callable[[DataFrame], DataFrame]
    ) -> Series:
        return replace(
            self,
            whole=unsplit,
            cut=None if self.cut is None else transform_segments(self.cut),
        )

    def _window(self, partition_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*partition_by).orderBy(*self.order)

    def _so_far(self, partition_by: Sequence[str]) -> WindowSpec:
        return self._window(partition_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def _segment(self) -> tuple[str, ...]:
        return (*self.keys, SEGMENT)

    def _lend(self, num_rows: int, to_later: bool) -> DataFrame:
        """Copy the ``num_rows`` rows just before (or after) each segment into that segment as overlap rows.

        A segment may have fewer than ``num_rows`` rows, so one row can be copied to several segments. The copies
        are materialized to keep the query plan from doubling with each chained calculation.
        """
        forward_sort, reverse_sort = (asc, desc) if to_later else (desc, asc)
        step, end_segment = (1, col(LAST_SEGMENT)) if to_later else (-1, lit(0))
        boundary_window = Window.partitionBy(*self._segment()).orderBy(
            *map(reverse_sort, self.order)
        )
        group_window = Window.partitionBy(*self.keys).orderBy(
            *map(forward_sort, self.order)
        )
        return materialize(
            self.cut.withColumn("_depth", row_number().over(boundary_window))
            .where(col("_depth") <= num_rows)
            .withColumn(
                "_reach",
                coalesce(lead(SEGMENT, num_rows).over(group_window), end_segment),
            )
            .where(col("_reach") != col(SEGMENT))
            .withColumn(SEGMENT, explode(sequence(col(SEGMENT) + step, "_reach")))
            .drop("_depth", "_reach")
            .withColumn(_IS_OVERLAP, lit(True))
        )

    def _running(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        per_segment: Column,
        across_segments: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Series:
        """Combine the running aggregate ``within`` each segment with the aggregate of all preceding segments."""

        def apply_to_segments(segmented: DataFrame) -> DataFrame:
            preceding = (
                Window.partitionBy(*self.keys)
                .orderBy(SEGMENT)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            partial_aggregates = segmented.groupBy(*self._segment()).agg(
                per_segment.alias(_CARRY)
            )
            carried = materialize(
                partial_aggregates.withColumn(
                    _CARRY, across_segments(_CARRY).over(preceding)
                )
            )
            return (
                segmented.withColumn(name, within(self._so_far(self._segment())))
                .join(broadcast(carried), list(self._segment()), "left")
                .withColumn(name, combine(col(name), col(_CARRY)))
                .drop(_CARRY)
            )

        return self._with(
            self.whole.withColumn(name, within(self._so_far(self.keys))),
            apply_to_segments,
        )


def _add_carry(within: Column, carried: Column) -> Column:
    return within + coalesce(carried, lit(0))
