"""Running aggregates over ordered groups of any size.

A window partitioned by patient sorts all rows of a skewed patient key in one task, and an
unpartitioned window does so for the whole table. `OrderedGroups` range-partitions such groups
into slices, runs the window within each slice, and merges in the aggregate of the preceding
slices. Groups that are not skewed are left whole and cost the same as a plain window.
"""

import operator
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from claimsieve.operators.skew import (
    LOSSLESS_JSON_OPTIONS,
    key_hash,
    sample_split_points,
)

_SLICE_COLUMN = "_slice"


class MergeableAggregate(NamedTuple):
    """An aggregate of `value` whose partial results can be combined with `merge`."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(
    value: Column, add: Callable[[Column, Column], Column] = operator.add
) -> MergeableAggregate:
    """Build a mergeable sum of `value`, which is null if there are no values."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(add(left, right), left, right)
    )


def max_aggregate(value: Column) -> MergeableAggregate:
    """Build a mergeable max, ignoring nulls. A struct led by the sort key gives the last row."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Build a mergeable min, ignoring nulls. A struct led by the sort key gives the first row."""
    return MergeableAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the `by` columns and sorted ascending by `order`, which must have no ties.

    `is_sliced` matches the rows of groups that are split into slices; it is None if none are.
    """

    frame: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    is_sliced: Column | None = None

    @classmethod
    def balanced(cls, df: DataFrame, by: Sequence[str], order: Sequence[str]) -> Self:
        """Order `df`, slicing hot groups. `df` is scanned more than once, so materialize it first."""
        split_points = sample_split_points(df, by, order)
        split_counts = Counter(point.key_hash for point in split_points)
        boundaries = [
            point.position for point in split_points if split_counts[point.key_hash] > 1
        ]
        if not boundaries:
            return cls(df, by, order)
        is_hot = key_hash(by).isin(
            [key for key, count in split_counts.items() if count > 1]
        )
        sort_key = F.when(is_hot, F.struct(key_hash(by).alias("key_hash"), *order))
        return cls(_with_slice(df, sort_key, boundaries), by, order, is_hot)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with the columns added so far, without the internal slice column."""
        return self.frame.drop(_SLICE_COLUMN)

    def earlier(self, **aggregates: MergeableAggregate) -> Self:
        """Add a column for each aggregate, computed over the preceding rows of the group."""
        return self._scan(aggregates, F.asc)

    def later(self, **aggregates: MergeableAggregate) -> Self:
        """Add a column for each aggregate, computed over the following rows of the group."""
        return self._scan(aggregates, F.desc)

    def with_nearest_other(
        self, output_col: str, label_col: str, look_back: bool = True
    ) -> DataFrame:
        """Add `output_col`: the nearest preceding or following row with a different `label_col`.

        The value is a struct of the sort columns and the label, which must have low cardinality
        per group. All rows in a run of one label get the same result, the row adjacent to the run.
        Each slice needs only two rows from other slices, and both come from one summary.
        """
        direction, nearest_agg = (F.asc, F.max) if look_back else (F.desc, F.min)
        current_row = F.struct(*self.order, label_col)

        def add_nearest(
            df: DataFrame,
            by: Sequence[str],
            default_adjacent: Column,
            default_other: Column,
        ) -> DataFrame:
            window = _preceding_window(by, self.order, direction)
            df = df.withColumn(
                "_beside",
                F.coalesce(nearest_agg(current_row).over(window), default_adjacent),
            )
            adjacent_at_change = F.when(
                F.col("_beside")[label_col] != F.col(label_col), F.col("_beside")
            )
            nearest_other = F.coalesce(
                adjacent_at_change,
                nearest_agg(adjacent_at_change).over(window),
                default_other,
            )
            return df.withColumn(output_col, nearest_other).drop("_beside")

        if self.is_sliced is None:
            return add_nearest(self.frame, self.by, F.lit(None), F.lit(None))
        slice_ends = (
            self.frame.filter(self.is_sliced)
            .groupBy(*self.by, _SLICE_COLUMN, label_col)
            .agg(nearest_agg(current_row).alias("_end"))
            .select(*self.by, _SLICE_COLUMN, "_end.*")
        )
        cross_slice_window = Window.partitionBy(*self.by).orderBy(
            direction(_SLICE_COLUMN)
        )
        candidates = F.struct(
            current_row.alias("beside"), F.col(output_col).alias("other")
        )
        carry = nearest_agg(candidates).over(
            cross_slice_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        summaries = add_nearest(slice_ends, self.by, F.lit(None), F.lit(None))
        summaries = summaries.select(
            *self.by, _SLICE_COLUMN, carry.alias("_carried")
        ).distinct()
        df = self._with_carried(summaries)
        carry = F.col("_carried")
        return add_nearest(
            df, [*self.by, _SLICE_COLUMN], carry.beside, carry.other
        ).drop("_carried", _SLICE_COLUMN)

    def _scan(
        self,
        aggregates: dict[str, MergeableAggregate],
        direction: Callable[[str], Column],
    ) -> Self:
        build_window = partial(_preceding_window, direction=direction)
        agg_exprs = {name: agg.aggregate(agg.value) for name, agg in aggregates.items()}
        if self.is_sliced is None:
            group_window = build_window(self.by, self.order)
            results = {
                name: column.over(group_window) for name, column in agg_exprs.items()
            }
            return replace(self, frame=self.frame.withColumns(results))

        # The hash gives this window a partition key even when the whole table is one group.
        cross_slice_window = build_window(["_key_hash", *self.by], [_SLICE_COLUMN])
        prefix_aggs = [
            agg.aggregate(name).over(cross_slice_window).alias(name)
            for name, agg in aggregates.items()
        ]
        summaries = (
            self.frame.filter(self.is_sliced)
            .groupBy(*self.by, _SLICE_COLUMN)
            .agg(
                F.max(key_hash(self.by)).alias("_key_hash"),
                *[column.alias(name) for name, column in agg_exprs.items()],
            )
            .select(*self.by, _SLICE_COLUMN, F.struct(*prefix_aggs).alias("_carried"))
        )
        slice_window = build_window([*self.by, _SLICE_COLUMN], self.order)
        results = {
            name: agg.merge(
                F.col(f"_carried.{name}"), agg_exprs[name].over(slice_window)
            )
            for name, agg in aggregates.items()
        }
        return replace(
            self,
            frame=self._with_carried(summaries).withColumns(results).drop("_carried"),
        )

    def _with_carried(self, summaries: DataFrame) -> DataFrame:
        """Join each row to `_carried`, the state carried into its slice from other slices."""
        slice_key = F.struct(*self.by, _SLICE_COLUMN)
        # Safe to broadcast: one row per slice, and `sample_split_points` caps the slice count.
        carry_lookup = F.broadcast(
            summaries.select(slice_key.alias("_of_slice"), "_carried")
        )
        return self.frame.join(
            carry_lookup, slice_key == F.col("_of_slice"), "left"
        ).drop("_of_slice")


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], **aggregates: MergeableAggregate
) -> DataFrame:
    """Add `place`, a 1-based global row number ascending by `order`, which must have no ties.

    Any `aggregates` are added as well, each computed over the preceding rows.
    """
    sort_keys = {f"_order_{index}": column for index, column in enumerate(order)}
    ordered = OrderedGroups.balanced(df.withColumns(sort_keys), [], list(sort_keys))
    counted = ordered.earlier(place=total(F.lit(1)), **aggregates).rows
    return counted.withColumn("place", F.zeroifnull("place") + 1).drop(*sort_keys)


def _preceding_window(
    by: Sequence[str], order: Sequence[str], direction: Callable[[str], Column]
) -> WindowSpec:
    window = Window.partitionBy(*by).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_slice(
    df: DataFrame, sort_key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add the slice index: the number of ascending JSON `boundaries` at or before `sort_key`.

    This binary search resolves one bit of the index per projection, so that Spark can generate code
    for it. Do not filter on the slice: predicate pushdown would double the expression at each step.
    """
    df = df.withColumns({"_position": sort_key, _SLICE_COLUMN: F.lit(0)})
    array_type = ArrayType(df.schema["_position"].dataType)
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[(1 << bit) - 1 :: 2 << bit])
        midpoint = F.get(
            F.from_json(F.lit(f"[{midpoints}]"), array_type, LOSSLESS_JSON_OPTIONS),
            _SLICE_COLUMN,
        )
        in_upper_half = F.when(F.col("_position") >= midpoint, 1).otherwise(0)
        df = df.withColumn(_SLICE_COLUMN, 2 * F.col(_SLICE_COLUMN) + in_upper_half)
    return df.drop("_position")
