"""Skew-tolerant window functions for groups of any size.

A standard window processes each group in a single task. Here, a hot key's rows are
range-partitioned into slices at sampled boundaries. The window is evaluated per slice and then
adjusted using one summary row from each of the other slices, which exactly reproduces the standard
window's result. The rows are shuffled once in either case.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    isnotnull,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from deedbook.operators.skew import HotKeys, find_hot_keys
from deedbook.sources.scratch import materialise

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def group_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
) -> "OrderedGroups":
    """Group `df` by `keys`, with each group sorted by `order` ascending.

    If `df` is expensive to recompute, pass a cheap table with the same hot keys as `like`.
    """
    hot_keys = find_hot_keys(df if like is None else like, keys)
    if hot_keys is None:
        return OrderedGroups(keys, order, df)
    if like is not None:
        return group_and_sort(materialise(df), keys, order)
    bucket_id = when(hot_keys.holds_row, _range_bucket_id(df, hot_keys, order))
    return OrderedGroups(keys, order, df.withColumn("_slice", bucket_id), hot_keys)


def _range_bucket_id(df: DataFrame, hot_keys: HotKeys, order: Sequence[str]) -> Column:
    """Return the number of range boundaries that sort at or before the row.

    Boundaries are sampled once and embedded as a literal, so a row is assigned to the same slice
    when recomputed. There are only a few boundaries per task, regardless of the row count.
    """
    sort_key = struct(hot_keys.key_hash.alias("_key_hash"), *order)
    sample_df = (
        df.filter(hot_keys.holds_row)
        .select(sort_key.alias("position"))
        .sample(min(1.0, 1 / hot_keys.rows_per_piece), seed=0)
        .orderBy("position")
        .limit(2 * hot_keys.all_pieces)
    )
    json_bounds = [
        bound for (bound,) in sample_df.selectExpr("to_json(position)").collect()
    ]
    bounds = from_json(
        lit(f"[{','.join(json_bounds)}]"), ArrayType(sample_df.schema[0].dataType)
    )
    steps = lit([1 << power for power in range(len(json_bounds).bit_length(), -1, -1)])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(bounds, index + step - 1) <= target, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    # Wrap the sort key in a one-element array so it is evaluated once, not at every search step.
    return transform(array(sort_key), binary_search)[0]


def _add(own: Column, others: Column) -> Column:
    return own + coalesce(others, lit(0))


def _sum_preceding(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(_FIRST, -1))


def _sum_over_partition(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(_FIRST, _LAST))


def _min_over_partition(value: Column, window: WindowSpec) -> Column:
    return F.min(value).over(window.rowsBetween(_FIRST, _LAST))


def _last_non_null_preceding(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(window.rowsBetween(_FIRST, -1))


@dataclass(frozen=True)
class OrderedGroups:
    """Builder that adds window columns to sorted groups. Call `rows` to get the DataFrame."""

    keys: Sequence[str]
    order: Sequence[str]
    frame: DataFrame
    hot: HotKeys | None = None

    def rows(self) -> DataFrame:
        return self.frame.drop("_slice") if self.hot else self.frame

    def rank(self, name: str) -> "OrderedGroups":
        """Add the rank: 1 plus the number of rows in the group that sort strictly earlier."""
        return self._with(
            name,
            lambda window: F.rank().over(window).cast("bigint"),
            count("*"),
            _sum_preceding,
            _add,
        )

    def running_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum of a non-null value, including the current row."""
        return self._with(
            name,
            lambda window: F.sum(value).over(window.rowsBetween(_FIRST, 0)),
            F.sum(value),
            _sum_preceding,
            _add,
        )

    def total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of a non-null value over the whole group."""
        return self._with(
            name,
            lambda window: _sum_over_partition(value, window),
            F.sum(value),
            _sum_over_partition,
            lambda own, group_total: coalesce(group_total, own),
        )

    def size(self, name: str) -> "OrderedGroups":
        """Add the group's row count."""
        return self.total(name, lit(1))

    def lowest(self, name: str, value: Column) -> "OrderedGroups":
        """Add the minimum value over the whole group."""
        return self._with(
            name,
            lambda window: _min_over_partition(value, window),
            F.min(value),
            _min_over_partition,
            least,
        )

    def previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null value before the current row (lag, ignoring nulls)."""
        return self._with(
            name,
            lambda window: _last_non_null_preceding(value, window),
            max_by(value, when(value.isNotNull(), struct(*self.order))),
            _last_non_null_preceding,
            coalesce,
        )

    def following(self, name: str, value: Column) -> "OrderedGroups":
        """Add the next row's value (lead), or null in the last row. `value` must be non-null."""
        return self._with(
            name,
            lambda window: lead(value).over(window),
            min_by(value, struct(*self.order)),
            lambda summary, slices: lead(summary).over(slices),
            coalesce,
        )

    def _with(
        self,
        name: str,
        window_fn: Callable[[WindowSpec], Column],
        summary: Column,
        cross_slice_fn: Callable[[Column, WindowSpec], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Add a column by evaluating `window_fn` over each group, or each slice of a hot group.

        For hot groups, `cross_slice_fn` is evaluated over the per-slice `summary` aggregates, and
        `combine_fn` merges its result with the slice-local value.
        """
        partition_cols = [*self.keys, "_slice"] if self.hot else self.keys
        windowed_df = self.frame.withColumn(
            name, window_fn(Window.partitionBy(*partition_cols).orderBy(*self.order))
        )
        if not self.hot:
            return replace(self, frame=windowed_df)

        slice_id = when(isnotnull("_slice"), struct(*partition_cols))
        slices = Window.partitionBy(*self.keys).orderBy("_slice")
        # One row per slice: at most the number of range boundaries plus the number of hot keys.
        adjustments_df = (
            self.frame.filter(self.hot.holds_row)
            .groupBy(*partition_cols)
            .agg(summary.alias("_summary"))
            .select(
                slice_id.alias("_of"),
                cross_slice_fn(col("_summary"), slices).alias("_carried"),
            )
        )
        adjusted_df = (
            windowed_df.join(broadcast(adjustments_df), slice_id == col("_of"), "left")
            .withColumn(name, combine_fn(col(name), col("_carried")))
            .drop("_of", "_carried")
        )
        return replace(self, frame=adjusted_df)
