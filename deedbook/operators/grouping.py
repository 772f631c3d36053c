"""Skew-tolerant per-group aggregations that avoid holding an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    named_struct,
    sort_array,
    when,
)

from deedbook.operators.ordering import OrderedGroups, group_and_sort
from deedbook.operators.skew import find_hot_keys
from deedbook.sources.scratch import materialise


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `rank_col`.

    Spark applies the limit in every map task (a partial WindowGroupLimit), so a hot key shuffles
    at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the last row of each group by `order`; nulls sort first."""
    return top_n_per_group(
        df, keys, [desc(column) for column in order], 1, "_rank"
    ).drop("_rank")


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row of each group by `order`."""
    return top_n_per_group(
        df, keys, [asc(column) for column in order], 1, "_rank"
    ).drop("_rank")


def median_by(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *agg_exprs: Column,
) -> DataFrame:
    """Compute the exact median of a non-null column per group, along with `agg_exprs`.

    The median is located by sort position, which can spill to disk and be split across tasks,
    whereas the built-in median keeps all of a group's distinct values in memory. Ties cannot be
    split, so skewed input is pre-aggregated into value counts. `agg_exprs` must therefore treat
    each row as `copies` occurrences of its value.
    """
    if find_hot_keys(df, keys):
        value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
        groups = group_and_sort(materialise(value_counts), keys, [value_col])
    else:
        groups = OrderedGroups(
            keys, [value_col], df.selectExpr(*keys, value_col, "1L AS copies")
        )
    return weighted_median(groups, output_col, *agg_exprs)


def weighted_median(
    groups: OrderedGroups, output_col: str, *agg_exprs: Column
) -> DataFrame:
    """Like `median_by`, for groups already ordered by value and weighted by `copies`."""
    weight = col("copies")
    cumulative_df = (
        groups.running_total("_through", weight).total("_size", weight).rows()
    )
    is_median_row = "2 * _through >= _size AND 2 * (_through - copies) <= _size"
    median = expr(
        f"avg({groups.order[0]}) FILTER (WHERE {is_median_row}) AS {output_col}"
    )
    return cumulative_df.groupBy(*groups.keys).agg(*agg_exprs, median)


def collect_ordered_list(item: Column | str, order: Column | str) -> Column:
    """Aggregate items into an array sorted by `order`, skipping rows where `order` is null.

    The whole array is built in one task. Paginate large groups with `with_page_number` first.
    """
    entry = named_struct(lit("position"), order, lit("item"), item)
    return sort_array(collect_list(when(isnotnull(order), entry))).getField("item")


def with_page_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    page_size: int,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based `page` column that splits each ordered group into pages of `page_size` rows."""
    numbered_df = (
        group_and_sort(df, keys, order, like).running_total("page", lit(1)).rows()
    )
    return numbered_df.withColumn("page", expr(f"(page - 1) DIV {page_size:d} + 1"))
