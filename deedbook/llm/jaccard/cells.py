"""Partition candidate sets into cells, and find the cell pairs that can contain matches.

Matching sets share one of their rarest shingles (prefix filter), and their sizes fall in the same
or adjacent bands (length filter). Cell assignment affects only performance, never the result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
)

from deedbook.llm.jaccard.shingles import SimilarityConfig
from deedbook.operators.skew import salted_join
from deedbook.sources.scratch import materialise


@dataclass(frozen=True)
class CellPartitioning:
    """The `size` and `cell` of each `set_id`, and the (`cell`, `other_cell`) pairs to compare."""

    members: DataFrame
    pairs: DataFrame


def _build_prefixes(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's rarest shingles, except those unique to it. Common passages sort last."""
    exploded = candidates.select("set_id", "size", explode("shingles").alias("shingle"))
    shared_counts = materialise(exploded.groupBy("shingle").count().filter("count > 1"))
    size = col("size")
    shared_prefix_length = greatest(
        similarity.prefix_length(size) - (size - F.size("shared")), lit(0)
    )
    prefix = F.slice("shared.shingle", 1, shared_prefix_length.cast("int"))
    return (
        salted_join(exploded, shared_counts, ["shingle"], spread_by="set_id")
        .groupBy("set_id", "size")
        .agg(sort_array(collect_list(struct("count", "shingle"))).alias("shared"))
        .select("set_id", "size", explode(prefix).alias("shingle"))
    )


def _assign_initial_cells(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Key each set by size band and pivot: the lowest set_id with its commonest prefix shingle."""
    shingle_stats = prefixes.groupBy("shingle").agg(
        count("*").alias("n"), F.min("set_id").alias("low")
    )
    cell = struct("pivot", similarity.band(col("size")).alias("band"))
    return (
        salted_join(
            prefixes,
            materialise(shingle_stats.filter("n > 1")),
            ["shingle"],
            spread_by="set_id",
        )
        .groupBy("set_id", "size")
        .agg(
            expr("min_by(low, (-n, low)) AS pivot"),
            collect_list("shingle").alias("prefix"),
        )
        .select("set_id", "size", cell.alias("cell"), "prefix")
    )


def _find_neighbour_cells(cells: DataFrame) -> DataFrame:
    """Return the cell pairs that share a prefix shingle, in both orders and including self-pairs.

    A frequent shingle occurs in few cells, because each set that contains it takes its pivot from
    either that shingle or an even more frequent one.
    """
    cell_shingles = materialise(
        cells.select("cell", explode("prefix").alias("shingle")).distinct()
    )
    return (
        cell_shingles.join(
            cell_shingles.withColumnRenamed("cell", "other_cell"), "shingle"
        )
        .filter("abs(cell.band - other_cell.band) <= 1")
        .select("cell", "other_cell")
        .distinct()
    )


def partition_into_cells(
    candidates: DataFrame, similarity: SimilarityConfig
) -> CellPartitioning:
    """Assign each set that shares a prefix shingle to one cell, co-locating near-duplicates.

    A large cell has many tiny neighbours and would be shuffled once for each of them. To avoid
    this, every cell takes the pivot of its largest neighbour. The merge runs only once, so it does
    not chain transitively.
    """
    cells = materialise(
        _assign_initial_cells(
            materialise(_build_prefixes(candidates, similarity)), similarity
        )
    )
    neighbours = materialise(_find_neighbour_cells(cells))
    cell_sizes = cells.groupBy(col("cell").alias("other_cell")).count()
    cell_mapping = materialise(
        neighbours.join(cell_sizes, "other_cell")
        .groupBy("cell")
        .agg(expr("max_by(other_cell.pivot, (count, other_cell)) AS pivot"))
        .selectExpr("cell", "struct(pivot, cell.band) AS merged")
    )
    members = salted_join(
        cells.drop("prefix"), cell_mapping, ["cell"], spread_by="set_id"
    )
    pairs = (
        neighbours.join(cell_mapping, "cell")
        .join(cell_mapping.toDF("other_cell", "other_merged"), "other_cell")
        .filter("merged <= other_merged")
        .selectExpr("merged AS cell", "other_merged AS other_cell")
        .distinct()
    )
    return CellPartitioning(
        materialise(members.selectExpr("set_id", "size", "merged AS cell")), pairs
    )
