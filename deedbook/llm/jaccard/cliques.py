"""Skip pairwise comparison within large near-duplicate groups where every pair must match.

Take any set C as a centroid, and suppose a set is missing `m` of its shingles and has `e` extra
ones. Two such sets have an intersection of at least |C| - m1 - m2 shingles and a union of at most
|C| + e1 + e2. So all sets with

    100 * (|C| - 2 * m) >= percent * (|C| + 2 * e)

match one another and form a clique. Matches within a clique are counted with a single aggregation,
and tiles compare its members only with sets outside it. The choice of centroid affects only
performance, never the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
)

from deedbook.llm.jaccard.cells import CellPartitioning
from deedbook.llm.jaccard.shingles import SimilarityConfig
from deedbook.llm.jaccard.tiles import strip_count, assign_strip
from deedbook.operators.skew import salted_join
from deedbook.sources.scratch import materialise


def _compute_centroids(sets: DataFrame) -> DataFrame:
    """Return the majority shingles of each pivot's sets, fewer than twice their mean size."""
    set_counts = sets.groupBy("pivot").agg(count("*").alias("voters"))
    return (
        sets.select("pivot", explode("shingles").alias("shingle"))
        .groupBy("pivot", "shingle")
        .count()
        .join(set_counts, "pivot")
        .filter("2 * count > voters")
        .groupBy("pivot")
        .agg(collect_list("shingle").alias("centre"))
    )


def find_cliques(
    candidates: DataFrame,
    cells: CellPartitioning,
    similarity: SimilarityConfig,
    strip_sets: int,
) -> DataFrame | None:
    """Return the `set_id`, `pivot` and `copies` of the sets in each pivot's clique.

    Only pivots whose sets span more than one strip get a clique. Return None if there are none.
    """
    members = cells.members.select("set_id", "size", "cell.pivot")
    hot_pivots = materialise(
        members.groupBy("pivot").agg(strip_count(strip_sets)).filter("strips > 1")
    )
    if hot_pivots.isEmpty():
        return None
    hot_members = materialise(
        salted_join(members, hot_pivots, ["pivot"], spread_by="set_id")
    )
    shingles = candidates.select("set_id", "copies", "shingles")
    centroids = materialise(
        _compute_centroids(
            hot_members.filter(assign_strip() == 0).join(shingles, "set_id")
        )
    )
    sets = hot_members.join(shingles, "set_id")
    overlap = col("shared")
    centroid_size = size("centre").cast("bigint")
    n_missing = centroid_size - overlap
    n_extra = col("size") - overlap
    return materialise(
        salted_join(sets, centroids, ["pivot"], spread_by="set_id", like=hot_members)
        .withColumn("shared", size(array_intersect("shingles", "centre")))
        .filter(
            100 * (centroid_size - 2 * n_missing)
            >= similarity.percent * (centroid_size + 2 * n_extra)
        )
        .select("set_id", "pivot", "copies")
    )


def clique_links(cliques: DataFrame) -> DataFrame:
    """Return the `root` and `links` count of each set matched within a clique, as tiles would."""
    totals = cliques.groupBy("pivot").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("n")
    )
    return (
        salted_join(cliques, materialise(totals), ["pivot"], spread_by="set_id")
        .selectExpr("set_id", "root", "n - copies AS links")
        .filter("links > 0")
    )


def isolate_cliques(cells: CellPartitioning, cliques: DataFrame) -> CellPartitioning:
    """Move clique members into separate cells, and drop the cell pairs within the same clique."""
    clique_flags = cliques.select("set_id", lit(True).alias("in_clique"))
    members = cells.members.join(clique_flags, "set_id", "left").selectExpr(
        "set_id", "size", "struct(cell.*, in_clique IS NOT NULL AS in_clique) AS cell"
    )
    pairs = cells.pairs
    for side in ("cell", "other_cell"):
        subcells = [
            col(side).withField("in_clique", lit(flag)) for flag in (False, True)
        ]
        pairs = pairs.withColumn(side, explode(array(*subcells)))
    same_clique = (
        "cell.in_clique AND other_cell.in_clique AND cell.pivot = other_cell.pivot"
    )
    return CellPartitioning(
        materialise(members),
        pairs.filter(f"cell <= other_cell AND NOT ({same_clique})"),
    )
