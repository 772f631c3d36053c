"""Group near-duplicate documents by exact Jaccard similarity.

1. Deduplicate documents with identical shingle sets, keeping a count of the copies.
2. Prune sets that share too few of their lowest hashes with any other set (most of a corpus).
3. Partition the remaining sets into cells, by size band and shared rare shingles.
4. Compare neighbouring cells in tiles. Bitmap signatures give an upper bound on each overlap, and
   sorted arrays are intersected only where that bound allows a match.
5. Merge the tiles' spanning forests into connected components.

Nothing is sampled or capped, and the only approximation is that shingles are 64-bit hashes. The
cost is linear for exact duplicates, and for near-duplicates close enough to their centroid to be
guaranteed to match (see `cliques`). Each less similar set is compared with its whole group, across
many tiles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, to_json

from deedbook.llm.jaccard import candidates, cliques, tiles
from deedbook.llm.jaccard.cells import partition_into_cells
from deedbook.llm.jaccard.shingles import SimilarityConfig
from deedbook.llm.tables import pack_row, row_key
from deedbook.llm.tasks import runs_in_steps
from deedbook.operators.graph import connected_components
from deedbook.operators.grouping import first_row_per_group
from deedbook.operators.skew import salted_join
from deedbook.sources.scratch import materialise


def _build_spanning_forests(
    sets: DataFrame, similarity: SimilarityConfig, strip_sets: int
) -> DataFrame:
    """Return `set_id` to `root` edges, whose `links` sum to each set's total match count."""
    cells = partition_into_cells(sets, similarity)
    clique_members = cliques.find_cliques(sets, cells, similarity, strip_sets)
    if clique_members is None:
        return tiles.compare_in_tiles(sets, cells, similarity, strip_sets)
    tile_edges = tiles.compare_in_tiles(
        sets, cliques.isolate_cliques(cells, clique_members), similarity, strip_sets
    )
    return tile_edges.unionByName(cliques.clique_links(clique_members))


def _find_set_components(
    sets: DataFrame, similarity: SimilarityConfig, strip_sets: int
) -> DataFrame:
    """Return each matched set's `links` count and the first document of its component."""
    forests = materialise(_build_spanning_forests(sets, similarity, strip_sets))
    components = connected_components(forests, "set_id", "root").toDF(
        "set_id", "component"
    )
    matched_sets = materialise(
        forests.groupBy("set_id")
        .agg(F.sum("links").alias("links"))
        .join(sets.select("set_id", "set_key", "first"), "set_id")
        .join(components, "set_id", "left")
        .withColumn("component", coalesce("component", "set_id"))
    )
    representatives = materialise(
        matched_sets.groupBy("component").agg(F.min("first").alias("leader"))
    )
    labelled_sets = salted_join(
        matched_sets, representatives, ["component"], spread_by="set_id"
    )
    return labelled_sets.select("set_key", "links", "leader")


@runs_in_steps
def _memberships(
    docs: DataFrame, similarity: SimilarityConfig, strip_sets: int
) -> DataFrame:
    summaries = materialise(candidates.summarise_documents(docs, similarity))
    sets = materialise(candidates.deduplicate_sets(summaries))
    candidate_sets = materialise(candidates.filter_candidates(sets, summaries))
    shingled = candidates.with_shingles(candidate_sets, docs, similarity)
    groups = materialise(
        sets.join(
            _find_set_components(shingled, similarity, strip_sets), "set_key", "left"
        )
        .selectExpr(
            "set_key",
            "coalesce(leader, first) AS leader",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    members = summaries.select("doc_id", "row_key", "set_key", "size")
    return salted_join(
        members, groups, ["set_key"], "left", spread_by="row_key"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "row_key",
        "coalesce(leader.row_key <> row_key, false) AS is_duplicate",
    )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    strip_sets: int = tiles.SETS_PER_STRIP,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    `component_id` is the lowest `doc_id` in the row's connected component, and is null only if all
    of them are null. `n_links` counts the other rows that match directly, including duplicate rows.
    A null text or one without words matches nothing. `strip_sets` controls the tile size and does
    not affect the result.
    """
    return _memberships(docs, similarity, strip_sets).drop("row_key", "is_duplicate")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each connected component.

    Texts without words are not treated as duplicates of one another. Rows with the same `doc_id`
    and `text` are deduplicated, with the other columns as the tie-breaker.
    """
    duplicates = _memberships(docs, similarity, tiles.SETS_PER_STRIP).filter(
        "is_duplicate"
    )
    tie_breaker = to_json(col("row").dropFields("text"))
    unique_rows = first_row_per_group(
        docs.select(pack_row(), row_key().alias("row_key")), ["row_key"], tie_breaker
    )
    return unique_rows.join(
        duplicates.select("row_key"), "row_key", "left_anti"
    ).select("row.*")
