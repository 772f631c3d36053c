"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct

from deedbook.operators.skew import salted_join
from deedbook.sources.scratch import materialise


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    These link each node's larger neighbours, then its smaller ones, to its minimum neighbour.
    """
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    large_star = materialise(
        salted_join(
            edges, min_neighbours, ["low"], "left", spread_by="high"
        ).selectExpr("high", "coalesce(lowest, low) AS low")
    )
    return (
        salted_join(large_star, _min_neighbours(large_star), ["high"], spread_by="low")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only incoming edges or a single edge, outgoing."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS is_tangled")
    )
    return nodes.filter("is_tangled").isEmpty()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each `node` to its `component`, the minimum connected node. Root nodes are omitted.

    Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The edge count never increases.
    """
    edges = materialise(
        input_edges.select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .filter("high <> low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialise(_contract_edges(edges))
    return edges.selectExpr("high AS node", "low AS component")


def resolve_chain_ends(
    edges: DataFrame, node_col: str, successor_col: str
) -> DataFrame:
    """Add each node's terminal successor as `chain_end` and the path length as `steps`.

    Expects one row per node. Both columns are null if the chain leads into a cycle. Uses pointer
    jumping, which doubles the distance covered in each iteration. Once an iteration resolves no
    further chains, only cycles remain.
    """
    initial_state = {
        "chain_end": col(successor_col),
        "steps": lit(1).cast("bigint"),
        "ended": lit(False),
    }
    paths = materialise(edges.withColumns(initial_state))
    previous_count = None
    unresolved_count = paths.count()
    while unresolved_count not in (0, previous_count):
        next_hops = paths.select(
            col(node_col).alias("chain_end"), struct(*initial_state).alias("onward")
        )
        joined_df = salted_join(
            paths, next_hops, ["chain_end"], "left", spread_by=node_col
        )
        paths = materialise(
            joined_df.selectExpr(
                *edges.columns,
                "coalesce(onward.chain_end, chain_end) AS chain_end",
                "steps + coalesce(onward.steps, 0) AS steps",
                "coalesce(onward.ended, true) AS ended",
            )
        )
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT ended").count()
    return paths.selectExpr(
        *edges.columns,
        "IF(ended, chain_end, NULL) AS chain_end",
        "IF(ended, steps, NULL) AS steps",
    )
