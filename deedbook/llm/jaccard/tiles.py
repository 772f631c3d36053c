"""Compare sets in tiles of bounded size: prune with bitmaps, then verify by exact intersection."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, greatest, pmod, xxhash64

from deedbook.llm import arrays
from deedbook.llm.jaccard.cells import CellPartitioning
from deedbook.llm.jaccard.shingles import SimilarityConfig
from deedbook.operators.skew import salted_join
from deedbook.sources.scratch import materialise

# Each cell is hash-partitioned into strips of about this size, and a tile compares two strips.
SETS_PER_STRIP = 128
_SHINGLES_PER_STRIP = 1 << 19
_BITS_PER_SHINGLE = 4


def strip_count(strip_sets: int) -> Column:
    """Return an aggregate expression for the number of `strips` to split a group of sets into."""
    by_sets = count("*") / strip_sets
    by_shingles = F.sum("size") / _SHINGLES_PER_STRIP
    return ceil(greatest(by_sets, by_shingles)).alias("strips")


def assign_strip() -> Column:
    return pmod(xxhash64("set_id"), "strips")


def build_bitmap_signatures(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Build one row of 64-bit words per set, toggling one hashed bit for each shingle.

    Shared shingles cancel out when two signatures are XORed, so each differing bit implies at
    least one shingle in the sets' symmetric difference (Sandes et al. 2020, "Bitmap Filter").
    """
    n_words = -(-_BITS_PER_SHINGLE * int(np.diff(offsets).max()) // 64)
    signatures = np.zeros((len(offsets) - 1, n_words), np.uint64)
    bit_indices = shingles.view(np.uint64) % np.uint64(64 * n_words)
    np.bitwise_xor.at(
        signatures,
        (arrays.parent_indices(offsets), bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63),
    )
    return signatures


def overlap_upper_bounds(
    signatures: np.ndarray, sizes: np.ndarray, row: int, other_rows: np.ndarray
):
    """Return an upper bound on the overlap between the set at `row` and each of `other_rows`."""
    hamming_distances = np.bitwise_count(signatures[other_rows] ^ signatures[row]).sum(
        1, np.int64
    )
    bitmap_bounds = (sizes[row] + sizes[other_rows] - hamming_distances) // 2
    return np.minimum(bitmap_bounds, np.minimum(sizes[row], sizes[other_rows]))


def _count_overlaps(
    offsets: np.ndarray, shingles: np.ndarray, row: int, other_rows: np.ndarray
):
    row_shingles = shingles[offsets[row] : offsets[row + 1]]
    sizes = offsets[other_rows + 1] - offsets[other_rows]
    other_shingles = shingles[arrays.concat_ranges(offsets[other_rows], sizes)]
    is_shared = (
        row_shingles.take(np.searchsorted(row_shingles, other_shingles), mode="clip")
        == other_shingles
    )
    return np.add.reduceat(
        is_shared, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare the left strip with the right strip, or with itself for a diagonal tile.

    Sets are assigned to strips by hash, so either strip may be empty.
    """
    tile, is_diagonal = tile.sort_by("is_right"), tile["is_diagonal"][0].as_py()
    offsets, shingles = arrays.flatten(tile["shingles"])
    sizes = np.diff(offsets)
    signatures = build_bitmap_signatures(offsets, shingles)
    copies = tile["copies"].to_numpy()
    roots = tile["set_id"].to_numpy().copy()
    match_counts = np.zeros(len(tile), np.int64)
    n_left = len(tile) - int(tile["is_right"].to_numpy().sum())
    for row in range(min(n_left, len(tile) - 1)):
        other_rows = np.arange(row + 1 if is_diagonal else n_left, len(tile))
        bounds = overlap_upper_bounds(signatures, sizes, row, other_rows)
        other_rows = other_rows[similarity.links(bounds, sizes[row], sizes[other_rows])]
        if not len(other_rows):
            continue
        overlaps = _count_overlaps(offsets, shingles, row, other_rows)
        matched_rows = other_rows[
            similarity.links(overlaps, sizes[row], sizes[other_rows])
        ]
        match_counts[row] += copies[matched_rows].sum()
        match_counts[matched_rows] += copies[row]
        roots_to_merge = np.append(roots[matched_rows], roots[row])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table(
        {"set_id": tile["set_id"], "root": roots, "links": match_counts}
    ).filter(match_counts > 0)


def _assign_tiles(cells: CellPartitioning, strip_counts: DataFrame) -> DataFrame:
    """Map each strip of each cell to the tiles that it belongs to."""
    other_counts = strip_counts.toDF("other_cell", "other_strips")
    pairs = cells.pairs.join(strip_counts, "cell").join(other_counts, "other_cell")
    tile_expr = "struct(cell, strip, other_cell, other_strip) AS tile"
    sides_expr = "stack(2, cell, strip, false, other_cell, other_strip, true) AS (cell, strip, is_right)"
    return (
        pairs.withColumn("strip", expr("explode(sequence(0, strips - 1))"))
        .repartition("cell", "other_cell", "strip")
        .withColumn("other_strip", expr("explode(sequence(0, other_strips - 1))"))
        .filter("cell < other_cell OR strip <= other_strip")
        .selectExpr(tile_expr, sides_expr)
        .filter("NOT (is_right AND cell = tile.cell AND strip = tile.strip)")
    )


def compare_in_tiles(
    candidates: DataFrame,
    cells: CellPartitioning,
    similarity: SimilarityConfig,
    strip_sets: int,
) -> DataFrame:
    """Return, per tile and matched set, the lowest connected set (`root`) and the `links` count.

    Each set belongs to one strip, so a pair is compared in only one tile. Matching pairs are
    aggregated within their tile and never shuffled.
    """
    strip_counts = materialise(
        cells.members.groupBy("cell").agg(strip_count(strip_sets))
    )
    members = salted_join(cells.members, strip_counts, ["cell"], spread_by="set_id")
    is_diagonal = (
        "tile.cell = tile.other_cell AND tile.strip = tile.other_strip AS is_diagonal"
    )
    return (
        members.select("set_id", "cell", assign_strip().alias("strip"))
        .join(candidates.select("set_id", "copies", "shingles"), "set_id")
        .join(_assign_tiles(cells, strip_counts), ["cell", "strip"])
        .selectExpr("tile", is_diagonal, "is_right", "set_id", "copies", "shingles")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _compare_tile(tile.drop_columns("tile"), similarity),
            "set_id BIGINT, root BIGINT, links BIGINT",
        )
    )
