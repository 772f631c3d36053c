"""Least-squares regression with additive fixed effects for several categorical factors.

The input has one row (cell) per combination of factor levels, with the `weight` (count) and `mean`
of its observations. It is scanned several times, so it should be materialised.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    lit,
    struct,
    transform,
)

from deedbook.operators.skew import salted_join
from deedbook.sources.scratch import materialise

MAX_DIRECT_LEVELS = 500


def fit_additive_effects(
    cells: DataFrame,
    large_factor: str,
    small_factors: Sequence[str],
    max_direct_levels: int = MAX_DIRECT_LEVELS,
) -> DataFrame:
    """Add `fitted`, the sum of each cell's least-squares effects.

    `large_factor` may have any cardinality. A direct solver is used if `small_factors` have at
    most `max_direct_levels` levels in total, and a distributed iterative solver otherwise.
    """
    levels = (
        _explode_by_level(cells, small_factors)
        .distinct()
        .limit(max_direct_levels + 1)
        .collect()
    )
    if not levels:
        return cells.withColumn("fitted", col("mean"))
    if len(levels) > max_direct_levels:
        return _fit_by_conjugate_gradients(cells, [large_factor, *small_factors])
    return _fit_by_direct_solve(
        cells, large_factor, small_factors, sorted(level for (level,) in levels)
    )


def _level_names(factors: Sequence[str]) -> str:
    name_exprs = ", ".join(f"concat('{factor}=', {factor})" for factor in factors)
    return f"array({name_exprs})"


def _explode_by_level(
    cells: DataFrame, factors: Sequence[str], *columns: str
) -> DataFrame:
    """Explode each cell into one row per factor, labelled with its `level` of that factor."""
    return cells.selectExpr(f"explode({_level_names(factors)}) AS level", *columns)


def _fit_by_direct_solve(
    cells: DataFrame, large_factor: str, small_factors: Sequence[str], levels: list[str]
) -> DataFrame:
    """Absorb the large factor by demeaning, then solve for the few remaining effects."""
    level_indices = transform(
        F.expr(_level_names(small_factors)),
        lambda name: array_position(lit(levels), name) - 1,
    )
    indexed_df = cells.withColumn("positions", level_indices.cast("array<int>"))
    effects = lit(
        _solve_normal_equations(
            _build_normal_equations(indexed_df, large_factor, len(levels))
        ).tolist()
    )
    small_effects = sum(effects[col("positions")[i]] for i in range(len(small_factors)))
    partial_fit_df = indexed_df.withColumn("fitted", small_effects)
    large_effects = partial_fit_df.groupBy(large_factor).agg(
        F.expr("sum(weight * (mean - fitted)) / sum(weight) AS effect")
    )
    return partial_fit_df.join(large_effects, large_factor).selectExpr(
        *cells.columns, "fitted + effect AS fitted"
    )


def _build_normal_equations(
    indexed_df: DataFrame, large_factor: str, num_levels: int
) -> np.ndarray:
    """Build the augmented matrix of the small factors' normal equations.

    The last two columns hold the right-hand side and the level weights. Each level of the large
    factor has at most one cell per combination of the few other levels, which bounds the collected
    lists. Each task computes partial sums, which Spark then aggregates.
    """

    def compute_partial_sums(batches):
        sums = np.zeros((num_levels, num_levels + 2))
        for batch in batches:
            for positions, weights, means in batch.itertuples(index=False):
                indices = positions.reshape(len(weights), -1)
                centred = weights * (means - np.average(means, weights=weights))
                level_weights = np.bincount(
                    indices.ravel(), np.repeat(weights, indices.shape[1]), num_levels
                )
                np.add.at(
                    sums,
                    (indices[:, :, None], indices[:, None, :]),
                    weights[:, None, None],
                )
                np.add.at(sums, (indices, num_levels), centred[:, None])
                sums[:, :num_levels] -= np.outer(
                    level_weights, level_weights / weights.sum()
                )
                sums[:, num_levels + 1] += level_weights
        rows, columns = sums.nonzero()
        yield pd.DataFrame(
            {"row": rows, "column": columns, "value": sums[rows, columns]}
        )

    matrix_entries = (
        indexed_df.groupBy(large_factor)
        .agg(collect_list(struct("positions", "weight", "mean")).alias("cells"))
        .selectExpr(
            "flatten(cells.positions) AS positions", "cells.weight", "cells.mean"
        )
        .mapInPandas(compute_partial_sums, "row BIGINT, column BIGINT, value DOUBLE")
        .groupBy("row", "column")
        .sum("value")
    )
    equations = np.zeros((num_levels, num_levels + 2))
    for row, column, value in matrix_entries.collect():
        equations[row, column] = value
    return equations


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    """Return one solution of the singular system; all solutions give the same fitted values."""
    scale = equations[:, -1] ** -0.5
    eigenvalues, eigenvectors = np.linalg.eigh(
        equations[:, :-2] * np.outer(scale, scale)
    )
    is_nonzero = eigenvalues > 1e-12
    projected_rhs = eigenvectors[:, is_nonzero].T @ (equations[:, -2] * scale)
    return scale * (
        eigenvectors[:, is_nonzero] @ (projected_rhs / eigenvalues[is_nonzero])
    )


def _sum_effects_per_cell(
    cells: DataFrame, factors: Sequence[str], levels: DataFrame, value_col: str
) -> DataFrame:
    """Add `fitted`, the sum of `value_col` over each cell's levels."""
    exploded_df = _explode_by_level(cells, factors, "struct(*) AS cell")
    joined_df = salted_join(
        exploded_df, levels.select("level", value_col), ["level"], spread_by="cell"
    )
    return (
        joined_df.groupBy("cell")
        .agg(F.sum(value_col).alias("fitted"))
        .select("cell.*", "fitted")
    )


def _fit_by_conjugate_gradients(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Solve the normal equations by diagonally preconditioned conjugate gradients."""

    def compute_sum(df: DataFrame, expr: str) -> float:
        return df.selectExpr(f"sum({expr})").first()[0]

    levels = materialise(
        _explode_by_level(cells, factors, "weight", "mean")
        .groupBy("level")
        .agg(F.sum("weight").alias("weight"), F.expr("sum(weight * mean) AS residual"))
        .selectExpr("*", "0D AS effect", "residual / weight AS direction")
    )
    error = compute_sum(levels, "residual * residual / weight")
    tolerance = error * 1e-26
    # In exact arithmetic, convergence would take at most one iteration per level.
    remaining_iterations = 10 * levels.count() + 100
    while error > tolerance:
        if not (remaining_iterations := remaining_iterations - 1):
            raise RuntimeError("the effects did not converge")
        cell_directions = _sum_effects_per_cell(cells, factors, levels, "direction")
        matvec_df = (
            _explode_by_level(cell_directions, factors, "weight * fitted AS response")
            .groupBy("level")
            .agg(F.sum("response").alias("response"))
        )
        levels = materialise(levels.join(matvec_df, "level"))
        step_size = error / compute_sum(levels, "direction * response")
        levels = levels.withColumns(
            {
                "effect": col("effect") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("response"),
            }
        ).drop("response")
        previous_error = error
        error = compute_sum(levels, "residual * residual / weight")
        next_direction = F.expr("residual / weight") + error / previous_error * col(
            "direction"
        )
        levels = levels.withColumn("direction", next_direction)
    return _sum_effects_per_cell(cells, factors, levels, "effect")
