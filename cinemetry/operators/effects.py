"""Ridge regression of a value on two categorical factors, such as a score on director and decade."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    when,
)

from cinemetry.operators.joins import lookup_join
from cinemetry.sources.scratch import materialize, stash

MAX_LEVELS_TO_ELIMINATE = 256

_TOLERANCE = 1e-5


def two_way_effects(
    df: DataFrame,
    high_card_col: str,
    low_card_col: str,
    value_col: str,
    l2_penalty: float,
    max_levels_to_eliminate: int = MAX_LEVELS_TO_ELIMINATE,
) -> DataFrame:
    """Return ``row_count`` and ``adjusted`` (global mean plus effect) per ``factor`` and ``level`` (as a string).

    The effects minimise the squared error of mean + effect + effect, plus ``l2_penalty`` times the sum of
    squared effects. ``high_card_col`` may have any cardinality. If ``low_card_col`` has at most
    ``max_levels_to_eliminate`` levels, three aggregations give the exact solution; otherwise the system
    is solved by conjugate gradients, with every vector stored in a DataFrame.
    """
    cell_totals = stash(
        df.groupBy(
            col(high_card_col).cast("string").alias("many"),
            col(low_card_col).cast("string").alias("few"),
        ).agg(F.count("*").alias("n"), F.sum(value_col).alias("total")),
        mean=coalesce(F.sum("total") / F.sum("n"), lit(0.0)),
    )
    global_mean = cell_totals.observed["mean"]
    cells = cell_totals.rows.select(
        "many", "few", "n", (col("total") - global_mean * col("n")).alias("surplus")
    )
    levels = (
        cells.groupBy("few")
        .agg(F.sum("n").alias("n"))
        .limit(max_levels_to_eliminate + 1)
        .collect()
    )
    if len(levels) <= max_levels_to_eliminate:
        effects = _solve_by_elimination(
            cells, {level.few: level.n for level in levels}, l2_penalty
        )
    else:
        effects = _solve_by_conjugate_gradients(cells, l2_penalty)
    return effects.select(
        when(col("is_few"), low_card_col).otherwise(high_card_col).alias("factor"),
        "level",
        col("n").alias("row_count"),
        (global_mean + col("effect")).alias("adjusted"),
    )


def _solve_by_elimination(
    cells: DataFrame, low_card_counts: dict[str, int], l2_penalty: float
) -> DataFrame:
    """Eliminate the ``many`` effects, solve the small remaining system for ``few``, then back-substitute."""
    grouped_cells = cells.groupBy("many").agg(
        collect_list(struct("few", "n", "surplus")).alias("cells"),
        (F.sum("n") + l2_penalty).alias("weight"),
    )
    left, right = col("one"), col("other")
    cell_weight = left.n / col("weight")
    cross_terms = (
        grouped_cells.withColumn("one", explode("cells"))
        .withColumn("other", explode("cells"))
        .groupBy(left.few.alias("one"), right.few.alias("other"))
        .agg(
            F.sum(cell_weight * right.n).alias("overlap"),
            F.sum(
                ((left.few == right.few).cast("double") - cell_weight) * right.surplus
            ).alias("surplus"),
        )
        .collect()
    )
    level_index = {level: i for i, level in enumerate(low_card_counts)}
    matrix = np.diag([count + float(l2_penalty) for count in low_card_counts.values()])
    rhs = np.zeros(len(level_index))
    for term in cross_terms:
        matrix[level_index[term.one], level_index[term.other]] -= term.overlap
        rhs[level_index[term.one]] += term.surplus
    solution = lit(np.linalg.solve(matrix, rhs).tolist()).cast("array<double>")
    effect_by_level = map_from_arrays(
        lit(list(level_index)).cast("array<string>"), solution
    )

    cells_with_effect = cells.withColumn("effect", effect_by_level[col("few")])
    high_card_effect = F.sum(col("surplus") - col("n") * col("effect")) / (
        F.sum("n") + l2_penalty
    )
    high_card_df = cells_with_effect.groupBy(lit(False), "many").agg(
        F.sum("n"), high_card_effect
    )
    low_card_df = cells_with_effect.groupBy(lit(True), "few").agg(
        F.sum("n"), F.max("effect")
    )
    return high_card_df.union(low_card_df).toDF("is_few", "level", "n", "effect")


def _solve_by_conjugate_gradients(cells: DataFrame, l2_penalty: float) -> DataFrame:
    """Solve the normal equations with a Jacobi (diagonal) preconditioner.

    All eigenvalues are at least ``l2_penalty``, so the residual norm divided by it bounds each effect's error.
    """
    level_keys = ["is_few", "level"]
    entries = (
        cells.select(lit(False), "many", "few", "n", "surplus")
        .union(cells.select(lit(True), "few", "many", "n", "surplus"))
        .toDF(*level_keys, "opposite", "n", "surplus")
    )
    residual = col("residual")
    direction = col("direction")
    diagonal = col("n") + l2_penalty
    state = materialize(
        entries.groupBy(*level_keys)
        .agg(F.sum("n").alias("n"), F.sum("surplus").alias("residual"))
        .withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    )
    prev_rho = 1.0
    while True:
        residual_norm, rho = state.agg(
            sqrt(F.sum(residual**2)), F.sum(residual**2 / diagonal)
        ).first()
        if not residual_norm / l2_penalty > _TOLERANCE:
            return state
        state = state.withColumn(
            "direction", residual / diagonal + rho / prev_rho * direction
        )
        off_diagonal_sums = (
            lookup_join(entries, state.select(*level_keys, "direction"), level_keys)
            .groupBy((~col("is_few")).alias("is_few"), col("opposite").alias("level"))
            .agg(F.sum(col("n") * direction).alias("pull"))
        )
        matvec = diagonal * direction + col("pull")
        checkpoint = stash(
            state.join(off_diagonal_sums, level_keys),
            curvature=F.sum(direction * matvec),
        )
        step_size = rho / checkpoint.observed["curvature"]
        updates = {
            "effect": col("effect") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        state = checkpoint.rows.withColumns(updates).drop("pull")
        prev_rho = rho
