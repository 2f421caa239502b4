"""PageRank on a co-membership graph, where two nodes are partners if they share a team.

The iteration updates each node's ``share``: its rank divided by its degree, which is its
contribution to each partner. Each step is one join and one aggregation.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, try_divide, when

from cinemetry.operators.teams import MAX_ENUMERATED_TEAM_SIZE, TeamNetwork
from cinemetry.sources.scratch import stash

# Each pass is a single Spark plan whose result is materialized to truncate the lineage.
_MAX_STEPS_PER_PASS = 16


def page_rank(
    df: DataFrame,
    members_col: str,
    damping: float = 0.85,
    tolerance: float = 0.005,
    largest_listed_team: int = MAX_ENUMERATED_TEAM_SIZE,
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``partner_count`` and a ``rank`` that averages 1.

    ``members_col`` is an array column of distinct nodes. Iterates until the relative error of every
    rank is guaranteed to be within ``tolerance``.
    """
    network = TeamNetwork.of(df, members_col, largest_listed_team)
    share = col("share")
    rank = (1 - damping) + damping * col("incoming")
    residual = rank / col("partner_count") - share

    shares = network.nodes().withColumn("share", lit(0.0))
    num_steps = _MAX_STEPS_PER_PASS
    prev_checkpoint = None
    while True:
        for step_size in _chebyshev_step_sizes(damping, num_steps):
            shares = network.gather(shares).select(
                "node", (share + step_size * residual).alias("share")
            )
        checkpoint = stash(
            network.gather(shares), error=_error_bound(share, residual, damping)
        )
        if prev_checkpoint:
            prev_checkpoint.folder.remove()
        if checkpoint.observed["error"] <= tolerance:
            return checkpoint.rows_in(df.sparkSession).select(
                "node", "partner_count", rank.alias("rank")
            )
        shares = checkpoint.rows.select("node", "share")
        prev_checkpoint = checkpoint
        num_steps = _steps_to_reduce_error(
            damping, checkpoint.observed["error"] / tolerance
        )


def _chebyshev_step_sizes(damping: float, num_steps: int) -> list[float]:
    """Return step sizes that minimise the error in ``num_steps`` steps; power iteration needs three times as many."""
    return [
        1 / (1 + damping * math.cos(math.pi * (step + 0.5) / num_steps))
        for step in range(num_steps)
    ]


def _steps_to_reduce_error(damping: float, factor: float) -> int:
    return math.ceil(
        min(_MAX_STEPS_PER_PASS, math.acosh(2 * factor) / math.acosh(1 / damping))
    )


def _error_bound(share: Column, residual: Column, damping: float) -> Column:
    """Return an aggregate expression that bounds the relative error of every node.

    A share is a sum over the walks that end at its node, and each step of a walk adds at most the
    maximum relative residual. The walks contributing to a share ``s`` average at most
    (1 - ln s) / (1 - damping) steps.
    """
    walk_length = (1 - log(F.min(share))) / (1 - damping)
    bound = F.max(F.abs(try_divide(residual, share))) * walk_length
    return when(F.min(share) <= 0, math.inf).otherwise(coalesce(bound, lit(0.0)))
