"""Shared helpers for near-duplicate detection: tiled comparison within cells and connected-component grouping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cinemetry.operators.components import connected_components
from cinemetry.operators.joins import lookup_join
from cinemetry.sources.scratch import materialize

_PAIRS_AT_ONCE = 1 << 20


def build_comparison_tiles(
    members: DataFrame, part_size: int, clique_col: str | None = None
) -> DataFrame:
    """Split the pairwise comparisons within each ``cell`` into tiles of bounded size, one per row.

    An oversized cell is hash-partitioned by ``node`` into parts of about ``part_size`` members, with one tile
    for each pair of parts, including a part with itself. Any two members of a cell are thus compared exactly
    once, and no task holds more than two parts, regardless of cell size. ``iter_tile_blocks`` reads the rows.

    Members with the same ``clique_col`` value are known to be linked and need no comparison. The largest clique
    in an oversized cell gets dedicated parts, which are compared only with parts outside that clique.
    """
    clique_id = col(clique_col) if clique_col else lit(None).cast("long")
    largest_clique = F.max(when(col("id").isNotNull(), struct("count", "id")))
    oversized_cells = (
        members.groupBy("cell", clique_id.alias("id"))
        .count()
        .groupBy("cell")
        .agg(F.sum("count").alias("size"), largest_clique.alias("largest"))
        .where(col("size") > part_size)
    )
    clique_size = zeroifnull("largest.count")
    in_largest_clique = clique_id == col("largest.id")
    n_regular_parts = greatest(ceil((col("size") - clique_size) / part_size), lit(1))
    n_clique_parts = ceil(clique_size / part_size)
    node_hash = xxhash64("node")
    replicated = lookup_join(members, oversized_cells, ["cell"], "left").select(
        "cell",
        struct(*[name for name in members.columns if name != "cell"]).alias("member"),
        when(in_largest_clique, n_regular_parts + pmod(node_hash, n_clique_parts))
        .otherwise(pmod(node_hash, n_regular_parts))
        .alias("own"),
        explode(
            sequence(
                lit(0),
                n_regular_parts
                - 1
                + when(in_largest_clique, 0).otherwise(n_clique_parts),
            )
        ).alias("other"),
    )
    is_left = col("own") <= col("other")
    return (
        replicated.groupBy(
            "cell",
            least("own", "other").alias("low"),
            greatest("own", "other").alias("high"),
        )
        .agg(
            collect_list(when(is_left, col("member"))).alias("left"),
            collect_list(when(~is_left, col("member"))).alias("right"),
        )
        .select(
            concat("left", "right").alias("members"),
            when(col("low") < col("high"), F.size("left")).alias("left_size"),
        )
        .where(F.size("members") > 1)
    )


def iter_tile_blocks(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    """Yield (left, right) slices of the flattened ``members`` to compare, up to about a million pairs per block.

    When a part is compared with itself the slices overlap, and only pairs in ascending index order count.
    """
    offset = 0
    sizes = batch["members"].value_lengths().to_pylist()
    for size, left_size in zip(sizes, batch["left_size"].to_pylist(), strict=True):
        end = offset + size
        step = max(1, _PAIRS_AT_ONCE // size)
        left_end = end if left_size is None else offset + left_size
        for start in range(offset, left_end, step) if left_size != size else ():
            yield slice(start, min(start + step, left_end)), slice(
                start if left_size is None else left_end, end
            )
        offset = end


def pairs_from_mask(
    mask: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique member index pairs selected by a block's ``mask``, excluding self-pairs."""
    rows, columns = np.divmod(np.flatnonzero(mask), mask.shape[1])
    rows = rows + left.start
    columns = columns + right.start
    return rows[rows < columns], columns[rows < columns]


def spanning_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the (``src``, ``dst``) edges and the smallest node in each one's component.

    The resulting edges preserve connectivity, but their number is linear rather than quadratic in component size.
    """
    encoded = pa.array(np.concatenate([src, dst])).dictionary_encode()
    nodes, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    left, right = np.split(ranks[encoded.indices.to_numpy()], 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return nodes, nodes[parent]


def precedence_key(row_id: Column, *tie_breakers: Column) -> Column:
    """Build a struct sort key that orders rows by ascending ``id``, nulls last."""
    return struct(row_id.isNull().alias("lacks_id"), row_id.alias("id"), *tie_breakers)


def find_group_representatives(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``leader`` of each ``node`` with duplicates or links: the minimum ``first`` in its component.

    ``nodes`` must have the columns ``node``, ``first`` and ``copies``; ``links`` must have ``node`` and ``linked``.
    """
    components = connected_components(
        links.select(array("node", "linked").alias("ends")), "ends"
    )
    members = materialize(
        nodes.join(components, "node", "left")
        .where(col("component").isNotNull() | (col("copies") > 1))
        .select("node", "first", coalesce("component", "node").alias("component"))
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return lookup_join(members, representatives, ["component"]).select("node", "leader")
