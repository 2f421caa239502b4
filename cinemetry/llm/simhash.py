"""Near-duplicate detection with SimHash (Charikar, 2002), using per-segment bit counts to find candidates.

A fingerprint is split into segments, whose set-bit counts are the coordinates of a point. Flipping one
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. A range join on shifted grids finds all candidate pairs
within the distance threshold, and their fingerprints are then compared exactly.

The boundaries between adjacent values of each coordinate are partitioned into families. Points at
distance ``d`` are separated by ``d`` boundaries. There is one grid for each way to omit ``d`` families,
so the two points share a cell in at least one grid and there are no false negatives.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    lit,
    posexplode,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cinemetry.functions.names import quoted_col
from cinemetry.llm.columns import temp_column_names, sanitize_text
from cinemetry.llm.linking import (
    find_group_representatives,
    pairs_from_mask,
    precedence_key,
    spanning_links,
    iter_tile_blocks,
    build_comparison_tiles,
)
from cinemetry.llm.tasks import map_batches, apply_text_udf
from cinemetry.llm.words import Words, xxh64
from cinemetry.operators.joins import lookup_join, row_hash
from cinemetry.sources.scratch import materialize, stash

_FINGERPRINT_BITS = 64
_SHINGLE_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)

# Grids are refined until a random point shares its cell with at most this many others, or the family limit is hit.
_MAX_CELL_NEIGHBOURS = 512
_MAX_FAMILIES_PER_GRID = 5


@dataclass(frozen=True)
class SimHash:
    """Links documents whose word-shingle fingerprints are within a Hamming distance of ``most_bits``.

    ``segment_bits`` and ``part_size`` affect only performance. ``segment_bits`` must divide 64; short segments
    distinguish most fingerprints. ``part_size`` limits the fingerprints on each side of a task's comparison.
    """

    shingle_words: int = 3
    most_bits: int = 3
    segment_bits: int = 2
    part_size: int = 1024

    def fingerprint(self, text: Column) -> Column:
        """Return the bits that are set in over half of the XXH64 hashes of a text's ASCII-lowercased shingles.

        A text shorter than a shingle counts as one shingle, and a text without words has fingerprint 0.
        """
        return apply_text_udf(self._fingerprints, "long", text)

    def point(self, fingerprint: Column) -> Column:
        """Encode segment bit counts in unary, one bit per boundary, so differing bits give the Manhattan distance."""
        point = lit(0).cast("long")
        for offset in range(0, _FINGERPRINT_BITS, self.segment_bits):
            count = bit_count(
                shiftrightunsigned(fingerprint, offset).bitwiseAND(
                    2**self.segment_bits - 1
                )
            )
            unary = call_function("shiftleft", lit(1).cast("long"), count) - 1
            point = point.bitwiseOR(shiftleft(unary, offset))
        return point

    def grids(self, num_points: int) -> list[int]:
        """Return each grid's boundaries as a bit mask, using the fewest grids that keep cells small for ``num_points``."""
        for families_per_grid in range(1, _MAX_FAMILIES_PER_GRID + 1):
            families = [0] * (self.most_bits + families_per_grid)
            for bit in range(_FINGERPRINT_BITS):
                shift = bit // math.lcm(self.segment_bits, len(families))
                families[(bit + shift) % len(families)] |= 1 << bit
            grid_masks = list(map(sum, combinations(families, families_per_grid)))
            if (
                num_points * max(map(self._chance_of_one_cell, grid_masks))
                <= _MAX_CELL_NEIGHBOURS
            ):
                break
        return grid_masks

    def links(self, fingerprints_df: DataFrame, num_nodes: int) -> DataFrame:
        """Return edges (``node``, ``linked``) that span the connected components of ``num_nodes`` distinct nodes."""
        grid_masks = lit(np.array(self.grids(num_nodes), np.uint64).view(np.int64))
        points_df = materialize(
            fingerprints_df.select("node", self.point(col("node")).alias("point"))
        )
        exploded_df = points_df.select(
            "*", posexplode(grid_masks).alias("grid", "walls")
        )
        cell = struct("grid", col("point").bitwiseAND(col("walls")).alias("sides"))
        tiles_df = build_comparison_tiles(
            exploded_df.select(cell.alias("cell"), "node", "point"), self.part_size
        )
        return map_batches(tiles_df, self._link_tiles, "node long, linked long")

    def _chance_of_one_cell(self, grid_mask: int) -> float:
        collision_prob = 1.0
        for offset in range(0, _FINGERPRINT_BITS, self.segment_bits):
            cell_probs = Counter()
            for count in range(self.segment_bits + 1):
                cell_probs[grid_mask >> offset & 2**count - 1] += (
                    math.comb(self.segment_bits, count) / 2**self.segment_bits
                )
            collision_prob *= sum(prob**2 for prob in cell_probs.values())
        return collision_prob

    def _link_tiles(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        members = batch["members"].flatten()
        nodes, points = (
            members.field(name).to_numpy().view(np.uint64) for name in ("node", "point")
        )
        edges = []
        for left, right in iter_tile_blocks(batch):
            is_candidate = (
                np.bitwise_count(points[left, None] ^ points[right]) <= self.most_bits
            )
            left_nodes, right_nodes = (
                nodes[indices] for indices in pairs_from_mask(is_candidate, left, right)
            )
            is_match = np.bitwise_count(left_nodes ^ right_nodes) <= self.most_bits
            if is_match.any():
                edges.append(
                    spanning_links(
                        left_nodes[is_match].view(np.int64),
                        right_nodes[is_match].view(np.int64),
                    )
                )
        if edges:
            yield pa.record_batch(
                list(spanning_links(*np.hstack(edges))), ["node", "linked"]
            )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        words = Words(pc.ascii_lower(texts))
        starts = words.window_starts(self.shingle_words)
        short_text_indices = np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        )
        shingles = [
            pc.binary_join_element_wise(
                *[
                    words.flat.take(starts + offset)
                    for offset in range(self.shingle_words)
                ],
                " "
            ),
            pc.binary_join(
                pa.ListArray.from_arrays(words.offsets, words.flat).take(
                    short_text_indices
                ),
                " ",
            ),
        ]
        hashes = xxh64(pa.concat_arrays(shingles), _SHINGLE_SEED).astype("<u8")
        text_indices = np.concatenate([words.owners[starts], short_text_indices])
        # Counting byte values takes an eighth as many steps as counting individual bits.
        bit_counts = [
            np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        is_set = (
            2 * np.hstack(bit_counts)
            > np.bincount(text_indices, minlength=len(texts))[:, None]
        )
        return pa.array(
            np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
        )


def near_duplicate_groups(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Full texts are hashed. Null and empty texts have fingerprint 0 and are linked like any other. Rows with
    duplicate ids are still grouped by their texts. Rows with a null id are grouped too, and a group's
    ``component_id`` is null only if all of its ids are null. Other columns are ignored, and empty input
    gives an empty result.
    """
    return _with_representatives(docs, simhash, id_col, text_col).select(
        col("own.id").alias(id_col),
        col("node").alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each of the ``near_duplicate_groups``: the one with the smallest id.

    Null ids sort last, and ties between rows with the same id are broken by a hash of their values.
    """
    key_col, row_number_col = temp_column_names(docs, "own", "place")
    representatives_df = (
        _with_representatives(docs, simhash, id_col, text_col)
        .where("own = leader")
        .select(col("own").alias(key_col))
    )
    # Cast to the stored key's nullable type so the window and the join share one shuffle of the texts.
    return (
        docs.withColumn(
            key_col,
            _document_precedence_key(id_col, text_col).cast(
                representatives_df.schema[key_col].dataType
            ),
        )
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(row_hash(docs))),
        )
        .where(col(row_number_col) == 1)
        .join(representatives_df.distinct(), key_col, "semi")
        .drop(key_col, row_number_col)
    )


def _document_precedence_key(id_col: str, text_col: str) -> Column:
    return precedence_key(
        quoted_col(id_col), xxhash64(quoted_col(text_col)).alias("text_hash")
    )


def _with_representatives(
    docs: DataFrame, simhash: SimHash, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's fingerprint (``node``), precedence key (``own``) and group representative's key (``leader``)."""
    fingerprint = simhash.fingerprint(sanitize_text(text_col))
    fingerprints_df = materialize(
        docs.select(
            _document_precedence_key(id_col, text_col).alias("own"),
            fingerprint.alias("node"),
        )
    )
    nodes = stash(
        fingerprints_df.groupBy("node").agg(
            F.min("own").alias("first"), F.count("*").alias("copies")
        )
    )
    representatives_df = find_group_representatives(
        nodes.rows, materialize(simhash.links(nodes.rows, nodes.row_count))
    )
    return lookup_join(
        fingerprints_df, representatives_df, ["node"], "left"
    ).withColumn("leader", coalesce("leader", "own"))
