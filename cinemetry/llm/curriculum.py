"""Source mixing with weights that vary over a training run, using only DataFrame functions.

A source's weight is linearly interpolated between the knots of its schedule. Integrating the weight over the
whole run gives the source's target size; integrating up to a point in the run gives its cumulative demand.
Each source's documents are put in a seeded order that repeats every epoch, and each document is scheduled
for when the demand reaches its midpoint. Its position is the cumulative demand of all sources at that point.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cinemetry.functions.names import quoted_col
from cinemetry.llm.columns import temp_column_names
from cinemetry.operators.joins import lookup_join, row_hash
from cinemetry.session import get_shuffle_partitions
from cinemetry.sources.scratch import materialize


@dataclass(frozen=True)
class Curriculum:
    """The source mixing schedule and data budget for a training run.

    ``schedule`` has one row per ``source``, with its ``weights`` at each of the ``knots``, which increase from 0
    to 1. Missing and negative weights count as 0. The budget is ``budget_share`` times the corpus size. Each source
    is capped at ``most_epochs`` times its own size, and any shortfall is redistributed to the others by weight.
    """

    schedule: DataFrame
    knots: Sequence[float] = (0.0, 1.0)
    budget_share: float = 1.0
    most_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if (self.knots[0], self.knots[-1]) != (0, 1) or any(
            start >= end for start, end in pairwise(self.knots)
        ):
            raise ValueError("knots must rise from 0 to 1")

    def demand(self, rates: Column, progress: Column) -> Column:
        """Integrate ``rates``, linearly interpolated between the knots, from 0 to ``progress``."""
        total = lit(0.0)
        for i, (start, end) in enumerate(pairwise(self.knots)):
            elapsed = greatest(lit(0.0), least(progress, lit(end)) - start)
            total += elapsed * (
                rates[i] + (rates[i + 1] - rates[i]) / (end - start) * elapsed / 2
            )
        return total

    def moment(self, rates: Column, demand: Column) -> Column:
        """Return the training progress at which ``demand`` is reached, solving a quadratic per knot interval."""
        roots = []
        for i, (start, end) in enumerate(pairwise(self.knots)):
            remaining = demand - self.demand(rates, lit(start))
            slope = (rates[i + 1] - rates[i]) / (end - start)
            final_rate = sqrt(
                greatest(lit(0.0), rates[i] * rates[i] + 2 * slope * remaining)
            )
            elapsed = coalesce(
                try_divide(2 * remaining, rates[i] + final_rate), lit(0.0)
            )
            roots.append(when(demand < self.demand(rates, lit(end)), start + elapsed))
        return coalesce(*roots, lit(1.0))

    def targets(self, sizes: DataFrame) -> DataFrame:
        """Add ``target``, ``rates`` and ``all_rates`` to ``sizes``, which holds one ``source_size`` per ``source``."""
        knot_indices = range(len(self.knots))
        knot_weights = [
            greatest(F.max(get("weights", i)).cast("double"), lit(0.0))
            for i in knot_indices
        ]
        schedule = self.schedule.groupBy(col("source").alias("listed")).agg(
            array(*knot_weights).alias("weights")
        )
        weighted = (
            sizes.join(schedule, col("source").eqNullSafe(col("listed")), "left")
            .withColumn("weights", coalesce("weights", lit([0.0] * len(knot_indices))))
            .withColumn("weight", self.demand(col("weights"), lit(1.0)))
        )

        # Water-filling: sources hit their caps in order of capacity per unit weight. Assuming all earlier sources
        # are capped gives each row a candidate share per unit weight, and the largest candidate is the correct one.
        all_sources = Window.partitionBy()
        capacity = col("source_size") * self.most_epochs
        by_cap_order = all_sources.orderBy(
            try_divide(capacity, "weight").asc_nulls_last(), "source"
        )
        remaining_budget = self.budget_share * F.sum("source_size").over(
            all_sources
        ) - (F.sum(capacity).over(by_cap_order) - capacity)
        remaining_weight = F.sum("weight").over(
            by_cap_order.orderBy(try_divide(capacity, "weight").desc(), desc("source"))
        )
        share_per_weight = F.max("share").over(all_sources)
        rates = transform(
            "weights",
            lambda weight: zeroifnull(try_divide(weight * col("target"), "weight")),
        )
        all_rates = array(
            *[F.sum(col("rates")[i]).over(all_sources) for i in knot_indices]
        )
        return (
            weighted.withColumn(
                "share",
                when(col("weight") > 0, try_divide(remaining_budget, remaining_weight)),
            )
            .withColumn(
                "target",
                least(
                    capacity.cast("double"),
                    zeroifnull(share_per_weight * col("weight")),
                ),
            )
            .withColumn("rates", rates)
            .select(
                "source", "source_size", "target", "rates", all_rates.alias("all_rates")
            )
        )


def rotating_schedule(
    docs: DataFrame, weights: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """Build a schedule that assigns ``weights`` round-robin to the sources, sorted by code point with null last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight_curves = array(
        *[lit([float(weight) for weight in curve]) for curve in weights]
    )
    sources = docs.select(quoted_col(source_col).alias("source")).distinct()
    return sources.withColumn("weights", weight_curves[source_index % len(weights)])


def assign_positions(
    docs: DataFrame, curriculum: Curriculum, size: Column, source_col: str = "source"
) -> DataFrame:
    """Assign training positions to each document, given its ``size`` in words or tokens. Adds or replaces:

    - ``size``, and the ``source_size`` and ``target`` of the document's source;
    - ``positions``: for each time the document is sampled, the amount of data consumed up to its midpoint;
    - ``taken``: the size multiplied by the number of positions.

    Documents are never split, so a source misses its target by at most half a document. Null is treated as its
    own source. Null and negative sizes count as 0. Documents with zero size or a zero-weight source are never
    sampled. Duplicate rows are separate documents, and empty input produces empty output. The order within
    a source depends only on the seed and row values, so results are deterministic regardless of partitioning.
    """
    (placement_col,) = temp_column_names(docs, "placement")
    fields = {
        name: col(placement_col)[name]
        for name in ("size", "source_size", "target", "positions")
    }
    fields["taken"] = fields["size"] * F.size(fields["positions"])
    return (
        _with_placement(docs, curriculum, size, source_col, placement_col)
        .withColumns(fields)
        .drop(placement_col)
    )


def training_order(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column,
    source_col: str = "source",
    position_col: str | None = None,
) -> DataFrame:
    """Return each row of ``docs`` once per position from ``assign_positions``, globally sorted by position.

    The output has the columns of ``docs``, plus the position if ``position_col`` is given.
    """
    placement_col, sort_col = temp_column_names(docs, "placement", "position")
    with_placement = _with_placement(docs, curriculum, size, source_col, placement_col)
    exploded = with_placement.withColumn(
        sort_col, explode(col(placement_col)["positions"])
    ).drop(placement_col)
    ordered = exploded.orderBy(sort_col, quoted_col(source_col))
    return (
        ordered.withColumn(position_col, col(sort_col)) if position_col else ordered
    ).drop(sort_col)


def add_stored_row_numbers(
    stored: DataFrame, number_col: str = "sequence_no"
) -> DataFrame:
    """Add zero-based row numbers to ``training_order`` output that was written to Parquet and read back.

    Spark writes sorted rows in file name order but does not read them back in that order.
    Rows not read directly from Parquet files have no such order and get null.
    """
    try:
        metadata = stored.metadataColumn("_metadata")
    except AnalysisException:
        return stored.withColumn(number_col, lit(None).cast("long"))
    file_col, index_col, offset_col = temp_column_names(stored, "file", "row", "before")
    with_metadata = stored.withColumns(
        {file_col: metadata["file_path"], index_col: metadata["row_index"]}
    )
    rows_before = F.sum("count").over(Window.orderBy(file_col)) - col("count")
    file_offsets = (
        with_metadata.groupBy(file_col)
        .count()
        .select(file_col, rows_before.alias(offset_col))
    )
    numbered = lookup_join(with_metadata, file_offsets, [file_col]).withColumn(
        number_col, col(offset_col) + col(index_col)
    )
    return numbered.drop(file_col, index_col, offset_col)


def _with_placement(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column,
    source_col: str,
    placement_col: str,
) -> DataFrame:
    size_col, hash_col, segment_col, plan_col, midpoint_col = temp_column_names(
        docs, "size", "lot", "stretch", "plan", "middle"
    )

    # Split each source into segments by the leading hash bits, several per shuffle partition, so the running sum
    # never needs a whole source in one window partition. The number of segments does not affect the result.
    segment_id = shiftright(
        hash_col, 62 - get_shuffle_partitions(docs.sparkSession).bit_length()
    )
    segmented = docs.withColumns(
        {
            size_col: greatest(size.cast("long"), lit(0)),
            hash_col: xxhash64(lit(curriculum.seed), row_hash(docs)),
        }
    ).withColumn(
        segment_col,
        struct(quoted_col(source_col).alias("source"), segment_id.alias("no")),
    )
    plans = _build_segment_plans(
        segmented.select(
            col(segment_col).alias("stretch"), col(size_col).alias("size")
        ),
        curriculum,
    )
    # Cast the join key to the stored key's nullable type first; an implicit cast would make the window shuffle again.
    segmented = segmented.withColumn(
        segment_col, col(segment_col).cast(plans.schema["stretch"].dataType)
    )

    running_window = (
        Window.partitionBy(segment_col)
        .orderBy(hash_col, size_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    source_size = col(plan_col)["source_size"]
    target = col(plan_col)["target"]
    with_midpoint = segmented.join(
        plans.toDF(segment_col, plan_col), segment_col
    ).withColumn(
        midpoint_col,
        col(plan_col)["before"]
        + F.sum(size_col).over(running_window)
        - col(size_col) / 2,
    )

    def compute_position(demand: Column) -> Column:
        return curriculum.demand(
            col(plan_col)["all_rates"],
            curriculum.moment(col(plan_col)["rates"], demand),
        )

    midpoints = transform(
        lit(list(range(curriculum.most_epochs))),
        lambda epoch: col(midpoint_col) + epoch * source_size,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda demand: (demand < target) & (col(size_col) > 0)
    )
    placement = struct(
        col(size_col).alias("size"),
        source_size.alias("source_size"),
        target.alias("target"),
        transform(sampled_midpoints, compute_position).alias("positions"),
    )
    return with_midpoint.withColumn(placement_col, placement).drop(
        size_col, hash_col, segment_col, plan_col, midpoint_col
    )


def _build_segment_plans(sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Build a ``plan`` per segment (``stretch``): its offset in the source (``before``) and the source's targets."""
    segments = materialize(sizes.groupBy("stretch").agg(F.sum("size").alias("size")))
    sources = segments.groupBy(col("stretch.source").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    offset = F.sum("size").over(
        Window.partitionBy("stretch.source").orderBy("stretch.no")
    ) - col("size")
    plan = struct("before", "source_size", "target", "rates", "all_rates")
    targets = materialize(curriculum.targets(sources))
    joined = segments.withColumn("before", offset).join(
        targets, col("stretch.source").eqNullSafe(targets.source)
    )
    return joined.select("stretch", plan.alias("plan"))
