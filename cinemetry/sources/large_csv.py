"""Parallel reader for large CSV files whose quoted fields may span lines.

Spark reads such a file in a single task, because a task starting mid-file cannot know whether it is
inside a quoted field. However, each line can be evaluated for both starting states: it either preserves
the quote state, toggles it, or resets it to a fixed value. A line's state therefore follows from the last
reset and the number of toggles since, both computed with window functions over the lines with quotes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cinemetry.functions.csv_text import ends_inside_quotes
from cinemetry.operators.joins import lookup_join
from cinemetry.operators.sequences import (
    Sequences,
    WindowFunction,
    lead_value,
    max_before,
    sum_before,
)
from cinemetry.session import get_conf_bytes, task_slots
from cinemetry.sources.csv_layouts import Layout
from cinemetry.sources.scratch import materialize

# Approximate cost of the line-based reader relative to reading each file whole.
_RELATIVE_COST = 4


def oversized_from(spark: SparkSession, total_bytes: int) -> float:
    """Return the file size above which a single-task read is slower than running ``read_records`` on all files."""
    split_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return _RELATIVE_COST * max(split_bytes, total_bytes / task_slots(spark))


def read_records(
    spark: SparkSession, paths: Sequence[str], layout: Layout
) -> DataFrame:
    """Read each record after the header into ``record_text``. An unclosed quote extends to the end of its file."""
    lines_df = _read_numbered_lines(spark, paths, layout.line_end).where(
        col("line_no") >= layout.blank_lines
    )
    first_line_no = col("first_line_no")
    line_no = col("line_no")
    spans_df = _find_multiline_records(lines_df).select(
        "file", first_line_no, explode(sequence(first_line_no, "last")).alias("line_no")
    )
    joined_df = lookup_join(lines_df, spans_df, ["file", "line_no"], "left")
    body_df = joined_df.where(coalesce(first_line_no, line_no) > layout.blank_lines)
    sorted_lines = sort_array(collect_list(struct(line_no, "line")))["line"]
    multiline_df = (
        body_df.where(first_line_no.isNotNull())
        .groupBy("file", first_line_no)
        .agg(sorted_lines.alias("lines"))
    )
    single_line_df = body_df.where(first_line_no.isNull()).select("line")
    return (
        single_line_df.union(multiline_df.select(array_join("lines", layout.line_end)))
        .where("line != ''")
        .toDF("record_text")
    )


def _read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], line_sep: str
) -> DataFrame:
    """Read each ``line`` with its ``file``, zero-based ``line_no`` and final quote state for both starting states.

    The lines are materialized first, because a second scan may split the files at different offsets.
    """
    line = col("value")
    has_quote = col("value").contains('"')
    lines_df = materialize(
        spark.read.text(list(paths), lineSep=line_sep).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("id"),
            line.alias("line"),
            (has_quote & ends_inside_quotes(line)).alias("opens"),
            (~has_quote | ends_inside_quotes(concat(lit('"'), line))).alias(
                "stays_open"
            ),
        )
    )
    file_window = Window.partitionBy("file")
    offsets_df = (
        lines_df.groupBy("file", "split")
        .agg(F.max("id").alias("last_id"), count("*").alias("line_count"))
        .select(
            "file",
            "split",
            (
                F.sum("line_count").over(file_window.orderBy("split"))
                - 1
                - col("last_id")
            ).alias("shift"),
            (F.sum("line_count").over(file_window) - 1).alias("last_of_file"),
        )
    )
    numbered_df = lookup_join(lines_df, offsets_df, ["file", "split"]).withColumn(
        "line_no", col("id") + col("shift")
    )
    return numbered_df.drop("split", "id", "shift")


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return the ``file`` and line range (``first_line_no`` to ``last``) of each multiline record."""
    opens = col("opens")
    stays_open = col("stays_open")
    line_no = col("line_no")
    toggle_count = sum_before((opens & ~stays_open).cast("int"))
    transitions_df = materialize(
        _apply_windows_per_file(
            lines_df.where(opens | ~stays_open).drop("line"), turns=toggle_count
        )
    )

    state_reset = when(
        opens == stays_open,
        struct(line_no, (col("turns") + opens.cast("int")).alias("phase")),
    )
    starts_in_quotes = (zeroifnull("settled.phase") + col("turns")) % 2 == 1
    boundaries_df = (
        _apply_windows_per_file(transitions_df, settled=max_before(state_reset))
        .where(when(starts_in_quotes, ~stays_open).otherwise(opens))
        .select("file", line_no, "last_of_file", starts_in_quotes.alias("closes"))
    )
    ranges_df = _apply_windows_per_file(
        materialize(boundaries_df), next=lead_value(line_no)
    ).where(~col("closes"))
    return ranges_df.select(
        "file",
        line_no.alias("first_line_no"),
        coalesce("next", "last_of_file").alias("last"),
    )


def _apply_windows_per_file(
    lines_df: DataFrame, **window_functions: WindowFunction
) -> DataFrame:
    return (
        Sequences.of(lines_df, ["file"], ["line_no"])
        .with_columns(**window_functions)
        .rows
    )
