"""Find string pairs at edit distance 1 (insertion, deletion or substitution) without a cross join.

A single edit leaves one half of a string unchanged, so the halves serve as blocking keys. Strings that
share a half are hashed once per character of the other half, with that character deleted. Strings that
match on such a hash are one edit apart, so the join produces very few false positives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from cinemetry.functions.binding import evaluate_once
from cinemetry.operators.joins import lookup_join

# The surrounding text is hashed once per segment rather than per character, which keeps long strings cheap.
_SEGMENT_LENGTH = 64
_NO_DELETION = -1


def one_edit_pairs(
    df: DataFrame, keys: Sequence[str], text_col: str, id_col: str
) -> DataFrame:
    """Return row pairs with equal ``keys`` and ``text_col`` at edit distance 1, as structs ``a`` and ``b``.

    ``id_col`` must be unique, and ``text_col`` must be unique per key. ``a`` has the text that sorts first.
    """
    halves = _split_into_halves(df, keys, text_col, id_col)
    shared_halves = (
        halves.groupBy("half")
        .agg(count("*").alias("texts"), F.min("lacking").alias("lacking"))
        .where((col("texts") > 1) & (col("lacking") == 0))
    )
    variants = _hash_deletion_variants(
        lookup_join(halves, shared_halves.select("half"), ["half"], "semi")
    )

    other_variants = variants.toDF("other_id", "variant", "other_left_out")
    is_substitution = (col("left_out") == col("other_left_out")) & (
        col("id") < col("other_id")
    )
    is_deletion = col("other_left_out") == _NO_DELETION
    candidates = (
        variants.where(col("left_out") != _NO_DELETION)
        .join(other_variants.hint("merge"), "variant")
        .where(is_substitution | is_deletion)
        .groupBy("id", "other_id", is_deletion.alias("is_deletion"))
        .agg(F.min("left_out").alias("left_out"))
    )

    # Verify hash matches against the actual strings. ``levenshtein`` would take quadratic time for this.
    records = df.select(col(id_col).alias("id"), struct(*df.columns).alias("one"))
    left = col("one")
    right = col("two")
    edit_pos = col("left_out")
    right_variant = when(col("is_deletion"), right[text_col]).otherwise(
        _delete_char_at(right[text_col], edit_pos)
    )
    in_order = left[text_col] < right[text_col]
    return (
        candidates.join(records, "id")
        .join(records.toDF("other_id", "two"), "other_id")
        .where(_delete_char_at(left[text_col], edit_pos) == right_variant)
        .select(
            when(in_order, left).otherwise(right).alias("a"),
            when(in_order, right).otherwise(left).alias("b"),
        )
    )


def _split_into_halves(
    df: DataFrame, keys: Sequence[str], text_col: str, id_col: str
) -> DataFrame:
    """Emit up to four blocking keys per string: edit in either half, full length or ``lacking`` a character.

    ``length`` is the length of the longer string in a pair, and the edit lies in ``[start, end)``.
    """
    length = col("length")
    in_front = col("in_front")
    midpoint = shiftright(length, 1)
    intact_half = when(in_front, F.right(col("text"), length - midpoint)).otherwise(
        F.left(col("text"), midpoint)
    )
    return (
        df.select(
            struct(*keys).alias("key"),
            col(id_col).alias("id"),
            col(text_col).alias("text"),
        )
        .withColumn("lacking", explode(lit([0, 1])))
        .withColumn("length", F.length("text") + col("lacking"))
        .withColumn("in_front", explode(lit([True, False])))
        .withColumns(
            {
                "half": xxhash64("key", length, in_front, intact_half),
                "start": when(in_front, 0).otherwise(midpoint),
                "end": when(in_front, midpoint).otherwise(length),
            }
        )
        .where(col("start") < col("end"))
    )


def _hash_deletion_variants(halves: DataFrame) -> DataFrame:
    """Hash each string once per deletion position (``left_out``). ``lacking`` rows are hashed with no deletion."""
    text = col("text")
    offset = col("at")
    segment = col("segment")
    index = col("index")
    end = least(offset + _SEGMENT_LENGTH, col("end"))
    is_shorter = col("lacking") == 1
    parts = struct(
        xxhash64(
            "half", offset, F.left(text, offset), F.right(text, col("length") - end)
        ).alias("around"),
        substring(text, offset + 1, end - offset - col("lacking")).alias("segment"),
    )
    segments = (
        halves.withColumn(
            "at", explode(sequence("start", col("end") - 1, lit(_SEGMENT_LENGTH)))
        )
        .select("id", "lacking", offset, evaluate_once(parts).alias("parts"))
        .select("id", "lacking", offset, "parts.*")
    )
    indices = sequence(lit(0), when(is_shorter, 0).otherwise(F.length(segment) - 1))
    return segments.withColumn("index", explode(indices)).select(
        "id",
        xxhash64(
            "around",
            when(is_shorter, segment).otherwise(_delete_char_at(segment, index)),
        ).alias("variant"),
        when(is_shorter, _NO_DELETION).otherwise(offset + index).alias("left_out"),
    )


def _delete_char_at(text: Column, index: Column) -> Column:
    return concat(F.left(text, index), substr(text, index + 2))
