"""Column helpers for operators that pass through arbitrarily named input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, regexp_count

from cinemetry.functions.names import quoted_col

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def sanitize_text(text_col: str) -> Column:
    """Return ``text_col`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(quoted_col(text_col).cast("string")), lit(""))


def word_count(text_col: str) -> Column:
    """Count the words in ``text_col``, returning 0 for null."""
    return coalesce(regexp_count(quoted_col(text_col), lit(WORD_PATTERN)), lit(0)).cast(
        "long"
    )
