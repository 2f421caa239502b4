"""Helpers for tokenizing text and parsing delimited lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    regexp_extract_all,
    split,
)

# Java regex character classes, without the enclosing brackets.
SPACE = " "
WHITE_SPACE = r"\p{IsWhite_Space}"
WORD_SEPARATORS = WHITE_SPACE + r"\x1c-\x1f"

BYTE_ORDER_MARK = "\ufeff"


def words(text: Column) -> Column:
    """Split on whitespace, exactly matching Python's ``str.split()``."""
    return array_remove(split(text, f"[{WORD_SEPARATORS}]"), "")


def drop_byte_order_marks(line: Column) -> Column:
    """Strip leading byte-order marks left by concatenating files."""
    return ltrim(line, lit(BYTE_ORDER_MARK))


def trim_white_space(text: Column) -> Column:
    """Remove Unicode whitespace from both ends. Spark's ``trim`` only removes U+0020."""
    return regexp_extract(text, f"(?s)[^{WHITE_SPACE}](?:.*[^{WHITE_SPACE}])?", 0)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null, leaving whitespace-only strings unchanged."""
    return nullif(text, lit(""))


def split_list(text: Column, delimiter: str = "/") -> Column:
    """Split on a single literal character, keeping empty elements."""
    return split(text, _escape_regex_char(delimiter))


def pieces(text: Column, delimiter: str = "/") -> Column:
    """Return the non-empty elements of a delimited list, preserving padding and duplicates."""
    return array_remove(split_list(text, delimiter), "")


def tags(text: Column, delimiter: str = "/", padding: str = SPACE) -> Column:
    """Return the distinct list elements in order, with ``padding`` trimmed. Null yields an empty array."""
    inner_char = f"[^{_escape_regex_char(delimiter)}]"
    boundary_char = f"[^{_escape_regex_char(delimiter)}{padding}]"
    entries = regexp_extract_all(
        coalesce(text, lit("")),
        lit(f"{boundary_char}(?:{inner_char}*{boundary_char})?"),
        0,
    )
    return array_distinct(entries)


def _escape_regex_char(character: str) -> str:
    if len(character) != 1:
        raise ValueError(f"a delimiter is one character, not {character!r}")
    return character if character.isalnum() else "\\" + character
