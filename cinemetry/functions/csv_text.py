"""Parsing and validation of CSV records in a string column, using RFC 4180 quoting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    when,
)

from cinemetry.functions.names import quoted

# Quotes are escaped by doubling and backslashes are literal; Spark defaults to backslash escaping.
RFC_4180_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]+|"")*+'
_FIELD = rf'(?>{_UNCLOSED_QUOTED_FIELD}"|[^",\r\n]*)'

# Permissive field patterns: only a leading quote starts a quoted field, and the closing quote is optional.
ANY_FIELD = rf'(?>{_UNCLOSED_QUOTED_FIELD}(?:"[^,\r\n]*+)?|[^,\r\n]*+)'
_LINE_FIELD = rf'(?>{_UNCLOSED_QUOTED_FIELD}(?:"[^,]*+)?|[^,]*+)'

# Spark's CSV parser requires an upper bound on the number of fields per record.
_MAX_PARSER_FIELDS = 20_000


def string_schema(names: Sequence[str]) -> str:
    """Build a DDL schema with a string column for each name."""
    return ", ".join(f"{quoted(name)} string" for name in names)


def parse_csv_record(record: Column, names: Sequence[str]) -> Column:
    """Parse a record into a struct of unquoted fields. Empty and missing fields are null; extras are ignored.

    An empty field is prepended so the parser does not treat a leading U+FEFF as a byte-order mark.
    Records long enough to exceed the parser's field limit are truncated to the named fields.
    """
    schema = lit(string_schema(["_lead", *names]))
    truncated = regexp_extract(
        record, rf"\A{_LINE_FIELD}(?:,{_LINE_FIELD}){{0,{len(names) - 1}}}+", 0
    )
    parser_input = when(octet_length(record) < _MAX_PARSER_FIELDS, record).otherwise(
        truncated
    )
    options = {
        "maxColumns": str(_MAX_PARSER_FIELDS + len(names) + 1),
        **RFC_4180_OPTIONS,
    }
    return from_csv(concat(lit(","), parser_input), schema, options)


def is_valid_record(text: Column, field_count: int | None = None) -> Column:
    """Return whether ``text`` is one correctly quoted record, with ``field_count`` fields if specified."""
    quantifier = "*" if field_count is None else f"{{{field_count - 1}}}"
    return text.rlike(rf"\A{_FIELD}(?:,{_FIELD}){quantifier}+\z")


def ends_inside_quotes(line: Column) -> Column:
    """Return whether ``line`` ends inside a quoted field, starting a multiline record."""
    return line.rlike(rf"\A(?:{_LINE_FIELD},)*+{_UNCLOSED_QUOTED_FIELD}\z")


def line_count(record: Column) -> Column:
    """Count the non-empty lines in ``record``, each of which a line-based reader treats as a row."""
    return regexp_count(record, lit(r"[^\r\n]+"))
