"""JSON validation and typed extraction of top-level object members.

Sensor firmware writes JSON like Python's ``json`` module, so NaN, Infinity, -Infinity and
duplicate keys must be accepted. No built-in Spark parser matches these rules: ``try_parse_json``
rejects such input, while ``from_json`` accepts single quotes and ignores trailing text. Tokens are
therefore validated with a regex, and Spark's parser only checks their nesting. That parser also fails
on very deep nesting and very long numbers or keys, so those rare inputs fall back to a fold over
their tokens.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    map_entries,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    when,
)

from cinemetry.functions.binding import let

# RFC 8259 tokens, plus NaN, Infinity and -Infinity.
_WHITESPACE = r"[ \t\n\r]*"
_STRING = r'"(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NON_STRING_SCALAR = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null|NaN|-?Infinity"

_QUOTE = r'"|(?<!\\)(?:\\\\)*+\\u0022'
_KEY = f"{_STRING}{_WHITESPACE}:{_WHITESPACE}"
_MEMBER = f"(?>{_WHITESPACE}{_KEY}(?:{_STRING}|{_NON_STRING_SCALAR}){_WHITESPACE})"
_FLAT_OBJECT = rf"\A{_WHITESPACE}\{{{_MEMBER}(?:,{_MEMBER})*+\}}{_WHITESPACE}\z"
_TOKENS_ONLY = rf"\A(?:[ \t\n\r\[\]{{}}:,]+|{_STRING}|{_NON_STRING_SCALAR})*+\z"

# Input shorter than this cannot exceed any of Spark's JSON parser limits.
_PARSER_SAFE_BYTES = 1000

# Pushdown automaton with one state letter per open value. Each transition maps the top state and a token ("s" for
# a string, "0" for any other scalar) to its replacement. The document goes from T to E. An array goes from a to b
# after an element and c after a comma. An object goes from o to k after a key, v after the colon, m after the value
# and n after a comma.
_STATE_AFTER_VALUE = {"T": "E", "a": "b", "c": "b", "v": "m"}
_STATE_PUSHED_BY_TOKEN = {"s": "", "0": "", "[": "a", "{": "o"}
_TRANSITIONS = {
    **{
        state + token: next_state + pushed
        for state, next_state in _STATE_AFTER_VALUE.items()
        for token, pushed in _STATE_PUSHED_BY_TOKEN.items()
    },
    **{
        "a]": "",
        "b]": "",
        "b,": "c",
        "o}": "",
        "m}": "",
        "m,": "n",
        "os": "k",
        "ns": "k",
        "k:": "v",
    },
}


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value, at any nesting depth.

    Flat objects, which nearly all senders publish, take a fast path with a single regex match.
    """
    normalized = regexp_replace(
        regexp_replace(text, _STRING, '""'), _NON_STRING_SCALAR, "0 "
    )

    def array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), normalized, lit(suffix)))

    # The appended sentinel element is counted only if the parser consumed the entire input.
    is_parsable = array_length("]").eqNullSafe(1) & array_length(",0]").eqNullSafe(2)
    is_single_value = is_parsable | (
        _may_exceed_parser_limits(text) & _has_valid_structure(normalized)
    )
    return (
        when(text.rlike(_FLAT_OBJECT), True)
        .when(text.rlike(_TOKENS_ONLY), is_single_value)
        .otherwise(False)
    )


def json_numbers(text: Column, field_types: Mapping[str, str]) -> Column:
    """Extract numeric fields from valid JSON into a struct; ``field_types`` maps keys to types.

    For duplicate keys, the last value is used. A value that is not a number of the requested type,
    such as a quoted number, yields null for that field only.
    """

    def extract_numbers(members: Column) -> Column:
        values = {key: _last_value(members, key) for key in field_types}
        numbers = {
            key: when(~value.startswith(" "), value.try_cast(field_types[key]))
            for key, value in values.items()
        }
        return struct(*[number.alias(key) for key, number in numbers.items()])

    return _with_marked_members(text, extract_numbers)


def json_string(text: Column, key: str) -> Column:
    """Extract and decode the last value for ``key`` in valid JSON, or return null if it is not a string."""

    def extract_string(members: Column) -> Column:
        value = _last_value(members, key)
        return when(value.startswith(" "), _unmark_string(value))

    return _with_marked_members(text, extract_string)


def json_keys(text: Column) -> Column:
    """Return the distinct top-level keys of valid JSON, or null if it is not an object."""
    return _with_marked_members(
        text,
        lambda members: array_distinct(
            reverse(transform(members["key"], _unmark_string))
        ),
    )


def _with_marked_members(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an object's members in reverse order, with strings and keys marked by a leading space.

    All values are passed as text. A space is inserted after every quote, literal or escaped: it becomes part
    of the string after an opening quote and is plain whitespace after a closing one. Non-objects yield null
    and skip the parser, which would incur the cost of an exception for each one.
    """
    marked_text = regexp_replace(text, _QUOTE, "$0 ")
    parsed = map_entries(from_json(marked_text, "map<string,string>"))
    members = coalesce(
        parsed, when(_may_exceed_parser_limits(text), _members_from_tokens(marked_text))
    )
    return let(when(text.rlike(rf"\A{_WHITESPACE}\{{"), reverse(members)), func)


def _last_value(members: Column, key: str) -> Column:
    return get(members, array_position(members["key"], f" {key}") - 1)["value"]


def _unmark_string(string: Column) -> Column:
    return replace(substr(string, lit(2)), lit('" '), lit('"'))


def _may_exceed_parser_limits(text: Column) -> Column:
    return octet_length(text) >= _PARSER_SAFE_BYTES


def _has_valid_structure(normalized: Column) -> Column:
    tokens = regexp_extract_all(replace(normalized, lit('""'), lit("s")), lit(r"\S"), 0)
    transitions = str_to_map(
        lit(" ".join(f"{k}={v}" for k, v in _TRANSITIONS.items())), lit(" "), lit("=")
    )

    def consume_token(stack: Column, token: Column) -> Column:
        """Apply a transition to the stack, stored top first. An invalid token yields null, which propagates."""
        return concat(
            reverse(transitions[concat(substring(stack, 1, 1), token)]),
            substr(stack, lit(2)),
        )

    return aggregate(tokens, lit("T"), consume_token).eqNullSafe("E")


def _members_from_tokens(text: Column) -> Column:
    """Extract the top-level members of a valid object, truncating nested values to their opening bracket."""

    def consume_token(acc: Column, token: Column) -> Column:
        is_closing = token.isin("]", "}")
        depth = (
            acc["depth"] + token.rlike(r"[\[{]\z").cast("int") - is_closing.cast("int")
        )
        members = when(
            (acc["depth"] == 1) & ~is_closing, array_append(acc["kept"], token)
        ).otherwise(acc["kept"])
        return struct(depth.alias("depth"), members.alias("kept"))

    def decode_token(token: Column) -> Column:
        string = get(from_json(concat(lit("["), token, lit("]")), "array<string>"), 0)
        return when(token.startswith('"'), string).otherwise(token)

    def parse_member(token: Column) -> Column:
        key = regexp_extract(token, rf"\A{_STRING}", 0)
        value = regexp_replace(token, rf"\A{_KEY}", "")
        return struct(
            decode_token(key).alias("key"), decode_token(value).alias("value")
        )

    tokens = regexp_extract_all(
        text, lit(rf"(?:{_KEY})?(?:{_STRING}|{_NON_STRING_SCALAR}|[\[{{])|[\]}}]"), 0
    )
    initial_state = struct(
        lit(0).alias("depth"), array().cast("array<string>").alias("kept")
    )
    return transform(
        aggregate(tokens, initial_state, consume_token)["kept"], parse_member
    )
