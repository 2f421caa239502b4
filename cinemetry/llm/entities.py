"""Regex-based detection of PII in text: structured identifiers and person names."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from cinemetry.functions.binding import let
from cinemetry.llm.scripts import SCRIPTS, Script

# Caseless scripts do not put spaces around numbers, so only cased letters and digits continue a token.
_TOKEN_CHARS = r"0-9\p{LC}"
_START = rf"(?<![{_TOKEN_CHARS}])"
_END = rf"(?![{_TOKEN_CHARS}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}{1,40}+(?:-\p{Lu}\p{L}{1,40}+)?"

_FEMALE_TITLES = "mrs|ms|miss|madame|mme|frau|señora|sra|госпожа|κυρία"
_MALE_TITLES = "mr|monsieur|herr|señor|господин|κύριος"
_TITLE = rf"(?iu:{_FEMALE_TITLES}|{_MALE_TITLES}|dr|prof)\.? "

_SECRET_LABEL = (
    r"""(?i:api[_-]?key|password|passwd|secret|token)["']? {0,4}[:=] {0,4}["']?"""
)
_PHONES = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}",
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,10}",
    r"0\d(?:[ .]\d\d){4}",
    r"0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}",
)

# Street types follow the name in English, precede it in French and Spanish, and are a suffix in German.
_ENGLISH_STREETS = "street|avenue|road|lane|boulevard|ave|blvd"
_FRENCH_STREETS = "rue|avenue|boulevard|chemin|impasse"
_SPANISH_STREETS = "calle|avenida|paseo"
STREET_SUFFIXES = "straße|strasse|gasse|allee"
_PARTICLES = "de|del|des|du|la|las|le|les|los"
STREET_WORDS = "|".join(
    [_ENGLISH_STREETS, _FRENCH_STREETS, _SPANISH_STREETS, _PARTICLES]
)

_STREET_NAME = rf"(?:(?:{_PARTICLES}) ){{0,2}}(?:[dl]['’])?{_NAME}(?: {_NAME}){{0,2}}"
# A house number after the street must not be the start of another identifier.
_TRAILING_HOUSE_NUMBER = r"[1-9]\d{0,2}[A-Za-z]?(?![.:@_%+-]\w| \(?\d{3,4}\b)"
_ADDRESSES = (
    rf"(?<!\d[.,:-])[1-9]\d{{0,4}}+[A-Za-z]? (?:{_NAME} ){{1,3}}(?=\p{{Lu}})(?i:{_ENGLISH_STREETS})",
    rf"(?<!\d[.,:-])[1-9]\d{{0,3}}+,? (?i:{_FRENCH_STREETS}) {_STREET_NAME}(?![\w.%+-]{{0,64}}@)",
    rf"(?=\p{{Lu}})(?i:{_SPANISH_STREETS}) {_STREET_NAME},? {_TRAILING_HOUSE_NUMBER}",
    rf"\p{{Lu}}(?=\p{{L}}{{1,48}}+ \d)\p{{L}}{{2,40}}(?i:{STREET_SUFFIXES}) {_TRAILING_HOUSE_NUMBER}",
)


@dataclass(frozen=True)
class IdentifierPattern:
    """The regex for one ``kind`` of identifier. ``lead`` matches a non-identifying prefix to preserve."""

    kind: str
    pattern: str
    lead: str = ""


def _number(*patterns: str) -> str:
    """Build a regex that matches any of ``patterns``, except within a longer dotted number."""
    return rf"(?=[\d+(])(?<!\d\.)(?:{'|'.join(patterns)})(?!\.\d)"


# The first match determines the kind. Check digits are not validated, since a mistyped number is still PII.
IDENTIFIER_PATTERNS = (
    IdentifierPattern(
        "email",
        rf"[{_TOKEN_CHARS}][{_TOKEN_CHARS}._%+-]{{0,63}}+@(?:[{_TOKEN_CHARS}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,63}}",
    ),
    IdentifierPattern(
        "card",
        _number(r"\d{15,16}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{5}"),
    ),
    IdentifierPattern("ssn", _number(r"\d{3}-\d\d-\d{4}")),
    IdentifierPattern("ipv4", _number(rf"(?:{_OCTET}\.){{3}}{_OCTET}")),
    IdentifierPattern(
        "phone", _number(*_PHONES), lead=r"\+(?:[17]|\d{1,3}(?=\D)|\d\d)|1(?=\D)"
    ),
    IdentifierPattern(
        "ipv6",
        rf"{_HEXTET}+:(?:(?:{_HEXTET}:){{6}}{_HEXTET}|(?:{_HEXTET}:){{1,5}}(?::{_HEXTET}){{1,5}})",
    ),
    IdentifierPattern(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4} ?\d{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,5}(?: ?\d{1,3})?",
    ),
    IdentifierPattern("address", "|".join(_ADDRESSES)),
    IdentifierPattern(
        "secret",
        rf"{_SECRET_LABEL}(?=[\w+/-]{{0,99}}\d)[\w+/-]{{8,}}+|AKIA[A-Z\d]{{16}}|gh[opsru]_\w{{36,}}+",
        lead=rf"{_SECRET_LABEL}|AKIA|gh[opsru]_",
    ),
)
_ANY_IDENTIFIER = "|".join(identifier.pattern for identifier in IDENTIFIER_PATTERNS)

# For these kinds, spaces and punctuation are only formatting and are ignored when comparing mentions.
FORMATTED_KINDS = ("card", "iban", "phone", "ssn")


@dataclass(frozen=True)
class EntityDetector:
    """Detects ``IDENTIFIER_PATTERNS`` and names that follow a title or start with a given name from ``scripts``.

    Once a person is detected, every capitalized occurrence of any word of their name in that text is a mention.
    """

    scripts: Sequence[Script] = SCRIPTS

    def finds_any(self, text: Column) -> Column:
        """Return whether ``text`` contains an entity mention; false for null."""
        may_have_identifier = text.rlike("[0-9:@_]") | text.contains("AKIA")
        has_mention = (
            may_have_identifier & text.rlike(_with_token_boundaries(_ANY_IDENTIFIER))
        ) | text.rlike(self._person)
        return coalesce(has_mention, lit(False))

    def pieces(self, text: Column) -> Column:
        """Split ``text`` into span structs of ``place``, ``text``, ``kind`` and ``role``.

        ``kind`` is null between mentions. For a "name", ``role`` is "female", "male", "neutral" or "surname".
        """

        def split_into_spans(names: Column) -> Column:
            pattern = when(
                size(names) > 0, _with_token_boundaries(f"{_ANY_IDENTIFIER}|{_NAME}")
            ).otherwise(_with_token_boundaries(_ANY_IDENTIFIER))
            null_string = lit(None).cast("string")

            def match_to_span(matched_text: Column, index: Column) -> Column:
                def build_span(role: Column) -> Column:
                    kind = when(role.isNotNull(), "name").otherwise(
                        _classify_identifier(matched_text)
                    )
                    return _span_struct(2 * index + 1, matched_text, kind, role)

                return let(
                    get(names, array_position(names["value"], lower(matched_text)) - 1)[
                        "role"
                    ],
                    build_span,
                )

            gaps = transform(
                split(text, pattern),
                lambda gap, index: _span_struct(
                    2 * index, gap, null_string, null_string
                ),
            )
            return concat(
                gaps, transform(regexp_extract_all(text, pattern, 0), match_to_span)
            )

        person_mentions = array_distinct(regexp_extract_all(text, lit(self._person), 0))
        return let(
            array_distinct(flatten(transform(person_mentions, self._name_parts))),
            split_into_spans,
        )

    @property
    def _person(self) -> str:
        prefix = rf"(?=\p{{L}}++\.? \p{{Lu}})(?:{_TITLE}|(?iu:{self._given('female', 'male', 'neutral')}) )"
        return rf"(?=\p{{Lu}}){_START}{prefix}(?:(?:{_NAME}|\p{{Lu}}\.) ){{0,2}}(?!{_TITLE}){_NAME}{_END}"

    def _given(self, *roles: str) -> str:
        return "|".join(
            name
            for script in self.scripts
            for role in roles
            for name in getattr(script, role).split()
        )

    def _name_parts(self, full_name: Column) -> Column:
        def classify_name_part(word: Column) -> Column:
            role = (
                when(full_name.endswith(concat(lit(" "), word)), "surname")
                .when(word.rlike(f"(?iu)^(?:{self._given('female')})$"), "female")
                .when(word.rlike(f"(?iu)^(?:{self._given('male')})$"), "male")
                .when(
                    full_name.rlike(
                        f"(?iu)^(?:{_FEMALE_TITLES}|{self._given('female')})[. ]"
                    ),
                    "female",
                )
                .when(
                    full_name.rlike(
                        f"(?iu)^(?:{_MALE_TITLES}|{self._given('male')})[. ]"
                    ),
                    "male",
                )
                .otherwise("neutral")
            )
            return struct(lower(word).alias("value"), role.alias("role"))

        return transform(
            regexp_extract_all(full_name, lit(f"{_START}(?!{_TITLE}){_NAME}"), 0),
            classify_name_part,
        )


def extract_preserved_prefix(kind: Column, mention: Column) -> Column:
    """Extract the prefix of a mention that is left unchanged, such as a country code or a secret's label."""
    prefixes = [
        when(
            kind == identifier.kind,
            regexp_extract(mention, f"^(?:{identifier.lead})", 0),
        )
        for identifier in IDENTIFIER_PATTERNS
        if identifier.lead
    ]
    return coalesce(*prefixes, lit(""))


def normalize_entity_value(kind: Column, raw_value: Column) -> Column:
    """Normalize case and formatting so that all mentions of an entity have the same value."""
    return lower(
        when(
            kind.isin(*FORMATTED_KINDS), regexp_replace(raw_value, r"\W", "")
        ).otherwise(raw_value)
    )


def _with_token_boundaries(pattern: str) -> str:
    return f"{_START}(?:{pattern}){_END}"


def _classify_identifier(text: Column) -> Column:
    return coalesce(
        *[
            when(text.rlike(f"^(?:{identifier.pattern})$"), identifier.kind)
            for identifier in IDENTIFIER_PATTERNS
        ]
    )


def _span_struct(position: Column, text: Column, kind: Column, role: Column) -> Column:
    return struct(
        position.alias("place"),
        text.alias("text"),
        kind.alias("kind"),
        role.alias("role"),
    )
