"""Pseudonymize PII with synthetic values of the same kind, using only built-in DataFrame functions.

Candidates for each distinct entity are generated from a keyed hash. A candidate is rejected if it is a real
value in the corpus or is assigned to another entity, and unassigned entities retry with new candidates. Every
mention of an entity is then replaced with its surrogate, preserving the mention's case and format. The mapping
is one-to-one across the corpus: equal values stay equal and distinct values stay distinct.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count_if,
    element_at,
    explode,
    initcap,
    inline,
    left,
    length,
    lit,
    lower,
    lpad,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cinemetry.functions.binding import let, evaluate_once
from cinemetry.functions.names import quoted_col
from cinemetry.llm.columns import temp_column_names
from cinemetry.llm.entities import (
    FORMATTED_KINDS,
    STREET_SUFFIXES,
    STREET_WORDS,
    EntityDetector,
    normalize_entity_value,
    extract_preserved_prefix,
)
from cinemetry.llm.scripts import Script
from cinemetry.operators.joins import lookup_join
from cinemetry.sources.scratch import materialize, stash

_CANDIDATES_PER_DRAW = 4
_MAX_DRAWS = 16
# Identifiers may get longer if no unused value with the same format is found within this many draws.
_FORMAT_PRESERVING_DRAWS = 4


def replace_entities(
    docs: DataFrame,
    key: str,
    detector: EntityDetector = EntityDetector(),
    text_col: str = "text",
    count_col: str = "n_replaced",
) -> DataFrame:
    """Replace PII in the full text of each row with surrogates, and store the replacement count in ``count_col``.

    Names keep their gender and script, addresses their street type, and identifiers their format and case;
    card and bank account numbers get valid check digits. Output is deterministic for a given ``key`` and corpus.
    Keep the key and any query plans containing its digest secret: either can be used to test guessed values.

    Text without PII, including null and empty text, is returned unchanged with a count of 0 and is not
    shuffled. Ids are not used, so null and duplicate ids are safe, and identical texts stay identical.
    Other columns are preserved, but an existing ``count_col`` is overwritten. Empty input produces empty output.
    """
    row_id_col, segments_col, replacements_col = temp_column_names(
        docs, "row", "pieces", "fresh"
    )
    has_pii = detector.finds_any(quoted_col(text_col))
    segmented = docs.where(has_pii).withColumn(
        segments_col, detector.pieces(quoted_col(text_col))
    )
    indexed = materialize(
        segmented.drop(text_col).withColumn(row_id_col, monotonically_increasing_id())
    )

    kind, original = col("kind"), col("written")
    mentions = (
        indexed.select(row_id_col, inline(segments_col))
        .where(kind.isNotNull())
        .withColumn("lead", extract_preserved_prefix(kind, col("text")))
        .withColumn("written", substr("text", length("lead") + 1))
        .withColumn("value", normalize_entity_value(kind, original))
    )
    entities = mentions.groupBy("kind", "value").agg(
        mode("role", deterministic=True).alias("role")
    )
    replacement = struct(
        "place",
        concat("lead", _apply_original_format(kind, col("surrogate"), original)).alias(
            "text"
        ),
    )
    replacements = (
        lookup_join(
            mentions,
            assign_surrogates(entities, key, detector.scripts),
            ["kind", "value"],
        )
        .groupBy(row_id_col)
        .agg(collect_list(replacement).alias(replacements_col))
    )

    non_pii_segments = F.filter(segments_col, lambda segment: segment["kind"].isNull())
    sorted_segments = sort_array(
        concat(
            transform(
                non_pii_segments, lambda segment: segment.dropFields("kind", "role")
            ),
            replacements_col,
        )
    )
    pseudonymized = (
        indexed.join(replacements, row_id_col, "left")
        .withColumn(replacements_col, coalesce(replacements_col, array()))
        .withColumns(
            {
                text_col: array_join(sorted_segments["text"], ""),
                count_col: size(replacements_col).cast("long"),
            }
        )
        .drop(row_id_col, segments_col, replacements_col)
    )
    return (
        docs.where(~has_pii)
        .withColumn(count_col, lit(0).cast("long"))
        .unionByName(pseudonymized)
    )


def assign_surrogates(
    entities: DataFrame, key: str, scripts: Sequence[Script]
) -> DataFrame:
    """Assign each entity (``kind``, ``value``, ``role``) a unique ``surrogate`` that matches no real value.

    When the candidate pool runs low, names become compound and identifiers get longer. If an entity still
    has no surrogate, this raises an error rather than leaking the original value.
    """
    secret = lit(hashlib.sha256(key.encode()).hexdigest())
    pending = materialize(entities)
    reserved = pending.select(col("value").alias("surrogate"))
    assigned = None
    for draw_no in range(_MAX_DRAWS):
        seed = _keyed_hash(secret, col("kind"), col("value"), lit(draw_no), col("rank"))
        ranked = pending.withColumn(
            "rank", explode(lit(list(range(_CANDIDATES_PER_DRAW))))
        )
        seeded = ranked.withColumn("seed", evaluate_once(seed))
        generator = _CandidateGenerator(secret, col("seed"), draw_no, scripts)
        candidate = generator.candidate(col("kind"), col("value"), col("role"))
        result = stash(
            _match_candidates(
                pending,
                seeded.withColumn("surrogate", candidate).drop("seed"),
                reserved,
            ),
            waiting=count_if(col("surrogate").isNull()),
        )
        matched = result.rows.where(col("surrogate").isNotNull()).drop("role")
        reserved = reserved.union(matched.select("surrogate"))
        assigned = matched if assigned is None else assigned.union(matched)
        if not result.observed["waiting"]:
            return assigned
        pending = result.rows.where(col("surrogate").isNull()).drop("surrogate")
    raise RuntimeError(f"{result.observed['waiting']} entities found no free surrogate")


def _match_candidates(
    pending: DataFrame, candidates: DataFrame, reserved: DataFrame
) -> DataFrame:
    """Match each unreserved candidate to the entity that ranks it highest, then keep each entity's best match."""
    claims = candidates.unionByName(
        reserved.withColumn("rank", lit(-1)), allowMissingColumns=True
    )
    best_claims = claims.groupBy("surrogate").agg(
        F.min(struct("rank", *pending.columns)).alias("claim")
    )
    matched = best_claims.select("surrogate", "claim.*").where(col("rank") >= 0)
    return (
        matched.unionByName(pending, allowMissingColumns=True)
        .groupBy(pending.columns)
        .agg(min_by("surrogate", "rank").alias("surrogate"))
    )


@dataclass(frozen=True)
class _CandidateGenerator:
    """Generates one lowercase surrogate candidate from a ``seed``."""

    secret: Column
    seed: Column
    draw_no: int
    scripts: Sequence[Script]

    def candidate(self, kind: Column, value: Column, role: Column) -> Column:
        padded = concat(value, lit(self._growth))
        phone_prefix = when(value.startswith("0"), "0").otherwise(
            self._choice("first", "23456789")
        )
        return (
            when(
                kind == "name",
                self._by_script(value, lambda script: self._name(script, value, role)),
            )
            .when(kind == "email", self._email(value))
            .when(kind == "address", self._address(value))
            .when(
                kind == "phone",
                concat(phone_prefix, self._scrambled(substr(padded, lit(2)))),
            )
            .when(kind == "ssn", self._scrambled(padded, digits="1234578"))
            .when(kind == "card", self._card(padded))
            .when(kind == "iban", self._iban(padded))
            .when(kind == "ipv4", self._ipv4(value))
            .when(
                value.rlike("^[0-9a-f:]+$"), self._scrambled(padded, letters="abcdef")
            )
            .otherwise(self._scrambled(padded))
        )

    @property
    def _growth(self) -> str:
        return "0" * (self.draw_no + 1 - _FORMAT_PRESERVING_DRAWS)

    def _number(self, salt: Column | str, upper_bound: Column | int) -> Column:
        return pmod(xxhash64(self.seed, lit(salt)), lit(upper_bound)).cast("int")

    def _choice(self, salt: Column | str, options: Sequence[str]) -> Column:
        return split(lit(" ".join(options)), " ")[self._number(salt, len(options))]

    def _by_script(
        self, text: Column, build_expr: Callable[[Script], Column]
    ) -> Column:
        """Apply ``build_expr`` to the script of the first character of ``text``, defaulting to the first script."""
        default_script, *other_scripts = self.scripts
        branches = [
            when(text.rlike(rf"^\p{{Is{script.name}}}"), build_expr(script))
            for script in other_scripts
        ]
        return coalesce(*branches, build_expr(default_script))

    def _scrambled(
        self, value: Column, digits: str = string.digits, letters: str | None = None
    ) -> Column:
        """Replace the digits and letters of ``value`` with pseudorandom ones, preserving each letter's script."""

        def replace_char(char: Column, index: Column) -> Column:
            letter = self._by_script(
                char, lambda script: self._choice(index, letters or script.letters)
            )
            replacement = when(char.rlike(r"\d"), self._choice(index, digits)).when(
                char.rlike(r"\pL"), letter
            )
            return replacement.otherwise(char)

        return array_join(transform(split(value, ""), replace_char), "")

    def _compound(self, name_pool: str, separator: str) -> Column:
        return concat_ws(
            separator,
            *[
                self._choice(str(part), name_pool.split())
                for part in range(self.draw_no + 1)
            ],
        )

    def _surname(self, script: Script, value: Column) -> Column:
        ending = self._choice("ending", script.endings.split())
        if female_endings := script.female_endings.split():
            is_female = value.rlike(f"(?:{'|'.join(female_endings)})$")
            ending = when(is_female, self._choice("ending", female_endings)).otherwise(
                ending
            )
        return concat(self._compound(script.stems, ""), ending)

    def _name(self, script: Script, value: Column, role: Column) -> Column:
        genders = ("female", "male", "neutral")
        given_names = [
            when(role == gender, self._compound(getattr(script, gender), "-"))
            for gender in genders
        ]
        return coalesce(*given_names, self._surname(script, value))

    def _address(self, value: Column) -> Column:
        """Generate a new house number and replace each street name word with a surname in the first script."""

        def replace_word(word: Column, index: Column) -> Column:
            surname = replace(self, seed=xxhash64(self.seed, index))._surname(
                self.scripts[0], word
            )
            return (
                when(
                    word.rlike(r"^\d"),
                    self._scrambled(
                        concat(lit(self._growth), word), digits="123456789"
                    ),
                )
                .when(word.rlike(f"^(?:{STREET_WORDS})$"), word)
                .otherwise(
                    concat(
                        surname, regexp_extract(word, f"(?:{STREET_SUFFIXES})?,?$", 0)
                    )
                )
            )

        return array_join(transform(split(value, " "), replace_word), " ")

    def _email(self, value: Column) -> Column:
        """Generate an email address, mapping each domain consistently and preserving its top-level domain."""
        local_part, domain, tld = (
            regexp_extract(value, r"(.*)(@.*)(\..*)", group) for group in (1, 2, 3)
        )
        new_domain = let(
            _keyed_hash(self.secret, domain),
            lambda seed: replace(self, seed=seed)._scrambled(domain),
        )
        return concat(
            self._scrambled(concat(local_part, lit(self._growth))), new_domain, tld
        )

    def _card(self, value: Column) -> Column:
        """Generate a card number with the original network digit and a valid Luhn check digit."""

        def apply_luhn_weight(digit: Column, index: Column) -> Column:
            return (
                when(index % 2 == 0, translate(digit, string.digits, "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        def add_check_digit(digits: Column) -> Column:
            total = aggregate(
                transform(split(reverse(digits), ""), apply_luhn_weight),
                lit(0),
                lambda acc, x: acc + x,
            )
            return concat(digits, pmod(-total, lit(10)).cast("string"))

        return let(
            concat(left(value, lit(1)), self._scrambled(substr(value, lit(3)))),
            add_check_digit,
        )

    def _iban(self, value: Column) -> Column:
        """Generate an IBAN with the original country code and valid ISO 7064 check digits."""
        country = left(value, lit(2))

        def update_remainder(remainder: Column, char: Column) -> Column:
            number = conv(char, 36, 10)
            return concat(remainder.cast("string"), number).cast("int") % 97

        def build_iban(account: Column) -> Column:
            remainder = aggregate(
                split(concat(account, country, lit("00")), ""), lit(0), update_remainder
            )
            return concat(
                country, lpad((98 - remainder).cast("string"), 2, "0"), account
            )

        return let(self._scrambled(substr(value, lit(5))), build_iban)

    def _ipv4(self, value: Column) -> Column:
        """Generate an IPv4 address, keeping each octet's digit count during the format-preserving draws."""

        def replace_octet(octet: Column, index: Column) -> Column:
            min_value, range_size = (
                element_at(lit(table), length(octet))
                for table in ([1, 10, 100], [9, 90, 155])
            )
            new_octet = (
                self._number(index, 256)
                if self._growth
                else min_value + self._number(index, range_size)
            )
            return new_octet.cast("string")

        return array_join(transform(split(value, r"\."), replace_octet), ".")


def _keyed_hash(secret: Column, *parts: Column) -> Column:
    return sha2(concat_ws("|", secret, *[part.cast("string") for part in parts]), 256)


def _apply_original_format(kind: Column, surrogate: Column, original: Column) -> Column:
    """Apply the case and format of the ``original`` mention to ``surrogate``."""

    def match_char_case(new: Column, old: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    def match_word_case(new: Column, old: Column) -> Column:
        return (
            when(old == lower(old), new)
            .when(old == upper(old), upper(new))
            .otherwise(initcap(new))
        )

    words = zip_with(split(surrogate, " "), split(original, " "), match_word_case)
    formatted_parts = zip_with(
        split(original, r"\w"),
        split(upper(surrogate), ""),
        lambda sep, char: concat_ws("", sep, char),
    )
    return (
        when(kind.isin(*FORMATTED_KINDS), array_join(formatted_parts, ""))
        .when(kind == "address", array_join(words, " "))
        .when(original == upper(original), upper(surrogate))
        .when(
            kind == "name", translate(initcap(translate(surrogate, "-", " ")), " ", "-")
        )
        .otherwise(
            array_join(
                zip_with(split(surrogate, ""), split(original, ""), match_char_case), ""
            )
        )
    )
