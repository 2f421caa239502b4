"""URL filtering with a weighted vocabulary and explicit rules for known hosts and paths.

A single Aho-Corasick pass over each URL finds all terms, regardless of vocabulary size. No shuffle is needed.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from cinemetry.llm.columns import temp_column_names, sanitize_text
from cinemetry.llm.tasks import apply_text_udf

_HITS_TYPE = pa.struct(
    {
        "strict_hits": pa.int64(),
        "soft_hits": pa.int64(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
        "rejected": pa.bool_(),
    }
)


@dataclass(frozen=True)
class UrlRule:
    """An "allow" or "block" ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocklist terms for URL filtering.

    A URL is rejected if it contains any ``strict`` term, or at least two distinct ``soft`` terms whose
    weights sum to ``soft_limit`` or more.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    soft_limit: float = 2.0

    def hits(self, url: str) -> dict:
        """Summarize the vocabulary matches in ``url``, ignoring case and percent-encoding."""
        matches = list(self._whole_terms(unquote(url).lower()))
        strict_hits = sum(weight is None for _, weight in matches)
        weights = [weight for weight in dict(matches).values() if weight is not None]
        return {
            "strict_hits": strict_hits,
            "soft_hits": len(weights),
            "soft_weight": sum(weights),
            "terms": sorted(dict(matches)),
            "rejected": strict_hits > 0
            or (len(weights) > 1 and sum(weights) >= self.soft_limit),
        }

    def _whole_terms(self, url: str) -> Iterator[tuple[str, float | None]]:
        """Yield matches with no adjacent letter, so "sex" does not match "essex". Strict terms have weight None."""
        for end, (term, weight) in (
            self._automaton.iter(url) if len(self._automaton) else ()
        ):
            start = end + 1 - len(term)
            if (
                not url[start - 1 : start].isalpha()
                and not url[end + 1 : end + 2].isalpha()
            ):
                yield term, weight

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in [*self.soft.items(), *dict.fromkeys(self.strict).items()]:
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()
        return automaton


# Pornography, gambling, pill mills, piracy, spam and tracking. Terms that are more often harmless have lower weights.
DEFAULT_VOCABULARY = UrlVocabulary(
    strict="camgirls casino casinos cialis hentai keygen porn porno pornography viagra warez xxx".split(),
    soft={
        **dict.fromkeys(
            "bets betting erotic escort escorts jackpot nude payday pills roulette sex spam".split(),
            1.5,
        ),
        **dict.fromkeys(
            "ads adult affiliate bet bonus crack dating lottery poker popup replica slots".split(),
            1.0,
        ),
        **dict.fromkeys(
            "adserver clicks giveaway loans pharmacy torrent track tracker webcam".split(),
            1.0,
        ),
        **dict.fromkeys(
            "buy cash cheap discount farm free girls hot live prize win".split(), 0.5
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    vocabulary: UrlVocabulary = DEFAULT_VOCABULARY,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Classify each URL in ``pages``, adding or replacing these columns:

    - ``host``, from the first "://" to "/", "?" or "#", with ASCII letters lowercased, and ``path``, from
      there to "?" or "#". Both are empty if the URL is null or has no "://";
    - ``rule``: the longest matching rule in ``rules``, with ties broken by list order, or null;
    - ``verdict``: the matching rule's verdict, else "block" if the vocabulary rejects the URL, else "allow";
    - ``strict_hits``, the distinct ``soft_hits``, their total ``soft_weight``, and the matched ``terms``.

    The full URL is searched regardless of length. Null and empty URLs match no terms and are allowed. Rows
    are classified independently, so duplicates get the same verdict.
    """
    url, (hits_col,) = sanitize_text(url_col), temp_column_names(pages, "hits")
    broadcast_vocabulary = pages.sparkSession.sparkContext.broadcast(vocabulary)

    def match_terms(urls: pa.Array) -> pa.Array:
        return pa.array(
            list(map(broadcast_vocabulary.value.hits, urls.to_pylist())), _HITS_TYPE
        )

    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.withColumn(
        hits_col,
        apply_text_udf(match_terms, from_arrow_type(_HITS_TYPE).simpleString(), url),
    ).withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    vocabulary_verdict = when(col(hits_col)["rejected"], "block").otherwise("allow")
    output_columns = {
        "rule": coalesce(
            *[when(_fits(rule), str(rule)) for rule in sorted_rules],
            lit(None).cast("string"),
        ),
        "verdict": coalesce(
            *[when(_fits(rule), rule.verdict) for rule in sorted_rules],
            vocabulary_verdict,
        ),
        **{
            name: col(hits_col)[name]
            for name in ("strict_hits", "soft_hits", "soft_weight", "terms")
        },
    }
    return parsed.withColumns(output_columns).drop(hits_col)


def _fits(rule: UrlRule) -> Column:
    return concat(lit("."), "host").endswith(f".{rule.host}") & col("path").startswith(
        rule.path
    )
