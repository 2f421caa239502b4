import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cinemetry.llm.queries import url_verdicts
from cinemetry.llm.urls import UrlVocabulary, classify_urls
from tests.llm.corpus import (
    write_data_folder,
    collect_as_dicts,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, create_df, get_physical_plan, collect_rows

PAGES_SCHEMA = "page_id bigint, url string"

# Synthetic test URLs, each mapped to its expected (host, path, rule, verdict).
EXPECTED_URL_RESULTS = {
    "https://Shop.Example.COM/en/1?x=/y#z": (
        "shop.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://www.example.com/en/casino": (
        "www.example.com",
        "/en/casino",
        "www.example.com/en/",
        "allow",
    ),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://example.com?next=/en/": ("example.com", "", None, "allow"),
    "ftp://É.example.net/fr/a://b": ("É.example.net", "/fr/a://b", "net/fr/", "block"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "http://casino24.example.org/": ("casino24.example.org", "/", None, "block"),
    "http://example.org/?q=%43ASINO": ("example.org", "/", None, "block"),
    "http://example.org/essex/alphabets": (
        "example.org",
        "/essex/alphabets",
        None,
        "allow",
    ),
    "http://example.org/pills/pills": ("example.org", "/pills/pills", None, "allow"),
    "http://example.org/cheap-pills": ("example.org", "/cheap-pills", None, "block"),
    "http://example.org/buy-cheap": ("example.org", "/buy-cheap", None, "allow"),
    "http://example.org#" + "a/" * 100_000 + "xxx": ("example.org", "", None, "block"),
    "example.com/en/warez": ("", "", None, "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules_take_precedence_over_terms_and_plan_has_no_shuffle(spark, tmp_path):
    result = url_verdicts(
        spark,
        write_data_folder(
            tmp_path,
            create_arrow_table(PAGES_SCHEMA, enumerate(EXPECTED_URL_RESULTS)),
            "pages",
        ),
    )
    assert [row[1:5] for row in sorted(collect_rows(result))] == list(
        EXPECTED_URL_RESULTS.values()
    )
    assert "Exchange" not in get_physical_plan(result)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text("abB-1é", max_size=14))
def test_hits_match_per_term_regex_search(url):
    vocabulary = UrlVocabulary(
        ["aba", "a-a"], {"a": 0.5, "ab": 1.0, "b": 2.0, "b-a": 1.0}
    )
    terms = [*vocabulary.strict, *vocabulary.soft]
    counts = {
        term: len(re.findall(f"(?<![abé])(?={term}(?![abé]))", url.lower()))
        for term in terms
    }
    weights = [weight for term, weight in vocabulary.soft.items() if counts[term]]
    assert vocabulary.hits(url) == {
        "strict_hits": counts["aba"] + counts["a-a"],
        "soft_hits": len(weights),
        "soft_weight": sum(weights),
        "terms": sorted(filter(counts.get, counts)),
        "rejected": bool(
            counts["aba"] or counts["a-a"] or (len(weights) > 1 and sum(weights) >= 2)
        ),
    }


def test_preserves_duplicate_rows_and_their_columns_with_empty_vocabulary(spark):
    pages = with_conflicting_columns(
        create_df(spark, f"{PAGES_SCHEMA}, host int", [(None, "a://casino/", 5)] * 2)
    )
    classified_rows = collect_as_dicts(classify_urls(pages, UrlVocabulary([], {})))
    assert [(row["host"], row["rule"], row["verdict"]) for row in classified_rows] == [
        ("casino", None, "allow")
    ] * 2
    assert preserves_conflicting_columns(classified_rows, replaced=("verdict",))


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(
            url_verdicts(
                spark,
                write_data_folder(
                    tmp_path, create_arrow_table(PAGES_SCHEMA, []), "pages"
                ),
            )
        )
        == []
    )
