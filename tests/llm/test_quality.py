import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from cinemetry.llm import quality, sketches
from cinemetry.llm.queries import adaptive_quality
from tests.llm.corpus import (
    write_data_folder,
    collect_as_dicts,
    make_document,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import assert_same_rows, read_dataset_rows, create_df, collect_rows

LONG_WORD_SYLLABLES = (5, 7)
PHRASE = "one two three four five six seven eight "

ROWS = [
    *[make_document(i, generate_text(i, 80)) for i in range(40)],
    *[
        make_document(100 + i, generate_text(i, 80, LONG_WORD_SYLLABLES), "fi")
        for i in range(40)
    ],
    *[
        make_document(200 + i, generate_text(i, 80).replace("a", "a#"), source="code")
        for i in range(40)
    ],
    make_document(300, generate_text(300, 80, LONG_WORD_SYLLABLES)),
    make_document(301, generate_text(301, 80), "fi"),
    make_document(302, generate_text(302, 80).replace("a", "a#")),
    make_document(303, generate_text(303, 80, LONG_WORD_SYLLABLES), "fi", "tiny"),
    make_document(304, generate_text(304, 80), "fi", "tiny"),
    make_document(305, generate_text(305, 19)),
    make_document(306, generate_text(306, 20)),
    make_document(307, PHRASE + generate_text(307, 37) + " " + PHRASE),
    make_document(308, PHRASE + generate_text(308, 38) + " " + PHRASE),
    *make_edge_case_documents(),
]


def reference_base_counts(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


@pytest.fixture(scope="module")
def judged(spark, tmp_path_factory):
    return collect_rows(
        adaptive_quality(
            spark, write_data_folder(tmp_path_factory.mktemp("quality"), ROWS)
        )
    )


@pytest.fixture(scope="module")
def broken_rules(judged):
    return {row[0]: row[-1] for row in judged}


def test_base_counts_match_brute_force(judged):
    assert_same_rows(
        [row[:7] for row in judged],
        [(row[0], *reference_base_counts(row[1])) for row in ROWS],
    )


def test_document_is_kept_only_if_base_checks_and_all_rules_pass(judged):
    assert all(
        is_kept == (not base_failed and not violations)
        for *_, base_failed, is_kept, violations in judged
    )
    assert [
        row[6] for row in sorted(row for row in judged if row[0] in range(305, 309))
    ] == [True, False, True, False]


def test_thresholds_are_computed_per_group(broken_rules):
    assert not any(
        broken_rules[first_id + i] for first_id in (0, 100, 200) for i in range(40)
    )
    assert [broken_rules[doc_id] for doc_id in (300, 301, 302)] == [
        ["word_length"],
        ["word_length"],
        ["symbols"],
    ]


def test_small_source_falls_back_to_language_thresholds(broken_rules):
    assert (broken_rules[303], broken_rules[304]) == ([], ["word_length"])


def test_filter_returns_passing_rows_and_preserves_columns(spark, judged, as_if_large):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    filtered_rows = collect_as_dicts(quality.filter_by_quality(docs_df))
    assert list(filtered_rows[0]) == docs_df.columns and preserves_conflicting_columns(
        filtered_rows
    )
    assert Counter(row["doc_id"] for row in filtered_rows) == Counter(
        row[0] for row in judged if row[7]
    )


def test_verdicts_agree_with_quality_labels(spark, sample_data):
    verdicts = {
        row["doc_id"]: row
        for row in collect_as_dicts(adaptive_quality(spark, str(sample_data)))
    }
    labels = [
        label
        for label in read_dataset_rows(sample_data, "labels")
        if not verdicts[label["doc_id"]]["base_failed"]
    ]
    for label in (0, 1):
        predictions = [
            verdicts[row["doc_id"]]["kept"] for row in labels if row["quality"] == label
        ]
        assert predictions.count(bool(label)) >= 0.98 * len(predictions) > 0


def test_merged_sketches_estimate_global_quantiles(spark):
    rng = random.Random(1)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)])
    values_df = create_df(
        spark,
        "part int, value double",
        [(rng.randrange(5), value) for value in [*values, None]],
    )
    merged_df = sketches.merge(
        sketches.build_quantile_sketches(values_df, ["part"], "value").withColumn(
            "all", lit(1)
        ),
        ["all"],
    )
    probabilities = {"tenth": 0.1, "median": 0.5, "top": 1.0}
    (estimates,) = collect_as_dicts(
        sketches.estimate_quantiles(merged_df, ["all"], **probabilities)
    )
    assert estimates["n"] == 2000
    for name, probability in probabilities.items():
        assert estimates[name] == pytest.approx(
            values[math.ceil(probability * 2000) - 1], rel=sketches.RELATIVE_ERROR
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_rows(adaptive_quality(spark, write_data_folder(tmp_path, []))) == []
