import math

import pytest
import tiktoken

from cinemetry.llm.bpe import Tokenizer
from cinemetry.llm.lengths import (
    length_histogram,
    length_quantiles,
    suffix_sums,
    truncated_totals,
)
from cinemetry.llm.queries import token_length_histogram
from tests.llm.corpus import (
    write_data_folder,
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows

ROWS = [
    make_document(
        doc_id, generate_text(doc_id % 30, 40 * (doc_id % 30)), source="ab"[doc_id % 2]
    )
    for doc_id in range(50)
]
ROWS += make_edge_case_documents()


@pytest.fixture(scope="module")
def lengths():
    tokenizer = Tokenizer.load()
    lengths_by_source = {}
    encoding = tiktoken.Encoding(
        "test",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks(),
        special_tokens={},
    )
    for _, text, _, source, _ in ROWS:
        lengths_by_source.setdefault(source, []).append(
            len(encoding.encode_ordinary(text or ""))
        )
    return {
        source: sorted(source_lengths)
        for source, source_lengths in lengths_by_source.items()
    }


@pytest.fixture(scope="module")
def histogram(spark):
    return length_histogram(
        with_conflicting_columns(documents(spark, ROWS)), Tokenizer.load(), ["source"]
    )


def reference_length_histogram(lengths):
    for length in set(lengths):
        tail_lengths = [n for n in lengths if n >= length]
        truncated_total = sum(min(n, length) for n in lengths)
        cdf = sum(n <= length for n in lengths) / len(lengths)
        yield length, lengths.count(length), len(tail_lengths), sum(
            tail_lengths
        ), truncated_total, cdf, len(lengths), sum(lengths)


def test_grouped_histogram_matches_brute_force(histogram, lengths):
    assert_same_rows(
        histogram,
        [
            (source, *bucket)
            for source, source_lengths in lengths.items()
            for bucket in reference_length_histogram(source_lengths)
        ],
    )


def test_corpus_histogram_matches_brute_force(spark, tmp_path, lengths):
    all_lengths = [
        length for source_lengths in lengths.values() for length in source_lengths
    ]
    assert_same_rows(
        token_length_histogram(spark, write_data_folder(tmp_path, ROWS)),
        reference_length_histogram(all_lengths),
    )


def test_truncated_totals_support_arbitrary_context_limits(histogram, lengths):
    limits = [0, 1, lengths["a"][10], 2048, 10**10]
    expected = [
        (
            source,
            limit,
            sum(n > limit for n in source_lengths),
            truncated_total := sum(min(n, limit) for n in source_lengths),
            sum(source_lengths) - truncated_total,
        )
        for source, source_lengths in lengths.items()
        for limit in limits
    ]
    assert_same_rows(truncated_totals(histogram, limits, ["source"]), expected)


def test_quantiles_are_exact(histogram, lengths):
    probabilities = [0.0, 0.5, 0.9, 1.0]
    expected = [
        (
            source,
            probability,
            source_lengths[max(0, math.ceil(probability * len(source_lengths)) - 1)],
        )
        for source, source_lengths in lengths.items()
        for probability in probabilities
    ]
    assert_same_rows(length_quantiles(histogram, probabilities, ["source"]), expected)


def test_suffix_sums_merges_partial_histograms(spark):
    merged_df = suffix_sums(
        create_df(spark, "length bigint, n_docs bigint", [(2, 1), (5000, 1), (2, 2)])
    )
    assert_same_rows(
        merged_df,
        [(2, 3, 4, 5006, 8, 0.75, 4, 5006), (5000, 1, 1, 5000, 5006, 1.0, 4, 5006)],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(token_length_histogram(spark, write_data_folder(tmp_path, [])))
        == []
    )
