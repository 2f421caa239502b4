import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from cinemetry.llm import language_model
from cinemetry.llm.markov import HiddenMarkovModel
from cinemetry.llm.queries import markov_scores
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
from tests.support import assert_same_rows, collect_rows

TWO_LANGUAGES = [
    make_document(
        doc_id, generate_text(doc_id, 120, (1, 2), "bd" if doc_id % 2 else "km")
    )
    for doc_id in range(120)
]
SEQUENCES = [
    np.array(symbols) for symbols in ([2], [0, 3, 3, 1, 2], [1, 1], [3, 0, 2, 2, 1])
]


@pytest.fixture(params=[1, 3, 4096], ids="pieces of {}".format)
def chain(request, monkeypatch):
    monkeypatch.setattr("cinemetry.llm.markov._PIECE_SYMBOLS", request.param)
    rng = np.random.default_rng(3)
    return HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )


def compute_path_probabilities(hmm, symbols):
    return {
        path: hmm.start[path[0]]
        * math.prod(hmm.transition[state_pair] for state_pair in pairwise(path))
        * math.prod(
            hmm.emission[state_and_symbol]
            for state_and_symbol in zip(path, symbols, strict=True)
        )
        for path in product(range(len(hmm.start)), repeat=len(symbols))
    }


def reference_tokenize(text):
    return [*split_into_words(text, lower=True), None]


def test_forward_algorithm_matches_sum_over_all_paths(chain):
    expected = [
        math.log10(sum(compute_path_probabilities(chain, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert chain.log10_likelihoods(SEQUENCES) == pytest.approx(expected)


def test_expected_counts_weight_paths_by_posterior(chain):
    start_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((3, 4))
    for symbols in SEQUENCES:
        path_probabilities = compute_path_probabilities(chain, symbols)
        for path, probability in path_probabilities.items():
            posterior = probability / sum(path_probabilities.values())
            start_counts[path[0]] += posterior
            for state_pair in pairwise(path):
                transition_counts[state_pair] += posterior
            np.add.at(emission_counts, (path, symbols), posterior)
    assert chain.expected_counts(SEQUENCES)[:-1] == pytest.approx(
        [*start_counts, *transition_counts.ravel(), *emission_counts.ravel()]
    )


def test_counts_and_base_scores_match_brute_force(spark, tmp_path):
    rows = TWO_LANGUAGES + make_edge_case_documents()
    held_out_mask = [
        row[0] is None or zlib.crc32(str(row[0]).encode()) % 10 == 0 for row in rows
    ]
    train_counts = Counter(
        token
        for row, is_held_out in zip(rows, held_out_mask, strict=True)
        if not is_held_out
        for token in reference_tokenize(row[1])
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    expected = []
    for (doc_id, text, *_), is_held_out in zip(rows, held_out_mask, strict=True):
        token_counts = [train_counts[token] for token in reference_tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                train_counts.total(),
                base_score,
            )
        )

    scored_rows = collect_rows(markov_scores(spark, write_data_folder(tmp_path, rows)))
    assert_same_rows([row[:6] for row in scored_rows], expected)
    assert all(-math.inf < row[6] < 0 for row in scored_rows)
    held_out_rows = [row for row in scored_rows if row[1] and row[0] in range(120)]
    assert held_out_rows and all(
        score > base_score + 0.2 * 120 for *_, base_score, score in held_out_rows
    )


def test_scores_are_exact_and_rare_word_probability_is_split_by_count(
    spark, as_if_large
):
    train_rows = [
        make_document(1, "a b a b a b c c d"),
        make_document(2, "A b e"),
        make_document(3, None),
    ]
    model = language_model.train(
        documents(spark, train_rows), states=2, passes=3, frequent_words=2
    )
    assert model.alphabet.words.to_pylist() == ["a", "b"] and model.train_tokens == 15
    assert sorted(model.history) == list(model.history)

    eval_rows = [
        make_document(1, "b c zebra A"),
        make_document(1, None),
        make_document(None, "d"),
    ]
    scored_rows = collect_as_dicts(
        language_model.score(
            model, with_conflicting_columns(documents(spark, eval_rows))
        )
    )
    assert preserves_conflicting_columns(scored_rows)
    symbols_and_rare_probs = {
        5: ([3, 1, 1, 2, 0], 2.1 / 4.4 * 0.1 / 4.4),
        1: ([0], 1),
        2: ([1, 0], 1.1 / 4.4),
    }
    assert sorted((row["n_tokens"], row["n_known"]) for row in scored_rows) == [
        (1, 1),
        (2, 2),
        (5, 4),
    ]
    for row in scored_rows:
        symbols, rare_prob = symbols_and_rare_probs[row["n_tokens"]]
        assert row["score"] == pytest.approx(
            math.log10(
                rare_prob
                * sum(compute_path_probabilities(model.chain, symbols).values())
            )
        )


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark, tmp_path):
    scored_rows = collect_rows(
        markov_scores(
            spark,
            write_data_folder(
                tmp_path / "untrained", [make_document(None, "two words")]
            ),
        )
    )
    assert scored_rows == [(None, True, 3, 0, 0, 0.0, 0.0)]
    assert (
        collect_rows(markov_scores(spark, write_data_folder(tmp_path / "empty", [])))
        == []
    )
