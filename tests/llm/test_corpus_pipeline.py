from collections import Counter

import pytest

import corpus_pipeline
from cinemetry.llm.bpe import Tokenizer
from tests.llm.corpus import (
    write_data_folder,
    collect_as_dicts,
    make_document,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

# Synthetic address, not real PII.
EMAIL_ADDRESS = "someone.7@example.com"

CLEAN_DOCUMENTS = [
    make_document(doc_id, generate_text(doc_id, 100), source="aaaaabbc"[doc_id % 8])
    for doc_id in range(63)
]
PII_DOCUMENT = make_document(63, f"{generate_text(63, 99)} {EMAIL_ADDRESS}", source="c")
REJECTED_DOCUMENTS = [
    make_document(100, "short"),
    make_document(101, CLEAN_DOCUMENTS[3][1].upper()),
    make_document(102, CLEAN_DOCUMENTS[4][1].title()),
    CLEAN_DOCUMENTS[5],
]


def test_pipeline_applies_all_stages(spark, tmp_path):
    rows = collect_as_dicts(
        corpus_pipeline.run(
            spark,
            write_data_folder(
                tmp_path, [*REJECTED_DOCUMENTS, *CLEAN_DOCUMENTS, PII_DOCUMENT]
            ),
        )
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(range(64))
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )

    tokens_by_id = {rank: token for token, rank in Tokenizer.load().ranks().items()}
    decoded_texts = {
        row["doc_id"]: b"".join(map(tokens_by_id.get, row["token_ids"])).decode()
        for row in rows
    }
    assert [decoded_texts[doc_id] for doc_id in range(63)] == [
        row[1] for row in CLEAN_DOCUMENTS
    ]
    assert (
        decoded_texts[63].startswith(generate_text(63, 99))
        and "@" in decoded_texts[63]
        and EMAIL_ADDRESS not in decoded_texts[63]
    )

    sources = [
        row["source"] for row in sorted(rows, key=lambda row: row["sequence_no"])
    ]
    assert sources[:32].count("c") < sources[32:].count("c") and sources[:32].count(
        "a"
    ) > sources[32:].count("a")


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [8999, 8999, 8999, 9009, None]),
        ("simhash_near_dedup", [8999, 8999, 9000, *range(9003, 9010), None]),
        ("pii_surrogates", [8999, 8999, 8999, *range(9000, 9010), None, None]),
        ("source_mixing", None),
    ],
)
def test_stage_handles_edge_cases_and_preserves_columns(spark, name, ids):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    rows = collect_as_dicts(result_df)
    assert result_df.dtypes == docs_df.dtypes and preserves_conflicting_columns(rows)
    assert {tuple(row.values())[:5] for row in rows} <= set(make_edge_case_documents())
    id_counts = Counter(row["doc_id"] for row in rows)
    assert (
        id_counts == Counter(ids)
        if ids
        else (id_counts[None], id_counts[9009], id_counts[9000], id_counts[9002])
        == (3, 1, 0, 0)
    )


def test_tokenize_handles_edge_cases(spark):
    rows = collect_as_dicts(
        corpus_pipeline.tokenize(
            spark,
            with_conflicting_columns(documents(spark, make_edge_case_documents())),
            "",
        )
    )
    assert [row["round_trips"] for row in rows] == [True] * len(
        make_edge_case_documents()
    )
    assert [row["token_ids"] for row in rows[:2]] == [[], []]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_data_folder(tmp_path, []))) == []
    )
