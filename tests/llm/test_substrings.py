import random

import pytest

from cinemetry.crosscheck import duckdb_sql
from cinemetry.llm.queries import repeated_passages
from cinemetry.llm.substrings import remove_duplicate_spans
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    write_data_folder,
    collect_as_dicts,
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    write_parquet,
)


def brute_force_deduplicate(rows, width):
    def get_ngrams(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(split_into_words(text)), doc_id))
    for doc_id, text, *_ in rows:
        words = split_into_words(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            words
        ), len(removed)


@pytest.mark.parametrize("width", [1, 9, 10])
def test_partial_duplicate_removal_matches_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        make_document(
            rng.randrange(-40, 40), " ".join(rng.choices("ab", k=rng.randrange(30)))
        )
        for _ in range(90)
    ]
    rows += make_edge_case_documents()
    result = collect_rows(
        remove_duplicate_spans(with_conflicting_columns(documents(spark, rows)), width)
    )
    actual = [
        (doc_id, split_into_words(text), *counts) for doc_id, text, *counts, _ in result
    ]
    assert_same_rows(actual, brute_force_deduplicate(rows, width))


def test_removes_maximal_spans_at_any_offset_and_preserves_remaining_whitespace(spark):
    passage, rows = split_into_words(generate_text("passage", 60, (3, 3))), []
    for offset in range(26):
        prefix = "".join(f"w{offset}.{i}\t" for i in range(offset))
        rows.append(
            make_document(10 + offset, f"{prefix}{'  '.join(passage)}\nend{offset}\n")
        )
    rows += [
        make_document(doc_id, " ".join(passage[:length]))
        for doc_id, length in [(1, 49), (None, 60), (99, 50)]
    ]
    actual = {
        row["doc_id"]: row
        for row in collect_as_dicts(remove_duplicate_spans(documents(spark, rows)))
    }
    assert [actual[doc_id]["n_removed"] for doc_id in (1, None, 10, 99)] == [
        0,
        0,
        0,
        50,
    ]
    for offset in range(1, 26):
        assert actual[10 + offset]["repeats"] == [
            {"first_word": offset, "n_words": 60, "source_id": 10}
        ]
    assert (actual[12]["text"], actual[99]["text"], actual[10]["text"]) == (
        "w2.0\tw2.1\tend2\n",
        "",
        rows[0][1],
    )


def test_duplicate_rows_exceeding_batch_size_are_searched_once_and_all_returned(spark):
    rows = [
        make_document(1, generate_text(1, 60)),
        *[make_document(2, f"{generate_text(1, 60)} end")] * 50,
        *[make_document(None, None)] * 2,
    ]
    actual = remove_duplicate_spans(documents(spark, rows), batch_bytes=5000).drop(
        "repeats"
    )
    assert_same_rows(
        actual,
        [
            (1, generate_text(1, 60), 60, 0),
            *[(2, "end", 61, 60)] * 50,
            *[(None, "", 0, 0)] * 2,
        ],
    )


def test_query_matches_reference_sql_and_shuffles_text_once(
    spark, tmp_path, sample_data
):
    rows = [
        *read_dataset_rows(sample_data, "documents")[:400],
        *make_edge_case_documents(),
    ]
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    result = repeated_passages(spark, str(tmp_path))
    actual = collect_rows(result)
    assert_same_rows(actual, run_sql(tmp_path, duckdb_sql("repeated_passages"))[1])
    assert sum(row[2] for row in actual) > 1000
    assert get_physical_plan(result).count("ReusedExchange [") == 2


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert collect_rows(repeated_passages(spark, write_data_folder(tmp_path, []))) == []
