import hashlib
import unicodedata
from array import array

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat_ws, from_json, lit, replace

from cinemetry.llm import bpe
from cinemetry.llm.prefix_encoder import PrefixEncoder
from cinemetry.llm.queries import bpe_round_trip
from tests.llm.corpus import (
    write_data_folder,
    collect_as_dicts,
    make_document,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    create_df,
    get_physical_plan,
    collect_rows,
)

FRAGMENTS = [
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "'",
    "'ll",
    "re",
    "é",
    "ñ",
    "中文",
    "🙂",
    "12",
    "...",
    "-" * 9,
    "\x1c",
    "\xa0",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(st.characters(max_codepoint=0x52F), max_size=3)
).map("".join)
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.load()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return PrefixEncoder(tokenizer.ranks(), tokenizer.pattern)


@pytest.fixture(scope="module")
def library(tokenizer):
    return make_reference_encoder(tokenizer.ranks())


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@DETERMINISTIC_SETTINGS
@given(st.lists(TEXTS, max_size=4))
def test_token_ids_match_tiktoken(tokenizer, encoder, library, texts):
    expected = list(map(library, texts))
    assert [array("i", encoder.encode(text)).tolist() for text in texts] == expected
    assert (
        bpe._encode_texts(tokenizer, pa.array(texts, pa.string())).to_pylist()
        == expected
    )


def test_whitespace_splitting_matches_tiktoken(tokenizer, library):
    texts = [
        f"a {char}b{char} c  {char}"
        for char in map(chr, range(0x3001))
        if not char.isprintable()
    ]
    texts = [text for text in texts if unicodedata.category(text[-1]) != "Cn"]
    assert bpe._encode_texts(tokenizer, pa.array(texts)).to_pylist() == list(
        map(library, texts)
    )


def test_encode_uses_custom_split_pattern(spark, tokenizer, library):
    char_tokenizer = bpe.Tokenizer(tokenizer.rank_file, "(?s).")
    (row,) = collect_as_dicts(
        bpe.encode(documents(spark, [make_document(1, "the end")]), char_tokenizer)
    )
    assert row["token_ids"] == [library(char)[0] for char in "the end"]


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab"),
    st.text("ab", max_size=3),
)
def test_encoder_matches_tiktoken_for_arbitrary_merge_ranks(tokens, text, suffix):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    encoder = PrefixEncoder(ranks, bpe.SPLIT_PATTERN)
    prefix_table = encoder.table(text + suffix, text, encoder.table(text))
    assert encoder.ids(prefix_table) == make_reference_encoder(ranks)(text + suffix)


@DETERMINISTIC_SETTINGS
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_table_update_matches_full_recompute(
    encoder, prefix, old_span, new_span, suffix
):
    old_text = prefix + old_span + suffix
    new_text = prefix + new_span + suffix
    assert encoder.table(new_text, old_text, encoder.table(old_text)) == encoder.table(
        new_text
    )


def test_incremental_table_update_reuses_unaffected_entries(encoder):
    old_text = "first second third"
    sentinel_table = (
        [-7] * len("first") + encoder.table(" second") + [-7] * len(" third")
    )
    assert (
        encoder.table("first secant third", old_text, sentinel_table)
        == [-7] * 5 + encoder.table(" secant") + [-7] * 6
    )


def test_corpus_round_trips_without_shuffle(spark, tmp_path, sample_data, library):
    samples = [
        make_document(row["doc_id"], row["text"])
        for row in read_dataset_rows(sample_data, "documents")[:100]
    ]
    rows = [*samples, *make_edge_case_documents(), make_document(-1, "<|endoftext|>")]
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = library(text or "")
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text or "")
        ]
        expected.append((doc_id, len(token_ids), *digests))
    result_df = bpe_round_trip(spark, write_data_folder(tmp_path, rows))
    assert_same_rows(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_revise_updates_token_ids_after_append_and_edit(spark, tokenizer, library):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                make_document(1, "We'l"),
                make_document(2, None),
                make_document(3, "a cat sat  "),
            ],
        )
    )
    appended_df = bpe.revise(
        bpe.encode_for_editing(docs_df, tokenizer),
        tokenizer,
        concat_ws("", "text", lit("l go")),
    )
    edited_rows = collect_as_dicts(
        bpe.revise(
            appended_df, tokenizer, replace("text", lit("cat"), lit("caterpillar"))
        )
    )
    expected_texts = ["We'll go", "l go", "a caterpillar sat  l go"]
    assert [(row["text"], row["token_ids"]) for row in edited_rows] == [
        (text, library(text)) for text in expected_texts
    ]
    assert preserves_conflicting_columns(edited_rows)


def test_invalid_token_ids_decode_to_null(spark, tokenizer, library):
    json_arrays = [str(library("héllo")), "[]", None, "[1, null]", "[-1]", "[999999]"]
    ids_df = create_df(spark, "ids string", [(text,) for text in json_arrays]).select(
        from_json("ids", "array<int>").alias("ids")
    )
    assert [row[1] for row in collect_rows(bpe.decode(ids_df, tokenizer, "ids"))] == [
        "héllo".encode(),
        b"",
        *[None] * 4,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer(b"YQ== 0\n")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_rows(bpe_round_trip(spark, write_data_folder(tmp_path, []))) == []
