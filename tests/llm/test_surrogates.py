"""All names, addresses, numbers and secrets in this module are synthetic test data."""

import re

import pytest
from pyspark.sql.functions import col

from cinemetry.llm.entities import EntityDetector
from cinemetry.llm.queries import surrogate_texts
from cinemetry.llm.scripts import SCRIPTS
from cinemetry.llm.surrogates import assign_surrogates, replace_entities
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
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    evaluate,
    create_df,
    get_physical_plan,
    collect_rows,
)

LATIN, CYRILLIC, GREEK = SCRIPTS
LONG_TEXT = generate_text("long", 20_000)
TEXTS = {
    "people": "Anna Quill met Mr. Quill and JOHN DOE; Anna left, the quill stayed.",
    "people again": "Anna Quill",
    "titled": "Mrs. Zoe O'Neil",
    "scripts": "Мария Иванова, Борис Петров, Ελένη Παπαδοπούλου",
    "emails": "jo.7@Example.com JO.7@EXAMPLE.COM al@example.com",
    "phones": "+1 (415) 555-0100|415.555.0100|+44 20 7946 0958",
    "cards": "4111 1111 1111 1111|4111111111111111|9999888877776665",
    "numbers": "+1 (415) 555-0101 192.0.2.17 078-05-1120 2001:db8::8a2e:370",
    "iban": "DE89 3704 0044 0532 0130 00",
    "iban with letters": "FR14 2004 1010 0505 0001 3M02 606",
    "addresses": "221B Old Mill Road|221B OLD MILL ROAD|12, rue de la Plume|Calle del Tintero, 7|Federstraße 15a",
    "streets and identifiers": "Federgasse 415 555-0102|Calle Tintero 192.0.2.9|3 rue Plume Jo.8@example.com",
    "secret": 'TOKEN = "00AA11BB22CC33DD"!!',
    "long": f"{LONG_TEXT} al@example.com",
}
ROWS = [make_document(doc_id, text) for doc_id, text in enumerate(TEXTS.values())]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def replaced(spark):
    result = replace_entities(
        with_conflicting_columns(documents(spark, ROWS + make_edge_case_documents())),
        "key",
    )
    assert not re.search("EvalPython|InPandas|InArrow", get_physical_plan(result))
    return collect_as_dicts(result)


@pytest.fixture(scope="module")
def new(replaced):
    texts = {row["doc_id"]: row["text"] for row in replaced}
    return {name: texts[doc_id] for doc_id, name in enumerate(TEXTS)}


def test_name_surrogates_preserve_gender_case_and_coreference(new):
    match = re.fullmatch(
        r"(\S+) (\w+) met Mr\. \2 and ([A-Z-]+) ([A-Z]+); \1 left, the quill stayed\.",
        new["people"],
    )
    assert (
        match[1].istitle()
        and match[1].lower() in LATIN.female.split()
        and match[3].lower() in LATIN.male.split()
    )
    assert new["people again"] == f"{match[1]} {match[2]}"
    assert (
        len(
            {name.lower() for name in match.groups()} | {"anna", "quill", "john", "doe"}
        )
        == 8
    )
    assert (
        new["titled"].startswith("Mrs. ")
        and new["titled"].split()[1].lower() in LATIN.female.split()
    )


def test_name_surrogates_preserve_script(new):
    maria, ivanova, boris, petrov, eleni, surname = (
        new["scripts"].lower().replace(",", "").split()
    )
    assert maria in CYRILLIC.female.split() and ivanova.endswith(
        tuple(CYRILLIC.female_endings.split())
    )
    assert boris in CYRILLIC.male.split() and petrov.endswith(
        tuple(CYRILLIC.endings.split())
    )
    assert eleni in GREEK.female.split() and surname.endswith(
        tuple(GREEK.female_endings.split())
    )


@pytest.mark.parametrize(
    "name",
    ["emails", "phones", "cards", "numbers", "iban", "iban with letters", "secret"],
)
def test_replaces_identifiers_and_preserves_format(new, name):
    assert shape(new[name]) == shape(TEXTS[name])
    assert not any(
        value in new[name]
        for value in re.findall(r"[\w.@:-]{8,}|\d{4} \d{4}", TEXTS[name])
    )


def test_replaces_street_name_and_preserves_street_type(new):
    english, uppercase, french, spanish, german = new["addresses"].split("|")
    assert (
        re.fullmatch(r"\d{3}[A-Z] [A-Z][a-z]+ [A-Z][a-z]+ Road", english)
        and uppercase == english.upper()
    )
    assert re.fullmatch(r"\d\d, rue de la [A-Z][a-z]+", french)
    assert re.fullmatch(r"Calle del [A-Z][a-z]+, \d", spanish)
    assert re.fullmatch(r"[A-Z][a-z]+straße \d\d[a-z]", german)
    assert not re.search("Old|Mill|Plume|Tintero|Feder", new["addresses"])


def test_address_match_does_not_overlap_following_identifier(new):
    phone, host, email = new["streets and identifiers"].split("|")
    assert (
        re.fullmatch(r"Federgasse \d{3} \d{3}-\d{4}", phone) and "555-0102" not in phone
    )
    assert (
        re.fullmatch(r"Calle Tintero \d{3}\.\d\.\d\.\d", host) and ".0.2.9" not in host
    )
    assert (
        re.fullmatch(r"\d rue [A-Z][a-z]+ [A-Z][a-z]\.\d@[a-z]{7}\.com", email)
        and "example" not in email
    )


def test_differently_formatted_mentions_share_a_surrogate(new):
    mixed_case, uppercase, same_domain = new["emails"].lower().split()
    assert (
        mixed_case == uppercase != same_domain
        and mixed_case.split("@")[1] == same_domain.split("@")[1]
    )
    assert new["long"] == f"{LONG_TEXT} {same_domain}"
    us_with_code, us_without_code, uk_phone = (
        re.sub(r"\D", "", phone) for phone in new["phones"].split("|")
    )
    assert us_with_code == f"1{us_without_code}" and uk_phone.startswith("44")


def test_surrogates_are_valid_for_their_entity_type(new):
    spaced, unspaced, other_card = new["cards"].replace(" ", "").split("|")
    assert spaced == unspaced != other_card and unspaced[0] == "4"
    for card in (unspaced, other_card):
        assert (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(card[::-1])
            )
            % 10
            == 0
        )
    for iban in (new[name].replace(" ", "") for name in ("iban", "iban with letters")):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert all(int(octet) < 256 for octet in new["numbers"].split()[3].split("."))
    assert re.fullmatch('TOKEN = "[0-9A-F]{16}"!!', new["secret"])


def test_edge_case_and_pii_free_rows_are_unchanged(replaced):
    edge_case_rows = [row for row in replaced if row["doc_id"] not in range(len(TEXTS))]
    assert_same_rows(
        [tuple(row.values())[:5] for row in edge_case_rows], make_edge_case_documents()
    )
    assert not any(
        row["n_replaced"] for row in edge_case_rows
    ) and preserves_conflicting_columns(replaced)
    assert {row["doc_id"]: row["n_replaced"] for row in replaced}[0] == 6


def test_detector_ignores_non_pii_numbers_and_capitalized_words(spark):
    texts = [
        "v1.2.3.4.5",
        "3.1415926535897932",
        "2024-01-15 10:30:00",
        "300.1.1.1",
        "Public License",
        "Anna",
        None,
    ]
    texts += [
        "a 5 Mile road",
        "at 10:30 Wall Street opens",
        "Die Hauptstraße ist lang",
        "la calle tiene 12 casas",
    ]
    assert evaluate(
        spark, "string", texts, EntityDetector().finds_any(col("value"))
    ) == [False] * len(texts)


def test_surrogates_are_deterministic_per_key(spark, new, as_if_large):
    docs = documents(
        spark, [make_document(None, text) for text in TEXTS.values()] * 2
    ).repartition(3)
    assert sorted(
        row[1] for row in collect_rows(replace_entities(docs, "key"))
    ) == sorted([*new.values()] * 2)
    assert not {
        row[1] for row in collect_rows(replace_entities(docs, "another key"))
    } & set(new.values())


def test_surrogates_from_small_pools_do_not_collide_with_each_other_or_original_values(
    spark,
):
    entities = [("name", name, "female") for name in LATIN.female.split()[4:]]
    entities += [("ipv4", ".".join(str(number)), None) for number in range(1111, 4000)]
    entities += [("address", f"{number} lane street", None) for number in range(1, 10)]
    entities_df = create_df(spark, "kind string, value string, role string", entities)
    assignments = collect_rows(assign_surrogates(entities_df, "key", SCRIPTS))
    assert sorted(row[:2] for row in assignments) == sorted(
        entity[:2] for entity in entities
    )
    assert len({value for row in assignments for value in row[1:]}) == 2 * len(entities)
    assert all(
        set(surrogate.split("-")) <= set(LATIN.female.split())
        for kind, _, surrogate in assignments
        if kind == "name"
    )


def test_replaces_all_sample_identifiers_and_leaves_other_texts_unchanged(
    spark, sample_data
):
    replaced_texts = {
        doc_id: text
        for doc_id, text, _ in collect_rows(surrogate_texts(spark, str(sample_data)))
    }
    identifier_pattern = (
        r"\S+@\S+|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-fA-F]{40}"
    )
    match_count = 0
    for row in read_dataset_rows(sample_data, "documents"):
        values = re.findall(identifier_pattern, row["text"])
        match_count += len(values)
        assert not any(value in replaced_texts[row["doc_id"]] for value in values)
        assert values or replaced_texts[row["doc_id"]] == row["text"]
    assert match_count > 20


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert collect_rows(surrogate_texts(spark, write_data_folder(tmp_path, []))) == []
