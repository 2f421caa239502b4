"""Check pairs at edit distance 1 against a brute-force pairwise comparison."""

import random
from itertools import combinations, product
from os.path import commonprefix

from cinemetry.operators.edits import one_edit_pairs
from tests.support import assert_same_rows, create_df


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def assert_matches_brute_force(spark, keyed_texts):
    keyed_texts = sorted(set(keyed_texts))
    df = create_df(
        spark,
        "id bigint, key int, text string",
        [(i, *entry) for i, entry in enumerate(keyed_texts)],
    )
    actual = one_edit_pairs(df, ["key"], "text", "id").selectExpr(
        "a.key", "a.text AS one", "b.text AS other"
    )
    pairs = combinations(keyed_texts, 2)
    assert_same_rows(
        actual,
        [
            (key_a, a, b)
            for (key_a, a), (key_b, b) in pairs
            if key_a == key_b and is_one_edit_apart(a, b)
        ],
    )


def test_all_short_texts_over_small_alphabet(spark, either_scale):
    texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("a字😀", repeat=length)
    ]
    assert_matches_brute_force(
        spark, [(1, text) for text in texts] + [(2, text) for text in texts[::3]]
    )


def test_edits_at_every_position_of_a_long_text(spark):
    base = "".join(random.Random(0).choices("abé", k=270))
    edited = [
        base[:i] + inserted + base[i + n_deleted :]
        for i in range(271)
        for inserted, n_deleted in [("x", 0), ("x", 1), ("", 1)]
    ]
    assert_matches_brute_force(spark, [(1, text) for text in [base, *edited]])


def test_very_long_texts_are_compared_without_truncation(spark):
    base = "".join(random.Random(0).choices("abcdé", k=100_000))
    assert_matches_brute_force(
        spark,
        [(1, text) for text in [base, base + "x", base[:-2] + "yz", "x" + base[1:]]],
    )
