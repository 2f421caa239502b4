import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from cinemetry.llm.linking import (
    pairs_from_mask,
    iter_tile_blocks,
    build_comparison_tiles,
)
from cinemetry.llm.queries import simhash_groups
from cinemetry.llm.simhash import SimHash, drop_near_duplicates
from tests.llm.corpus import (
    write_data_folder,
    collect_as_dicts,
    make_document,
    documents,
    reference_connected_components,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    count_text_shuffles,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import assert_same_rows, evaluate, create_df, collect_rows

ROWS = [
    make_document(500 - i, f"{generate_text(i % 6, 400)} {generate_text(i, i // 6)}")
    for i in range(120)
]
ROWS += [
    make_document(1, generate_text(0, 400).upper()),
    make_document(None, generate_text(1, 400)),
    *make_edge_case_documents(),
]


def fingerprint(text):
    words = split_into_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_hamming_pairs(values, max_distance=3):
    pairs = combinations(range(len(values)), 2)
    return [
        (i, j)
        for i, j in pairs
        if ((values[i] ^ values[j]) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected():
    fingerprints = [fingerprint(row[1]) for row in ROWS]
    groups = reference_connected_components(
        len(ROWS), brute_force_hamming_pairs(fingerprints)
    )
    assert any(len({fingerprints[member] for member in group}) > 5 for group in groups)
    canonical_ids = [
        min({ROWS[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return fingerprints, groups, canonical_ids


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path, expected):
    fingerprints, _, canonical_ids = expected
    rows = [
        (row[0], f"{value:016x}", canonical_id)
        for row, value, canonical_id in zip(
            ROWS, fingerprints, canonical_ids, strict=True
        )
    ]
    assert_same_rows(simhash_groups(spark, write_data_folder(tmp_path, ROWS)), rows)


def test_deduplication_keeps_one_row_per_group(spark, expected, as_if_large):
    _, groups, canonical_ids = expected
    docs = with_conflicting_columns(documents(spark, ROWS))
    result = drop_near_duplicates(docs)
    assert count_text_shuffles(result) == 1
    deduplicated_rows = collect_as_dicts(result)
    indices = [ROWS.index(tuple(row.values())[:5]) for row in deduplicated_rows]
    assert sorted(min(groups[i]) for i in indices) == sorted(set(map(min, groups)))
    assert all(ROWS[i][0] == canonical_ids[i] for i in indices)
    assert list(deduplicated_rows[0]) == docs.columns and preserves_conflicting_columns(
        deduplicated_rows
    )


@pytest.mark.parametrize(("segment_bits", "as_many_as"), [(2, 10**8), (8, 100)])
def test_links_preserve_connectivity_across_grids_and_tiles(
    spark, segment_bits, as_many_as
):
    rng = random.Random(segment_bits)
    values = [0, 2**64 - 1]
    for _ in range(500):
        base = rng.choice(values) if rng.random() < 0.9 else rng.getrandbits(64)
        values.append(
            base
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 3, 4])))
        )
    nodes = np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()
    simhash = SimHash(segment_bits=segment_bits, part_size=8)
    links = collect_rows(
        simhash.links(
            create_df(spark, "node bigint", [(node,) for node in nodes]), as_many_as
        )
    )
    actual = reference_connected_components(
        len(nodes), [(nodes.index(src), nodes.index(dst)) for src, dst in links]
    )
    assert actual == reference_connected_components(
        len(nodes), brute_force_hamming_pairs(nodes)
    )


def test_point_encodes_bit_count_per_segment(spark):
    points = evaluate(
        spark,
        "bigint",
        [0xE0A8, -1, -(2**63)],
        SimHash(segment_bits=4).point(col("value")),
    )
    assert points == [0x7031, -1, 2**60]


def test_grids_scale_with_corpus_size_and_tolerate_any_three_bit_flips():
    layouts = [SimHash().grids(count) for count in (10**5, 10**7, 10**9)]
    assert list(map(len, layouts)) == [4, 10, 20]
    for flipped_bits in combinations([1 << bit for bit in range(64)], 3):
        assert all(
            any(not grid & sum(flipped_bits) for grid in grids) for grids in layouts
        )


def test_large_cell_splits_into_bounded_tiles_covering_each_pair_once(
    spark, monkeypatch
):
    monkeypatch.setattr("cinemetry.llm.linking._PAIRS_AT_ONCE", 50)
    members = create_df(
        spark, "cell int, node bigint", [(node // 100, node) for node in range(103)]
    )
    (batch,) = (
        build_comparison_tiles(members, 10).toArrow().combine_chunks().to_batches()
    )
    nodes, compared_pairs = batch["members"].flatten().field("node").to_pylist(), []
    assert max(batch["members"].value_lengths().to_pylist()) <= 40
    for left, right in iter_tile_blocks(batch):
        full_mask = np.ones((len(nodes[left]), len(nodes[right])), bool)
        assert 0 < full_mask.size <= 50
        compared_pairs += [
            (nodes[i], nodes[j])
            for i, j in zip(*pairs_from_mask(full_mask, left, right), strict=True)
        ]
    expected_pairs = [*combinations(range(100), 2), *combinations(range(100, 103), 2)]
    assert sorted(tuple(sorted(pair)) for pair in compared_pairs) == expected_pairs


def test_large_clique_members_are_compared_only_with_non_members(spark):
    members = create_df(
        spark,
        "cell int, node bigint, clique bigint",
        [(0, n, 7 if n < 200 else None) for n in range(203)],
    )
    sizes = [
        len(row["members"])
        for row in collect_as_dicts(build_comparison_tiles(members, 10, "clique"))
    ]
    assert len(sizes) == 21 and sum(sizes) == 200 + 3 * 21


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert collect_rows(simhash_groups(spark, write_data_folder(tmp_path, []))) == []
