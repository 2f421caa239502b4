import math

import numpy as np
import pyarrow as pa

from cinemetry.llm.embeddings import CellIndex, near_duplicate_vectors
from cinemetry.llm.queries import embedding_groups
from tests.llm.corpus import (
    write_data_folder,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def table(rows, element_type=pa.float32()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def to_unit_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_deduplicate(matrix):
    adjacency = (
        to_unit_vectors(matrix.astype(float)) @ to_unit_vectors(matrix.astype(float)).T
        >= 0.95
    )
    canonical_ids = list(
        map(
            min,
            reference_connected_components(
                len(matrix), np.argwhere(adjacency).tolist()
            ),
        )
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, canonical_id, vec_id == canonical_id)
        for vec_id, canonical_id in enumerate(canonical_ids)
    ]


def test_high_recall_and_no_false_positives_near_similarity_threshold(spark, tmp_path):
    rng = np.random.default_rng(0)
    originals = to_unit_vectors(rng.normal(size=(1500, 64)))
    noise = rng.normal(size=(1500, 64))
    orthogonal = to_unit_vectors(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    cosines = np.where(np.arange(1500) < 1000, 0.9501, 0.9499)[:, None]
    matrix = np.vstack(
        [originals, 7 * (cosines * originals + np.sqrt(1 - cosines**2) * orthogonal)]
    ).astype(np.float32)

    actual = sorted(
        collect_rows(
            embedding_groups(
                spark,
                write_data_folder(tmp_path, table(enumerate(matrix)), "embeddings"),
            )
        )
    )
    expected = brute_force_deduplicate(matrix)
    assert all(
        row in (expected_row, (row[0], 0, row[0], True))
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in expected) == 2000
        and sum(row[1] for row in actual) >= 0.98 * 2000
    )


def test_edges_are_counted_once_in_cluster_of_near_and_exact_duplicates(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + 0.2 * rng.normal(size=(90, 16))
    matrix = np.vstack(
        [rng.normal(size=(80, 16)), cluster, *[cluster[:2]] * 40]
    ).astype(np.float32)
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(table(enumerate(matrix)))
    )
    assert_same_rows(
        near_duplicate_vectors(vectors_df, index=CellIndex(cells=7, part_size=16)),
        brute_force_deduplicate(matrix),
    )


def test_finds_all_edges_when_one_cluster_holds_a_third_of_the_rows(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=64) + 0.15 * rng.normal(size=(1000, 64))
    matrix = np.vstack([rng.normal(size=(2000, 64)), cluster]).astype(np.float32)
    assert_same_rows(
        near_duplicate_vectors(spark.createDataFrame(table(enumerate(matrix)))),
        brute_force_deduplicate(matrix),
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [1.0, 0.01]),
        (22, [1.0, 0.0, 0.0]),
        (23, [0.0, 1.0]),
        (23, [0.0, 1.0]),
        (None, [-1.0, -1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(12)] + [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (23, 1, 23, True),
        (None, 0, None, True),
    ]
    assert_same_rows(
        near_duplicate_vectors(spark.createDataFrame(table(rows, pa.float64()))),
        expected,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(
            embedding_groups(
                spark, write_data_folder(tmp_path, table([]), "embeddings")
            )
        )
        == []
    )
