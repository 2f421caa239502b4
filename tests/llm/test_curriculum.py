import re
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col, from_json

from cinemetry.llm.columns import word_count
from cinemetry.llm.curriculum import (
    Curriculum,
    assign_positions,
    add_stored_row_numbers,
    training_order,
)
from cinemetry.llm.queries import curriculum_mix
from tests.llm.corpus import (
    write_data_folder,
    collect_as_dicts,
    make_document,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    count_text_shuffles,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows

SOURCE_COUNTS = {"B": 2, "a": 300, "b": 10, "é": 250, "": 400}
ROWS = [
    make_document(
        1000 * source_index + i, generate_text((source, i), 20 + i % 40), source=source
    )
    for source_index, (source, count) in enumerate(SOURCE_COUNTS.items())
    for i in range(count)
]
ROWS += [*make_edge_case_documents(), make_document(-1, "", source="wordless")]


def schedule(spark, **weights):
    weights_df = create_df(
        spark,
        "source string, weights string",
        [(source, str(knot_weights)) for source, knot_weights in weights.items()],
    )
    return weights_df.withColumn("weights", from_json("weights", "array<double>"))


def reference_water_filling(source_sizes, weights):
    targets, remaining_budget = {}, sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 3 * source_sizes[source]
            for source, allocation in allocations.items()
            if allocation > 3 * source_sizes[source]
        }
        if not capped_targets:
            return targets | allocations
        targets, remaining_budget = targets | capped_targets, remaining_budget - sum(
            capped_targets.values()
        )
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


@pytest.fixture(scope="module")
def mixed(spark, tmp_path_factory):
    return collect_as_dicts(
        curriculum_mix(spark, write_data_folder(tmp_path_factory.mktemp("mix"), ROWS))
    )


def test_source_totals_match_water_filling_targets_within_half_a_document(mixed):
    assert Counter((row["doc_id"], row["size"]) for row in mixed) == Counter(
        (r[0], len(split_into_words(r[1]))) for r in ROWS
    )
    source_sizes = Counter()
    for row in mixed:
        source_sizes[row["source"]] += row["size"]
    targets = reference_water_filling(
        source_sizes,
        dict(zip(["", "B", "a", "b", "web", "wordless", "é", None], cycle([5, 2, 1]))),
    )
    assert (
        targets["B"] == 3 * source_sizes["B"] and targets["web"] < source_sizes["web"]
    )
    for source, target in targets.items():
        source_rows = [row for row in mixed if row["source"] == source]
        assert all(
            row["source_size"] == source_sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
    assert all(
        row["taken"] == row["size"] * len(row["positions"]) <= 3 * row["size"]
        for row in mixed
    )


def test_mix_is_deterministic_regardless_of_partitioning(
    spark, tmp_path, mixed, as_if_large
):
    assert_same_rows(
        curriculum_mix(spark, write_data_folder(tmp_path, ROWS[::-1])),
        [tuple(row.values()) for row in mixed],
    )


def test_document_is_scheduled_when_cumulative_demand_reaches_its_midpoint(spark):
    # Cumulative demand is 200 * t^2 for the "rising" source and 200 * t for the "steady" source.
    doc_sizes = [("rising", 200), ("steady", 100), ("unlisted", 100), (None, None)]
    docs_df = create_df(spark, "source string, words bigint", doc_sizes)
    curriculum = Curriculum(schedule(spark, rising=[0, 2], steady=[1, 1]))
    scheduled_rows = collect_as_dicts(
        assign_positions(with_conflicting_columns(docs_df), curriculum, col("words"))
    )
    positions = {row["source"]: row["positions"] for row in scheduled_rows}
    assert positions["rising"] == pytest.approx([100 + 200 * 0.5**0.5])
    assert positions["steady"] == pytest.approx([50 + 200 / 16, 150 + 200 * 9 / 16])
    assert positions["unlisted"] == positions[None] == []
    assert preserves_conflicting_columns(scheduled_rows, replaced=("size", "target"))


def test_stored_order_follows_schedule_without_python_udfs(spark, tmp_path):
    rows = [
        make_document(doc_id, "word " * 10, source=("early", "late")[doc_id % 2])
        for doc_id in range(400)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    curriculum = Curriculum(
        schedule(spark, early=[3, 1, 0], late=[0, 0, 3]), knots=(0, 0.25, 1)
    )
    ordered_df = training_order(
        docs_df, curriculum, word_count("text"), position_col="at"
    )
    plan = get_physical_plan(ordered_df)
    assert (
        ordered_df.columns == [*docs_df.columns, "at"] and "rangepartitioning" in plan
    )
    assert not re.search("EvalPython|InPandas|InArrow", plan)

    ordered_df.write.option("maxRecordsPerFile", 70).parquet(str(tmp_path / "mix"))
    stored_rows = sorted(
        collect_as_dicts(
            add_stored_row_numbers(spark.read.parquet(str(tmp_path / "mix")))
        ),
        key=lambda row: row["at"],
    )
    assert [row["sequence_no"] for row in stored_rows] == list(range(400))
    assert all(
        abs(row["at"] - cumulative_words) <= 15
        for row, cumulative_words in zip(
            stored_rows, accumulate([10] * 400), strict=True
        )
    )
    early_counts = [
        sum(row["source"] == "early" for row in stored_rows[start : start + 100])
        for start in range(0, 400, 100)
    ]
    assert (
        early_counts[0] == 100
        and early_counts == sorted(set(early_counts), reverse=True)
        and sum(early_counts) == 175
    )


def test_join_and_running_sum_share_one_shuffle(spark, as_if_large):
    ordered_df = training_order(
        documents(spark, ROWS[:5]),
        Curriculum(schedule(spark, a=[1, 1])),
        word_count("text"),
    )
    assert count_text_shuffles(ordered_df) == 2


def test_knots_must_be_strictly_increasing(spark):
    with pytest.raises(ValueError, match="knots"):
        Curriculum(schedule(spark), knots=(0, 0.5, 0.5, 1))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_rows(curriculum_mix(spark, write_data_folder(tmp_path, []))) == []
