"""Test that large CSV files are split across tasks and that their records round-trip unchanged."""

import csv
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from cinemetry.sources.files import read_csv
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings

FIELDS = {"number": "int", "a": "string", "b": "string"}


@pytest.fixture(autouse=True)
def tiny_splits_on_a_large_cluster(spark, monkeypatch):
    monkeypatch.setattr("cinemetry.sources.large_csv.task_slots", lambda _: 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4KB"}):
        yield


def write_csv(path, rows, line_end="\n"):
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([list(FIELDS), *rows])


def test_preserves_multiline_records_across_split_boundaries(spark, tmp_path):
    rng = random.Random(0)

    def generate_field():
        return (
            "".join(
                rng.choices(
                    ["ab", "字", " ", ",", '"', "\\", "\n", "\r\n"], k=rng.randrange(5)
                )
            )
            or None
        )

    rows = [(i, generate_field(), generate_field()) for i in range(1500)]
    rows.insert(700, (-1, 'looks,"like",a record\n' * 500, "longer than two splits"))
    write_csv(tmp_path / "large.csv", rows[:1400])
    write_csv(tmp_path / "windows.csv", rows[1400:], line_end="\r\n")
    write_csv(tmp_path / "only-header.csv", [])

    result_df = read_csv(spark, str(tmp_path), FIELDS)
    assert_same_rows(result_df, rows)
    assert len(collect_rows(result_df.select(spark_partition_id()).distinct())) > 5


@pytest.mark.parametrize("strays", [1, 2])
def test_unescaped_quote_does_not_consume_subsequent_records(spark, tmp_path, strays):
    rows = [
        (i, '5" disk' if i in (10, 1000)[:strays] else "plain", "x")
        for i in range(1500)
    ]
    (tmp_path / "large.csv").write_text(
        "\n".join(["number,a,b", *(",".join(map(str, row)) for row in rows)])
    )
    result_df = read_csv(spark, str(tmp_path), FIELDS)
    assert "Scan csv" not in get_physical_plan(result_df)
    assert_same_rows(result_df, rows)


@pytest.mark.parametrize("oversized_from", [0, 10**9])
def test_both_readers_return_same_rows_for_all_line_endings(
    spark, tmp_path, monkeypatch, oversized_from
):
    monkeypatch.setattr(
        "cinemetry.sources.files.oversized_from", lambda *_: oversized_from
    )
    # Synthetic records; the last one is intentionally truncated.
    lines = [
        "",
        "number,a,b",
        '1,"A\r\nB","C\nD\rE"',
        "",
        '2,5" disk,"x\n""y"""',
        f"3,a,b{',' * 21_000}",
    ]
    lines.append('4,"open,end')
    for i, line_end in enumerate(["\n", "\r\n", "\r"]):
        (tmp_path / f"{i}.csv").write_bytes(line_end.join(lines).encode())
    expected = [
        (1, "A\r\nB", "C\nD\rE"),
        (2, '5" disk', 'x\n"y"'),
        (3, "a", "b"),
        (4, "open,end", None),
    ]
    assert_same_rows(read_csv(spark, str(tmp_path), FIELDS), expected * 3)


def test_many_normal_sized_files_are_read_without_shuffle(spark, tmp_path):
    for i in range(10):
        write_csv(tmp_path / f"{i}.csv", [(1, "a", "b")] * 500)
    for path in (str(tmp_path), f"{tmp_path}/*.csv"):
        assert "Exchange" not in get_physical_plan(read_csv(spark, path, FIELDS))
