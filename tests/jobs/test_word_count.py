"""Tests for the word count job on text files."""

import pyarrow.parquet as pq

from cinemetry.jobs import word_count


def test_word_counts_are_written_in_descending_frequency_order(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text(
        "\ufeffred fox\n\n \t\nred\u00a0Red\r\n", encoding="utf-8"
    )
    (tmp_path / "in" / "b.txt").write_text(
        "fox\u3000red\n\ufeffred\x1fowl", encoding="utf-8"
    )
    word_count.run_word_count(spark, str(tmp_path / "in"), str(tmp_path))
    files = sorted(tmp_path.glob("word_counts/*/*.parquet"))
    written_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert written_rows == [("red", 4), ("fox", 2), ("Red", 1), ("owl", 1)]
