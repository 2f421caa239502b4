"""Tests for stored tables and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cinemetry.operators.ranking import keep_last
from cinemetry.operators.totals import Totals
from cinemetry.sources.filesystem import Location, ManagedFolder
from cinemetry.sources.scratch import release_scratch, stash
from cinemetry.sources.tables import (
    MOST_UNMERGED_WRITES,
    REVISION,
    KeyedTable,
    StoredTable,
)
from tests.support import assert_same_rows, create_df, settings

SUMS = Totals(["key"], "n")


def counts(spark, **values):
    return create_df(spark, "key string, n bigint", list(values.items()))


def test_reading_missing_table_raises(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "absent"))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_adds_rows_and_replace_overwrites(spark, tmp_path):
    table = StoredTable(spark, tmp_path.as_uri())
    table.append(counts(spark, a=1))
    table.append(counts(spark, a=2))
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])
    table.replace(table.read().where("n = 2"))
    table.append(counts(spark, b=3))
    assert_same_rows(table.read(), [("a", 2), ("b", 3)])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(counts(spark, a=1))
    failing_df = spark.range(100).selectExpr(
        "'b' AS key", "if(id = 99, raise_error('lost'), id) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, tag="second")
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [("a", 1)])
    assert_same_rows(
        StoredTable(spark, str(tmp_path)).replace(counts(spark, b=2), tag="second"),
        [("b", 2)],
    )


def test_tagged_write_is_idempotent(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).append(counts(spark, a=1), tag="batch-0")
    reopened_table = StoredTable(spark, str(tmp_path))
    reopened_table.append(counts(spark, b=1))
    assert_same_rows(
        reopened_table.append(counts(spark, a=99), tag="batch-0"), [("a", 1)]
    )
    assert_same_rows(reopened_table.read(), [("a", 1), ("b", 1)])


def get_scanned_folders(table):
    return sorted(
        {Path(file_path).parent.name for file_path in table.read().inputFiles()}
    )


def test_upserts_are_merged_and_periodically_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SUMS)
    num_writes = MOST_UNMERGED_WRITES + 2
    for batch_id in range(num_writes):
        assert_same_rows(
            table.upsert(counts(spark, a=1), tag=str(batch_id)), [("a", 1)]
        )
    assert_same_rows(table.read(), [("a", num_writes)])
    assert len(get_scanned_folders(table)) == 3
    with pytest.raises(ValueError, match="keyed table"):
        StoredTable(spark, str(tmp_path)).read()


def test_compaction_skips_old_folders_and_preserves_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cinemetry.sources.tables.MOST_UNMERGED_WRITES", 4)
    table = KeyedTable(
        spark, str(tmp_path), lambda df: keep_last(df, ["key"], [REVISION])
    )
    expected, oldest_folders = {}, set()
    for batch_id in range(14):
        changes = {f"k{batch_id}": 1, f"k{batch_id - 1}": 2, f"k{batch_id - 5}": 0}
        for _ in range(2):
            table.revise(
                counts(spark, **changes), is_withdrawn=col("n") == 0, tag=str(batch_id)
            )
        expected |= changes
        assert_same_rows(table.read(), [(key, n) for key, n in expected.items() if n])
        assert len(get_scanned_folders(table)) <= 4
        oldest_folders.add(get_scanned_folders(table)[0])
    assert len(oldest_folders) <= 3


@pytest.mark.parametrize(("small_write_bytes", "folders"), [(1 << 20, 2), (1, 8)])
def test_only_small_appends_are_compacted(
    spark, tmp_path, monkeypatch, small_write_bytes, folders
):
    monkeypatch.setattr("cinemetry.sources.tables.MOST_UNMERGED_WRITES", 4)
    monkeypatch.setattr("cinemetry.sources.tables.SMALL_WRITE_BYTES", small_write_bytes)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(8):
        for _ in range(2):
            assert_same_rows(
                table.append(counts(spark, a=batch_id), tag=str(batch_id)),
                [("a", batch_id)],
            )
    assert_same_rows(table.read(), [("a", batch_id) for batch_id in range(8)])
    assert len(get_scanned_folders(table)) == folders


def test_compact_produces_single_plain_parquet_folder(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SUMS)
    table.append(counts(spark, a=1).union(counts(spark, a=2)))
    table.append(counts(spark, a=4, b=1))
    table.compact()
    [folder] = get_scanned_folders(table)
    assert_same_rows(spark.read.parquet(str(tmp_path / folder)), [("a", 7), ("b", 1)])


def test_table_instance_deletes_only_superseded_folders_it_wrote(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    StoredTable(spark, str(tmp_path)).replace(counts(spark, a=0))
    reopened_table = StoredTable(spark, str(tmp_path))
    for value in (1, 2, 3):
        reopened_table.replace(counts(spark, a=value))
    assert Location(spark, str(tmp_path)).names() == [
        "00000001-full",
        "00000003-full",
        "00000004-full",
        "notes.txt",
    ]
    assert [Path(folder).name for folder in reopened_table.obsolete()] == [
        "00000001-full",
        "00000003-full",
    ]


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(Location(spark, str(tmp_path.parent)), tmp_path.name)


def test_scratch_uses_checkpoint_dir_and_releases_only_its_own_files(spark, tmp_path):
    (tmp_path / "of-another-job").mkdir()
    release_scratch(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized = stash(spark.range(10), total=F.sum("id"))
    assert (materialized.row_count, materialized.observed) == (10, {"total": 45})
    assert all(
        str(tmp_path) in file_path for file_path in materialized.rows.inputFiles()
    )
    release_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["of-another-job"]
