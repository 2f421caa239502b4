"""Parquet output tables with atomic commits and idempotent retries.

Spark's overwrite mode deletes a table before writing the new one, and its append mode duplicates
rows when a write is retried. To avoid both, every write goes to a new numbered directory::

    00000001-full/             full snapshot of the table
    00000002-append-<tag>/     appended rows; "upsert" in a keyed table
    00000019-merged00000002/   compaction of the commits from version 2 onward
    00000020-trimmed-<day>/    rows retained from all days up to and including this one

A write is committed once its ``_schema.json`` exists. That file is written last, so an interrupted job
leaves the table unchanged. A table supports one writer at a time. The writer deletes only the
superseded directories that it created itself; ``obsolete`` lists the rest.
"""

import json
import math
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, when
from pyspark.sql.types import StructType

from cinemetry.functions.names import quoted
from cinemetry.sources.filesystem import Location, ManagedFolder

MOST_UNMERGED_WRITES = 16
SMALL_WRITE_BYTES = 128 << 20

# Metadata columns added by ``KeyedTable.revise`` and dropped on read.
REVISION = "_revision"
_IS_TOMBSTONE = "_is_withdrawn"

_DAY_PARTITION_COLUMN = "utc_day"
_SCHEMA_FILE = "_schema.json"
_COMMIT_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|append|upsert|merged|trimmed)(?P<since>\d{8})?(?:-(?P<tag>.+))?"
)

Merge = Callable[[DataFrame], DataFrame]


def format_day_partition(timestamp: Column) -> Column:
    """Format ``timestamp`` as a day partition value that sorts by date, nulls last. Years are clamped to 1-9999."""
    day = greatest(
        least(timestamp.cast("date"), lit("9999-12-31").cast("date")),
        lit("0001-01-01").cast("date"),
    )
    return when(timestamp.isNull(), "none").otherwise(day.cast("string"))


class _Commit:
    """An immutable commit directory, covering the versions from ``since`` through its own ``number``."""

    def __init__(self, name: re.Match, table: Location):
        self.number = int(name["number"])
        self.kind = name["kind"]
        self.tag = name["tag"]
        self.folder = table / name[0]
        self.since = 0 if self.kind == "full" else int(name["since"] or self.number)
        self._is_complete = False

    def is_complete(self) -> bool:
        self._is_complete = self._is_complete or (self.folder / _SCHEMA_FILE).exists()
        return self._is_complete

    @cached_property
    def is_small(self) -> bool:
        return self.folder.usage().byte_count < SMALL_WRITE_BYTES

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads((self.folder / _SCHEMA_FILE).read_text()))

    @cached_property
    def parts(self) -> dict[str | None, Location]:
        """Partition directories by day. An unpartitioned commit maps None to its own directory."""
        if partition_names := self.folder.names_like(f"{_DAY_PARTITION_COLUMN}=*"):
            return {
                name.partition("=")[2]: self.folder / name for name in partition_names
            }
        return {None: self.folder} if self.folder.holds("[^_.]*") else {}


class StoredTable:
    """A versioned Parquet table at ``path``.

    Writes with a ``tag`` are idempotent: if the tag is already committed, the write is skipped. This
    prevents duplicates when a micro-batch is retried after a failure.

    With ``day_of``, each commit is partitioned by the day of that column, so individual days can be read
    or expired without scanning other partitions.
    """

    def __init__(self, spark: SparkSession, path: str, day_of: str | None = None):
        self._spark = spark
        self._folder = Location(spark, path)
        self._day_of = day_of
        self._own_folders: dict[int, ManagedFolder] = {}
        self._listed: dict[str, _Commit] = {}

    def exists(self) -> bool:
        """Return whether the table has any completed commit."""
        return bool(self._current() or self._list()._current())

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``days`` (``format_day_partition`` values).

        Unpartitioned commits are always read in full. Later writes do not change the returned DataFrame.
        """
        commits = self._list()._current()
        if any(commit.kind == "upsert" for commit in commits):
            raise ValueError(
                f"{self._folder} is a keyed table; open it with cinemetry.outputs.open_table"
            )
        return self._scan(commits, days)

    def days(self) -> list[str]:
        """Return the sorted day partition values."""
        return sorted(
            {day for day, _ in self._parts(self._list()._current()) if day is not None}
        )

    def replace(
        self, df: DataFrame, tag: str | None = None, partition_by: Collection[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the stored rows."""
        return self._list()._supersede(df, "full", tag, partition_by)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` and return the stored rows."""
        self._list()._merge_small_writes()
        return self._write(df, "append", tag)

    def trim(self, last_day: str, retention_filter: Merge) -> None:
        """Apply ``retention_filter`` to the rows up to and including ``last_day``. Later days are unchanged.

        Replaced partitions remain for active readers and are listed by ``obsolete``. ``retention_filter`` must
        preserve later rows, because it also receives them if any commit is not partitioned by day.
        """
        commits = self._list()._current()
        days = {day for day, _ in self._parts(commits)}
        if None in days:
            self._supersede(retention_filter(self._scan(commits)), "full", tag=None)
        else:
            old_df = self._scan(commits, [day for day in days if day <= last_day])
            self._write(retention_filter(old_df), f"trimmed-{last_day}", tag=None)

    def compact(self) -> None:
        """Compact the table into a single directory that any Parquet reader can load directly."""
        if len(self._list()._current()) > 1:
            self.replace(self.read())

    def obsolete(self) -> list[str]:
        """List superseded, trimmed and uncommitted directories, which their owner may delete."""
        active_commits = self._list()._current()
        earlier_commits = [
            commit
            for commit in self._listed.values()
            if active_commits and commit.number < active_commits[-1].number
        ]
        active_folders = [folder for _, folder in self._parts(active_commits)]
        trimmed = [
            folder
            for commit in active_commits
            for folder in commit.parts.values()
            if folder not in active_folders
        ]
        superseded = [
            commit.folder for commit in earlier_commits if commit not in active_commits
        ]
        return sorted(str(folder) for folder in superseded + trimmed if folder.exists())

    def _list(self) -> "StoredTable":
        """Refresh the commit listing, reusing cached commit metadata. Called once per operation."""
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self._folder.names())
        )
        self._listed = {
            match[0]: self._listed.get(match[0]) or _Commit(match, self._folder)
            for match in matches
        }
        return self

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        partition_by: Collection[str] = (),
    ) -> DataFrame:
        if tag and (
            existing := [
                commit
                for commit in self._listed.values()
                if commit.tag == tag and commit.is_complete()
            ]
        ):
            return self._scan(existing)
        version = self._next_number()
        name = "-".join(filter(None, [f"{version:08d}", kind, tag]))
        folder = self._own_folders[version] = ManagedFolder(self._folder, name)
        if self._day_of:
            df.withColumn(
                _DAY_PARTITION_COLUMN, format_day_partition(col(self._day_of))
            ).write.parquet(str(folder), None, _DAY_PARTITION_COLUMN)
        else:
            df.write.partitionBy(*partition_by).parquet(str(folder))
        (folder / _SCHEMA_FILE).create_text(df.schema.json())
        self._listed[name] = _Commit(_COMMIT_NAME_PATTERN.fullmatch(name), self._folder)
        return self._scan([self._listed[name]])

    def _supersede(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        partition_by: Collection[str] = (),
    ) -> DataFrame:
        """Commit ``df`` and delete this writer's stale commits, keeping the previous snapshot for active readers."""
        stale_versions = self._own_folders.keys() - {
            commit.number for commit in self._current()
        }
        stored_df = self._write(df, kind, tag, partition_by)
        for version in stale_versions:
            self._own_folders.pop(version).remove()
        return stored_df

    def _merge_small_writes(self) -> None:
        """Compact small commits so micro-batches do not accumulate small files. Large commits are never rewritten."""
        recent_commits = self._current()[-MOST_UNMERGED_WRITES:]
        if len(recent_commits) == MOST_UNMERGED_WRITES and all(
            commit.kind != "trimmed" and commit.is_small for commit in recent_commits
        ):
            self._supersede(
                self._scan(recent_commits),
                f"merged{recent_commits[0].since:08d}",
                tag=None,
            )

    def _next_number(self) -> int:
        return max((commit.number for commit in self._listed.values()), default=0) + 1

    def _current(self) -> list[_Commit]:
        active_commits, min_covered_version = [], math.inf
        for commit in reversed(self._listed.values()):
            if commit.number < min_covered_version and commit.is_complete():
                min_covered_version = commit.since
                active_commits.append(commit)
        return active_commits[::-1]

    @staticmethod
    def _parts(commits: list[_Commit]) -> list[tuple[str | None, Location]]:
        """Return (day, directory) for each partition in ``commits`` that no later trim commit supersedes."""
        partitions, trimmed_through = [], ""
        for commit in reversed(commits):
            partitions += [
                (day, folder)
                for day, folder in commit.parts.items()
                if day is None or day > trimmed_through
            ]
            if commit.kind == "trimmed":
                trimmed_through = max(trimmed_through, commit.tag)
        return partitions[::-1]

    def _scan(
        self, commits: list[_Commit], days: Collection[str] | None = None
    ) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"no table has been written at {self._folder}")
        schema = commits[-1].schema
        paths = [
            str(folder)
            for day, folder in self._parts(commits)
            if None in (day, days) or day in days
        ]
        return (
            self._spark.read.schema(schema)
            .parquet(*paths)
            .select(*map(quoted, schema.names))
        )


class KeyedTable(StoredTable):
    """A merge-on-read table, where ``merge`` reduces the rows of multiple commits to one row per key.

    The cost of an upsert therefore scales with the size of the change rather than the size of the table.
    All rows for a key must be in the same day partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge: Merge, day_of: str | None = None
    ):
        super().__init__(spark, path, day_of)
        self._merge = merge

    def read(
        self, days: Collection[str] | None = None, narrow: Merge | None = None
    ) -> DataFrame:
        """Read the current snapshot with one row per key. ``narrow`` filters out entire keys before the merge."""
        return _drop_tombstones(
            self._merged(self._list()._current(), days, narrow)
        ).drop(REVISION, _IS_TOMBSTONE)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert ``df``, which may contain duplicate keys."""
        return self.upsert(self._merge(df), tag)

    def upsert(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the stored rows."""
        self._list()._merge_recent_writes()
        return self._write(df, "upsert", tag)

    def revise(
        self, df: DataFrame, is_withdrawn: Column, tag: str | None = None
    ) -> DataFrame:
        """Upsert ``df`` into a table whose ``merge`` keeps each key's highest ``REVISION``.

        Rows matching ``is_withdrawn`` are tombstones that delete their key. Returns the other stored rows.
        """
        self._list()._merge_recent_writes()
        versioned_df = df.withColumns(
            {REVISION: lit(self._next_number()), _IS_TOMBSTONE: is_withdrawn}
        )
        return _drop_tombstones(self._write(versioned_df, "upsert", tag)).drop(
            REVISION, _IS_TOMBSTONE
        )

    def compact(self) -> None:
        """Compact the table into a single directory with one row per key."""
        if len(commits := self._list()._current()) > 1:
            self.replace(_drop_tombstones(self._merged(commits)))

    def _merged(
        self,
        commits: list[_Commit],
        days: Collection[str] | None = None,
        narrow: Merge | None = None,
    ) -> DataFrame:
        stored_df = self._scan(commits, days)
        filtered_df = narrow(stored_df) if narrow else stored_df
        return (filtered_df if len(commits) == 1 else self._merge(filtered_df)).select(
            stored_df.columns
        )

    def _merge_recent_writes(self) -> None:
        """Compact recent commits. A commit becomes eligible once as many versions follow it as it spans."""
        commits = self._current()
        if len(commits) >= MOST_UNMERGED_WRITES:
            latest_version = commits[-1].number
            eligible_indexes = (
                index
                for index, commit in enumerate(commits)
                if commit.number - commit.since <= latest_version - commit.number
            )
            recent_commits = commits[
                min(next(eligible_indexes, math.inf), len(commits) - 2) :
            ]
            self._supersede(
                self._merged(recent_commits),
                f"merged{recent_commits[0].since:08d}",
                tag=None,
            )


@dataclass(frozen=True)
class KeyedTableSpec:
    """Definition of a keyed table: its directory ``name`` under an output location and its ``merge`` function."""

    name: str
    merge: Merge
    day_of: str | None = None

    def open(self, spark: SparkSession, output: str) -> KeyedTable:
        """Open the table under the ``output`` location."""
        return KeyedTable(spark, f"{output}/{self.name}", self.merge, self.day_of)


@dataclass(frozen=True)
class DailyTableSpec:
    """Definition of an append table partitioned by the day of its ``day_of`` column."""

    name: str
    day_of: str

    def open(self, spark: SparkSession, output: str) -> StoredTable:
        """Open the table under the ``output`` location."""
        return StoredTable(spark, f"{output}/{self.name}", self.day_of)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(~col(_IS_TOMBSTONE)) if _IS_TOMBSTONE in df.columns else df
