"""Group CSV files by header and line terminator, which Spark's reader assumes are the same for all files.

Only the start of each file is read, enough to parse its first record.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

from cinemetry.functions.csv_text import ANY_FIELD
from cinemetry.sources.filesystem import Location

_INITIAL_HEADER_BYTES = 4096
_MAX_CONCURRENT_FILES = 32
_MIN_FILES_PER_THREAD = 16
_FIRST_RECORD_PATTERN = re.compile(
    rf"((?:[\x00-\x20]*[\r\n])?)({ANY_FIELD}(?:,{ANY_FIELD})*+)(\r\n|\r|\n|)"
)


@dataclass(frozen=True)
class Layout:
    """A CSV file's column names, line terminator and number of blank lines before the header."""

    header: tuple[str, ...]
    line_end: str
    blank_lines: int


def group_files_by_layout(
    spark: SparkSession, paths: str | Sequence[str]
) -> dict[Layout, dict[str, int]]:
    """Map each layout to its files' sizes, keyed by glob-escaped path. Files without a header are skipped."""
    file_uris = spark.read.text(
        paths if isinstance(paths, str) else list(paths)
    ).inputFiles()
    files = [Location(spark, unquote(uri)) for uri in sorted(file_uris)]
    files_by_layout = defaultdict(dict)
    with ThreadPoolExecutor(
        min(_MAX_CONCURRENT_FILES, math.ceil((len(files) + 1) / _MIN_FILES_PER_THREAD))
    ) as pool:
        for file, layout, size in pool.map(
            lambda file: (file, _detect_layout(file), file.usage().byte_count), files
        ):
            if layout is not None:
                files_by_layout[layout][escape_glob_path(str(file))] = size
    return dict(files_by_layout)


def escape_glob_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark treats it as a literal path."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _detect_layout(file: Location) -> Layout | None:
    read_size = _INITIAL_HEADER_BYTES
    while True:
        head = file.head(read_size)
        text = head.decode("utf-8-sig", "replace")
        header_match = _FIRST_RECORD_PATTERN.match(text)
        if header_match.end() < len(text) or len(head) < read_size:
            break
        read_size *= 16
    blank_prefix, record, line_end = header_match.groups()
    column_names = tuple(
        field.strip('" ').replace('""', '"')
        for field in re.findall(f"({ANY_FIELD}),", f"{record},")
    )
    return (
        Layout(column_names, line_end or "\n", blank_prefix.count(line_end or "\n"))
        if record.strip()
        else None
    )
