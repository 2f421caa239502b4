"""Readers for CSV and plain text files. A path is any Hadoop URI, such as ``/data/in`` or ``s3a://bucket/in``."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cinemetry.functions.binding import evaluate_once
from cinemetry.functions.csv_text import (
    RFC_4180_OPTIONS,
    parse_csv_record,
    string_schema,
)
from cinemetry.functions.names import quoted_col
from cinemetry.functions.numbers import INFERRED_TYPES, narrowest_type, parse_plain
from cinemetry.functions.text import empty_to_null
from cinemetry.sources.csv_layouts import (
    Layout,
    escape_glob_path,
    group_files_by_layout,
)
from cinemetry.sources.datasets import read_file_stream
from cinemetry.sources.large_csv import oversized_from, read_records

# Spark's parser preallocates a slot per possible field, so use the file size in bytes, clamped to these bounds.
_LEAST_FIELDS, _MOST_FIELDS = 1 << 16, 1 << 22

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def cast_fields(fields: Mapping[str, str]) -> list[Column]:
    """Cast string columns to the types in ``fields``. Empty or invalid values become null."""
    return [
        (
            empty_to_null(quoted_col(name))
            if dtype == "string"
            else parse_plain(quoted_col(name), dtype)
        ).alias(name)
        for name, dtype in fields.items()
    ]


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    fields: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with headers into a typed DataFrame.

    ``fields`` maps column names to types; extra columns are kept as strings. If it is omitted, types are
    inferred in an extra pass, and a single invalid value makes a numeric column fall back to string.
    """
    raw_df = read_csv_as_strings(spark, paths, list(fields or ()), multiline)
    if fields is None:
        return raw_df.select(
            [
                quoted_col(name).cast(dtype).alias(name)
                for name, dtype in infer_types(raw_df).items()
            ]
        )
    return raw_df.select(
        cast_fields({name: fields.get(name, "string") for name in raw_df.columns})
    )


def read_csv_as_strings(
    spark: SparkSession,
    paths: str | Sequence[str],
    expected_cols: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files as strings, with null for empty or missing values. Quoted line breaks are preserved.

    Each file is parsed with its own header and line separator. If the header lacks any of ``expected_cols``,
    those names are assigned by position. Without ``multiline`` every line is a record.
    """
    layouts = group_files_by_layout(spark, paths)
    size_threshold = oversized_from(
        spark, sum(sum(sizes.values()) for sizes in layouts.values())
    )

    def read_file_group(layout: Layout, sizes: dict[str, int]) -> Iterator[DataFrame]:
        names = (
            _deduplicate_column_names(layout.header)
            if set(expected_cols) <= set(layout.header)
            else list(expected_cols)
        )
        # Spark's parser treats a bare carriage return after a closing quote as padding.
        line_reader_paths = [
            path
            for path, size in sizes.items()
            if multiline and (size > size_threshold or layout.line_end == "\r")
        ]
        if line_reader_paths:
            fields = parse_csv_record(col("record_text"), names)
            parsed_df = read_records(spark, line_reader_paths, layout).select(
                evaluate_once(fields).alias("cells")
            )
            yield parsed_df.select(
                [parsed_df.cells[name].alias(name) for name in names]
            )
        if native_reader_paths := sorted(sizes.keys() - line_reader_paths):
            max_columns = len(names) + min(
                max(_LEAST_FIELDS, *map(sizes.get, native_reader_paths)), _MOST_FIELDS
            )
            reader = spark.read.options(
                header=True,
                multiLine=multiline,
                maxColumns=max_columns,
                **RFC_4180_OPTIONS,
            )
            yield reader.csv(
                native_reader_paths,
                string_schema(names),
                lineSep=layout.line_end if multiline else None,
            )

    dfs = [
        df for layout, sizes in layouts.items() for df in read_file_group(layout, sizes)
    ]
    if not dfs:
        return spark.range(0).select(
            [lit(None).cast("string").alias(name) for name in expected_cols]
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest of ``INFERRED_TYPES`` that fits each string column, or "string" if it has no values."""
    max_indexes = df.agg(
        count("*"), *[F.max(narrowest_type(quoted_col(name))) for name in df.columns]
    ).first()
    type_indexes = zip(df.columns, max_indexes[1:], strict=True)
    return {
        name: "string" if index is None else INFERRED_TYPES[index]
        for name, index in type_indexes
    }


def stream_file_paths(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the paths of existing and newly arriving files at ``path``, in the column ``path``."""
    return read_file_stream(
        spark, path, "binaryFile", _FILE_SCHEMA, files_per_batch
    ).select("path")


def get_batch_paths(batch_df: DataFrame) -> list[str]:
    """Return the glob-escaped paths in a ``stream_file_paths`` micro-batch, which Spark has already listed."""
    return [escape_glob_path(row.path) for row in batch_df.collect()]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of UTF-8 text files into the column ``line_text``."""
    return spark.read.text(path).toDF("line_text")


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Append the column index to empty or duplicate names, compared case-insensitively."""
    names, seen = [], {""}
    for index, name in enumerate(header):
        names.append(f"{name}_c{index}" if name.lower() in seen else name)
        seen.add(name.lower())
    return names
