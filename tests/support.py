"""Helpers for building small tables and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cinemetry.operators.skew import MIN_HOT_ROWS_SETTING
from cinemetry.outputs import open_table
from cinemetry.sources.schemas import SCHEMAS

# Exercise large-scale code paths on small tables: a key with 1/16 of the rows is split into blocks as a hot key,
# and automatic broadcast joins are disabled. The time zone has a DST gap within the sensor data's time range.
LARGE_SCALE_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "3",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Europe/Berlin",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a dataset name or a DDL string. Dict rows may omit columns."""
    fields = [
        column.rsplit(" ", 1) for column in SCHEMAS.get(schema, schema).split(", ")
    ]
    column_names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    arrow_table = create_arrow_table(schema, rows)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def write_parquet(path: Path, schema: str, rows: Iterable[tuple | dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


def read_dataset_rows(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )


def evaluate(
    spark: SparkSession, dtype: str, values: Iterable, *expressions: Column
) -> list:
    """Evaluate ``expressions`` on a ``value`` column holding ``values``. Multiple expressions return tuples."""
    rows = collect_rows(
        create_df(spark, f"value {dtype}", [(value,) for value in values]).select(
            *expressions
        )
    )
    return rows if len(expressions) > 1 else [row[0] for row in rows]


def read_stored_table(
    spark: SparkSession, output_dir: Path | str, table_name: str
) -> DataFrame:
    return open_table(spark, f"{output_dir}/{table_name}").read()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_latest_report(output_dir: Path, job_name: str) -> dict:
    return json.loads(
        max(output_dir.glob(f"runs/{job_name}/*.json")).read_text(encoding="utf-8")
    )


def parse_tags(raw_tags: str | None) -> list[str]:
    return list(
        dict.fromkeys(
            filter(None, (tag.strip(" ") for tag in (raw_tags or "").split("/")))
        )
    )


def is_rated(movie: dict) -> bool:
    return 0 < (movie["rating_score"] or 0) < math.inf


def run_sql(data_dir: Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the datasets in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (data_dir / f"{name}.parquet").exists():
                # Parquet statistics exclude NaN, so predicate pushdown would wrongly drop or keep NaN rows.
                connection.sql(
                    f"CREATE TABLE {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
                )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerance=1e-9,
):
    """Assert that the rows match in any order, comparing doubles within ``tolerance``."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        matches = len(row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        )
        assert (
            matches
        ), f"got {row!r}, expected {expected_row!r} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
