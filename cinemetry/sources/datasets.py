"""Batch and streaming readers for the Parquet input datasets.

A data directory stores each dataset as ``<name>.parquet``, either a single file or a directory of files.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from cinemetry.session import get_conf_bytes, task_slots
from cinemetry.sources.filesystem import Location
from cinemetry.sources.schemas import SCHEMAS

_MIN_BYTES_TO_REPARTITION = 2 << 20
_MAX_FOOTERS_TO_READ = 64

# By default Spark ignores a file that is a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Load the dataset ``name`` from ``data_dir``."""
    return read_dataset(spark, dataset_path(data_dir, name), name, spread)


def load_stream(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Load the dataset ``name`` from ``data_dir`` as a file stream."""
    return read_dataset_stream(spark, dataset_path(data_dir, name), name, spread=spread)


def read_dataset(
    spark: SparkSession, path: str, name: str, spread: bool = False
) -> DataFrame:
    """Read Parquet from ``path`` using the schema of the dataset ``name``.

    Set ``spread`` for expensive per-row work such as parsing. The input is then repartitioned if it has
    too few row groups to keep the cores busy. Otherwise no shuffle is added.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _spread(df, path) if spread else df


def read_dataset_stream(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    df = read_file_stream(spark, path, "parquet", SCHEMAS[name], files_per_batch)
    return _spread(df, path) if spread else df


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None,
    **options: object,
) -> DataFrame:
    """Stream rows from existing and newly arriving files at ``path``, regardless of file age."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **options)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so convert a single file's path to a glob.
    return reader.load(
        re.sub(r"(\w)$", r"[\1]", path) if Location(spark, path).is_file() else path
    )


def _spread(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    return (
        df.repartition(task_slots(spark), df.columns[0])
        if _has_low_scan_parallelism(spark, path)
        else df
    )


def _has_low_scan_parallelism(spark: SparkSession, path: str) -> bool:
    """Return whether a scan would use fewer than half the cores. Files split only at row group boundaries."""
    location = Location(spark, path)
    min_tasks = task_slots(spark) / 2
    usage = location.usage()
    if usage.byte_count < _MIN_BYTES_TO_REPARTITION or usage.file_count >= min(
        min_tasks, _MAX_FOOTERS_TO_READ
    ):
        return False
    split_count = usage.file_count + usage.byte_count // get_conf_bytes(
        spark, "spark.sql.files.openCostInBytes"
    )
    return split_count < min_tasks or location.row_group_count() < min_tasks
