"""Benchmark jobs that time the catalogue read and the top-movies query, and a report comparing their runs."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, min_by, struct

from cinemetry.functions.numbers import coerce_number
from cinemetry.jobs.reporting import publish_report, reports_folder, timed
from cinemetry.plans.catalogue.deliveries import CsvMode, export_deliveries_to_scratch
from cinemetry.plans.catalogue.reports import FILM_COLUMNS, get_top_rated_movies
from cinemetry.plans.catalogue.rules import NUMBER_COLUMNS, is_rated
from cinemetry.session import get_executor_count, task_slots
from cinemetry.sources.files import infer_types, read_csv_as_strings
from cinemetry.sources.schemas import CATALOGUE_FIELDS
from cinemetry.sources.scratch import new_scratch_path, stash
from cinemetry.sources.tables import StoredTable

# Config key for a persistent directory where ``executor_scaling_report`` collects runs across application sizes.
TIMINGS_SETTING = "spark.cinemetry.timingsFolder"

_JOB = "top_movies"


def run_top_movies(
    spark: SparkSession, source: str, output: str, mode: CsvMode = CsvMode()
) -> DataFrame:
    """Write the top-rated films from the CSV files at ``source`` to the ``top_movies`` table and return it.

    The run report records the application's executor and core counts, and the read, query and total times in
    seconds. All columns are written because timing a count would let Spark skip most of the work.
    """
    films, read_seconds = timed(lambda: stash(_read_rated_films(spark, source, mode)))
    top_rated, query_seconds = timed(lambda: _write_top_rated(films.rows, output))
    films.folder.remove()
    publish_report(
        spark, output, _JOB, **_build_timing_metrics(spark, read_seconds, query_seconds)
    )
    return top_rated


def run_line_load(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load CSV files into the ``loaded`` table, one record per line with no explicit schema, and return it.

    This makes the files splittable, but a quoted line break produces two malformed records. The inferred field
    types are recorded in the report and the ``inferred_types`` column. Year, score and votes are coerced to numbers
    even if a malformed value makes their inferred type string, so that ``top_movies`` can also be written.
    """
    observation = Observation()

    def load_csv() -> tuple[DataFrame, dict[str, str]]:
        raw = read_csv_as_strings(
            spark, source, list(CATALOGUE_FIELDS), multiline=False
        )
        types = infer_types(raw)
        numeric_columns = {name: coerce_number(col(name)) for name in NUMBER_COLUMNS}
        typed = raw.withColumns(
            {**numeric_columns, "inferred_types": lit(",".join(types.values()))}
        )
        return (
            StoredTable(spark, f"{output}/loaded").replace(
                typed.observe(observation, count("*").alias("n"))
            ),
            types,
        )

    (loaded, types), read_seconds = timed(load_csv)
    _, query_seconds = timed(
        lambda: _write_top_rated(loaded.select(*FILM_COLUMNS), output)
    )
    load_stats = {
        "record_count": observation.get["n"],
        "field_count": len(types),
        "schema": types,
    }
    publish_report(
        spark,
        output,
        "line_load",
        **load_stats,
        **_build_timing_metrics(spark, read_seconds, query_seconds),
    )
    return loaded


def scaling_report(spark: SparkSession, output: str) -> DataFrame:
    """Compare the runs recorded under ``output``, returning one row per executor and core count.

    ``seconds``, ``read_seconds`` and ``query_seconds`` come from each configuration's fastest run. ``speed_up``
    is relative to the smallest configuration, and ``efficiency`` is the speed-up divided by the ratio of core counts.
    """
    phase_timings = [
        min_by(name, "seconds").alias(name)
        for name in ("read_seconds", "query_seconds")
    ]
    timings_by_config = (
        spark.read.schema(
            "executors int, cores int, seconds double, read_seconds double, query_seconds double"
        )
        .json(reports_folder(output, _JOB))
        .groupBy("executors", "cores")
        .agg(
            count("*").alias("runs"), F.min("seconds").alias("seconds"), *phase_timings
        )
    )
    baseline = timings_by_config.agg(
        F.min(struct("cores", "executors", "seconds"))
    ).scalar()
    return (
        timings_by_config.withColumn("smallest", baseline)
        .withColumn("speed_up", col("smallest.seconds") / col("seconds"))
        .withColumn(
            "efficiency", col("speed_up") * col("smallest.cores") / col("cores")
        )
        .drop("smallest")
        .orderBy("cores", "executors")
    )


def run_scaling_trial(
    spark: SparkSession, source: str, output: str, mode: CsvMode = CsvMode()
) -> DataFrame:
    """Warm up the executors, time the top-movies job and compare it with earlier runs under ``output``.

    An application cannot reliably scale itself down, so submit this job once per executor count.
    """
    _read_rated_films(spark, source, mode).write.format("noop").mode("append").save()
    run_top_movies(spark, source, output, mode)
    return scaling_report(spark, output)


def top_movies_timed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time the top-movies job on the archived CSV deliveries and return the 15 top-rated records."""
    return run_top_movies(
        spark,
        export_deliveries_to_scratch(spark, data_dir),
        new_scratch_path(spark, "top-movies"),
    )


def csv_line_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV deliveries, treating each line as a record and inferring the field types."""
    return run_line_load(
        spark,
        export_deliveries_to_scratch(spark, data_dir),
        new_scratch_path(spark, "line-load"),
    )


def executor_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top-movies runtime and speed-up for the current executors and the runs under ``TIMINGS_SETTING``."""
    timings_dir = spark.conf.get(TIMINGS_SETTING, None) or new_scratch_path(
        spark, "scaling"
    )
    return run_scaling_trial(
        spark, export_deliveries_to_scratch(spark, data_dir), timings_dir
    )


def _read_rated_films(spark: SparkSession, source: str, mode: CsvMode) -> DataFrame:
    return mode.read(spark, source).where(is_rated()).select(*FILM_COLUMNS)


def _write_top_rated(films: DataFrame, output: str) -> DataFrame:
    tie_breakers = map(asc_nulls_last, ("title", "year", "rating_count", "genres"))
    return StoredTable(films.sparkSession, f"{output}/{_JOB}").replace(
        get_top_rated_movies(films, list(tie_breakers))
    )


def _build_timing_metrics(
    spark: SparkSession, read_seconds: float, query_seconds: float
) -> dict[str, float]:
    return {
        "executors": get_executor_count(spark),
        "cores": task_slots(spark),
        "read_seconds": read_seconds,
        "query_seconds": query_seconds,
        "seconds": read_seconds + query_seconds,
    }
