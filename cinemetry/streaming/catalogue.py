"""Streaming ingestion of catalogue CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cinemetry.operators.totals import Totals
from cinemetry.plans.catalogue.deliveries import export_deliveries_to_scratch
from cinemetry.plans.catalogue.rules import explode_raw_genres, is_rated
from cinemetry.sources.files import get_batch_paths, read_csv, stream_file_paths
from cinemetry.sources.schemas import CATALOGUE_FIELDS
from cinemetry.sources.scratch import new_scratch_path
from cinemetry.sources.tables import KeyedTableSpec, StoredTable
from cinemetry.streaming.runner import run_stream

GENRE_STATS = KeyedTableSpec(
    "genre_figures",
    Totals(["genre"], "movie_count", maxima=["best_score"], means=["mean_score"]),
)


def run_catalogue_ingest(
    landings: DataFrame, output: str, every: str | None = None
) -> StoredTable:
    """Append incoming CSV files to the ``records`` table, then update and return ``genre_figures``.

    ``landings`` is a stream of file paths, so each micro-batch is read the same way as in a batch job: each file
    is parsed using its own header, and large files are split across tasks.
    """
    spark = landings.sparkSession
    records_table = StoredTable(spark, f"{output}/records")
    stats_table = GENRE_STATS.open(spark, output)

    def ingest_files(paths: list[str], tag: str | None) -> None:
        score = col("rating_score")
        records_df = read_csv(spark, paths, CATALOGUE_FIELDS).select(*CATALOGUE_FIELDS)
        exploded_df = explode_raw_genres(
            records_table.append(records_df, tag).where(is_rated())
        )
        movie_stats_df = exploded_df.withColumns(
            {"movie_count": lit(1), "best_score": score, "mean_score": score}
        )
        stats_table.append(movie_stats_df, tag)

    run_stream(
        landings,
        output,
        "catalogue",
        lambda batch_df, tag: ingest_files(get_batch_paths(batch_df), tag),
        every,
    )
    if not stats_table.exists():
        ingest_files([], tag=None)
    return stats_table


def stream_catalogue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered files and return the movie count, mean score and best score per genre."""
    landing_dir = export_deliveries_to_scratch(spark, data_dir)
    stats_table = run_catalogue_ingest(
        stream_file_paths(spark, landing_dir), new_scratch_path(spark, "ingest")
    )
    return stats_table.read().select("genre", "movie_count", "mean_score", "best_score")
