"""Jobs that predict missing scores and genres and report model metrics on the held-out test set."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_contains, avg, col, count_if, sqrt, when

from cinemetry.jobs.reporting import publish_report
from cinemetry.plans.catalogue.predictions import TEST, predict_genres, predict_scores
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import new_scratch_path
from cinemetry.sources.tables import StoredTable


def run_score_prediction(movies: DataFrame, output: str) -> DataFrame:
    """Write and return ``predicted_scores``, reporting test RMSE for the model and a training-mean baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(_test_set_mean((col(prediction_col) - col("rating_score")) ** 2))

    metrics = {
        "model_rmse": rmse("predicted_score"),
        "training_mean_rmse": rmse("training_mean"),
    }
    return _publish_predictions(
        predict_scores(movies), "predicted_score", output, metrics
    )


def run_genre_prediction(movies: DataFrame, output: str) -> DataFrame:
    """Write and return ``predicted_genres``, reporting hit rates for the model and a most-common-genre baseline."""

    def hit_rate(prediction_col: str) -> Column:
        return _test_set_mean(
            array_contains("genres", col(prediction_col)).cast("double")
        )

    metrics = {
        "model_hit_rate": hit_rate("predicted_genre"),
        "commonest_genre_hit_rate": hit_rate("commonest_genre"),
    }
    return _publish_predictions(
        predict_genres(movies), "predicted_genre", output, metrics
    )


def score_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict scores for unrated films and for the held-out test set."""
    return run_score_prediction(
        load(spark, data_dir, "movies", spread=True), new_scratch_path(spark, "scores")
    )


def genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for films that have none and for the held-out test set."""
    return run_genre_prediction(
        load(spark, data_dir, "movies", spread=True), new_scratch_path(spark, "genres")
    )


def _test_set_mean(value: Column) -> Column:
    return avg(when(col("subset") == TEST, value))


def _publish_predictions(
    predictions: DataFrame, prediction_col: str, output: str, metrics: dict[str, Column]
) -> DataFrame:
    spark = predictions.sparkSession
    table_name = f"{prediction_col}s"
    observation = Observation()
    test_row_count = count_if(col("subset") == TEST).alias("test_rows")
    observed = predictions.observe(
        observation,
        test_row_count,
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    written = StoredTable(spark, f"{output}/{table_name}").replace(
        observed.select("row_id", "subset", prediction_col)
    )
    publish_report(spark, output, table_name, **observation.get)
    return written
