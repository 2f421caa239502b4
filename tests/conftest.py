import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cinemetry.sources.schemas import SCHEMAS
from cinemetry.sources.scratch import release_scratch
from tests.odd_data import SMALL_CATALOGUE, write_edge_case_datasets
from tests.support import LARGE_SCALE_SETTINGS, settings, write_parquet


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    release_scratch(session)


@pytest.fixture(scope="session")
def sample_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> Path:
    return write_edge_case_datasets(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", name, [])
    return data_dir


@pytest.fixture(scope="session")
def catalogue_csv(tmp_path_factory) -> str:
    csv_dir = tmp_path_factory.mktemp("catalogue")
    (csv_dir / "films.csv").write_text(SMALL_CATALOGUE, encoding="utf-8")
    return str(csv_dir)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_scale(request, spark):
    with settings(
        spark, LARGE_SCALE_SETTINGS if request.param == "as_if_large" else {}
    ):
        yield
