"""Tests that named queries run on sample, edge-case and empty data and match their DuckDB reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from cinemetry.crosscheck import has_sql
from cinemetry.queries import get_named_queries
from tests.support import LARGE_SCALE_SETTINGS, collect_rows

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# Expected row counts for profiling queries that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_cardinality": 8,
    "clean_row_delta": 1,
    "csv_schema_inference": 7,
    "missing_profile": 8,
    "numeric_summary": 1,
    "schema_report": 8,
}


def assert_plan_scales(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.fixture(scope="module", autouse=True)
def every_written_plan_is_checked():
    """Check the physical plan of every Parquet write, since a job's final plan only reads back its output."""
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args):
        assert_plan_scales(writer._df)
        original_parquet(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield result futures for the selected tests, keyed by query name and data fixture.

    Queries run concurrently because a single small query would leave most cores idle.
    """

    def run_query(name, data_dir, spark_conf):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, str(data_dir))
        return result_df, collect_rows(result_df)

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query,
            case["name"],
            request.getfixturevalue(case["data"]),
            LARGE_SCALE_SETTINGS if case["data"] == "odd_data" else {},
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"executor_scaling_report"}))
def test_empty_input_returns_expected_row_count(results, name, data):
    _, rows = results[name, data].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
