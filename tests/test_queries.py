"""Tests for each query against its reference SQL, where available, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pedalcast.queries.catalog import get_all_queries
from pedalcast.queries.inputs import MODEL_DATASETS
from pedalcast.queries.statements import has_statement, load_statement
from pedalcast.sources import datasets
from pedalcast.sources.datasets import DATASET_SCHEMAS, dataset_path
from tests.awkward import write_edge_case_datasets
from tests.builders import write_parquet
from tests.comparison import assert_same_table, run_sql
from tests.physical_plans import assert_scales

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
QUERIES_REQUIRING_DATA = {
    "feature_job",
    "feature_version_job",
    "scan_previous_month",
}
EMPTY_INPUT_ROW_COUNTS = {
    "dashboard_job": 14,
    "feature_table_profile": 31,
    "model_versions": 6,
    "top_features": 50,
}


class ConcurrentQueryRunner:
    """Run the queries that the selected tests need from a fixture against one data directory.

    Spark planning dominates the runtime on tiny tables, so the queries run concurrently.
    """

    def __init__(self, spark, request, data_dir):
        def run_query(name):
            result_df = QUERIES[name](spark, data_dir)
            assert_scales(result_df)
            return result_df.toArrow()

        tests = [
            item
            for item in request.session.items
            if request.fixturename in item.fixturenames
        ]
        query_names = [test.callspec.params["name"] for test in tests]
        with ThreadPoolExecutor(max_workers=4) as pool:
            self._runs = {name: pool.submit(run_query, name) for name in query_names}
        self._data_dir = data_dir

    def actual(self, name):
        return self._runs[name].result()

    def expected(self, name):
        return run_sql(load_statement(name), self._data_dir)


@pytest.fixture(scope="module")
def sample(spark, request, sample_dir):
    return ConcurrentQueryRunner(spark, request, sample_dir)


@pytest.fixture(scope="module")
def awkward(spark, request, tmp_path_factory):
    return ConcurrentQueryRunner(
        spark, request, write_edge_case_datasets(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="module")
def trickling(spark, request, tmp_path_factory):
    data_dir = write_edge_case_datasets(tmp_path_factory.mktemp("trickling"), n_files=3)
    with patch.object(datasets, "MICRO_BATCH_BYTES", 1):
        return ConcurrentQueryRunner(spark, request, data_dir)


@pytest.fixture(scope="module")
def models_only(spark, request, tmp_path_factory):
    data_dir = write_edge_case_datasets(tmp_path_factory.mktemp("empty"))
    for name in DATASET_SCHEMAS.keys() - MODEL_DATASETS:
        write_parquet(
            f"{dataset_path(data_dir, name)}/0.parquet", [], DATASET_SCHEMAS[name]
        )
    return ConcurrentQueryRunner(spark, request, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(sample, name):
    assert_same_table(sample.actual(name), sample.expected(name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(awkward, name):
    expected = awkward.expected(name)
    assert expected.num_rows
    assert_same_table(awkward.actual(name), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name.startswith("stream_")]
)
def test_streaming_query_matches_sql_on_out_of_order_micro_batches(trickling, name):
    assert_same_table(trickling.actual(name), trickling.expected(name))
