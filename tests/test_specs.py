"""Verify that every query with a SQL spec returns exactly the same rows as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger import catalog, specs
from tests.odd_airline import write_edge_case_dataset
from tests.support import assert_equals_sql

QUERIES = catalog.queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""
    folders = {
        "sf0.01": data_root / "sf0.01",
        "odd": write_edge_case_dataset(tmp_path_factory.mktemp("odd")),
    }

    def compare_with_spec(name, tables):
        result_df = QUERIES[name](spark.newSession(), str(folders[tables]))
        assert_equals_sql(result_df, folders[tables], specs.load_spec(name))

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compare_with_spec, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in specs.names()])
def test_query_matches_sql_spec(request, comparisons, name, tables):
    comparisons[request.node.name].result()
