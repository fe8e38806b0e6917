"""Tests that every query with a SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallystar.queries import QUERIES
from tallystar.sql_definitions import load_sql_definitions
from tests.support.comparison import assert_matches_definition
from tests.support.settings import LARGE_SCALE_SETTINGS, changed_settings


@pytest.fixture(scope="module")
def comparisons(request, spark, small, awkward, empty):
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""
    large_scale_session = spark.newSession()
    setups = {
        "sample": (spark, small),
        "awkward": (large_scale_session, awkward),
        "empty": (spark, empty),
    }

    def compare(query_name, dataset_name):
        session, source_dir = setups[dataset_name]
        assert_matches_definition(
            QUERIES[query_name](session, source_dir), query_name, source_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    with changed_settings(
        large_scale_session, LARGE_SCALE_SETTINGS
    ), ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(compare, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() & load_sql_definitions().keys()))
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
