"""Tests that every query with a SQL spec returns the same rows as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from recordflow.cli import discover_queries
from recordflow.specs import spec_names
from tests.support import assert_same_rows, run_sql_spec

QUERIES = discover_queries()
SPEC_BY_QUERY = {name: name for name in QUERIES if name in spec_names()} | {
    "registry_works_stream": "registry_works",
    "merged_works_stream": "merged_works",
    "doi_links_stream": "first_doi_links",
    "feed_volume_stream": "feed_volume",
    "harvest_progress_stream": "harvest_progress",
    "host_block_episodes_stream": "host_block_episodes",
    "fuzzy_title_links": "near_title_pairs",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since queries on tiny tables are mostly idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(4)

    def submit_query(name, input_dir):
        return (name, input_dir), pool.submit(
            lambda: QUERIES[name](spark, input_dir).toArrow()
        )

    yield dict(
        submit_query(case["name"], request.getfixturevalue(case["data_dir"]))
        for case in cases
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SPEC_BY_QUERY)
def test_query_matches_sql_spec(results, data_dir, name):
    expected = run_sql_spec(SPEC_BY_QUERY[name], data_dir)
    assert len(expected) > 0
    assert_same_rows(results[name, data_dir].result(), expected)
