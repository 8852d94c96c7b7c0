"""Check that every query with reference SQL returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_matches_sql

STUDIES = ("basketball", "climate", "music", "asteroids", "emotions", "deliveries")
PACKAGES = [*(f"tablelens.plans.{study}" for study in STUDIES), "tablelens.streaming"]


def discover_sql_queries():
    for package in PACKAGES:
        queries_module = import_module(f"{package}.queries")
        sql_module = import_module(f"{package}.sql")
        for name, statement in vars(sql_module).items():
            if (
                name.isupper()
                and hasattr(queries_module, name.lower())
                and not name.startswith("_")
            ):
                yield name.lower(), (getattr(queries_module, name.lower()), statement)


SQL_QUERY_CASES = dict(discover_sql_queries())


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(query, statement):
        assert_matches_sql(query(spark, data_dir), data_dir, statement)

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare, *SQL_QUERY_CASES[name])
            for name in SQL_QUERY_CASES
            if name in selected_names
        }


@pytest.mark.parametrize("name", SQL_QUERY_CASES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
