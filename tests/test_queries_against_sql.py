"""Test that every query with reference SQL returns the same columns, types and rows as DuckDB."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from jobsieve import plans
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql


def queries_with_sql():
    for module in pkgutil.iter_modules(plans.__path__, "jobsieve.plans."):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if name.isupper() and callable(
                    query := getattr(query_module, name.lower(), None)
                ):
                    yield pytest.param(query, sql, id=name.lower())


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(tables, query, sql):
        session = spark.newSession()
        for key, value in LARGE_DATA_SETTINGS.items() if tables == "odd" else ():
            session.conf.set(key, value)
        assert_matches_sql(query(session, data_dirs[tables]), sql, data_dirs[tables])

    pool = ThreadPoolExecutor(4)
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    yield {
        item: pool.submit(compare, **item.callspec.params) for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(request, comparisons, tables, query, sql):
    comparisons[request.node].result()
