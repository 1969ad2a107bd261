"""Compare jobs that have reference SQL against DuckDB, and check that every job handles bad input."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from foreglass import plans, streaming
from foreglass.cli import JOBS
from foreglass.sources.tables import TABLES
from tests.odd_tables import add_edge_case_tables
from tests.support import Inputs, assert_same_table, query_sql

SQL_MODULES = [
    vars(importlib.import_module(f"{package.__name__}.{module.name}"))
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__)
    if module.name.endswith("_sql")
]
SQL_BY_JOB = {
    name: module[name.upper()]
    for name in JOBS
    for module in SQL_MODULES
    if name.upper() in module
}
ONE_ROW_REPORTS = ("class_counts", "minority_size")


@pytest.fixture(scope="module")
def folders(spark, sample_dir, tmp_path_factory):
    empty = Inputs(tmp_path_factory.mktemp("empty"))
    for table in TABLES:
        empty.add(table, [])
    return {
        "sample": sample_dir,
        "odd": add_edge_case_tables(Inputs(tmp_path_factory.mktemp("odd"))),
        "empty": empty.dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a mapping of selected cases to futures. Jobs mostly wait on small inputs, so run them concurrently."""

    def run_job(name: str, tables: str):
        return JOBS[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_result_matches_reference_sql(results, folders, name, tables):
    assert_same_table(
        results[name, tables].result(), query_sql(SQL_BY_JOB[name], folders[tables])
    )


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_BY_JOB])
def test_jobs_without_reference_sql_handle_edge_cases(results, name, tables):
    assert results[name, tables].result().num_rows > 0


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_produce_empty_result(results, name, tables):
    assert results[name, tables].result().num_rows == (name in ONE_ROW_REPORTS)
