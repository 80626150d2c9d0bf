"""Tests that every query runs and returns the same rows as its SQL equivalent, if it has one."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from beatledger import jobs
from beatledger.jobs import sql
from tests.support.exports import write_exports
from tests.support.frames import to_multiset, run_sql
from tests.support.settings import CLUSTER_SETTINGS, CODEGEN_SETTINGS

MODULES = [
    importlib.import_module(f"{jobs.__name__}.{module.name}")
    for module in pkgutil.iter_modules(jobs.__path__)
    if not module.ispkg
]
QUERIES = {
    name.removeprefix("run_"): member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.getmodule(member) is module and name.startswith("run_")
}
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_data, awkward, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently, as one leaves most cores idle."""
    sources = {
        "sample": str(sample_data / "sf0.001"),
        "awkward": awkward,
        "empty": write_exports(tmp_path_factory.mktemp("empty")),
    }
    sessions = {source: spark.newSession() for source in sources}
    for source, settings in (
        ("sample", CODEGEN_SETTINGS),
        ("awkward", CLUSTER_SETTINGS),
    ):
        for key, value in settings.items():
            sessions[source].conf.set(key, value)

    def run_case(name, source):
        result_df = QUERIES[name](sessions[source], sources[source])
        expected = run_sql(name, sources[source]) if name in QUERIES_WITH_SQL else None
        return (result_df.columns, result_df.collect()), expected

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["source"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("source", ["sample", "awkward", "empty"])
def test_query_matches_sql(outcomes, name, source):
    (columns, rows), (expected_columns, expected_rows) = outcomes[name, source].result()
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("source", ["empty"])
def test_query_without_sql_accepts_empty_tables(outcomes, name, source):
    (_, rows), _ = outcomes[name, source].result()
    expected_row_counts = {
        "analyse_landed_months": 4,
        "junk_cells": 20,
        "refresh_report": 24,
        "report_json_document": 41,
    }
    assert len(rows) == expected_row_counts.get(name, 0)
