"""Check that each query with reference SQL returns the same columns and rows as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from creditflow.cli import available_queries
from tests.plain_xml import database
from tests.support import LARGE_DATA_CONF, assert_same_rows

QUERIES = available_queries()

# Spark session config for each archive, keyed by fixture name.
ARCHIVE_CONFS = {
    "sample_dir": {},
    "hostile_dir": {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    constants = vars(import_module(module)) if find_spec(module) else {}
    return constants.get(name.upper()) or constants.get(f"{name.upper()}_FROM_PARSED")


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected test cases concurrently, since a single query on small tables leaves most cores idle."""
    sessions = {archive: spark.newSession() for archive in ARCHIVE_CONFS}
    for archive, conf in ARCHIVE_CONFS.items():
        for setting in conf.items():
            sessions[archive].conf.set(*setting)
    archive_dirs = {
        archive: request.getfixturevalue(archive) for archive in ARCHIVE_CONFS
    }

    def run_query(name, archive):
        result_df = QUERIES[name](sessions[archive], archive_dirs[archive])
        return result_df.columns, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["archive"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ARCHIVE_CONFS)
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql(request, results, name, archive):
    expected = database(request.getfixturevalue(archive)).sql(get_reference_sql(name))
    columns, rows = results[name, archive].result()
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
