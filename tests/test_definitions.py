"""Check that every job with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pytest

from tests.shops import (
    LARGE_INPUT_CONF,
    NON_UTC_CONF,
    generate_messy_tables,
    write_raw_tables,
)
from tests.sql_check import assert_matches_definition
from tillroll.definitions import list_sql_queries
from tillroll.jobs import JOBS
from tillroll.session import with_settings

CASES = [
    *[("messy", name) for name in list_sql_queries()],
    *[
        pytest.param("sample", name, marks=pytest.mark.thorough)
        for name in list_sql_queries()
    ],
    *[pytest.param("empty", name, marks=pytest.mark.thorough) for name in JOBS],
]
# Jobs without a SQL definition that return a grand total row even when there are no orders.
EXPECTED_ON_EMPTY_INPUT = {"approx_distinct_customers": [(None, None, 0, 0)]}
# Serialize runs of the same job, since they may use the same catalog names.
JOB_LOCKS = {name: Lock() for name in JOBS}


def compare(session, name, source, settings):
    with JOB_LOCKS[name], with_settings(session, settings):
        result_df = JOBS[name](session, source)
        if name in list_sql_queries():
            assert_matches_definition(result_df, name, source)
        else:
            assert result_df.collect() == EXPECTED_ON_EMPTY_INPUT.get(name, [])


@pytest.fixture(scope="module")
def messy_delivery(tmp_path_factory):
    """Write the messy dataset, excluding CSV amounts that load but would overflow in a mart."""
    tables = generate_messy_tables(seed=1)
    lines = [
        row for row in tables.pop("raw_csv_lines") if "92233720" not in row["line"]
    ]
    return write_raw_tables(
        tmp_path_factory.mktemp("delivery"), raw_csv_lines=lines, **tables
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_shop, messy_delivery, sample_data, empty_shop):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    datasets = {
        "messy": (messy_shop, LARGE_INPUT_CONF | NON_UTC_CONF),
        "sample": (str(sample_data / "sf0.01"), {}),
        "empty": (empty_shop, {}),
    }
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            shop = test.callspec.params["shop"]
            name = test.callspec.params["name"]
            source, settings = datasets[shop]
            if (shop, name) == ("messy", "build_from_csv"):
                source = messy_delivery
            futures[shop, name] = pool.submit(
                compare, spark.newSession(), name, source, settings
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("shop", "name"), CASES)
def test_job_matches_sql_definition(comparisons, shop, name):
    comparisons[shop, name].result()
