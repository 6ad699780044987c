"""Check that jobs match their reference SQL, where it exists, and handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from seriesmart.jobs import JOBS
from seriesmart.plain_sql import has_plain_sql
from tests.support import MANY_TASKS_SETTINGS, SKEW_SETTINGS

# Run the edge-case dataset with the plans for large inputs, in a time zone that observes DST.
SETTINGS = {
    "awkward": SKEW_SETTINGS
    | MANY_TASKS_SETTINGS
    | {"spark.sql.session.timeZone": "Europe/London"}
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield futures for the selected jobs. Small jobs are mostly idle, so they run concurrently."""

    def run_job(name: str, dataset: str):
        session = spark.newSession()
        for key, value in SETTINGS.get(dataset, {}).items():
            session.conf.set(key, value)
        return JOBS[name](session, data_dirs[dataset]).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"]) for item in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if not has_plain_sql(name)])
def test_jobs_without_reference_sql_return_no_rows_iff_input_is_empty(
    results, name, data
):
    assert (results[name, data].result().num_rows == 0) == (data == "empty")
