"""Compare each deterministic job with its equivalent SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from oddbeat import plans
from oddbeat.errors import TooFewRowsError
from oddbeat.plans.equivalent_sql import equivalent_sql, load_job_statements
from oddbeat.session import overridden_settings
from tests.support.compare import (
    assert_same_rows,
    database_over,
    collect_rows,
    query_duckdb,
)
from tests.support.hostile import TIGHT_LIMITS

STATEMENTS = load_job_statements()


@pytest.fixture(scope="module", params=["medium_dir", "hostile_dir", "empty_dir"])
def running_jobs(request, spark):
    """Run jobs concurrently in one session and yield the data directory and a future per job."""
    data_dir = request.getfixturevalue(request.param)
    limits = TIGHT_LIMITS if request.param == "hostile_dir" else {}
    selected_tests = {item.name for item in request.session.items}

    def run_job(job: str) -> list[dict]:
        return collect_rows(getattr(plans, job)(spark, data_dir))

    with overridden_settings(spark, limits), ThreadPoolExecutor(4) as pool:
        jobs = [
            job
            for job in sorted(STATEMENTS)
            if f"test_job[{request.param}-{job}]" in selected_tests
        ]
        yield data_dir, {job: pool.submit(run_job, job) for job in jobs}
    assert not spark.streams.active


@pytest.mark.parametrize("job", sorted(STATEMENTS))
def test_job(running_jobs, empty_dir, job):
    data_dir, futures = running_jobs
    if (job, data_dir) == ("register_and_serve_own_model", empty_dir):
        assert isinstance(futures[job].exception(), TooFewRowsError)
        return
    expected = query_duckdb(data_dir, STATEMENTS[job])
    assert expected or data_dir == empty_dir
    assert_same_rows(futures[job].result(), expected)


def test_standalone_sql_depends_only_on_input_tables(hostile_dir):
    database = database_over(hostile_dir)
    for job, statement in equivalent_sql().items():
        assert len(database.sql(statement)) == len(
            query_duckdb(hostile_dir, STATEMENTS[job])
        )
