"""Run every job in four scenarios and compare it with its reference SQL, if it has any."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from starmart.crosscheck import get_expected_sql
from starmart.jobs import JOBS
from tests.odd_feeds import generate_edge_case_feeds
from tests.support import (
    expected_result,
    collect_rows,
    session_settings,
    shrunk_thresholds,
    write_feeds,
)

# Expected row counts for jobs that have no reference SQL and return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "profile_directory_columns": 25,
    "approx_operators_per_region": 1,
}


@pytest.fixture(
    scope="module", params=["sample", "empty", "odd_in_summer_time", "odd_as_if_large"]
)
def situation(request, spark, samples, odd_dir, tmp_path_factory):
    """Return the scenario name, its data directory and a (columns, rows) future per selected job.

    On inputs this small, query planning dominates the runtime, so jobs run concurrently.
    """
    feeds_dir = tmp_path_factory.mktemp("feeds")
    config_context = nullcontext()
    match request.param:
        case "sample":
            data_dir = str(samples / "sf0.01")
        case "empty":
            data_dir = write_feeds(feeds_dir)
        case "odd_in_summer_time":
            data_dir = odd_dir
            config_context = session_settings(
                spark, {"spark.sql.session.timeZone": "America/New_York"}
            )
        case "odd_as_if_large":
            data_dir, config_context = write_feeds(
                feeds_dir, **generate_edge_case_feeds(seed=2)
            ), shrunk_thresholds(spark)

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df.columns, collect_rows(result_df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["situation"] == request.param
    ]
    with config_context, ThreadPoolExecutor(max_workers=6) as pool:
        return (
            request.param,
            data_dir,
            {name: pool.submit(run_job, name) for name in job_names},
        )


@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_reference_sql(situation, name):
    scenario, data_dir, futures = situation
    columns, rows = futures[name].result()
    if sql := get_expected_sql(JOBS[name]):
        assert (columns, rows) == expected_result(sql, data_dir)
    elif scenario == "empty":
        assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    else:
        assert rows
