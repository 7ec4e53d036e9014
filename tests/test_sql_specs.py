"""Test that every job with exact results matches its SQL spec on real, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib.resources import files

import pytest

from spokeflow.catalog import get_all_jobs
from spokeflow.sql_specs import load_sql_spec
from tests.support.compare import assert_matches_sql
from tests.support.sessions import planned_as_large

# Jobs whose SQL spec has a different name, usually because it is shared with a job that returns the same result.
SPEC_NAMES = {
    "scan_trips": "trip_pairs",
    "scan_stations": "registry_coordinates",
    "text_sink_roundtrip": "count_lines",
    "route_summary_per_ride": "route_summary",
    "route_summary_from_files": "route_totals",
    "approx_similar_stations": "similar_stations",
    "stream_route_summary": "route_totals",
    "stream_hourly_routes": "hourly_routes",
    "stream_trip_dedup": "trip_versions",
    "stream_ride_matching": "ride_matching",
    "stream_bike_status": "bike_status",
    "stream_station_drain": "station_drain",
    "stream_station_busy_spells": "busy_spells",
}


def find_jobs_with_sql_specs():
    for name, job in get_all_jobs().items():
        package = job.__module__.split(".")[1]
        spec_name = SPEC_NAMES.get(name, name)
        if (files("spokeflow") / package / "sql" / f"{spec_name}.sql").is_file():
            yield name, (job, load_sql_spec(package, spec_name))


JOBS_WITH_SQL_SPECS = dict(find_jobs_with_sql_specs())


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Return a comparison future per selected job. Jobs run concurrently because small ones leave most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]

    def check_job(job, sql):
        assert_matches_sql(job(spark, data_dir), sql, data_dir)

    planner_context = (
        planned_as_large(spark) if request.param == "awkward_dir" else nullcontext()
    )
    with planner_context, ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check_job, *JOBS_WITH_SQL_SPECS[name])
            for name in reversed(job_names)
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPECS)
def test_job_matches_sql_spec(comparisons, name):
    comparisons[name].result()
