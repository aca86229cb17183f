"""Compare every query expressible in SQL with its reference statement, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chargeatlas.queries import all_queries
from chargeatlas.session import session_settings
from chargeatlas.statements import statement_names
from tests.support import assert_matches_statement

QUERIES = all_queries()
STATEMENTS = {
    **{name: name for name in QUERIES if name in statement_names()},
    "build_all_marts": "model_measurements",
    "load_geography_dimension": "geography_after_load",
    "ingest_station_snapshot": "stations_after_load_as_text",
    "load_registration_files": "registrations_after_load",
    "load_census_vintages": "population_after_load",
    "first_load_end_to_end": "gaps_after_first_load",
    "daily_refresh_end_to_end": "cities_after_daily_run",
    "annual_refresh_end_to_end": "regions_after_yearly_run",
    "stream_refresh_on_arrival": "gaps_of_newest_snapshot",
    "stream_latest_stations": "latest_stations",
    "stream_daily_updates": "daily_updates",
    "stream_status_transitions": "status_transitions",
    "stream_feed_arrivals_by_region": "feed_arrivals_by_region",
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each barely uses one core."""

    def compare(name, input_dir):
        assert_matches_statement(
            QUERIES[name](spark, input_dir), STATEMENTS[name], input_dir
        )

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
            for name, tables in cases
        }


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name",
    [
        "type_station_feed",
        "refresh_gate_replay",
        "stage_feed_snapshots",
        "incremental_city_mart",
        "stream_daily_updates",
        "stations_by_region",
        "station_null_profile",
        "timeline_scrubber",
        "read_station_csv",
    ],
)
def test_result_does_not_depend_on_session_settings(spark, awkward_dir, name):
    conf_overrides = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, conf_overrides):
        assert_matches_statement(
            QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir
        )
