"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from chargeatlas.operators import joins
from chargeatlas.queries import all_queries
from chargeatlas.session import session_settings
from tests.support import physical_plan

QUERIES = all_queries()
DECLARATIVE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1]
    in ("sources", "models", "reports", "quality", "analysis")
]


@pytest.fixture
def plan_of(spark, small_data_dir):
    """Yield a function that returns a query's physical plan with auto-broadcast disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with session_settings(spark, settings):
        yield lambda name: physical_plan(QUERIES[name](spark, small_data_dir))


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(plan_of, name):
    assert not re.search("Python|InArrow|InPandas|Cartesian|Broadcast", plan_of(name))


@pytest.mark.parametrize(
    "name", ["stg_stations", "snapshot_changes", "top_cities_per_state"]
)
def test_partial_window_group_limit_precedes_each_ranking_shuffle(plan_of, name):
    modes = re.findall(r"WindowGroupLimit .*, (Partial|Final)", plan_of(name))
    assert modes and modes.count("Partial") == modes.count("Final")


def test_gap_ranking_scans_stations_once_with_column_pruning(plan_of):
    plan = plan_of("gap_ranking")
    (scan,) = [line for line in plan.splitlines() if "ev_stations.parquet" in line]
    scanned_columns = re.findall(r"(\w+):", scan.split("ReadSchema:")[1])
    assert scanned_columns == ["station_id", "state", "updated_at", "_ingested_at"]
    assert "EqualTo(year,2024)" in plan
    assert "TakeOrderedAndProject" in plan


def test_feed_casting_pushes_down_filter_and_does_not_shuffle(plan_of):
    plan = plan_of("type_station_feed")
    assert "EqualTo(fuel_type_code,ELEC)" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["feed_cast_failures", "approx_distinct_by_state", "station_null_profile"]
)
def test_profiling_queries_use_a_single_scan(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


def test_unchanged_stations_are_filtered_out_before_feed_shuffle(plan_of):
    downstream_plan = plan_of("snapshot_changes").split("station_feed.parquet")[0]
    assert re.findall("Exchange|LeftSemi", downstream_plan)[-1] == "LeftSemi"


@pytest.mark.parametrize(
    "threshold, join", [("-1", "ShuffledHash"), ("10m", "BroadcastHash")]
)
def test_feed_semi_join_avoids_sort_for_many_stations(
    spark, plan_of, monkeypatch, threshold, join
):
    # Drop the broadcast hint to simulate a station count above the broadcast limit.
    monkeypatch.setattr(joins.F, "broadcast", lambda df: df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert re.findall(r"(\w+)Join .*LeftSemi", plan_of("snapshot_changes")) == [
            join
        ]
