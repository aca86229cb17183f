"""Tests for reruns and restarts of the history jobs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, timestamp_micros

from chargeatlas import schemas
from chargeatlas.history import cities, merges, outages, queries, snapshots, upkeep
from chargeatlas.history.changes import feed_changes, version_history
from chargeatlas.history.snapshots import (
    archive_snapshots,
    build_snapshot_calendar,
    stage_snapshots,
)
from chargeatlas.models.queries import stg_stations
from chargeatlas.session import session_settings
from chargeatlas.sources.tables import read_table
from chargeatlas.storage.scratch import materialized
from chargeatlas.storage.warehouse import CURATED
from tests.support import (
    SimulatedCrash,
    assert_matches_statement,
    assert_rows,
    at,
    make_df,
    physical_plan,
    collect_rows,
    run_statement,
    stopping_at,
    write_tables,
)


@pytest.fixture
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "station_feed")


def test_restaging_a_snapshot_replaces_only_its_rows(warehouse, feed, awkward_dir):
    archive_snapshots(warehouse, stage_snapshots(feed))
    corrected = feed.filter((col("snapshot_at") == at(3)) & (length("station_id") == 2))
    archive = archive_snapshots(warehouse, stage_snapshots(corrected))
    expected = [
        row
        for row in run_statement("stage_feed_snapshots", awkward_dir)
        if row["snapshot_at"] != at(3) or 10 <= row["station_id"] < 100
    ]
    assert_rows(archive, expected)


def test_station_upsert_is_idempotent(spark, warehouse, feed, awkward_dir):
    table = warehouse.table(CURATED, "stations")
    table.replace(stg_stations(spark, awkward_dir).filter("station_id IS NOT NULL"))
    merges.upsert_stations(table, feed)
    merges.upsert_stations(table, feed)
    merged_once = run_statement("upsert_stations_from_feed", awkward_dir)
    assert_rows(table.read(), [{**row, "merge_action": "kept"} for row in merged_once])


def make_feed_record(record_id, station_id, snapshot_at):
    """Build a feed record that uses its record ID as the station name."""
    return {
        "record_id": record_id,
        "snapshot_at": snapshot_at,
        "fuel_type_code": "ELEC",
        "country": "US",
        "station_id": str(station_id),
        "station_name": str(record_id),
    }


def operators_after_scans(df):
    """Return the first Sort or Exchange operator downstream of each feed scan."""
    plan_fragments = physical_plan(df).split("EqualTo(fuel_type_code,ELEC)")[:-1]
    return [
        re.findall(r"\b(Sort|Exchange) ", fragment)[-1] for fragment in plan_fragments
    ]


@pytest.fixture
def full_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize("stage", [snapshots.newest_sightings, stage_snapshots])
def test_feed_is_not_sorted_before_shuffle(feed, full_plans, stage):
    assert operators_after_scans(stage(feed)) == ["Exchange"]


@pytest.mark.parametrize("stage", [snapshots.newest_sightings, stage_snapshots])
def test_skewed_station_is_deduplicated_separately(spark, tmp_path, full_plans, stage):
    records = [make_feed_record(n, min(n, 3), at(1)) for n in range(1, 120_001)]
    feed = read_table(
        spark, write_tables(tmp_path, station_feed=records), "station_feed"
    )
    staged = stage(feed)
    assert operators_after_scans(staged) == ["Exchange", "Exchange"]
    assert re.search("WindowGroupLimit .*, Partial", physical_plan(staged))
    assert collect_rows(staged, "station_id", "station_name") == [
        (1, "1"),
        (2, "2"),
        (3, "120000"),
    ]


def test_selects_record_from_latest_snapshot_per_station(spark):
    days = {1: [at(3), at(3), at(1)], 2: [at(2), at(1), None], 3: [None, None]}
    records = [
        make_feed_record(n, station, day)
        for station in days
        for n, day in enumerate(days[station])
    ]
    feed = make_df(spark, schemas.STATION_FEED, records * 2)
    latest_rows = collect_rows(
        snapshots.newest_sightings(feed), "station_id", "station_name"
    )
    assert latest_rows == [(1, "1"), (2, "0"), (3, "1")]


@pytest.fixture
def odd_feed(spark):
    """Return a synthetic feed with nulls, invalid IDs, conflicting duplicates and gaps."""
    listings = [
        *[(1, day, None) for day in (1, 2, 3)],
        *[(2, day, "A") for day in (1, 1, 3)],
        *[("007", 1, "A"), (7, 2, "C"), (" 7 ", 2, " a "), (7, 3, "")],
        *[("", 1, "A"), ("x", 4, "A")],
    ]
    records = [
        {**make_feed_record(n, station, at(day)), "station_name": None, "city": city}
        for n, (station, day, city) in enumerate(listings)
    ]
    records.append({**make_feed_record(len(listings), 0, at(2)), "station_id": None})
    return make_df(spark, schemas.STATION_FEED, records * 2)


def shuffle_keys(df):
    """Return the partition keys of each hash shuffle, in reverse execution order."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", physical_plan(df))
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_staging_and_versions_share_one_shuffle(feed):
    versions = version_history(stage_snapshots(feed), build_snapshot_calendar(feed))
    assert shuffle_keys(versions) == [["station_id"]]


def test_staging_partition_count_scales_with_feed_size(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "_RECORDS_PER_TASK", 10)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    feed = make_df(
        spark,
        schemas.STATION_FEED,
        [make_feed_record(n, n, at(1)) for n in range(10 * num_tasks - 1)],
    )
    assert stage_snapshots(feed).rdd.getNumPartitions() == num_tasks


def test_station_skewed_only_across_snapshots_is_deduplicated_before_shuffle(
    spark, tmp_path
):
    records = [make_feed_record(n, 1, at(1 + n % 3)) for n in range(120_000)]
    feed = read_table(
        spark, write_tables(tmp_path, station_feed=records), "station_feed"
    )
    staged = stage_snapshots(feed)
    assert re.search("WindowGroupLimit .*, Partial", physical_plan(staged))
    assert collect_rows(staged, "record_id") == [(119_997,), (119_998,), (119_999,)]


def test_version_history_handles_edge_cases(odd_feed):
    staged = stage_snapshots(odd_feed)
    versions = version_history(staged, build_snapshot_calendar(staged))
    assert collect_rows(
        versions, "station_id", "version_no", "valid_from", "valid_to", "city"
    ) == [
        (1, 1, at(1), None, None),
        (2, 1, at(1), at(2), "A"),
        (2, 2, at(3), None, "A"),
        (7, 1, at(1), at(3), "A"),
        (7, 2, at(3), None, ""),
    ]


def test_detects_unchanged_stations_without_sorting_their_fields(feed, monkeypatch):
    plans = []

    def materialized_spy(df):
        plans.append(physical_plan(df))
        return materialized(df)

    monkeypatch.setattr("chargeatlas.history.changes.materialized", materialized_spy)
    feed_changes(feed)
    (aggregate,) = [
        line for line in plans[0].splitlines() if "partial_collect_set" in line
    ]
    assert "station_name" not in aggregate


@pytest.mark.parametrize("are_many", [False, True])
def test_change_detection_handles_edge_cases(spark, odd_feed, monkeypatch, are_many):
    if are_many:
        monkeypatch.setattr(F, "broadcast", lambda df: df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_rows(feed_changes(odd_feed.limit(0))) == []
        assert collect_rows(feed_changes(odd_feed)) == [
            (at(2), at(1), 2, "removed", None, None),
            (at(3), at(2), 2, "added", None, None),
            (at(3), at(2), 7, "changed", None, "city"),
        ]


def test_city_mart_resumes_after_last_processed_snapshot(warehouse, feed, awkward_dir):
    mart = cities.CityMart(warehouse)
    staged = stage_snapshots(feed)
    with stopping_at(cities, "city_changes", after_calls=2), pytest.raises(
        SimulatedCrash
    ):
        mart.advance(staged)
    assert cities.CityMart(warehouse).advance(staged) == 3
    assert mart.advance(staged) == 0
    assert_matches_statement(mart.read(), "incremental_city_mart", awkward_dir)


def test_city_mart_stores_only_changes_and_applies_late_records(spark, warehouse):
    def make_staged_df(**cities_by_day):
        schema = (
            "snapshot_at timestamp, state string, city string, status string, has_dc_fast boolean,"
            " level2_ports long, dc_fast_ports long"
        )
        days = enumerate(cities_by_day.values(), 1)
        rows = [
            (at(day), None, city, "Open", False, 2, 0)
            for day, city_names in days
            for city in city_names
        ]
        return make_df(spark, schema, rows)

    def read_stored_changes():
        changes = warehouse.read(*cities.CITY_CHANGES)
        return collect_rows(
            changes, F.day(timestamp_micros("snapshot_micros")), "city", "action"
        )

    mart = cities.CityMart(warehouse)
    mart.advance(make_staged_df(first="ABC", second="ABBD", third="ABB"))
    expected_changes = [
        *[(1, city, "insert") for city in "ABC"],
        *[(2, "B", "update"), (2, "C", "delete"), (2, "D", "insert")],
    ]
    assert read_stored_changes() == [*expected_changes, (3, "D", "delete")]

    mart.advance(make_staged_df(first="", second="", third="ABBD"))
    assert read_stored_changes() == expected_changes
    assert collect_rows(mart.read()) == [
        (None, "A", 1, 1, 2, 0, 0, at(1)),
        (None, "B", 2, 2, 4, 0, 0, at(2)),
        (None, "D", 1, 1, 2, 0, 0, at(2)),
    ]


def make_city_feed(**cities_by_day):
    """Build feed records from daily strings: each letter is a station's city, "-" if absent."""
    return [
        {**make_feed_record(100 * day + station, station, at(day)), "city": city}
        for day, city_names in enumerate(cities_by_day.values(), 1)
        for station, city in enumerate(city_names)
        if city != "-"
    ]


@pytest.fixture(params=["counted", "running"])
def advance(request, spark, warehouse):
    """Return a city mart loader for a feed DataFrame or record list, with or without a calendar."""

    def apply_feed(feed, **options):
        feed = (
            make_df(spark, schemas.STATION_FEED, feed)
            if isinstance(feed, list)
            else feed
        )
        staged = stage_snapshots(feed)
        if request.param == "running":
            options["calendar"] = build_snapshot_calendar(staged)
        return cities.CityMart(warehouse).advance(staged, **options)

    return apply_feed


def read_city_changes(warehouse, measure="total_stations"):
    day = F.day(timestamp_micros("snapshot_micros"))
    return collect_rows(
        warehouse.read(*cities.CITY_CHANGES), day, "city", "action", measure
    )


def test_merges_only_cities_with_changed_stations(spark, tmp_path, monkeypatch):
    calls, city_changes = [], cities.city_changes

    def city_changes_spy(stored_df, metrics_df):
        calls.append(
            (collect_rows(stored_df, "city"), collect_rows(metrics_df, "city"))
        )
        return city_changes(stored_df, metrics_df)

    monkeypatch.setattr(cities, "city_changes", city_changes_spy)
    records = make_city_feed(first="ABC", second="ABB", third="ABB")
    queries.incremental_city_mart(spark, write_tables(tmp_path, station_feed=records))
    assert calls == [
        ([], [("A",), ("B",), ("C",)]),
        ([("B",), ("C",)], [("B",)]),
        ([], []),
    ]


def test_city_mart_handles_edge_cases(warehouse, odd_feed, advance):
    assert advance([]) == 0
    assert advance(odd_feed) == 3
    assert read_city_changes(warehouse) == [
        (1, "A", "insert", 2),
        (1, None, "insert", 1),
        (2, "A", "update", 1),
        (3, "", "insert", 1),
    ]


def test_city_mart_applies_correction_and_counts_unchanged_snapshots(
    warehouse, advance
):
    assert (
        advance(make_city_feed(first="AB", second="A-", third="AB", fourth="AC")) == 4
    )
    corrected = make_city_feed(
        first="", second="BA", third="AB", fourth="AC", fifth="AC"
    )
    assert advance(corrected, corrected_micros=int(at(2).timestamp()) * 10**6) == 1
    assert read_city_changes(warehouse) == [
        (1, "A", "insert", 1),
        (1, "B", "insert", 1),
        (4, "B", "delete", None),
        (4, "C", "insert", 1),
    ]


def test_city_mart_resumes_from_changes_written_by_failed_run(warehouse, advance):
    with stopping_at(cities.Folder, "write_note", after_calls=1), pytest.raises(
        SimulatedCrash
    ):
        advance(make_city_feed(first="AB", second="A-"))
    assert advance(make_city_feed(first="AB", second="", third="AB")) == 1
    assert read_city_changes(warehouse)[2:] == [
        (2, "B", "delete", None),
        (3, "B", "insert", 1),
    ]


def test_city_mart_handles_extreme_port_counts_without_overflow(warehouse, advance):
    ports = [-(2**63), 2**63 - 1]
    records = make_city_feed(first="A", second="A")
    advance(
        [{**record, "ev_level2_evse_num": str(n)} for record, n in zip(records, ports)]
    )
    assert [
        row[-1] for row in read_city_changes(warehouse, "total_level2_ports")
    ] == ports


def test_reading_one_archived_snapshot_prunes_partitions(warehouse, feed):
    snapshot_df = archive_snapshots(warehouse, stage_snapshots(feed)).filter(
        "snapshot_at = now()"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*snapshot_micros", physical_plan(snapshot_df)
    )


def test_incremental_history_matches_full_refresh(warehouse, feed, awkward_dir):
    def filter_days(*days):
        return feed.filter(col("snapshot_at").isin(*map(at, days)))

    upkeep.update_history(warehouse, filter_days(2, 3))
    # Day 4 is archived by a run that then crashes, and is never redelivered.
    with stopping_at(upkeep, "run_together"), pytest.raises(SimulatedCrash):
        upkeep.update_history(warehouse, filter_days(4))
    upkeep.update_history(warehouse, filter_days(6))
    upkeep.update_history(warehouse, filter_days(6, 7))
    statements = {
        upkeep.CHANGES: "snapshot_changes",
        upkeep.VERSIONS: "station_version_history",
        cities.DAILY_CITIES: "incremental_city_mart",
    }
    for table, name in statements.items():
        assert_matches_statement(warehouse.read(*table), name, awkward_dir)
    known_stations = warehouse.read(*upkeep.KNOWN_STATIONS).select("station_id")
    assert_rows(known_stations, run_statement("latest_stations", awkward_dir))


def test_late_arriving_snapshot_is_backfilled_into_history(
    warehouse, feed, awkward_dir
):
    is_late = col("snapshot_at") == at(4)
    upkeep.update_history(warehouse, feed.filter(~is_late))
    upkeep.update_history(warehouse, feed.filter(is_late))
    assert_matches_statement(
        warehouse.read(*upkeep.CHANGES), "snapshot_changes", awkward_dir
    )
    versions = warehouse.read(*upkeep.VERSIONS)
    assert_matches_statement(versions, "station_version_history", awkward_dir)
    mart = warehouse.read(*cities.DAILY_CITIES)
    assert_matches_statement(mart, "incremental_city_mart", awkward_dir)


def test_outage_outcomes_and_port_availability(spark):
    statuses = {"O": "Open", "T": "Temp Unavailable", "P": "Planned"}
    daily_codes_by_station = {1: "OTTOT", 2: "T-TP-", 3: "OOOOO"}
    staged = make_df(
        spark,
        "station_id long, snapshot_at timestamp, status string, state string,"
        " level2_ports long, dc_fast_ports long",
        [
            (station, at(day), statuses[code], "AA", station - 1, -1)
            for station, codes in daily_codes_by_station.items()
            for day, code in enumerate(codes, 1)
            if code in statuses
        ],
    )
    assert collect_rows(
        outages.find_station_outages(staged, build_snapshot_calendar(staged))
    ) == [
        (1, at(2), at(4), True, "recovered", 48.0),
        (1, at(5), None, True, "ongoing", None),
        (2, at(1), at(2), False, "delisted", None),
        (2, at(3), at(4), False, "reclassified", None),
    ]
    assert_rows(
        outages.compute_port_availability(staged), [("AA", 3, 2, 17, 5, 100 * 12 / 17)]
    )
