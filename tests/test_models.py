"""Tests against hand-computed results, to catch logic errors shared by the code and its SQL."""

from datetime import date

import pytest

from chargeatlas import schemas
from chargeatlas.models import marts, staging
from chargeatlas.period import Period
from chargeatlas.reports import kpis, rankings, timeline
from chargeatlas.sources.tables import read_table
from tests.support import assert_rows, at, make_df, collect_rows


def make_staged_stations(spark, rows):
    return staging.STATIONS.stage(make_df(spark, schemas.EV_STATIONS, rows))


def test_deduplication_prioritizes_ingestion_time_over_update_time(spark):
    rows = [
        {"station_id": 1, "city": "old", "_ingested_at": at(1), "updated_at": at(9)},
        {"station_id": 1, "city": "new", "_ingested_at": at(2), "updated_at": at(1)},
        {"station_id": 2, "city": "stamped", "_ingested_at": at(9)},
        {"station_id": 2, "city": "unstamped"},
        {"city": " b"},
        {"city": "a"},
        {},
    ]
    deduplicated = collect_rows(make_staged_stations(spark, rows), "station_id", "city")
    assert deduplicated == [(1, "NEW"), (2, "UNSTAMPED"), (None, "A")]


def test_dc_fast_flag_uses_connector_types_not_port_counts(spark):
    connector_lists = [
        ["TESLA"],
        ["J1772", None, "CCS"],
        ["ccs"],
        ["J1772COMBO"],
        [None],
        [],
        None,
    ]
    rows = [
        {
            "station_id": station_id,
            "ev_connector_types": connectors,
            "ev_dc_fast_num": 3,
        }
        for station_id, connectors in enumerate(connector_lists)
    ]
    flags = [
        flag
        for _, flag in collect_rows(
            make_staged_stations(spark, rows), "station_id", "has_dc_fast"
        )
    ]
    assert flags == [True, True, False, False, False, False, False]


@pytest.mark.parametrize(
    "outputs", [["station_id"], ["state"], ["status", "updated_at"], ["zip"]]
)
def test_column_pruned_staging_of_duplicates_matches_full_staging(
    spark, awkward_dir, outputs
):
    raw = read_table(spark, awkward_dir, "ev_stations")
    pruned = staging.STATIONS.stage(raw.union(raw).repartition(5), outputs)
    assert_rows(pruned, collect_rows(staging.STATIONS.stage(raw), *outputs))


def test_density_gap_and_national_kpis(spark):
    by_state = make_df(
        spark,
        "state string, total_stations long, open_stations long, stations_with_dc_fast long,"
        " total_level2_ports long",
        [("AA", 568, 559, 96, 1_183), ("TT", 33, 33, 0, 50)],
    )
    geography = make_df(
        spark, schemas.DIM_GEOGRAPHY, [("AA", "Listed", "01", "W", 9_616)]
    )
    population = make_df(
        spark, schemas.CENSUS_POPULATION, [("01", "Counted", 2022, 643_816)]
    )
    registration_rows = [
        ("AA", "", 2024, 10_200),
        ("AA", "", 2025, 1),
        ("ZZ", "", 2024, 5),
    ]
    registrations = make_df(spark, schemas.EV_REGISTRATIONS, registration_rows)

    density = marts.ev_density(by_state, population, geography)
    rate_columns = [
        "stations_per_100k",
        "open_stations_per_100k",
        "level2_ports_per_100k",
    ]
    assert collect_rows(density, *rate_columns) == [
        (88.2, 86.8, 183.7),
        (None, None, None),
    ]

    adoption = marts.adoption_vs_infrastructure(density, registrations)
    assert collect_rows(rankings.gap_ranking(adoption)) == [
        (1, "AA", "Counted", 10_200, 568, 18.0)
    ]
    assert collect_rows(kpis.national_kpis(adoption)) == [(601, 10_200, 17.0)]
    assert collect_rows(marts.stations_by_region(adoption, geography)) == [
        ("W", 1, 568, 96, 16.9, 643_816, 10_200, 88.2, 1584.3, 18.0, 9_616, 59.068)
    ]
    adoption_2025 = marts.adoption_vs_infrastructure(
        density, registrations, Period(registration_year=2025)
    )
    assert collect_rows(adoption_2025, "ev_count") == [(1,), (None,)]


def test_timeline_omits_empty_and_out_of_range_years(spark):
    openings = {1999: 4, 2000: 3, 2001: 1, 2002: 15, 2004: 15, 2005: 3, 2006: 9}
    open_dates = [
        date(year, 12, 31) for year, count in openings.items() for _ in range(count)
    ]
    rows = [
        {"station_id": n, "open_date": day} for n, day in enumerate([*open_dates, None])
    ]
    stations = make_staged_stations(spark, rows)
    over_time = marts.stations_over_time(stations, Period(as_of=date(2005, 1, 1)))

    assert collect_rows(
        timeline.yoy_growth(over_time), "year", "total_stations", "yoy_pct"
    ) == [
        (2000, 3, None),
        (2001, 4, 33),
        (2002, 19, 375),
        (2004, 34, None),
        (2005, 37, 9),
    ]
    assert collect_rows(timeline.timeline_until(over_time, 2003))[-1] == (
        2002,
        19,
        0,
        19,
    )
    scrubber_rows = collect_rows(timeline.timeline_scrubber(over_time, 1999, 2003))
    assert (scrubber_rows[0], scrubber_rows[-1]) == (
        (1999, 2000, None, None),
        (2003, 2002, 2002, 19),
    )


def test_top_cities_filters_by_state(spark):
    cities = [("AA", None, 2), ("AA", "B", 2), ("AA", "A", 1), ("BB", "A", 9)]
    by_city = make_df(spark, "state string, city string, total_stations long", cities)
    top_cities = rankings.top_cities_per_state(by_city, n=2, state="AA")
    assert collect_rows(top_cities) == [("AA", 1, "B", 2), ("AA", 2, None, 2)]
