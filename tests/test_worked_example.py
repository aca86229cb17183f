"""Compare query results with hand-computed rows for a synthetic dataset of eight stations."""

from datetime import date

import pytest

from chargeatlas.queries import all_queries
from tests.support import assert_rows, at, write_tables

_STATION_COLUMNS = (
    "station_id state city ev_level2_evse_num ev_dc_fast_num ev_connector_types status_code"
    " open_date latitude longitude _ingested_at"
).split()
STATIONS = [
    (1, "BB", "Old", None, None, None, "E", None, None, None, at(1)),
    (1, "AA", "Oak", 2, None, ["J1772"], "E", date(2021, 5, 1), 40.1, -100.1, at(2)),
    (2, "AA", " oak ", 4, 2, ["CCS"], "E", date(2022, 5, 1), 40.1, -100.1, at(2)),
    (3, "AA", "Oak", None, None, ["TESLA"], "P", date(2024, 1, 1), 40.3, -100.1, at(2)),
    (4, "AA", "Elm", 1, None, [], "T", date(1999, 12, 31), 40.4, -100.1, at(2)),
    (5, "BB", "Ash", 3, 0, ["J1772"], "E", date(2025, 1, 1), 45.0, -100.1, at(2)),
    (6, "BB", None, None, None, None, "x", None, 0.0, 0.0, at(2)),
    (7, "CC", "Fir", None, 6, ["J3400"], "E", date(2027, 1, 1), None, None, at(2)),
    (8, None, "", 2, None, ["ccs"], None, date(2022, 1, 1), 40.1, -100.1, at(2)),
]
GEOGRAPHY = [
    ("AA", "Alpha", "01", "NE", 1_000),
    ("BB", "Beta", "02", "NE", 3_000),
    ("CC", "Gamma", "03", "XX", 500),
    ("DD", "Delta", "04", None, 100),
]
REGISTRATIONS = [
    ("AA", "Alpha", 2022, 300, "ALL", at(1)),
    ("AA", "Alpha", 2024, 202, "ALL", at(1)),
    ("AA", "Alpha", 2024, 150, "BEV", at(1)),
    ("AA", "Alpha", 2024, 50, "PHEV", at(1)),
    ("BB", "Beta", 2024, 100, "ALL", at(1)),
    ("DD", "Delta", 2024, 7, "ALL", at(1)),
]
POPULATION = [
    ("01", "Alphaland", 2020, 100_000, at(1)),
    ("01", "Alphaland", 2022, 200_000, at(1)),
    ("03", "", 2022, 25_000, at(1)),
]

_HUB = {"state": "AA", "ev_connector_types": "CCS CCS J1772", "ev_dc_fast_num": "2"}
FEED = [
    (2, "1", _HUB),
    (3, "1", _HUB),
    (3, "1", {**_HUB, "status_code": "T"}),
    (5, " 001", _HUB),
    (2, "2", {"state": "BB"}),
    (3, "2", {"state": "BB", "fuel_type_code": "LPG"}),
    (5, "2", {"state": "BB"}),
    *[
        (
            day,
            "3",
            {"state": "AA", "ev_connector_types": "J1772", "updated_at": str(at(day))},
        )
        for day in (2, 3, 5)
    ],
    (3, "4", {"state": "AA"}),
    (5, "4", {"zip": "AA"}),
]

# Per-state totals, in the order AA, BB, CC, null state:
#   stations 4, 2, 1, 1   open 2, 1, 1, 0   DC fast 2, 0, 1, 0
#   Level 2 ports 7, 3, 0, 2   DC ports 2, 0, 6, 0
EXPECTED = {
    "density_map": [("AA", "US-AA", "Alphaland", 2.0, 4), ("CC", "US-CC", "", 4.0, 1)],
    "adoption_scatter": [
        ("AA", "Alphaland", 101.0, 2.0, 50.5, 4, 8.0),
        ("BB", None, None, None, 50.0, 2, 8.0),
    ],
    "charger_breakdown": [
        *[("AA", "DC Fast", 2, 0.5), ("AA", "L2 Only", 2, 0.5)],
        *[("BB", "DC Fast", 0, 0.0), ("BB", "L2 Only", 2, 1.0)],
        *[("CC", "DC Fast", 1, 1.0), ("CC", "L2 Only", 0, 0.0)],
        *[(None, "DC Fast", 0, 0.0), (None, "L2 Only", 1, 1.0)],
    ],
    "state_detail": [
        ("AA", "Alphaland", 4, 2, 2.0, 50.5, 50.5),
        ("BB", "BB", 2, 0, None, 50.0, 50.0),
        ("CC", "CC", 1, 1, 4.0, None, None),
        (None, None, 1, 0, None, None, None),
    ],
    "gap_ranking": [
        (1, "AA", "Alphaland", 202, 4, 50.5),
        (2, "BB", None, 100, 2, 50.0),
    ],
    "top_states": [(1, "AA", 4), (2, "BB", 2), (3, "CC", 1), (4, None, 1)],
    "top_states_charger_mix": [
        (1, "AA", 4, 2, 2, 7, 2, 9),
        (2, "BB", 2, 0, 2, 3, 0, 3),
        (3, "CC", 1, 1, 0, 0, 6, 6),
        (4, None, 1, 0, 1, 2, 0, 2),
    ],
    "top_cities": [
        *[(1, "AA", "OAK", 3), (2, "AA", "ELM", 1), (3, "BB", "ASH", 1)],
        *[(4, "BB", None, 1), (5, "CC", "FIR", 1), (6, None, "", 1)],
    ],
    "top_cities_per_state": [
        *[("AA", 1, "OAK", 3), ("AA", 2, "ELM", 1), ("BB", 1, "ASH", 1)],
        *[("BB", 2, None, 1), ("CC", 1, "FIR", 1), (None, 1, "", 1)],
    ],
    "dc_fast_penetration": [
        *[(1, "CC", 1, 1, 100.0), (2, "AA", 4, 2, 50.0)],
        *[(3, "BB", 2, 0, 0.0), (4, None, 1, 0, 0.0)],
    ],
    "l2_ports_per_station": [
        *[(1, "CC", 1, 0, 0.0), (2, "BB", 2, 3, 1.5)],
        *[(3, "AA", 4, 7, 1.8), (4, None, 1, 2, 2.0)],
    ],
    "open_rate_by_state": [
        *[(1, None, 1, 0, 0.0), (2, "AA", 4, 2, 50.0)],
        *[(3, "BB", 2, 1, 50.0), (4, "CC", 1, 1, 100.0)],
    ],
    "region_rankings": [
        ("NE", "Northeast", 6, 50.3, 1, 1),
        ("XX", "XX", 1, None, 2, 2),
    ],
    "national_kpis": [(8, 302, 37.8, "8", "302", "37.8")],
    "overview_kpis": [(8, 302, 3.0, 1)],
    "region_dc_coverage": [("NE", 2, 2, 1), ("XX", 1, 6, 1)],
    "mean_gap_by_region": [
        ("nation", None, 2, 50.25),
        ("region", "NE", 2, 50.25),
        ("region", "XX", 0, None),
    ],
    "status_distribution": [
        ("E", "Open", 5, 9, 500 / 9),
        ("P", "Planned", 1, 9, 100 / 9),
        ("T", "Temp Unavailable", 1, 9, 100 / 9),
        ("x", "Unknown", 1, 9, 100 / 9),
        (None, "Unknown", 1, 9, 100 / 9),
    ],
    "station_null_profile": [
        (name, 9, null_count, 100 * null_count / 9, int(name == "city"))
        for null_count, column_names in {
            0: "station_id _ingested_at",
            1: "city state status_code",
            2: "latitude longitude open_date",
            3: "ev_connector_types",
            4: "ev_level2_evse_num",
            6: "ev_dc_fast_num",
            9: "station_name zip ev_level1_evse_num updated_at",
        }.items()
        for name in column_names.split()
    ],
    "port_null_patterns": [
        *[(True, True, 2, 200 / 9), (True, False, 3, 100 / 3)],
        *[(False, True, 1, 100 / 9), (False, False, 3, 100 / 3)],
    ],
    "dc_signal_crosstab": [
        *[(True, True, 1, 100 / 6, 100 / 3), (True, False, 5, 500 / 6, 500 / 6)],
        *[(False, True, 2, 200 / 3, 200 / 3), (False, False, 1, 100 / 3, 100 / 6)],
    ],
    "load_coverage": [
        ("ev_stations", None, 9, 8, at(2)),
        *[
            ("ev_registrations", 2022, 1, 1, at(1)),
            ("ev_registrations", 2024, 5, 3, at(1)),
        ],
        *[
            ("census_population", 2020, 1, 1, at(1)),
            ("census_population", 2022, 2, 2, at(1)),
        ],
    ],
    "reconcile_mart_totals": [
        ("AA", 4, 4, 0, 1, 3, 0, True, True, True),
        ("BB", 2, 2, 1, 0, 1, 0, True, False, True),
        ("CC", 1, 1, 0, 0, 0, 1, True, True, False),
        ("DD", 0, 0, 0, 0, 0, 0, True, False, True),
        (None, 1, 0, 0, 0, 1, 0, False, False, False),
    ],
    "gap_history_by_year": [
        ("AA", 2022, 300, 3, 200_000, 2022, 100.0, 150.0, 1),
        ("AA", 2024, 202, 4, 200_000, 2022, 50.5, 101.0, 1),
        ("BB", 2024, 100, 0, None, None, None, None, None),
        ("DD", 2024, 7, 0, None, None, None, None, None),
    ],
    "stations_needed_by_state": [
        ("AA", 202, 4, 5, 1, 100.0),
        ("BB", 100, 2, 2, 0, 0.0),
    ],
    "geography_rollup": [
        ("city", "NE", "AA", "OAK", 3, 2, 6, 200 / 3, 2.0),
        ("city", "NE", "AA", "ELM", 1, 0, 1, 0.0, 1.0),
        ("city", "NE", "BB", "ASH", 1, 0, 3, 0.0, 3.0),
        ("city", "NE", "BB", None, 1, 0, 0, 0.0, 0.0),
        ("city", "XX", "CC", "FIR", 1, 1, 0, 100.0, 0.0),
        ("city", None, None, "", 1, 0, 2, 0.0, 2.0),
        ("state", "NE", "AA", None, 4, 2, 7, 50.0, 1.75),
        ("state", "NE", "BB", None, 2, 0, 3, 0.0, 1.5),
        ("state", "XX", "CC", None, 1, 1, 0, 100.0, 0.0),
        ("state", None, None, None, 1, 0, 2, 0.0, 2.0),
        ("region", "NE", None, None, 6, 2, 10, 100 / 3, 10 / 6),
        ("region", "XX", None, None, 1, 1, 0, 100.0, 0.0),
        ("region", None, None, None, 1, 0, 2, 0.0, 2.0),
        ("nation", None, None, None, 8, 3, 12, 37.5, 1.5),
    ],
    "city_concentration": [
        ("AA", 2, 4, "OAK", 0.75, 0.625, 1),
        ("BB", 1, 1, "ASH", 1.0, 1.0, 1),
        ("CC", 1, 1, "FIR", 1.0, 1.0, 1),
    ],
    "city_growth_timeline": [
        ("AA", "OAK", 2021, 1, 0, 1, 0, None),
        ("AA", "OAK", 2022, 1, 1, 2, 1, 100),
        ("AA", "OAK", 2024, 1, 1, 3, 2, None),
        ("BB", "ASH", 2025, 1, 0, 1, 0, None),
        (None, "", 2022, 1, 0, 1, 0, None),
    ],
    "registration_increments": [
        *[("AA", 2022, 300, None, 0, 300), ("AA", 2024, 202, 2022, 300, 0)],
        *[("BB", 2024, 100, None, 0, 100), ("DD", 2024, 7, None, 0, 7)],
    ],
    "registration_type_mix": [
        ("AA", 2022, None, None, 300, None, None),
        ("AA", 2024, 150, 50, 202, 75.0, 2),
        ("BB", 2024, None, None, 100, None, None),
        ("DD", 2024, None, None, 7, None, None),
    ],
    "station_density_grid": [
        (160, -401, 3, 1, 8, 5, 1),
        (161, -401, 2, 0, 1, 5, 1),
        (180, -401, 1, 0, 3, 1, 0),
    ],
    # Station 2 is the only open DC fast station with coordinates: 0 km from 1 and 8, 33 km from 4.
    "fast_charge_access_by_state": [
        ("AA", 2, 0, 50.0, 50.0, 100.0),
        ("BB", 1, 1, 0.0, 0.0, 0.0),
        (None, 1, 0, 100.0, 100.0, 100.0),
    ],
    # AA's totals 1, 2, 2, 3, 3, centred on 2023, have product 36 and log slope ln(27 / 2) / 10.
    "forecast_state_stations": [
        row
        for year in (2026, 2027, 2028)
        for row in (
            ("AA", year, 5, 3, 13.5**0.1, 36**0.2 * 13.5 ** ((year - 2023) / 10)),
            (None, year, 4, 1, 1.0, 1.0),
        )
    ],
    "snapshot_changes": [
        (at(3), at(2), 1, "changed", "AA", "status"),
        (at(3), at(2), 2, "removed", "BB", None),
        (at(3), at(2), 4, "added", "AA", None),
        (at(5), at(3), 1, "changed", "AA", "status"),
        (at(5), at(3), 2, "added", "BB", None),
        (at(5), at(3), 4, "changed", None, "state,zip"),
    ],
    "station_version_history": [
        (1, 1, at(2), at(3), False, "AA", None, "Open", True, 0, 2),
        (1, 2, at(3), at(5), False, "AA", None, "Temp Unavailable", True, 0, 2),
        (1, 3, at(5), None, True, "AA", None, "Open", True, 0, 2),
        (2, 1, at(2), at(3), False, "BB", None, "Open", False, 0, 0),
        (2, 2, at(5), None, True, "BB", None, "Open", False, 0, 0),
        (3, 1, at(2), None, True, "AA", None, "Open", False, 0, 0),
        (4, 1, at(3), at(5), False, "AA", None, "Open", False, 0, 0),
        (4, 2, at(5), None, True, None, None, "Open", False, 0, 0),
    ],
    "backfill_gap_by_snapshot": [
        *[(at(2), "AA", 2, 2, None, 101.0, 1), (at(2), "BB", 1, 1, None, 100.0, 2)],
        (at(3), "AA", 3, 2, 1, 67.3, 1),
        *[(at(5), "AA", 2, 2, -1, 101.0, 1), (at(5), "BB", 1, 1, 1, 100.0, 2)],
        (at(5), None, 1, 1, 1, None, None),
    ],
    "connector_mix_by_state": [
        ("AA", "CCS", 1, 1, 50.0, True),
        ("AA", "J1772", 2, 1, 100.0, False),
    ],
}


@pytest.fixture(scope="module")
def country_dir(tmp_path_factory):
    defaults = {
        "fuel_type_code": "ELEC",
        "country": "US",
        "status_code": "E",
        "received_at": at(6),
    }
    return write_tables(
        tmp_path_factory.mktemp("country"),
        ev_stations=[dict(zip(_STATION_COLUMNS, station)) for station in STATIONS],
        dim_geography=GEOGRAPHY,
        ev_registrations=REGISTRATIONS,
        census_population=POPULATION,
        station_feed=[
            {
                **defaults,
                "record_id": n,
                "snapshot_at": at(day),
                "station_id": station_id,
                **fields,
            }
            for n, (day, station_id, fields) in enumerate(FEED)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, country_dir, name):
    assert_rows(all_queries()[name](spark, country_dir), EXPECTED[name])


def test_registration_deduplication_precedence(spark, tmp_path):
    rows = [
        *[
            ("AA", "Old", 2020, 9, "ALL", at(1)),
            (" aa ", " New ", 2020, 1, " all", at(2)),
        ],
        *[
            ("AA", "Dated", 2021, 9, "ALL", at(9)),
            ("AA", "Undated", 2021, None, "ALL", None),
        ],
        *[("AA", "A", 2022, None, "ALL", at(1)), ("AA", "B", 2022, 5, "ALL", at(1))],
        *[(None, name, None, 5, "ALL", at(1)) for name in (None, "a", "Z")],
        *[
            ("AA", "Part", 2023, 5, ev_type, at(1))
            for ev_type in ("BEV", "PHEV", None, "\tALL")
        ],
    ]
    assert_rows(
        all_queries()["stg_registrations"](
            spark, write_tables(tmp_path, ev_registrations=rows)
        ),
        [
            *[("AA", "New", 2020, 1), ("AA", "Undated", 2021, None)],
            *[("AA", "B", 2022, 5), (None, "Z", None, 5)],
        ],
    )


def test_population_deduplication_precedence(spark, tmp_path):
    rows = [
        *[("01", "Reloaded", 2020, 9, at(9)), ("01", " Newest ", 2022, 0, at(1))],
        *[("1", "Dated", 2022, 9, at(9)), ("1", "Yearless", None, 1, at(1))],
        *[("02", "Loaded", 2022, 9, at(9)), ("02", "Timeless", 2022, None, None)],
        *[
            (None, name, 2022, count, at(1))
            for name, count in [("A", None), ("a", 5), ("Z", 5)]
        ],
    ]
    assert_rows(
        all_queries()["stg_population"](
            spark, write_tables(tmp_path, census_population=rows)
        ),
        [
            *[("01", "Newest", 2022, 0), ("1", "Yearless", None, 1)],
            *[("02", "Timeless", 2022, None), (None, "Z", 2022, 5)],
        ],
    )
