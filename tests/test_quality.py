from collections import Counter, defaultdict

import pytest

from chargeatlas import schemas
from chargeatlas.quality import queries
from chargeatlas.quality.positions import find_misplaced_stations
from chargeatlas.quality.validation import validate_stations
from chargeatlas.sources.stations import CSV_HEADERS
from chargeatlas.storage.warehouse import RAW
from tests import by_hand
from tests.support import (
    assert_rows,
    at,
    make_df,
    collect_rows,
    run_statement,
    read_table_rows,
    write_tables,
)


def test_each_invalid_row_is_quarantined_once_with_its_failed_rules(spark, warehouse):
    valid_row = {
        "state": "AA",
        "status_code": "E",
        "latitude": 40.0,
        "longitude": -100.0,
        "ev_connector_types": ["J1772"],
    }
    rows = [
        {**valid_row, "station_id": 1, "_ingested_at": at(1)},
        {**valid_row, "station_id": 1, "_ingested_at": at(2)},
        {**valid_row, "station_id": 2},
        {**valid_row, "station_id": 2, "ev_dc_fast_num": -1},
        {**valid_row, "state": "aa", "latitude": 91.0},
    ]
    geography = make_df(spark, schemas.DIM_GEOGRAPHY, [("AA", "Alpha", "01")])
    quarantine = warehouse.table(RAW, "quarantined_stations")
    validate_stations(make_df(spark, schemas.EV_STATIONS, rows), geography, quarantine)
    assert collect_rows(quarantine.read(), "station_id", "failed_rules") == [
        (2, ["repeated_id"]),
        (2, ["repeated_id", "negative_ports"]),
        (None, ["missing_id", "unknown_state", "bad_coordinates"]),
    ]


def test_invalid_coordinates_are_classified_and_corrected(spark):
    # Synthetic stations, many with deliberately wrong coordinates.
    coords_by_city = {
        ("AA", "OAK"): [(40.1, -100.1)] * 30
        + [
            (40.9, -99.5),
            (-100.2, 40.2),
            (40.2, 100.2),
            (45.0, -100.1),
            (401.0, 1.0),
            (0.0, 0.0),
        ],
        ("BB", "CAPE"): [(10.1, 179.9)] * 3 + [(10.1, -179.9)],
        ("AA", "SOUND"): [(43.0, -96.0)],
        ("AA", "LONE"): [(-95.0, 41.0)],
        ("AA", "MIRROR"): [(42.1, 101.1)] * 3 + [(42.1, -101.1)],
        ("aa ", None): [(41.0, 99.0), (60.0, 60.0), (None, 1.0)],
        (None, ""): [(-99.0, 38.0), (38.0, -99.0), (1.0, 1.0)],
        ("CC", "TINY"): [(39.0, 102.0)],
    }
    rows = [
        (n, *city_key, *point)
        for city_key, points in coords_by_city.items()
        for n, point in enumerate(points)
    ]
    schema = (
        "station_id long, state string, city string, latitude double, longitude double"
    )
    result = find_misplaced_stations(make_df(spark, schema, rows))
    assert collect_rows(
        result, "city", "station_id", "fault", "likely_latitude", "likely_longitude"
    ) == [
        ("", 0, "swapped", 38.0, -99.0),
        ("", 2, "far_from_nation", None, None),
        ("LONE", 0, "swapped", 41.0, -95.0),
        *[("MIRROR", n, "wrong_sign", 42.1, -101.1) for n in range(3)],
        ("OAK", 31, "swapped", 40.2, -100.2),
        ("OAK", 32, "wrong_sign", 40.2, -100.2),
        ("OAK", 33, "far_from_city", 40.125, -100.125),
        ("OAK", 34, "out_of_range", 40.125, -100.125),
        ("OAK", 35, "missing", 40.125, -100.125),
        ("TINY", 0, "wrong_sign", 39.0, -102.0),
        (None, 0, "wrong_sign", 41.0, -99.0),
        (None, 1, "far_from_state", None, None),
        (None, 2, "missing", None, None),
    ]


def test_detects_all_swapped_and_sign_flipped_coordinates(spark, data_dir):
    def is_in_country(lat, lon):
        return 20 < lat < 55 and -130 < lon < -60

    expected = []
    for row in run_statement("stg_stations", data_dir):
        lat, lon = row["latitude"] or 0, row["longitude"] or 0
        for fault, coords in {"swapped": (lon, lat), "wrong_sign": (lat, -lon)}.items():
            if is_in_country(*coords):
                expected.append((row["station_id"], fault, *coords))
    result = queries.misplaced_stations(spark, data_dir).filter(
        "fault IN ('swapped', 'wrong_sign')"
    )
    assert expected
    assert_rows(result.drop("state", "city", "latitude", "longitude"), expected)


def test_audit_reports_csv_errors_hidden_by_permissive_parsing(spark, tmp_path):
    header = ",".join(CSV_HEADERS)
    csv_texts = [
        "",
        f"{header}\r\n",
        f'Note,{header[3:]},"i,d"\n,"a\nb",\n\n' + ",x" * 14,
    ]
    folder = write_tables(
        tmp_path, station_files=[(-n, "a.csv", t) for n, t in enumerate(csv_texts)]
    )
    assert collect_rows(queries.audit_station_files(spark, folder)) == [
        (-2, 2, 1, "ID", "Note,i,d", 13, 1),
        (-1, 0, 0, "", "", 0, 0),
        (0, 0, 0, header, "", 0, 0),
    ]


def stations_by_id(data_dir):
    rows = [
        row
        for row in run_statement("stg_stations", data_dir)
        if row["station_id"] is not None
    ]
    return {row["station_id"]: {**row, "updated_at": None} for row in rows}


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_download_preview_counts_pending_changes_per_state(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    records = by_hand.station_records(read_table_rows(folder, "station_files"))
    download_dir = write_tables(
        tmp_path, ev_stations=list(map(by_hand.typed_station, records))
    )
    stored = stations_by_id(folder)
    incoming = stations_by_id(download_dir)

    counts_by_state = defaultdict(Counter)
    for station_id in stored | incoming:
        old = stored.get(station_id)
        new = incoming.get(station_id)
        is_changed = bool(old and new and old != new)
        counts_by_state[(new or old)["state"]].update(
            stored=bool(old), added=not old, removed=not new, changed=is_changed
        )
    expected = []
    for state, counts in counts_by_state.items():
        removed_pct = (
            100 * counts["removed"] / counts["stored"] if counts["stored"] else None
        )
        expected.append(
            (
                state,
                *counts.values(),
                removed_pct,
                counts["removed"] > 10 and removed_pct > 10,
            )
        )
    assert_rows(queries.preview_station_download(spark, folder), expected)
