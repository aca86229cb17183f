"""Small synthetic input tables covering edge cases: ties, duplicates, nulls and malformed text."""

import csv
import io
import json
import random
from datetime import date, timedelta

from chargeatlas.schemas import STATION_FIELDS
from chargeatlas.sources.stations import CSV_HEADERS
from tests.support import at

BLANKS = [" ", "", None]
STATES = [
    "AA",
    "AA",
    "AA",
    "BB",
    "BB",
    "CC",
    "DD",
    "EE",
    "FF",
    "aa",
    " AA",
    "TT",
    "",
    None,
]
CITIES = [
    *["Oak", " oak ", "OAK", "Oak\t", "Élan", "E\N{COMBINING ACUTE ACCENT}lan"],
    *["Ash", "Elm", "東京", *BLANKS],
]
NAMES = [
    "Depot",
    "Depot",
    'The "Hub", East',
    "Back\\slash\\",
    "Two\nlines",
    "a\r\nb",
    *BLANKS,
]
LOAD_TIMES = [at(1), at(1), at(1), at(2), None]

GEOGRAPHY = [
    ("AA", "Alpha", "01", "NE", 1_000),
    ("BB", ' Beta, "the" second ', "02", "NE", None),
    ("CC", "Gämma\\", "003", "W", 0),
    ("DD", "Delta\r\nLine", "04", None, 70),
    ("EE", "", "05", "OT", 33),
    ("FF", "Phi", "06", "SW", None),
    ("GG", "Without stations", "07", "MW", 500),
]

_STATION_VALUES = {
    "station_id": [*range(120), 2**40, -5, None, None],
    "station_name": NAMES,
    "city": CITIES,
    "state": STATES,
    "zip": ["00501", "99999", "", None],
    "latitude": [40.0, 40.0002, 40.3, 41.9, -0.1, 0.0, 90.0, 91.0, float("nan"), None],
    "longitude": [-100.0, -100.0003, -100.4, 179.9999, -180.0, 0.0, 181.0, None],
    "ev_level1_evse_num": [None, None, 0, 2],
    "ev_level2_evse_num": [None, -1, 0, 1, 2, 7],
    "ev_dc_fast_num": [None, None, -1, 0, 4],
    "ev_connector_types": [
        None,
        [],
        [None],
        ["ccs"],
        ["J1772"],
        ["CCS", None],
        ["J3400", "J3400"],
    ],
    "status_code": ["E", "E", "E", "P", "T", "e", "", None],
    "open_date": [
        None,
        date(1970, 1, 1),
        date(1999, 12, 31),
        date(2000, 1, 1),
        *[date(year, 6, 1) for year in (2004, 2015, 2018, 2019, 2023, 2024)],
        date(2026, 12, 31),
        date(2027, 1, 1),
    ],
    "updated_at": [at(1), at(1), at(1, 5), None],
    "_ingested_at": LOAD_TIMES,
}

_COUNT_STRINGS = [
    "",
    "1",
    " 2 ",
    "+3",
    "-1",
    "007",
    "2.0",
    "4 ports",
    "\t1",
    "1\n",
    "N/A",
    "9" * 20,
    None,
]
_COORDINATE_STRINGS = [
    "40.5",
    " -100.25 ",
    ".5",
    "5.",
    "1e1",
    "1d",
    "NaN",
    "0x1p3",
    "4,5",
    "1 2",
    "",
    None,
]

TEXT_VALUES = {
    "station_id": [
        *map(str, range(25)),
        "007",
        " 7 ",
        "500",
        "pending",
        "9" * 19,
        "",
        None,
    ],
    "station_name": NAMES,
    "city": CITIES,
    "state": STATES,
    "zip": ["00501", " ", "", None],
    "latitude": _COORDINATE_STRINGS,
    "longitude": _COORDINATE_STRINGS,
    "ev_level1_evse_num": _COUNT_STRINGS,
    "ev_level2_evse_num": _COUNT_STRINGS,
    "ev_dc_fast_num": _COUNT_STRINGS,
    "ev_connector_types": [
        "J1772",
        " CCS\tCCS  TESLA ",
        "ccs",
        "CCS\xa0X",
        " ",
        "",
        None,
    ],
    "status_code": ["E", "E", "P", "T", "X", "Y", "", None],
    "open_date": [
        "2020-01-05",
        " 2024-02-29 ",
        "2023-02-30",
        "2024",
        "2024-1-5",
        "TBD",
        "",
        None,
    ],
    "updated_at": [
        "2026-03-01 00:00:00 UTC",
        "2026-03-01T00:00:00Z",
        "2026-02-28T17:00:00-07:00",
        " 2026-03-01 23:59:59.5 ",
        "2026-03-02 01:00:00.25+05:30",
        "2026-03-09 00:00:00.75 UTC",
        "1969-12-31 23:59:59.5",
        "2026-03-01 24:00:00",
        "2026-03-01",
        "2026-03-01 00:00:00 PST",
        "",
        None,
    ],
}


def _random_row(rng, column_values):
    return {name: rng.choice(options) for name, options in column_values.items()}


def _mutate_row(rng, row, column_values):
    """Return a near duplicate of the row with one randomly chosen column resampled."""
    name = rng.choice(list(column_values))
    return {**row, name: rng.choice(column_values[name])}


def _generate_near_duplicates(rng, column_values, count):
    rows = [_random_row(rng, column_values) for _ in range(count)]
    return rows + [_mutate_row(rng, row, column_values) for row in rows * 2]


def generate_feed_rows(seed=3):
    """Generate five snapshots with updated, missing, reappearing, duplicate and late stations."""
    rng = random.Random(seed)
    stations = [_random_row(rng, TEXT_VALUES) for _ in range(40)]
    rows = []
    for day in (2, 3, 4, 6, 7):
        stations = [_mutate_row(rng, station, TEXT_VALUES) for station in stations]
        for station in rng.sample(stations, 34):
            delay = rng.choice(
                [timedelta(hours=3), timedelta(days=1), timedelta(1, 0, 1)]
            )
            rows.append(
                {
                    "record_id": len(rows),
                    "snapshot_at": at(day),
                    "received_at": at(day) + delay,
                    "fuel_type_code": rng.choice(["ELEC"] * 18 + ["elec", None]),
                    "country": rng.choice(["US"] * 19 + ["CA"]),
                    **station,
                }
            )
    # Neither row creates a station snapshot: one has no parseable ID, the other is not electric.
    common_fields = {"received_at": at(9), "country": "US", "state": "AA"}
    rows.append(
        {
            **common_fields,
            "record_id": -1,
            "snapshot_at": at(5),
            "fuel_type_code": "ELEC",
        }
    )
    rows.append(
        {**common_fields, "record_id": -2, "snapshot_at": at(8), "station_id": "1"}
    )
    return rows


def csv_text(records, **dialect):
    """Serialize records as CSV. Fields containing line breaks are always quoted."""
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=dialect.get("quoting", csv.QUOTE_MINIMAL)).writerow(
            record
        )
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    line_end = dialect.get("line_end", "\n")
    return line_end.join(lines) + dialect.get("last_end", line_end)


def _generate_station_files(rng):
    headers = dict(zip(STATION_FIELDS, CSV_HEADERS))
    texts = ["", "\n\n", "ID,City", '\r\nID\r\n\r\n1\r\n""\r\n', "id, ID\n1,2\n"]
    for _ in range(12):
        fields = rng.sample(STATION_FIELDS, rng.randint(11, 14))
        records = [["Note", *map(headers.get, fields)]]
        for _ in range(rng.randint(0, 12)):
            record = ["x,y", *map(_random_row(rng, TEXT_VALUES).get, fields), "surplus"]
            records.append(record[: rng.choice([3, -1, -1, -1, None])])
        dialect = {
            "quoting": rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            "line_end": rng.choice(["\n", "\r\n"]),
            "last_end": rng.choice(["", "\n", "\r\n\r\n"]),
        }
        texts.append(csv_text(records, **dialect))
    return [
        (file_id, f"stations_{file_id}.csv", text) for file_id, text in enumerate(texts)
    ]


def _generate_polls(rng):
    """Generate four months of polls with fresh, stale, late, equal, future or malformed update times."""
    malformed_responses = [
        None,
        "{",
        "{}",
        "[]",
        '{"last_updated": null}',
        '{"last_updated": "2026-03-01"}',
    ]
    polls = []
    for poll_id in rng.sample(range(150), 150):
        polled_at = at(8) - timedelta(days=rng.randrange(1, 120))
        last_updated = polled_at - timedelta(
            days=rng.choice([-3, 0, 1, 1, 2, 2, 3, 5, 30])
        )
        response = json.dumps({"last_updated": last_updated.isoformat()})
        polls.append(
            (poll_id, polled_at, rng.choice([response] * 24 + malformed_responses))
        )
    return [
        *polls,
        (200, at(8), '{"last_updated": "2026-03-07T20:00:00.5-03:00"}'),
        (201, at(8, 1), '{"last_updated": "2026-03-08T00:30:00Z"'),
        (202, at(8, 2), '{"last_updated": "2026-03-08T00:30:00Z"} and more'),
        (203, at(8, 3), "{'last_updated': '2026-03-08T00:30:00Z'}"),
        (204, at(8, 4), '[{"last_updated": "2026-03-08T00:30:00Z"}]'),
    ]


_HEADER = "state,state_name,year,ev_count,vehicle_type\n"
_OTHER_HEADER = "note,vehicle_type,ev_count,year,state_name,state\n"
REGISTRATION_FILES = [
    (9, "a.csv", at(1), _HEADER + "AA,Alpha,2023,10,ALL\nAA,Alpha,2024,20,ALL\n"),
    (3, "b.csv", at(2), _HEADER + "BB,Beta,2024,1,ALL\n"),
    (
        4,
        "b.csv",
        at(2),
        _HEADER + '\tbb , ," 2024",+3000\t, all \r\nAA,,2024,-7,ALL\r\n' * 2,
    ),
    (1, "c.csv", at(3), _OTHER_HEADER + '"a,\nb",ALL,5,2030,G,CC'),
    (5, "empty.csv", at(4), ""),
    (6, "header.csv", at(4), _HEADER),
    (7, "narrow.csv", at(4), "state,state_name,year,ev_count\nAA,Alpha,2024,1\n"),
    (8, "short.csv", at(4), _HEADER + "AA,Alpha,2024,1,ALL\nAA,Alpha,2022,1\n"),
    (10, "count.csv", at(4), _HEADER + "AA,Alpha,2024,1,ALL\nAA,Alpha,2022,1.0,ALL\n"),
    (11, "year.csv", at(4), _HEADER + "AA,Alpha,2147483648,1,ALL\n"),
    (12, "blank.csv", at(4), _HEADER + "AA,Alpha,2024,,ALL\n"),
]

_VARIABLES = '["NAME", "B01003_001E", "state"]'
CENSUS_PAYLOADS = [
    (9, 2022, at(1), f'[{_VARIABLES}, ["Old", "1", "01"]]'),
    (
        2,
        2022,
        at(2),
        f'[{_VARIABLES}, [" A\\"\\u00e9 ", " +900 ", "1"], ["Isle", null, "72"]]',
    ),
    (
        3,
        2023,
        at(2),
        '[["state", "x", "B01003_001E", "NAME"],\n["003", null, "5", null]]',
    ),
    (
        4,
        2024,
        at(2),
        f'[{_VARIABLES}, ["B", "7", "2"], ["B", "7", "2", "more"], ["", "0", ""]]',
    ),
    (5, 2021, at(3), f"[{_VARIABLES}]"),
    (6, 2018, at(3), f'[{_VARIABLES}, ["Isle", "3", "72"]]'),
    (10, 2022, at(4), None),
    (11, 2022, at(4), "<html>try later</html>"),
    (12, 2022, at(4), f'[{_VARIABLES}, ["A", "1", "01"]'),
    (13, 2022, at(4), f'[{_VARIABLES}, ["A", 1, "01"]]'),
    (14, 2022, at(4), f'[{_VARIABLES}, ["A", "1"]]'),
    (15, 2022, at(4), f'[{_VARIABLES}, ["A", "1", null]]'),
    (16, 2022, at(4), f'[{_VARIABLES}, ["A", "many", "01"]]'),
    (17, 2022, at(4), '[["NAME", null, "state"]]'),
    (18, 2022, at(4), "[]"),
    (19, 2022, at(4), f"[{_VARIABLES}, null]"),
    (20, 2022, at(4), f"[{_VARIABLES}] and more"),
    (21, 2022, at(4), f'[{_VARIABLES}, ["A\\q", "1", "01"]]'),
    (22, 2022, at(4), '[["state", "B01003_001E", "NAME"], ["01", "1"]]'),
]


def generate_edge_case_tables(seed=3):
    rng = random.Random(seed)
    registration_values = {
        "state": STATES[2:] + ["GG"],
        "state_name": ["Alpha", " Alpha ", "Beta", "", None],
        "year": [2019, 2022, 2023, 2024, 2024, 2025, None],
        "ev_count": [0, 1, 50, 333, 1_250, 999_999, -40, None],
        "vehicle_type": ["ALL", "ALL", " all ", "BEV", "phev", "ALL\t", None],
        "_ingested_at": LOAD_TIMES,
    }
    population_values = {
        "state_fips": ["01", "02", "003", "04", "05", "07", "1", None],
        "state_name": ["Alpha", " Beta ", "Gamma", "", None],
        "year": [2018, 2020, 2021, 2022] * 4 + [None],
        "population": [7, 830_000, 643_816, 2_000_000, 4_000_000, 0, None],
        "_ingested_at": LOAD_TIMES,
    }
    return {
        "ev_stations": _generate_near_duplicates(rng, _STATION_VALUES, 200),
        "ev_registrations": _generate_near_duplicates(rng, registration_values, 120),
        "census_population": _generate_near_duplicates(rng, population_values, 14),
        "dim_geography": GEOGRAPHY,
        "station_feed": generate_feed_rows(seed),
        "station_files": _generate_station_files(rng),
        "feed_polls": _generate_polls(rng),
        "registration_files": REGISTRATION_FILES,
        "census_payloads": CENSUS_PAYLOADS,
    }
