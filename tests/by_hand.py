"""Pure Python reference implementations of the load and export rules, used to verify the jobs."""

import csv
import io
import json
import re
from datetime import UTC, date, datetime

from chargeatlas.sources.stations import CSV_HEADERS
from tests.support import run_statement, read_table_rows

_PORT_COUNT_COLUMNS = ("ev_level1_evse_num", "ev_level2_evse_num", "ev_dc_fast_num")
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z| UTC|[+-]\d\d:\d\d)?"
)


def _try_parse(text, pattern, convert):
    text = (text or "").strip(" ")
    try:
        return convert(text) if re.fullmatch(pattern, text, re.ASCII) else None
    except ValueError:
        return None


def _parse_integer(text, bits=64):
    number = _try_parse(text, r"[+-]?\d+", int)
    return (
        number
        if number is not None and -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
        else None
    )


def _parse_timestamp(text):
    timestamp = datetime.fromisoformat(text.removesuffix(" UTC"))
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def typed_station(record):
    float_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return {
        **record,
        **{
            name: _parse_integer(record[name])
            for name in ("station_id", *_PORT_COUNT_COLUMNS)
        },
        **{
            name: _try_parse(record[name], float_pattern, float)
            for name in ("latitude", "longitude")
        },
        "ev_connector_types": re.findall(
            r"\S+", record["ev_connector_types"] or "", re.ASCII
        ),
        "open_date": _try_parse(
            record["open_date"], r"\d{4}-\d\d-\d\d", date.fromisoformat
        ),
        "updated_at": _try_parse(
            record["updated_at"], _TIMESTAMP_PATTERN, _parse_timestamp
        ),
    }


def _csv_records(text):
    lines = [line for line in csv.reader(io.StringIO(text, newline="")) if line]
    return [dict(zip(lines[0], line)) for line in lines[1:]]


def station_records(files):
    records = []
    for file in files:
        for csv_row in _csv_records(file["csv_text"]):
            record = {name: csv_row.get(header) for header, name in CSV_HEADERS.items()}
            for name in (*_PORT_COUNT_COLUMNS, "open_date", "updated_at"):
                record[name] = record[name] or None
            records.append({"file_id": file["file_id"], **record})
    return records


def stations_after_load(data_dir, stored):
    polls = [
        poll
        for poll in run_statement("poll_markers", data_dir)
        if poll["source_updated_at"]
    ]
    latest_poll = max(
        polls, key=lambda poll: (poll["polled_at"], poll["poll_id"]), default=None
    )
    ingestion_times = [row["_ingested_at"] for row in stored if row["_ingested_at"]]
    if latest_poll is None or (
        ingestion_times and latest_poll["source_updated_at"] <= max(ingestion_times)
    ):
        return stored
    records = station_records(read_table_rows(data_dir, "station_files"))
    return [
        {**typed_station(record), "_ingested_at": latest_poll["polled_at"]}
        for record in records
    ]


def registrations_after_load(data_dir, stored):
    fields = ("state", "state_name", "year", "ev_count", "vehicle_type")
    files = read_table_rows(data_dir, "registration_files")
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        records = _csv_records(file["csv_text"])
        if any(name not in record for record in records for name in fields):
            continue
        rows = [{name: record[name].strip() for name in fields} for record in records]
        for row in rows:
            row.update(
                year=_parse_integer(row["year"], 32),
                ev_count=_parse_integer(row["ev_count"]),
            )
            row.update(_ingested_at=file["received_at"])
        if all(row["year"] is not None and row["ev_count"] is not None for row in rows):
            years = {row["year"] for row in rows}
            stored = [row for row in stored if row["year"] not in years] + rows
    return stored


def _census_rows(text):
    """Parse a Census API response into rows, raising an error if it is malformed."""
    header, *records = table = json.loads(text)
    if not all(
        type(row) is list and all(isinstance(v, str | None) for v in row)
        for row in table
    ):
        raise ValueError("not a table of strings")
    state_idx, name_idx, population_idx = map(
        header.index, ("state", "NAME", "B01003_001E")
    )
    return [
        {
            "state_fips": record[state_idx].rjust(2, "0"),
            "state_name": record[name_idx],
            "population": int(_parse_integer(record[population_idx])),
        }
        for record in records
        if record[state_idx] != "72"
    ]


def population_after_load(data_dir, stored):
    payloads = read_table_rows(data_dir, "census_payloads")
    for payload in sorted(
        payloads, key=lambda row: (row["fetched_at"], row["payload_id"])
    ):
        try:
            rows = _census_rows(payload["json_text"])
        except (ValueError, TypeError, IndexError, AttributeError):
            continue
        metadata = {"year": payload["year"], "_ingested_at": payload["fetched_at"]}
        stored = [row for row in stored if row["year"] != payload["year"]]
        stored += [{**row, **metadata} for row in rows]
    return stored


def expected_dashboard_files(data_dir):
    """Return the expected content of each exported file for the raw tables in ``data_dir``."""
    sort_columns = {
        "stations_by_state": ("total_stations", "state"),
        "stations_by_city": ("total_stations", "state", "city"),
        "ev_density": ("stations_per_100k", "state"),
        "adoption_vs_infrastructure": ("evs_per_station", "state"),
        "stations_by_region": ("total_stations", "region"),
        "stations_over_time": (None, "year"),
    }
    files = {}
    for mart, (metric, *key_columns) in sort_columns.items():
        rows = run_statement(mart, data_dir)
        rows.sort(
            key=lambda row: [
                (row[name] is None, row[name] or "") for name in key_columns
            ]
        )
        if metric:
            rows.sort(key=lambda row: (row[metric] is not None, -(row[metric] or 0)))
        files[f"{mart}.json"] = json.loads(json.dumps(rows, default=date.isoformat))
    (kpis,) = run_statement("national_kpis", data_dir)
    files["kpis.json"] = {
        name: value for name, value in kpis.items() if "label" not in name
    }
    return files
