import pytest
from pyspark.sql.functions import col, raise_error, when

from chargeatlas import schemas
from chargeatlas.plans import ingest, queries
from chargeatlas.plans.gate import get_pending_load_time
from chargeatlas.sources.registrations import read_registration_files
from chargeatlas.sources.tables import read_table
from tests import by_hand
from tests.support import assert_rows, at, make_df, collect_rows, read_table_rows


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_repeated_warehouse_setup_preserves_existing_data(spark, folder):
    expected = []
    for table in ("ev_stations", "ev_registrations", "census_population"):
        rows = read_table_rows(folder, table)
        for field in schemas.RAW_TABLES[table]:
            non_null_count = sum(row[field.name] is not None for row in rows)
            data_type = field.dataType.simpleString()
            expected.append(
                ("raw", table, field.name, data_type, len(rows), non_null_count)
            )
    assert_rows(queries.create_warehouse_layers(spark, folder), expected)


def test_geography_round_trips_through_csv(spark, folder):
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in read_table_rows(folder, "dim_geography")
    ]
    assert_rows(queries.load_geography_dimension(spark, folder), expected)


def test_snapshot_load_overwrites_stations(spark, folder):
    expected = by_hand.stations_after_load(
        folder, read_table_rows(folder, "ev_stations")
    )
    for row in expected:
        row["ev_connector_types"] = " ".join(row["ev_connector_types"])
    assert_rows(queries.ingest_station_snapshot(spark, folder), expected)


def test_registration_load_overwrites_matching_years(spark, folder):
    expected = by_hand.registrations_after_load(
        folder, read_table_rows(folder, "ev_registrations")
    )
    assert_rows(queries.load_registration_files(spark, folder), expected)


def test_census_load_overwrites_matching_vintages(spark, folder):
    expected = by_hand.population_after_load(
        folder, read_table_rows(folder, "census_population")
    )
    assert_rows(queries.load_census_vintages(spark, folder), expected)


@pytest.mark.parametrize(
    ("load_times", "is_due"),
    [
        ([], True),
        ([None], True),
        ([at(1), None], True),
        ([at(2)], False),
        ([at(1), at(3)], False),
    ],
)
def test_load_is_due_only_if_source_is_strictly_newer_than_last_load(
    spark, load_times, is_due
):
    polls = [
        (2, at(5), '{"last_updated": "2026-03-01T19:00:00-05:00"}'),
        (1, at(5), '{"last_updated": "2026-03-04T00:00:00Z"}'),
        (3, at(6), '{"error": "busy"}'),
    ]
    stored = make_df(spark, "_ingested_at timestamp", [(time,) for time in load_times])
    pending_load_time = get_pending_load_time(
        make_df(spark, schemas.FEED_POLLS, polls), stored
    )
    assert pending_load_time == (at(5) if is_due else None)


def test_failed_read_preserves_stations_and_retry_is_idempotent(
    spark, warehouse, awkward_dir
):
    ingest.bootstrap_warehouse(warehouse, awkward_dir, ["ev_stations"])
    files = read_table(spark, awkward_dir, "station_files")
    polls = read_table(spark, awkward_dir, "feed_polls")
    read_error = when(col("file_id") == 9, raise_error("made-up read failure"))
    failing_files = files.withColumn("csv_text", read_error.otherwise(col("csv_text")))

    with pytest.raises(Exception, match="made-up read failure"):
        ingest.load_stations(warehouse, failing_files, polls)
    assert warehouse.stations.read().count() == len(
        read_table_rows(awkward_dir, "ev_stations")
    )

    assert ingest.load_stations(warehouse, files, polls)
    assert not ingest.load_stations(warehouse, files, polls)
    stored = warehouse.stations.read()
    assert stored.schema == schemas.EV_STATIONS
    assert stored.count() == len(
        by_hand.station_records(read_table_rows(awkward_dir, "station_files"))
    )


def test_registration_load_reports_rejected_files_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    files = read_table(spark, awkward_dir, "registration_files")
    ingest.load_registrations(warehouse, files)
    rejected = ingest.load_registrations(warehouse, files)
    assert dict(collect_rows(rejected, "name", "reason")) == {
        "empty.csv": "no records",
        "header.csv": "no records",
        "narrow.csv": "header or field missing: vehicle_type",
        "short.csv": "header or field missing: vehicle_type",
        "count.csv": "unreadable ev_count: '1.0'",
        "blank.csv": "unreadable ev_count: ''",
        "year.csv": "unreadable year: '2147483648'",
    }
    assert_rows(
        warehouse.registrations.read(),
        by_hand.registrations_after_load(awkward_dir, []),
    )


def test_census_load_reports_rejected_payloads_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    payloads = read_table(spark, awkward_dir, "census_payloads")
    ingest.load_population(warehouse, payloads)
    rejected = ingest.load_population(warehouse, payloads)
    assert dict(collect_rows(rejected, "delivery_id", "reason")) == {
        10: "no answer",
        **dict.fromkeys([11, 12, 13, 18, 19, 20, 21], "not a JSON table of strings"),
        **dict.fromkeys([14, 22], "field missing"),
        15: "no state number",
        16: "unreadable population: 'many'",
        17: "variable missing: B01003_001E",
    }
    assert_rows(
        warehouse.population.read(), by_hand.population_after_load(awkward_dir, [])
    )


def test_missing_and_empty_registration_files_are_reported(spark, warehouse, tmp_path):
    valid, empty, missing = (
        tmp_path / f"{name}.csv" for name in ("good", "empty", "missing")
    )
    valid.write_text(
        "state,state_name,year,ev_count,vehicle_type\nAA,Alpha,2024,5,ALL\n"
    )
    empty.touch()
    files = read_registration_files(spark, [str(valid), str(empty), str(missing)])
    rejected = dict(
        collect_rows(ingest.load_registrations(warehouse, files), "name", "reason")
    )
    assert rejected == {str(empty): "no records", str(missing): "file not found"}
    assert collect_rows(warehouse.registrations.read(), "state", "ev_count") == [
        ("AA", 5)
    ]


def test_registration_load_trims_unicode_whitespace(spark, warehouse):
    text = "state,state_name,year,ev_count,vehicle_type\n\u2003AA,Al\xa0pha,2024,5\xa0,ALL\u3000\n"
    files = make_df(spark, schemas.REGISTRATION_FILES, [(1, "padded.csv", at(1), text)])
    assert ingest.load_registrations(warehouse, files).isEmpty()
    assert collect_rows(warehouse.registrations.read()) == [
        ("AA", "Al\xa0pha", 2024, 5, "ALL", at(1))
    ]
