import pytest

from chargeatlas.models.checks import ModelCheckError
from chargeatlas.plans import cleansing, queries
from chargeatlas.plans.ingest import bootstrap_warehouse
from chargeatlas.quality import repairs
from chargeatlas.storage.warehouse import ANALYTICS
from tests.support import (
    SimulatedCrash,
    assert_rows,
    collect_rows,
    run_statement,
    stopping_at,
    read_table_rows,
    write_tables,
)

# Synthetic stations, with deliberate data quality issues from the sixth row onward.
STATIONS = [
    *[(n, "AA", "Fort Oakwood", 40.0, -80.0) for n in range(1, 6)],
    (6, "BB", "Elm", 40.0, -80.0),
    (7, " aa", "Ft. Oakwood", 40.0, 80.0),
    (8, "", "Fort Oakwod", -80.1, 40.1),
    (None, None, "", 40.0, -80.2),
    (10, None, None, 41.0, -80.0),
    (11, " ", "Elm", 0.0, 0.0),
]


@pytest.fixture
def faulty_dir(tmp_path_factory):
    columns = ("station_id", "state", "city", "latitude", "longitude")
    rows = [dict(zip(columns, station)) for station in STATIONS]
    return write_tables(tmp_path_factory.mktemp("faulty"), ev_stations=rows * 2)


def test_retry_after_crash_writes_repairs_audit_log_and_complete_totals(
    warehouse, faulty_dir
):
    bootstrap_warehouse(warehouse, faulty_dir)
    with stopping_at(cleansing, "write_marts"), pytest.raises(SimulatedCrash):
        cleansing.cleanse_stations(warehouse)
    cleansed = cleansing.cleanse_stations(warehouse)

    flags = ("position_repaired", "state_inferred")
    assert collect_rows(cleansed, "station_id", *repairs.REPAIRED_COLUMNS, *flags)[
        5:
    ] == [
        (6, "BB", "ELM", 40.0, -80.0, False, False),
        (7, "AA", "FORT OAKWOOD", 40.0, -80.0, True, False),
        (8, "AA", "FORT OAKWOOD", 40.1, -80.1, True, True),
        (10, None, None, 41.0, -80.0, False, False),
        (11, None, "ELM", 0.0, 0.0, False, False),
        (None, "AA", "", 40.0, -80.2, False, True),
    ]
    assert collect_rows(warehouse.read(*cleansing.REPAIR_LOG)) == [
        (7, "city", "FT. OAKWOOD", "FORT OAKWOOD"),
        (7, "longitude", "80.0", "-80.0"),
        (7, "state", " aa", "AA"),
        (8, "city", "FORT OAKWOD", "FORT OAKWOOD"),
        (8, "latitude", "-80.1", "40.1"),
        (8, "longitude", "40.1", "-80.1"),
        (8, "state", "", "AA"),
        (11, "state", " ", None),
        (None, "state", None, "AA"),
    ]
    by_state = warehouse.read(ANALYTICS, "cleansed_stations_by_state")
    assert collect_rows(by_state, "state", "total_stations") == [
        ("AA", 8),
        ("BB", 1),
        (None, 2),
    ]
    assert warehouse.table(ANALYTICS, "stations_by_state").current() is None
    assert_rows(warehouse.stations.read(), read_table_rows(faulty_dir, "ev_stations"))


def test_cleansing_fails_if_repair_drops_station(warehouse, faulty_dir, monkeypatch):
    monkeypatch.setattr(
        repairs, "repair_cities", lambda stations: stations.dropna(subset="city")
    )
    with pytest.raises(ModelCheckError, match="lost 1"):
        cleansing.cleanse_stations(bootstrap_warehouse(warehouse, faulty_dir))


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_coordinates_and_states_match_reference_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    cleansed = queries.cleanse_stations_end_to_end(spark, input_dir)
    assert_rows(cleansed.drop("city"), run_statement("repaired_places", input_dir))
