"""Cleansing job that writes repaired stations, a repair log and marts built from those stations.

Output goes to separate tables, leaving the raw tables and the standard marts unchanged. Each
table is fully overwritten, so the job is idempotent and safe to rerun after a failure.
"""

from pyspark.sql import DataFrame

from chargeatlas.models.checks import ModelCheckError, check_models, measure_models
from chargeatlas.models.graph import MARTS, VIEWS
from chargeatlas.operators.diff import compare_rows
from chargeatlas.plans.transform import write_marts
from chargeatlas.quality import repairs
from chargeatlas.storage.scratch import successive_tables
from chargeatlas.storage.warehouse import ANALYTICS, CURATED, RAW, Warehouse

CLEANSED_STATIONS = (CURATED, "cleansed_stations")
REPAIR_LOG = (CURATED, "station_repairs")
MART_PREFIX = "cleansed_"


def _read_staged(
    warehouse: Warehouse, view: str, columns: list[str] | None = None
) -> DataFrame:
    return VIEWS[view].stage(warehouse.read(RAW, VIEWS[view].source), columns)


def _check_stations(cleansed: DataFrame, staged_ids: DataFrame) -> None:
    diff = compare_rows(cleansed.select("station_id"), staged_ids)
    added, removed = diff.selectExpr("sum(added)", "sum(removed)").first()
    if added or removed:
        raise ModelCheckError(f"cleansing added {added} stations and lost {removed}")


def cleanse_stations(warehouse: Warehouse) -> DataFrame:
    """Repair and write the stations, build and test their marts, and return the cleansed stations.

    Positions are repaired first, then states, then cities: a state is inferred from the repaired
    position, and city spellings are standardized within the repaired state.
    """
    table = warehouse.table(*CLEANSED_STATIONS)
    with successive_tables() as materialize_step:
        stations = repairs.with_staged_values(_read_staged(warehouse, "stg_stations"))
        for repair in (
            repairs.repair_positions,
            repairs.repair_states,
            repairs.repair_cities,
        ):
            stations = repair(materialize_step(stations))
        table.replace(stations)
    cleansed = table.read()
    _check_stations(cleansed, _read_staged(warehouse, "stg_stations", ["station_id"]))
    warehouse.table(*REPAIR_LOG).replace(repairs.repair_log(cleansed))

    def read(name: str) -> DataFrame:
        if name in MARTS:
            return warehouse.table(ANALYTICS, MART_PREFIX + name).read()
        if name in VIEWS:
            return cleansed if name == "stg_stations" else _read_staged(warehouse, name)
        return warehouse.read(RAW, name)

    write_marts(warehouse, list(MARTS), read, MART_PREFIX)
    check_models(measure_models(read, ["stg_stations", *MARTS]))
    return cleansed
