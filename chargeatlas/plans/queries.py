"""Batch job entry points, each run on a data directory in its own temporary warehouse.

They show what a job would write without touching a real warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chargeatlas.operators.reshape import union_all
from chargeatlas.plans import chains, ingest
from chargeatlas.plans.cleansing import cleanse_stations
from chargeatlas.plans.gate import replay_gate
from chargeatlas.plans.publish import export_dashboard, publish_changes
from chargeatlas.plans.transform import build_models, read_model
from chargeatlas.quality.profiles import column_inventory
from chargeatlas.quality.repairs import REPAIRED_COLUMNS
from chargeatlas.schemas import RAW_TABLES
from chargeatlas.sources.geography import write_geography_csv
from chargeatlas.sources.stations import with_connector_text
from chargeatlas.sources.tables import read_table
from chargeatlas.storage.json_files import read_json_fields
from chargeatlas.storage.warehouse import RAW, Warehouse


def _site_dir(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/site"


def _create_temp_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    return ingest.bootstrap_warehouse(
        Warehouse.temporary(spark), data_dir, tables or RAW_TABLES
    )


def create_warehouse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the raw layer, rerun the setup, and list the stored tables' columns."""
    warehouse = _create_temp_warehouse(
        spark, data_dir, "ev_registrations", "census_population"
    )
    warehouse.stations.replace(read_table(spark, data_dir, "ev_stations"))
    warehouse.create()
    return union_all(
        column_inventory(warehouse.read(RAW, table)).select(
            lit(RAW).alias("layer"), lit(table).alias("table_name"), "*"
        )
        for table in ("ev_stations", "ev_registrations", "census_population")
    )


def load_geography_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the geography dimension as CSV, load it and return the resulting table."""
    warehouse = Warehouse.temporary(spark)
    landing_path = f"{warehouse.root}/landing/geography"
    write_geography_csv(read_table(spark, data_dir, "dim_geography"), landing_path)
    ingest.load_geography(warehouse, landing_path)
    return warehouse.geography.read()


def refresh_gate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the poll history and report whether each poll loads, skips or fails."""
    return replay_gate(read_table(spark, data_dir, "feed_polls"))


def ingest_station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load and return the raw station table."""
    warehouse = _create_temp_warehouse(spark, data_dir, "ev_stations")
    files = read_table(spark, data_dir, "station_files")
    ingest.load_stations(warehouse, files, read_table(spark, data_dir, "feed_polls"))
    return with_connector_text(warehouse.stations.read())


def load_registration_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed registration files, overwriting their years, and return the raw table."""
    warehouse = _create_temp_warehouse(spark, data_dir, "ev_registrations")
    ingest.load_registrations(
        warehouse, read_table(spark, data_dir, "registration_files")
    )
    return warehouse.registrations.read()


def load_census_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed census responses, overwriting their vintages, and return the raw table."""
    warehouse = _create_temp_warehouse(spark, data_dir, "census_population")
    ingest.load_population(warehouse, read_table(spark, data_dir, "census_payloads"))
    return warehouse.population.read()


def build_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all nine models, returning one row of metrics per model."""
    return build_models(_create_temp_warehouse(spark, data_dir))


def export_dashboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard JSON files and read back all their fields."""
    warehouse = _create_temp_warehouse(spark, data_dir)
    build_models(warehouse)
    return read_json_fields(spark, export_dashboard(warehouse, _site_dir(warehouse)))


def publish_changed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publish results of a first run, a rerun and a run after loading registrations."""
    warehouse = _create_temp_warehouse(spark, data_dir)
    build_models(warehouse)
    runs = [publish_changes(warehouse, _site_dir(warehouse)) for _ in range(2)]
    ingest.load_registrations(
        warehouse, read_table(spark, data_dir, "registration_files")
    )
    affected_models = [
        "stg_registrations",
        "adoption_vs_infrastructure",
        "stations_by_region",
    ]
    build_models(warehouse, affected_models, rebuild_inputs=False)
    runs.append(publish_changes(warehouse, _site_dir(warehouse)))
    return union_all(
        run.select(lit(run_no).alias("run_no"), "*")
        for run_no, run in enumerate(runs, 1)
    )


def first_load_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from the landed sources alone and return the gap mart."""
    warehouse = Warehouse.temporary(spark)
    chains.first_load(warehouse, data_dir, _site_dir(warehouse))
    return read_model(warehouse, "adoption_vs_infrastructure")


def daily_refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the raw tables, run the daily refresh and return the city mart."""
    warehouse = _create_temp_warehouse(spark, data_dir)
    build_models(warehouse)
    chains.daily_refresh(warehouse, data_dir, _site_dir(warehouse))
    return read_model(warehouse, "stations_by_city")


def annual_refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a warehouse with the raw tables, run the annual refresh and return the region mart."""
    warehouse = _create_temp_warehouse(spark, data_dir)
    chains.annual_refresh(warehouse, data_dir, _site_dir(warehouse))
    return read_model(warehouse, "stations_by_region")


def cleanse_stations_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored stations after repairing their coordinates, states and city spellings."""
    return cleanse_stations(_create_temp_warehouse(spark, data_dir)).select(
        "station_id",
        "staged_state",
        "staged_city",
        *REPAIRED_COLUMNS,
        "position_repaired",
        "state_inferred",
    )
