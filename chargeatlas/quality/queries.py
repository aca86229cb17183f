"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.models import queries as models
from chargeatlas.period import get_session_period
from chargeatlas.quality import positions, profiles
from chargeatlas.quality.layouts import audit_layouts
from chargeatlas.quality.preview import preview_load
from chargeatlas.quality.reconciliation import reconcile_totals
from chargeatlas.quality.validation import validate_stations
from chargeatlas.sources.documents import land_files
from chargeatlas.sources.stations import read_station_files
from chargeatlas.sources.tables import read_table
from chargeatlas.storage.scratch import materialize, get_scratch_root
from chargeatlas.storage.warehouse import RAW, Warehouse


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each status code in the raw station table."""
    return profiles.status_distribution(read_table(spark, data_dir, "ev_stations"))


def station_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in the raw station table."""
    return profiles.null_profile(read_table(spark, data_dir, "ev_stations"))


def port_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the station rows that report Level 2 ports, DC ports, both or neither."""
    return profiles.port_null_patterns(read_table(spark, data_dir, "ev_stations"))


def dc_signal_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate missing DC port counts and the connector flag to quantify the undercount."""
    return profiles.dc_signal_crosstab(read_table(spark, data_dir, "ev_stations"))


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts, years, distinct key counts and last load time of each raw table."""
    return profiles.load_coverage(
        read_table(spark, data_dir, "ev_stations"),
        read_table(spark, data_dir, "ev_registrations"),
        read_table(spark, data_dir, "census_population"),
    )


def feed_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's missing, converted and unparseable values per snapshot and field."""
    return profiles.cast_failures(read_table(spark, data_dir, "station_feed"))


def validate_raw_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw station rows that fail validation and count them by rule."""
    return validate_stations(
        read_table(spark, data_dir, "ev_stations"),
        read_table(spark, data_dir, "dim_geography"),
        Warehouse.temporary(spark).table(RAW, "quarantined_stations"),
    )


def reconcile_mart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, why the national, regional and timeline totals differ."""
    return reconcile_totals(
        models.stg_stations(spark, data_dir, ["state", "open_date"]),
        models.stg_registrations(spark, data_dir),
        models.stg_population(spark, data_dir),
        read_table(spark, data_dir, "dim_geography"),
        get_session_period(spark),
    )


def preview_station_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations per state that the landed download would add, remove or change."""
    records = read_station_files(read_table(spark, data_dir, "station_files"))
    return preview_load(read_table(spark, data_dir, "ev_stations"), records)


def misplaced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with missing, swapped or implausible coordinates and their likely position."""
    columns = ["station_id", "state", "city", "latitude", "longitude"]
    return positions.find_misplaced_stations(
        materialize(models.stg_stations(spark, data_dir, columns))
    )


def audit_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the download as separate files and audit each for header drift and short records."""
    landing_dir = get_scratch_root(spark).new_subfolder("landing")
    files = land_files(
        read_table(spark, data_dir, "station_files"), f"{landing_dir}/stations"
    )
    return audit_layouts(files, "file_id")
