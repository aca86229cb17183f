"""Raw layer ingestion. Every load is idempotent: a rerun neither loses nor duplicates rows."""

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc

from chargeatlas import schemas
from chargeatlas.operators.ranking import first_per_key
from chargeatlas.plans.gate import get_pending_load_time
from chargeatlas.session import run_together
from chargeatlas.sources.census import parse_census_payloads
from chargeatlas.sources.deliveries import Deliveries
from chargeatlas.sources.geography import read_geography_csv
from chargeatlas.sources.registrations import parse_registration_files
from chargeatlas.sources.stations import (
    read_station_files,
    with_ingested_at,
    cast_station_fields,
)
from chargeatlas.sources.tables import read_table, table_path
from chargeatlas.storage.scratch import materialized
from chargeatlas.storage.tables import PartitionedTable, VersionedTable
from chargeatlas.storage.warehouse import RAW, Warehouse

logger = logging.getLogger(__name__)

# Label for station table versions that were loaded from a download.
DOWNLOAD = "download"


def bootstrap_warehouse(
    warehouse: Warehouse, data_dir: str, table_names: Iterable[str] = schemas.RAW_TABLES
) -> Warehouse:
    """Initialize a new warehouse from existing raw tables in ``data_dir``.

    The station table, the only large one, is read in place until the first load replaces it.
    """
    yearly_tables = {
        "ev_registrations": warehouse.registrations,
        "census_population": warehouse.population,
    }

    def import_table(name: str) -> None:
        if name in yearly_tables:
            yearly_tables[name].replace_partitions(
                read_table(warehouse.spark, data_dir, name)
            )
        else:
            warehouse.table(RAW, name).link(
                table_path(data_dir, name), schemas.RAW_TABLES[name]
            )

    run_together(warehouse.spark, [partial(import_table, name) for name in table_names])
    return warehouse


def load_geography(warehouse: Warehouse, csv_path: str) -> None:
    """Overwrite the geography table with the contents of a CSV file."""
    warehouse.geography.replace(read_geography_csv(warehouse.spark, csv_path))


def replace_stations(
    warehouse: Warehouse, records: DataFrame, ingested_at: datetime | None = None
) -> None:
    """Cast a download's string fields, add the ingestion time and overwrite the station table."""
    snapshot = with_ingested_at(cast_station_fields(records), ingested_at).select(
        *schemas.EV_STATIONS.names
    )
    warehouse.stations.replace(snapshot, label=DOWNLOAD)


def load_stations(warehouse: Warehouse, files: DataFrame, polls: DataFrame) -> bool:
    """Load the landed download if the source changed since the last load. Return True if loaded."""
    polled_at = get_pending_load_time(polls, warehouse.stations.read())
    if polled_at is None:
        logger.info("The station source reports no change since the last load")
        return False
    replace_stations(warehouse, read_station_files(files), polled_at)
    logger.info("Loaded the station download of %s", polled_at)
    return True


def load_registrations(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite the year partitions covered by valid files. Return rejected files with reasons."""
    rejection_table = warehouse.table(RAW, "rejected_registration_files")
    return _replace_years(
        warehouse.registrations, parse_registration_files(files), rejection_table
    )


def load_population(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Overwrite the census vintage of each valid payload. Return rejected payloads with reasons."""
    rejection_table = warehouse.table(RAW, "rejected_census_payloads")
    return _replace_years(
        warehouse.population, parse_census_payloads(payloads), rejection_table
    )


def _validate_deliveries(envelopes: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per delivery with the ``years`` it covers and its rejection ``reason``, if any."""
    record_summary = records.groupBy("delivery_id").agg(
        F.min("fault").alias("record_fault"), collect_set("year").alias("record_years")
    )
    return envelopes.join(record_summary, "delivery_id", "left").selectExpr(
        "delivery_id",
        "name",
        "delivered_at",
        "coalesce(fault, record_fault) AS reason",
        "coalesce(record_years, array(year)) AS years",
        "record_years IS NULL AS is_empty",
    )


def _write_accepted(
    table: PartitionedTable, records: DataFrame, accepted: DataFrame
) -> None:
    """Overwrite each year partition with its latest accepted delivery.

    A delivery replaces whole partitions, so this gives the same table as writing every delivery
    in order of arrival.
    """
    delivery_years = accepted.selectExpr(
        "delivery_id",
        "delivered_at AS _ingested_at",
        "is_empty",
        "explode(years) AS year",
    )
    latest_per_year = first_per_key(
        delivery_years, ["year"], [desc("_ingested_at"), desc("delivery_id")]
    )
    table.replace_partitions(records.join(latest_per_year, ["delivery_id", "year"]))
    for row in latest_per_year.filter("is_empty").select("year").collect():
        table.empty_partition(row.year)


def _log_rejected(rejection_table: VersionedTable, rejected: DataFrame) -> None:
    rejection_table.replace(rejected.drop("years", "is_empty"))
    if count := rejected.count():
        logger.warning(
            "Rejected %d deliveries; the reasons are in %s", count, rejection_table.name
        )


def _replace_years(
    table: PartitionedTable, deliveries: Deliveries, rejection_table: VersionedTable
) -> DataFrame:
    """Validate all deliveries up front, then write the accepted ones and return the rejected ones."""
    with (
        materialized(deliveries.records) as records,
        materialized(
            _validate_deliveries(deliveries.envelopes, records)
        ) as validation_results,
    ):
        writes = [
            lambda: _write_accepted(
                table, records, validation_results.filter("reason IS NULL")
            ),
            lambda: _log_rejected(
                rejection_table, validation_results.filter("reason IS NOT NULL")
            ),
        ]
        run_together(table.spark, writes)
    return rejection_table.read()
