"""Pipeline entry points for a scheduler. To recover from a failure at any step, rerun the pipeline."""

import logging

from chargeatlas.plans import ingest
from chargeatlas.plans.publish import export_dashboard, publish_changes
from chargeatlas.plans.transform import build_models
from chargeatlas.session import run_together
from chargeatlas.sources.tables import read_table
from chargeatlas.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_PUBLISHED = "published"


def _load_download(warehouse: Warehouse, data_dir: str) -> None:
    files = read_table(warehouse.spark, data_dir, "station_files")
    ingest.load_stations(
        warehouse, files, read_table(warehouse.spark, data_dir, "feed_polls")
    )


def _load_yearly_sources(warehouse: Warehouse, data_dir: str) -> None:
    files = read_table(warehouse.spark, data_dir, "registration_files")
    payloads = read_table(warehouse.spark, data_dir, "census_payloads")
    loads = [
        lambda: ingest.load_registrations(warehouse, files),
        lambda: ingest.load_population(warehouse, payloads),
    ]
    run_together(warehouse.spark, loads)


def first_load(warehouse: Warehouse, data_dir: str, site_dir: str) -> None:
    """Set up the warehouse, load every landed source, build and test the marts, and export."""
    warehouse.create()
    geography = read_table(warehouse.spark, data_dir, "dim_geography")
    loads = [
        lambda: warehouse.geography.replace(geography),
        lambda: _load_download(warehouse, data_dir),
        lambda: _load_yearly_sources(warehouse, data_dir),
    ]
    run_together(warehouse.spark, loads)
    build_models(warehouse)
    export_dashboard(warehouse, site_dir)
    warehouse.stations.mark(warehouse.stations.current(), _PUBLISHED)


def daily_refresh(warehouse: Warehouse, data_dir: str, site_dir: str) -> bool:
    """Load a changed station source, rebuild, test and publish. Return False if already up to date.

    Pending work is determined from the current table version, not the freshness gate: after a
    failure between load and rebuild the source looks unchanged, but the download is unpublished.
    """
    _load_download(warehouse, data_dir)
    version = warehouse.stations.current()
    if version.label != ingest.DOWNLOAD or warehouse.stations.is_marked(
        version, _PUBLISHED
    ):
        logger.info("The marts and the dashboard are up to date")
        return False
    build_models(warehouse)
    publish_changes(warehouse, site_dir)
    warehouse.stations.mark(version, _PUBLISHED)
    return True


def annual_refresh(warehouse: Warehouse, data_dir: str, site_dir: str) -> None:
    """Load the landed registration files and census payloads, rebuild, test and publish."""
    _load_yearly_sources(warehouse, data_dir)
    build_models(warehouse)
    publish_changes(warehouse, site_dir)
