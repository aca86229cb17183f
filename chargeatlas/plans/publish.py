"""Export the marts as JSON files for a static dashboard."""

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, expr, lit

from chargeatlas.models.graph import MARTS
from chargeatlas.operators.diff import compare_rows
from chargeatlas.operators.reshape import union_all, pad_missing_groups
from chargeatlas.plans.transform import read_model
from chargeatlas.reports.kpis import national_kpis
from chargeatlas.session import run_together
from chargeatlas.storage import json_files
from chargeatlas.storage.files import Folder
from chargeatlas.storage.scratch import checkpoint
from chargeatlas.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

KPI_FILE = "kpis.json"

# The metric each mart's export is sorted by, descending. The timeline is sorted by its key.
_SORT_METRICS = {
    "stations_by_state": "total_stations",
    "stations_by_city": "total_stations",
    "ev_density": "stations_per_100k",
    "adoption_vs_infrastructure": "evs_per_station",
    "stations_by_region": "total_stations",
}


def export_order(mart: str) -> list[Column]:
    """Return the sort order for a mart's export. Rows with a null metric come first."""
    key_order = [asc_nulls_last(name) for name in MARTS[mart].key]
    metric = _SORT_METRICS.get(mart)
    return [desc_nulls_first(metric), *key_order] if metric else key_order


def _build_exports(warehouse: Warehouse) -> dict[str, DataFrame]:
    exports = {f"{mart}.json": read_model(warehouse, mart) for mart in MARTS}
    return {
        **exports,
        KPI_FILE: national_kpis(exports["adoption_vs_infrastructure.json"]),
    }


def _write_exports(
    exports: Mapping[str, DataFrame], file_names: Iterable[str], site: Folder
) -> None:
    def write(name: str) -> None:
        if name == KPI_FILE:
            json_files.write_json_object(exports[name], site, name)
        else:
            order = export_order(name.removesuffix(".json"))
            json_files.write_json_array(exports[name], order, site, name)
        logger.info("Published %s", name)

    run_together(site.spark, [partial(write, name) for name in file_names])


def export_dashboard(warehouse: Warehouse, site_dir: str) -> list[str]:
    """Write the six marts and the national KPIs, overwriting existing files. Return the paths."""
    exports = _build_exports(warehouse)
    _write_exports(exports, exports.keys(), Folder(warehouse.spark, site_dir))
    return [f"{site_dir}/{name}" for name in exports]


def _diff_exports(exports: Mapping[str, DataFrame], site: Folder) -> DataFrame:
    """Compare the exports with the published records and return one summary row per file."""
    existing_files = [name for name in exports if site.has(name)]
    records = union_all(
        df.select(
            lit(name).alias("file_name"), json_files.row_to_json(df).alias("record")
        )
        for name, df in exports.items()
    )
    published = json_files.read_json_records(
        site.spark, [f"{site.path}/{n}" for n in existing_files]
    )
    is_changed = expr("records_added + records_removed > 0")
    return (
        pad_missing_groups(compare_rows(records, published), "file_name", [*exports])
        .groupBy("file_name")
        .agg(
            expr("coalesce(sum(copies), 0) AS record_count"),
            expr("coalesce(sum(added), 0) AS records_added"),
            expr("coalesce(sum(removed), 0) AS records_removed"),
        )
        .withColumn("republished", is_changed | ~col("file_name").isin(existing_files))
    )


def publish_changes(warehouse: Warehouse, site_dir: str) -> DataFrame:
    """Write only the files that are missing or whose records changed. Return the per-file diff."""
    exports = _build_exports(warehouse)
    site = Folder(warehouse.spark, site_dir)
    diff = checkpoint(_diff_exports(exports, site))
    _write_exports(
        exports, [row.file_name for row in diff.filter("republished").collect()], site
    )
    return diff
