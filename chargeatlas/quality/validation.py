"""Row-level validation of the raw station table, with a quarantine table for invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    least,
    split,
    when,
)

from chargeatlas.functions.sphere import has_valid_coordinates
from chargeatlas.models.staging import STATIONS
from chargeatlas.operators.joins import skew_safe_join
from chargeatlas.operators.reshape import unpivot_rows
from chargeatlas.sources.stations import PORT_COUNTS
from chargeatlas.storage.scratch import materialize
from chargeatlas.storage.tables import VersionedTable

_LOAD_KEY = ("station_id", "_ingested_at")

# Maps each rule name to its failure condition.
_RULES = {
    "missing_id": lambda: isnull("station_id"),
    "repeated_id": lambda: isnotnull("copies_in_load"),
    "unknown_state": lambda: isnull("state_fips"),
    "unknown_status": lambda: STATIONS.column("status") == "Unknown",
    "bad_coordinates": lambda: ~has_valid_coordinates(),
    "negative_ports": lambda: least(*PORT_COUNTS) < 0,
    "no_connectors": lambda: expr(
        "ev_connector_types IS NULL OR size(ev_connector_types) = 0"
    ),
}


def find_invalid_rows(stations: DataFrame, geography: DataFrame) -> DataFrame:
    """Return each invalid raw row once, with an array of its ``failed_rules``.

    Duplicates are counted with an aggregation and joined back, since a window over the id would
    send all rows for a hot key to a single task.
    """
    duplicate_keys = materialize(
        stations.filter("station_id IS NOT NULL")
        .groupBy(*_LOAD_KEY)
        .agg(count("*").alias("copies_in_load"))
        .filter("copies_in_load > 1")
    )
    violations = [when(is_violated(), name) for name, is_violated in _RULES.items()]
    # Drop nulls with concat_ws and split because, unlike array_compact, they support codegen.
    failed_rules = split(concat_ws(",", *violations), ",")
    return (
        skew_safe_join(stations, duplicate_keys, _LOAD_KEY)
        .join(geography.select("state", "state_fips"), "state", "left")
        .filter(coalesce(*violations).isNotNull())
        .select(*stations.columns, failed_rules.alias("failed_rules"))
    )


def summarize_failures(stations: DataFrame, failures: DataFrame) -> DataFrame:
    """Count the failed rows and their distinct non-null station ids, per rule and overall."""
    conditions = {name: f"array_contains(failed_rules, '{name}')" for name in _RULES}
    conditions["any_rule"] = "true"
    per_station = failures.groupBy("station_id").agg(
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ]
    )
    totals = {
        name: {
            "failed_rows": expr(f"coalesce(sum({name}), 0)"),
            "failed_stations": expr(f"count(if({name} > 0, station_id, NULL))"),
        }
        for name in conditions
    }
    checked_rows = stations.selectExpr("count(*)").scalar()
    return per_station.select(unpivot_rows("rule", totals)).select(
        "rule", checked_rows.alias("checked_rows"), "failed_rows", "failed_stations"
    )


def validate_stations(
    stations: DataFrame, geography: DataFrame, quarantine: VersionedTable
) -> DataFrame:
    """Overwrite the quarantine table with the invalid rows and summarize them by rule."""
    quarantine.replace(find_invalid_rows(stations, geography))
    return summarize_failures(stations, quarantine.read())
