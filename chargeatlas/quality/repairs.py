"""Repair staged station locations so that each station is counted in the correct area."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nullif, when

from chargeatlas.analysis.spellings import resolve_spellings
from chargeatlas.functions.sphere import has_valid_coordinates
from chargeatlas.functions.text import normalize_key
from chargeatlas.operators.joins import broadcast_if_few, skew_safe_join
from chargeatlas.operators.proximity import find_nearest_within
from chargeatlas.operators.reshape import unpivot_rows
from chargeatlas.quality.positions import with_position_faults
from chargeatlas.storage.scratch import materialize

REPAIRED_COLUMNS = ("state", "city", "latitude", "longitude")


def with_staged_values(stations: DataFrame) -> DataFrame:
    """Copy each repairable column to ``staged_<name>`` to preserve its original value."""
    return stations.withColumns(
        {f"staged_{name}": col(name) for name in REPAIRED_COLUMNS}
    )


def repair_positions(stations: DataFrame) -> DataFrame:
    """Correct swapped and sign-flipped coordinates and flag those rows as ``position_repaired``."""
    is_repaired = col("fault").isin("swapped", "wrong_sign").eqNullSafe(True)
    corrected_coords = {
        axis: when(is_repaired, col(f"likely_{axis}")).otherwise(col(axis))
        for axis in ("latitude", "longitude")
    }
    repaired = with_position_faults(stations).withColumns(corrected_coords)
    return repaired.select(*stations.columns, is_repaired.alias("position_repaired"))


def repair_states(stations: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Normalize states and impute missing ones from the nearest station within ``radius_km``.

    The neighbour must have a non-null id and state. ``state_inferred`` flags the imputed rows.
    """
    stations = stations.withColumn("state", nullif(normalize_key("state"), lit("")))
    points = stations.filter(has_valid_coordinates()).selectExpr(
        "station_id AS id", "latitude", "longitude", "state"
    )
    candidates = points.filter("id IS NOT NULL AND state IS NOT NULL")
    nearest = materialize(
        find_nearest_within(
            points.filter("state IS NULL").drop("state"), candidates, radius_km
        )
        .filter("nearest_id IS NOT NULL")
        .selectExpr("id AS station_id", "nearest_id AS id")
    )
    imputed = candidates.join(broadcast_if_few(nearest), "id").select(
        "station_id", "state"
    )
    return (
        skew_safe_join(
            stations, materialize(imputed.toDF("station_id", "given")), ["station_id"]
        )
        .withColumn("state", coalesce("state", "given"))
        .withColumn("state_inferred", isnotnull("given"))
        .drop("given")
    )


def repair_cities(stations: DataFrame) -> DataFrame:
    """Replace each non-empty city name with its canonical spelling within the state."""
    corrections = materialize(
        resolve_spellings(stations)
        .filter("city != '' AND city != resolved_city")
        .select("state", "city", "resolved_city")
    )
    return (
        skew_safe_join(stations, corrections, ["state", "city"])
        .withColumn("city", coalesce("resolved_city", "city"))
        .drop("resolved_city")
    )


def repair_log(repaired: DataFrame) -> DataFrame:
    """Return one row per station and changed column, with the old and new values as strings."""
    changes = {
        name: {
            "old_value": col(f"staged_{name}").cast("string"),
            "new_value": col(name).cast("string"),
        }
        for name in REPAIRED_COLUMNS
    }
    unpivoted = repaired.select("station_id", unpivot_rows("column_name", changes))
    return unpivoted.filter("NOT old_value <=> new_value")
