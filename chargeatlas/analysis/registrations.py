"""EV registrations over time and by vehicle type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    desc_nulls_last,
    expr,
    lag,
    when,
)

from chargeatlas.functions.ratios import percent
from chargeatlas.functions.text import normalize_key
from chargeatlas.operators.ranking import first_per_key
from chargeatlas.operators.series import year_window

# Output column for each vehicle type code: battery, plug-in hybrid and the reported total.
VEHICLE_TYPES = {"BEV": "bev_count", "PHEV": "phev_count", "ALL": "all_count"}


def registration_increments(registrations: DataFrame) -> DataFrame:
    """Compute each state's increase in EVs since its previous available year, floored at zero."""
    state_window = year_window(["state"])
    return (
        registrations.select("state", "year", "ev_count")
        .dropna()
        .withColumns(
            {
                "previous_year": lag("year").over(state_window),
                "previous_count": lag("ev_count", default=0).over(state_window),
            }
        )
        .withColumn("new_evs", expr("greatest(ev_count - previous_count, 0)"))
    )


def registration_type_mix(raw_registrations: DataFrame) -> DataFrame:
    """Pivot registrations by vehicle type and reconcile BEV + PHEV against the reported total."""
    normalized = raw_registrations.withColumns(
        {"state": normalize_key("state"), "vehicle_type": normalize_key("vehicle_type")}
    ).filter(col("vehicle_type").isin(*VEHICLE_TYPES))
    latest_records = first_per_key(
        normalized,
        ["state", "year", "vehicle_type"],
        [desc_nulls_first("_ingested_at"), desc_nulls_last("ev_count")],
    )
    pivot_cols = [
        F.max(when(col("vehicle_type") == code, col("ev_count"))).alias(column)
        for code, column in VEHICLE_TYPES.items()
    ]
    return (
        latest_records.groupBy("state", "year")
        .agg(*pivot_cols)
        .withColumn(
            "bev_share_pct", percent("bev_count", expr("bev_count + phev_count"))
        )
        .withColumn("difference", expr("all_count - bev_count - phev_count"))
    )
