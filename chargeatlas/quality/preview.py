"""Preview a download's changes. Loads overwrite all stations, so a truncated file loses data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from chargeatlas.functions.ratios import percent
from chargeatlas.history.changes import COMPARED_COLUMNS
from chargeatlas.models.staging import STATIONS
from chargeatlas.sources.stations import with_ingested_at, cast_station_fields


def _stage_for_comparison(raw: DataFrame, alias: str) -> DataFrame:
    staged = STATIONS.stage(raw).filter("station_id IS NOT NULL")
    return staged.select("station_id", struct(*COMPARED_COLUMNS).alias(alias))


def preview_load(
    stored: DataFrame,
    records: DataFrame,
    max_removed_pct: float = 10,
    max_removed: int = 10,
) -> DataFrame:
    """Diff the text ``records`` against ``stored``, counting added, removed and changed stations.

    Counts are per state, preferring the state in the download. A state is flagged
    ``looks_truncated`` if its removals exceed both ``max_removed`` and ``max_removed_pct``.
    """
    is_in_both = "old IS NOT NULL AND new IS NOT NULL"
    exceeds_limits = (col("removed") > max_removed) & (
        col("removed_pct") > max_removed_pct
    )
    return (
        _stage_for_comparison(stored, "old")
        .join(
            _stage_for_comparison(
                with_ingested_at(cast_station_fields(records)), "new"
            ),
            "station_id",
            "full",
        )
        .groupBy(coalesce("new", "old")["state"].alias("state"))
        .agg(
            expr("count(old) AS stored_stations"),
            expr("count_if(old IS NULL) AS added"),
            expr("count_if(new IS NULL) AS removed"),
            expr(f"count_if({is_in_both} AND NOT old <=> new) AS changed"),
        )
        .withColumn("removed_pct", percent("removed", "stored_stations"))
        .withColumn("looks_truncated", exceeds_limits)
    )
