"""Upserts of feed snapshots into the stored stations table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from chargeatlas.history.snapshots import newest_sightings
from chargeatlas.models.staging import STATIONS
from chargeatlas.storage.tables import VersionedTable


def merge_stations(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Insert new stations and replace entire rows where the source has a later ``updated_at``.

    No rows are deleted. Both inputs must have one staged row per ID. ``merge_action`` records
    the action taken for each station.
    """

    def pack_station(df: DataFrame, alias: str) -> DataFrame:
        return df.select("station_id", struct(*STATIONS.columns).alias(alias))

    action_sql = """CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN offered.updated_at IS NULL OR offered.updated_at <= stored.updated_at THEN 'kept'
        ELSE 'updated'
    END"""
    return (
        pack_station(target_df, "stored")
        .join(pack_station(source_df, "offered"), "station_id", "full")
        .withColumn("merge_action", expr(action_sql))
        .withColumn("station", expr("if(merge_action = 'kept', stored, offered)"))
        .select("station.*", "merge_action")
    )


def upsert_stations(table: VersionedTable, feed_df: DataFrame) -> None:
    """Idempotently upsert the feed into a stored table of staged stations."""
    table.replace(merge_stations(table.read(), newest_sightings(feed_df)))
