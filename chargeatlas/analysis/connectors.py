"""Distribution of connector types across stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chargeatlas.functions.ratios import percent
from chargeatlas.history.snapshots import (
    filter_latest_snapshot,
    deduplicate_within_snapshot,
)
from chargeatlas.models.staging import DC_FAST_CONNECTORS
from chargeatlas.sources.feed import parse_identified_feed


def count_stations_by_connector(feed: DataFrame) -> DataFrame:
    """Count the stations in the latest snapshot by state and connector type.

    A connector that often comes with DC ports but does not set the DC fast flag is a candidate
    for ``DC_FAST_CONNECTORS``.
    """
    stations = deduplicate_within_snapshot(
        parse_identified_feed(filter_latest_snapshot(feed))
    )
    # Add a null connector to every station; its count gives the state total without a second pass.
    exploded_connectors = expr("explode(array_union(ev_connector_types, array(NULL)))")
    return (
        stations.withColumn("connector", exploded_connectors)
        .groupBy("state", "connector")
        .agg(
            expr("count(*) AS stations"),
            expr("count_if(ev_dc_fast_num > 0) AS stations_with_dc_ports"),
        )
        .withColumn("state_total", F.max("stations").over(Window.partitionBy("state")))
        .filter("connector IS NOT NULL")
        .withColumn("share_pct", percent("stations", "state_total"))
        .withColumn("sets_dc_flag", col("connector").isin(*DC_FAST_CONNECTORS))
        .drop("state_total")
    )
