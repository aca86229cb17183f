"""Approximate profiling of the full feed using bounded-memory sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    nullif,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    when,
    xxhash64,
)

from chargeatlas.functions.instants import seconds_between
from chargeatlas.functions.text import normalize_key
from chargeatlas.operators.reshape import with_rollup_scopes
from chargeatlas.sources.feed import filter_feed, typed_feed

# A theta sketch of 2^14 entries is exact up to that many values, with a standard error of 0.8%
# beyond. Unlike that of an HLL sketch, its estimate depends only on the set of values.
_THETA_LG_NOM_ENTRIES = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# Tracking this many items bounds a frequent item's count error to 0.03% of the total row count.
_MAX_TRACKED_CITIES = 10_000


def estimate_distinct_by_state(feed: DataFrame) -> DataFrame:
    """Estimate distinct stations, cities and ZIP codes across snapshots, per state and nationally.

    The national estimates merge the per-state sketches, which avoids a second pass.
    """
    city = nullif(normalize_key("city"), lit(""))
    metrics = {
        "approx_stations": col("station_id"),
        "approx_cities": when(
            city.isNotNull(), xxhash64(isnull("state"), "state", city)
        ),
        "approx_zips": nullif("zip", lit("")),
    }
    sketches = [
        theta_sketch_agg(v, _THETA_LG_NOM_ENTRIES).alias(k) for k, v in metrics.items()
    ]
    by_state = (
        typed_feed(feed).groupBy("state").agg(count("*").alias("records"), *sketches)
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _THETA_LG_NOM_ENTRIES)).alias(name)
        for name in metrics
    ]
    return (
        with_rollup_scopes(by_state, "state", "nation")
        .groupBy("scope", "state")
        .agg(expr("coalesce(sum(records), 0) AS record_count"), *estimates)
    )


def estimate_record_age_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate quantiles of record age (whole seconds since last update) per snapshot and state."""
    quantiles = percentile_approx("age", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        typed_feed(feed)
        .withColumn("age", seconds_between("updated_at", "snapshot_at"))
        .groupBy("snapshot_at", "state")
        .agg(
            count("age").alias("record_count"),
            quantiles.alias("quantiles"),
            F.max("age").alias("max_age_seconds"),
        )
        .filter("record_count > 0")
        .selectExpr(
            "snapshot_at",
            "state",
            "record_count",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
            "max_age_seconds",
        )
    )


def find_frequent_cities(feed: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find cities whose estimated share of a snapshot's records is at least ``min_share``."""
    # The sketch only accepts scalar values, so serialize the composite key as JSON.
    city_key = to_json(struct("state", "city"))
    return (
        filter_feed(feed)
        .withColumn("city", normalize_key("city"))
        .filter("city != ''")
        .withColumn("place", city_key)
        .groupBy("snapshot_at")
        .agg(
            expr(
                f"approx_top_k(place, {_MAX_TRACKED_CITIES}, {_MAX_TRACKED_CITIES}) AS frequent"
            ),
            count("*").alias("snapshot_records"),
        )
        .select("snapshot_at", "snapshot_records", inline("frequent"))
        .filter(col("count") >= min_share * col("snapshot_records"))
        .withColumn("place", from_json("item", "state string, city string"))
        .selectExpr(
            "snapshot_at", "place.*", "count AS approx_records", "snapshot_records"
        )
    )
