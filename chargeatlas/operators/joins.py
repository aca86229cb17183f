"""Joins that the DataFrame API does not offer directly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, last, struct

# A hash table of this many narrow rows takes a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_few(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    This triggers a count. ``df`` should be materialized and have narrow, fixed-width rows.
    Above the limit, a join shuffles both sides as usual.
    """
    return broadcast(df) if df.count() <= max_rows else df


def hint_broadcast_or_hash(keys: DataFrame) -> DataFrame:
    """Add a join hint to materialized, distinct keys so that the other side is never sorted.

    The keys are broadcast if they fit the row limit or Spark's auto-broadcast threshold. Otherwise
    they are the build side of a shuffle hash join, and the other side is streamed.
    """
    hinted = broadcast_if_few(keys)
    size = keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = keys.sparkSession._jconf.autoBroadcastJoinThreshold()
    return keys.hint("shuffle_hash") if hinted is keys and size > threshold else hinted


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to ``lookup`` using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which a table just aggregated by the same key does not. Packing the join key into a
    struct forces a shuffle on each side. A lookup found to be small at runtime is broadcast.
    """
    keyed_lookup = lookup.withColumn("_key", struct(*key)).drop(*key)
    return (
        df.withColumn("_key", struct(*key)).join(keyed_lookup, "_key", how).drop("_key")
    )


def as_of_join(
    targets: DataFrame, series: DataFrame, time: str, key: Sequence[str], name: str
) -> DataFrame:
    """Add the latest ``series`` row at or before each target's time as the struct column ``name``.

    The struct is null if there is no match. Both sides are unioned and sorted per key, which
    avoids a range join. Intended for aggregated series with at most one row per key and time.
    """
    points = series.filter(col(time).isNotNull()).select(
        *key, time, struct(*series.columns).alias("_point")
    )
    is_target = col("_point").isNull()
    running_window = (
        Window.partitionBy(*key)
        .orderBy(time, is_target)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        targets.unionByName(points, allowMissingColumns=True)
        .withColumn(name, last("_point", ignorenulls=True).over(running_window))
        .filter(is_target)
        .drop("_point")
    )
