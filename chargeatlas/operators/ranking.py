"""Top-k selection, overall and per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from chargeatlas.functions.columns import ColumnOrName


def position(
    order_by: Sequence[ColumnOrName], partition_by: Sequence[str] = ()
) -> Column:
    """Return the 1-based row number within each window partition.

    Each partition is processed by a single task, so use this on aggregates such as one row per
    state. For inputs that grow with the data, use ``top_n`` or ``top_n_per_key``.
    """
    return row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task emits only its local top ``n``."""
    return df.orderBy(*order_by).limit(n).select(position(order_by).alias("rank"), "*")


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``, treating null as a regular key.

    Spark applies the limit before the shuffle as well as after it, so a hot key sends at
    most ``n`` rows from each task.
    """
    return df.withColumn("rank", position(order_by, key)).filter(col("rank") <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, key, order_by, 1).drop("rank")
