"""Row-level diff of two tables, treated as multisets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def compare_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return each distinct row with counts of its ``copies`` in ``new``, ``added`` and ``removed``.

    The comparison is null-safe and ignores row order. One shuffle covers both directions, whereas
    running ``exceptAll`` in each direction would read and shuffle both tables twice.
    """
    tagged = new.withColumn("_new", lit(True)).unionByName(
        old.withColumn("_new", lit(False))
    )
    return tagged.groupBy(*new.columns).agg(
        expr("count_if(_new) AS copies"),
        expr("greatest(count_if(_new) - count_if(NOT _new), 0) AS added"),
        expr("greatest(count_if(NOT _new) - count_if(_new), 0) AS removed"),
    )
