"""Window expressions over sparse yearly series, which have one row per key and year."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def year_window(key: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ``year``."""
    return Window.partitionBy(*key).orderBy("year")


def running_total(column: str, key: Sequence[str] = ()) -> Column:
    """Return the cumulative sum of ``column`` up to and including the current row's year."""
    return F.sum(column).over(
        year_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def previous_year_value(column: str, key: Sequence[str] = ()) -> Column:
    """Return the previous calendar year's value. Unlike ``lag``, it is null if that year has no row."""
    return F.max(column).over(year_window(key).rangeBetween(-1, -1))
