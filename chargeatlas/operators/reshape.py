"""Union, rollup and unpivot helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def pad_missing_groups(df: DataFrame, column: str, groups: Sequence[str]) -> DataFrame:
    """Add a null placeholder row per group so that empty groups still appear after aggregation."""
    placeholders = df.sparkSession.range(1, numPartitions=1)
    placeholders = placeholders.select(explode(lit(list(groups))).alias(column))
    return df.unionByName(placeholders, allowMissingColumns=True)


def with_rollup_scopes(df: DataFrame, key: str, total_scope: str) -> DataFrame:
    """Emit each row under a ``scope`` named after ``key``, and under ``total_scope`` with a null key.

    Grouping by scope and key then gives a rollup that has a grand total even for empty input.
    """
    scoped = df.withColumn("scope", explode(lit([key, total_scope])))
    scoped = scoped.withColumn(key, when(col("scope") == key, col(key)))
    return pad_missing_groups(scoped, "scope", [total_scope])


def unpivot_rows(label_column: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Build an unpivot expression with multiple value columns, for use in ``select``.

    Produces one row per entry of ``rows``: its name in ``label_column``, followed by its values.
    """
    structs = [
        struct(
            lit(name).alias(label_column),
            *[value.alias(key) for key, value in values.items()]
        )
        for name, values in rows.items()
    ]
    return inline(array(*structs))
