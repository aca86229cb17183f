"""Data quality checks that the published models must pass before export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from chargeatlas.models.graph import MARTS, VIEWS, Reader
from chargeatlas.operators.reshape import union_all, pad_missing_groups

# Per-row station count expressions for models that must include every station.
_COMPLETE_STATION_COUNTS = {
    "stg_stations": "1",
    "stations_by_state": "total_stations",
    "stations_by_city": "total_stations",
    "ev_density": "total_stations",
    "adoption_vs_infrastructure": "total_stations",
}
# Equivalent expressions for models that exclude stations with no region or opening year.
_PARTIAL_STATION_COUNTS = {
    "stations_by_region": "total_stations",
    "stations_over_time": "new_stations",
}


class ModelCheckError(RuntimeError):
    """Raised when published models violate a constraint that downstream consumers rely on."""


def _count_per_key(name: str, df: DataFrame) -> DataFrame:
    station_count_expr = (_COMPLETE_STATION_COUNTS | _PARTIAL_STATION_COUNTS).get(
        name, "0"
    )
    return (
        df.groupBy(*(VIEWS | MARTS)[name].key)
        .agg(expr("count(*) AS copies"), expr(f"sum({station_count_expr}) AS stations"))
        .selectExpr(f"'{name}' AS model", "copies", "stations")
    )


def measure_models(read: Reader, names: Sequence[str]) -> DataFrame:
    """Return the row count, station total and duplicate key count for each model."""
    key_counts = union_all(_count_per_key(name, read(name)) for name in names)
    has_station_count = col("model").isin(
        *_COMPLETE_STATION_COUNTS, *_PARTIAL_STATION_COUNTS
    )
    return (
        pad_missing_groups(key_counts, "model", names)
        .groupBy("model")
        .agg(
            expr("coalesce(sum(copies), 0) AS row_count"),
            when(has_station_count, expr("coalesce(sum(stations), 0)")).alias(
                "station_total"
            ),
            expr("count_if(copies > 1) AS repeated_keys"),
        )
    )


def check_models(metrics: DataFrame) -> None:
    """Raise ``ModelCheckError`` unless all keys are unique and station totals reconcile."""
    models = {row.model: row for row in metrics.collect()}
    totals = {
        name: models[name].station_total
        for name in _COMPLETE_STATION_COUNTS
        if name in models
    }
    errors = [
        f"{name} repeats {row.repeated_keys} of its keys"
        for name, row in models.items()
        if row.repeated_keys
    ]
    if len(set(totals.values())) > 1:
        errors.append(f"station totals differ: {totals}")
    errors += [
        f"{name} counts more stations than there are"
        for name in _PARTIAL_STATION_COUNTS.keys() & models.keys()
        if any(models[name].station_total > total for total in totals.values())
    ]
    if errors:
        raise ModelCheckError("; ".join(errors))
