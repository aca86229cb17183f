"""Staging models that clean each raw table and deduplicate it to one row per key.

The models are written in Spark SQL so that one definition serves both as a DataFrame
transformation and as a permanent view in the catalog.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Connector types that indicate DC fast charging. Most stations report no DC port count,
# so the connector list is more reliable.
DC_FAST_CONNECTORS = ("CCS", "CHADEMO", "TESLA", "J3400")

# Source status codes; any other code maps to "Unknown".
STATUS_NAMES = {"E": "Open", "P": "Planned", "T": "Temp Unavailable"}

_STATUS_CASES = " ".join(
    f"WHEN '{code}' THEN '{name}'" for code, name in STATUS_NAMES.items()
)
# Cheaper than arrays_overlap, which builds a hash set for every row.
_HAS_DC_FAST_EXPR = " OR ".join(
    f"array_contains(ev_connector_types, '{connector}')"
    for connector in DC_FAST_CONNECTORS
)


@dataclass(frozen=True)
class StagingModel:
    """Cleaning and deduplication rules for a raw table.

    ``columns`` maps each output column to its expression over the raw columns. The first row per
    key is kept, ordered by ``preference`` and then by ``tie_break`` (ascending, nulls last), so
    the result is deterministic regardless of input order or duplicate rows.
    """

    source: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    preference: tuple[str, ...]
    tie_break: tuple[str, ...]
    condition: str = "true"

    def column(self, name: str) -> Column:
        """Return the expression that computes the named output column from raw rows."""
        return expr(self.columns[name]).alias(name)

    def sql(self, table: str, output_cols: Sequence[str] | None = None) -> str:
        """Build the model's SQL query over ``table``, optionally selecting only ``output_cols``.

        Tie-breakers after the last selected column cannot affect the result. Dropping them
        lets Spark prune wide columns, such as names, from the scan and the shuffle.
        """
        output_cols = list(output_cols or self.columns)
        tie_break = list(self.tie_break)
        while tie_break and tie_break[-1] not in output_cols:
            tie_break.pop()
        order_by = [*self.preference, *[f"{name} NULLS LAST" for name in tie_break]]
        exprs = [f"{expression} AS {name}" for name, expression in self.columns.items()]
        return f"""
            SELECT {", ".join(output_cols)}
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(self.key)} ORDER BY {", ".join(order_by)}
                ) AS preference
                FROM (SELECT {", ".join(exprs)}, _ingested_at FROM {table} WHERE {self.condition})
            )
            WHERE preference = 1"""

    def stage(
        self, raw: DataFrame, output_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Clean and deduplicate ``raw``. Each task shuffles only one row for a hot key."""
        return raw.sparkSession.sql(self.sql("{raw}", output_cols), raw=raw)


STATIONS = StagingModel(
    source="ev_stations",
    key=("station_id",),
    columns={
        "station_id": "station_id",
        "station_name": "station_name",
        "city": "upper(trim(city))",
        "state": "state",
        "zip": "zip",
        "latitude": "latitude",
        "longitude": "longitude",
        "level1_ports": "coalesce(ev_level1_evse_num, 0)",
        "level2_ports": "coalesce(ev_level2_evse_num, 0)",
        "dc_fast_ports": "coalesce(ev_dc_fast_num, 0)",
        "has_dc_fast": f"({_HAS_DC_FAST_EXPR}) IS TRUE",
        "status": f"CASE status_code {_STATUS_CASES} ELSE 'Unknown' END",
        "open_date": "open_date",
        "updated_at": "updated_at",
    },
    preference=("_ingested_at DESC NULLS FIRST", "updated_at DESC NULLS LAST"),
    tie_break=(
        "state",
        "city",
        "status",
        "has_dc_fast",
        "level2_ports",
        "dc_fast_ports",
        "open_date",
        "latitude",
        "longitude",
        "zip",
        "level1_ports",
        "station_name",
    ),
)

# Keep only the reported totals; including the battery and hybrid rows would double-count.
REGISTRATIONS = StagingModel(
    source="ev_registrations",
    key=("state", "year"),
    columns={
        "state": "upper(trim(state))",
        "state_name": "trim(state_name)",
        "year": "year",
        "ev_count": "ev_count",
    },
    preference=("_ingested_at DESC NULLS FIRST", "ev_count DESC NULLS LAST"),
    tie_break=("state_name",),
    condition="upper(trim(vehicle_type)) = 'ALL'",
)

# Order by vintage before ingestion time so a reloaded old estimate cannot replace a newer one.
POPULATION = StagingModel(
    source="census_population",
    key=("state_fips",),
    columns={
        "state_fips": "state_fips",
        "state_name": "trim(state_name)",
        "year": "year",
        "population": "population",
    },
    preference=(
        "year DESC NULLS FIRST",
        "_ingested_at DESC NULLS FIRST",
        "population DESC NULLS LAST",
    ),
    tie_break=("state_name",),
)
