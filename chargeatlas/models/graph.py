"""Model dependency graph, shared by materialized builds and on-demand queries."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chargeatlas.models import marts, staging
from chargeatlas.period import DEFAULT_PERIOD, Period

Reader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Mart:
    """A mart's transformation, upstream models or raw tables, and unique key."""

    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    key: tuple[str, ...]
    takes_period: bool = False

    def build(self, read: Reader, period: Period) -> DataFrame:
        frames = [read(name) for name in self.inputs]
        return (
            self.function(*frames, period)
            if self.takes_period
            else self.function(*frames)
        )


VIEWS = {
    "stg_stations": staging.STATIONS,
    "stg_registrations": staging.REGISTRATIONS,
    "stg_population": staging.POPULATION,
}

# Topological order: each mart is listed after its dependencies.
MARTS = {
    "stations_by_state": Mart(marts.stations_by_state, ("stg_stations",), ("state",)),
    "stations_by_city": Mart(
        marts.stations_by_city, ("stg_stations",), ("state", "city")
    ),
    "stations_over_time": Mart(
        marts.stations_over_time, ("stg_stations",), ("year",), takes_period=True
    ),
    "ev_density": Mart(
        marts.ev_density,
        ("stations_by_state", "stg_population", "dim_geography"),
        ("state",),
    ),
    "adoption_vs_infrastructure": Mart(
        marts.adoption_vs_infrastructure,
        ("ev_density", "stg_registrations"),
        ("state",),
        takes_period=True,
    ),
    "stations_by_region": Mart(
        marts.stations_by_region,
        ("adoption_vs_infrastructure", "dim_geography"),
        ("region",),
    ),
}


def derive_mart(
    name: str, read_raw: Reader, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build a mart as one lazy plan over the raw tables, without materializing intermediates."""

    def read(model: str) -> DataFrame:
        if model in MARTS:
            return MARTS[model].build(read, period)
        if model in VIEWS:
            output_cols = marts.STATION_COLUMNS if model == "stg_stations" else None
            return VIEWS[model].stage(read_raw(VIEWS[model].source), output_cols)
        return read_raw(model)

    return MARTS[name].build(read, period)


def resolve_dependencies(names: Iterable[str]) -> list[str]:
    """Return the named models and all their upstream models in topological order."""
    required = set(names)
    if unknown := required - VIEWS.keys() - MARTS.keys():
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
    for name in reversed(MARTS):
        if name in required:
            required.update(MARTS[name].inputs)
    return [name for name in (*VIEWS, *MARTS) if name in required]
