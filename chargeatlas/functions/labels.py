"""Dashboard display labels for codes and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    regexp_replace,
    try_element_at,
    when,
)

from chargeatlas.functions.columns import ColumnOrName, as_column

# Full names of the region codes in the geography dimension.
REGION_NAMES = {
    "NE": "Northeast",
    "SE": "Southeast",
    "MW": "Midwest",
    "SW": "Southwest",
    "W": "West",
}


def region_label(code: ColumnOrName) -> Column:
    """Look up a region's full name, falling back to the code if it is unknown."""
    name_map = create_map(
        *[lit(text) for entry in REGION_NAMES.items() for text in entry]
    )
    return coalesce(try_element_at(name_map, as_column(code)), code)


def iso_subdivision(state: ColumnOrName, country: str = "US") -> Column:
    """Build the ISO 3166-2 code that mapping tools use to identify a state."""
    return concat(lit(f"{country}-"), state)


def compact_number(value: ColumnOrName) -> Column:
    """Format a number with at most one decimal as a tile label: ``4.51M``, ``86.8k``, ``51.9``."""
    decimal_value = as_column(value).cast("decimal(20,1)")

    def format_scaled(divisor: int, digits: int, suffix: str) -> Column:
        return concat(
            F.round(decimal_value / divisor, digits).cast("string"), lit(suffix)
        )

    return (
        when(decimal_value >= 1_000_000, format_scaled(1_000_000, 2, "M"))
        .when(decimal_value >= 1_000, format_scaled(1_000, 1, "k"))
        .otherwise(regexp_replace(decimal_value.cast("string"), r"\.0$", ""))
    )
