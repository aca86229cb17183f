"""The reporting period used by the marts and reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

AS_OF_SETTING = "spark.chargeatlas.asOf"
REGISTRATION_YEAR_SETTING = "spark.chargeatlas.registrationYear"


@dataclass(frozen=True)
class Period:
    """A reporting period, passed in rather than read from the clock so that reruns are reproducible.

    ``as_of`` is the reporting date: the timeline runs from ``first_year`` to the end of that
    date's year. ``registration_year`` is the year whose registrations cover every state; a
    later year with partial data is never substituted for it.
    """

    as_of: date = date(2026, 3, 8)
    registration_year: int = 2024
    first_year: int = 2000

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.as_of.year, 12, 31)


DEFAULT_PERIOD = Period()


def get_session_period(spark: SparkSession) -> Period:
    """Read the period for the predefined queries from the session config, falling back to defaults."""
    as_of = spark.conf.get(AS_OF_SETTING, DEFAULT_PERIOD.as_of.isoformat())
    year = spark.conf.get(
        REGISTRATION_YEAR_SETTING, str(DEFAULT_PERIOD.registration_year)
    )
    return Period(date.fromisoformat(as_of), int(year))
