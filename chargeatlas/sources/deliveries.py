"""Common structure for the annual sources, whose deliveries are accepted or rejected as a unit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Deliveries:
    """Source files or API responses and their parsed records, linked by ``delivery_id``.

    ``envelopes`` has one metadata row per delivery: ``name``, ``delivered_at`` and an optional
    target ``year`` that applies regardless of its contents. ``records`` has the raw table's
    columns except the ingestion timestamp. In both, a non-null ``fault`` is a validation error
    that causes the delivery to be rejected.
    """

    envelopes: DataFrame
    records: DataFrame
