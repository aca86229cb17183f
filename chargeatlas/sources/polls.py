"""Parse responses from daily polls of the source's last-updated timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, size, when

from chargeatlas.functions.parsing import parse_iso_instant


def parse_update_markers(polls: DataFrame) -> DataFrame:
    """Extract ``source_updated_at`` from each poll, or null if the response cannot be parsed."""
    # Spark ignores text after a JSON value. Wrapping it in an array makes that a syntax error.
    responses = from_json(
        expr("concat('[', json_text, ', null]')"),
        "array<struct<last_updated: string>>",
        {"allowSingleQuotes": "false"},
    )
    last_updated = when(size(responses) == 2, responses[0]["last_updated"])
    return polls.select("poll_id", "polled_at", last_updated.alias("marker")).select(
        "poll_id", "polled_at", parse_iso_instant("marker").alias("source_updated_at")
    )
