"""Helpers for exactly-once micro-batch writes to warehouse tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from chargeatlas.storage.tables import VersionedTable
from chargeatlas.storage.warehouse import CURATED, Warehouse

BatchHandler = Callable[[DataFrame, int], None]


def start_stream(
    df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with a trigger interval such as ``"10 minutes"``.

    Without an interval, the query processes the available data and stops, for scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = df.writeStream.outputMode(mode).foreachBatch(handler)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the table's current version was written by this batch.

    On restart, Spark replays the last uncommitted batch with the same batch ID.
    """
    current_version = table.current()
    return current_version is not None and current_version.label == batch_label(
        batch_id
    )


class BatchLog:
    """A curated table partitioned by batch ID. A replayed batch overwrites its own partition."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        bucket_key: Sequence[str] = (),
    ):
        log_schema = StructType([*schema, StructField("batch_id", LongType())])
        self._table = warehouse.partitioned_table(
            CURATED, name, log_schema, "batch_id", bucket_key
        )
        self._table.create()

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back, so callers can reuse it without recomputation."""
        self._table.replace_partitions(df.withColumn("batch_id", lit(batch_id)))
        return self._table.read().filter(col("batch_id") == batch_id).drop("batch_id")

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows from all batches before ``batch_id``."""
        return self._table.read().filter(col("batch_id") < batch_id).drop("batch_id")
