"""The warehouse: three layers of catalog tables under one root directory."""

import hashlib
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chargeatlas import schemas
from chargeatlas.period import Period, get_session_period
from chargeatlas.storage.files import Folder
from chargeatlas.storage.scratch import get_scratch_root
from chargeatlas.storage.tables import (
    PartitionedTable,
    VersionedTable,
    sql_string_literal,
)

RAW = "raw"
CURATED = "curated"
ANALYTICS = "analytics"
LAYERS = (RAW, CURATED, ANALYTICS)


class Warehouse:
    """A warehouse of source data (raw), cleaned data (curated) and aggregates (analytics).

    Each layer is the database ``PREFIX_LAYER`` stored at ``ROOT/LAYER``. By default the prefix
    is derived from the root, so several warehouses can share a catalog. The marts are built for
    ``period``, which defaults to the session's period.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str | None = None,
        period: Period | None = None,
    ):
        self.spark = spark
        self.period = period or get_session_period(spark)
        self.root = root.rstrip("/")
        self._location = Folder(spark, root).location
        self.prefix = (
            prefix or f"ev_{hashlib.sha256(self._location.encode()).hexdigest()[:12]}"
        )
        self._tables: dict[str, VersionedTable] = {}
        self.stations = self.table(RAW, "ev_stations")
        self.geography = self.table(RAW, "dim_geography")
        self.registrations = self.partitioned_table(
            RAW, "ev_registrations", schemas.EV_REGISTRATIONS, "year"
        )
        self.population = self.partitioned_table(
            RAW, "census_population", schemas.CENSUS_POPULATION, "year"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, deleted on application exit."""
        return cls(spark, get_scratch_root(spark).new_subfolder("warehouse")).create()

    def create(self) -> "Warehouse":
        """Create any missing layer databases and raw tables without modifying existing data."""
        for layer in LAYERS:
            self._create_database(f"{self.prefix}_{layer}", f"{self._location}/{layer}")
        self.stations.create(schemas.EV_STATIONS)
        self.geography.create(schemas.DIM_GEOGRAPHY)
        self.registrations.create()
        self.population.create()
        return self

    def name(self, layer: str, table: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.prefix}_{layer}.{table}"

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table or view from the catalog."""
        return self.spark.table(self.name(layer, table))

    def table(self, layer: str, table: str) -> VersionedTable:
        """Return a cached handle to a versioned, full-refresh table."""
        name = self.name(layer, table)
        if name not in self._tables:
            self._tables[name] = VersionedTable(
                self.spark, name, f"{self.root}/{layer}/{table}"
            )
        return self._tables[name]

    def partitioned_table(
        self,
        layer: str,
        table: str,
        schema: StructType,
        partition_column: str,
        bucket_columns: Sequence[str] = (),
    ) -> PartitionedTable:
        """Return a handle to a table loaded by partition overwrite on ``partition_column``."""
        name = self.name(layer, table)
        path = f"{self.root}/{layer}/{table}"
        return PartitionedTable(
            self.spark, name, path, schema, partition_column, bucket_columns
        )

    def publish_view(self, layer: str, view: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {query}")

    def superseded(self) -> list[str]:
        """List the superseded version directories of all tables. Jobs never delete them."""
        return [
            path
            for layer in LAYERS
            for table in sorted(Folder(self.spark, f"{self.root}/{layer}").names())
            for path in self.table(layer, table).superseded()
        ]

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept with its tables so they move together."""
        return f"{self.root}/streams/{stream_name}"

    def _create_database(self, name: str, location: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_string_literal(location)}"
        )
        db_uri = self.spark.catalog.getDatabase(name).locationUri
        if location not in (db_uri, unquote(db_uri)):
            raise ValueError(
                f"{name} belongs to the warehouse at {db_uri}; choose another prefix"
            )
