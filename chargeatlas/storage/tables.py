"""Parquet catalog tables, loaded by either full refresh or partition overwrite.

Each table assumes a single writer at a time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chargeatlas.storage.files import Folder

_VERSION_PATTERN = re.compile(r"v(\d+)(?:-(.+))?")
_SUCCESS_MARKER = "_SUCCESS"
_LINK = "_LINK"
_BUCKETS = "_BUCKETS"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


@dataclass(frozen=True, order=True)
class Version:
    """A table version. The label identifies what produced it, such as a batch ID."""

    number: int
    label: str = ""

    def __str__(self) -> str:
        return f"v{self.number:06d}" + (f"-{self.label}" if self.label else "")


class VersionedTable:
    """A table that is fully refreshed by writing a new directory and pointing the catalog at it.

    Unlike a plain overwrite, which deletes before writing, a failed write leaves the table intact
    and a new version can be derived from the current one. The label is part of the directory
    name, so it is committed atomically with the data. The current version is the latest
    committed directory, so it can also be resolved without a metastore.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self._folder = Folder(spark, path)
        self._registered: Version | None = None

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        committed = (
            v
            for v in self._newest_first()
            if self._folder.has(f"{v}/{_SUCCESS_MARKER}")
        )
        return next(committed, None)

    def create(self, schema: StructType) -> "VersionedTable":
        """Create an empty table if it does not exist."""
        version = self.current()
        if version is None:
            version = Version(0)
            self._folder.write_note(f"{version}/{_SUCCESS_MARKER}")
        self._register(version, schema)
        return self

    def is_new(self) -> bool:
        """Return True if the table has never been loaded."""
        return self.current() in (None, Version(0))

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays pinned to it after later writes."""
        version = self.current()
        if version is None:
            raise LookupError(f"{self.name} has not been written yet")
        self._register(version)
        return self.spark.table(self.name)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's contents by writing ``df`` as a new version."""
        version = self._next(label)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self._folder.path}/{version}")
        self._register(version, df.schema)

    def link(self, path: str, schema: StructType) -> None:
        """Point the table at existing Parquet data, which is never copied or modified."""
        version = self._next()
        self._folder.write_note(f"{version}/{_LINK}", Folder(self.spark, path).location)
        self._folder.write_note(f"{version}/{_SUCCESS_MARKER}")
        self._register(version, schema)

    def mark(self, version: Version, step: str) -> None:
        """Write a marker file recording that a downstream step has completed for a version."""
        self._folder.write_note(f"{version}/_{step}")

    def is_marked(self, version: Version, step: str) -> bool:
        return self._folder.has(f"{version}/_{step}")

    def superseded(self) -> list[str]:
        """List directories older than the current version, which a retention policy may delete."""
        current = self.current()
        older = [v for v in self._newest_first() if current is not None and v < current]
        return [f"{self._folder.path}/{version}" for version in older]

    def _newest_first(self) -> list[Version]:
        matches = filter(None, map(_VERSION_PATTERN.fullmatch, self._folder.names()))
        return sorted((Version(int(m[1]), m[2] or "") for m in matches), reverse=True)

    def _next(self, label: str = "") -> Version:
        return Version(
            1 + max((v.number for v in self._newest_first()), default=0), label
        )

    def _register(self, version: Version, schema: StructType | None = None) -> None:
        if version == self._registered:
            return
        link = f"{version}/{_LINK}"
        is_link = self._folder.has(link)
        path = (
            self._folder.read_note(link)
            if is_link
            else f"{self._folder.location}/{version}"
        )
        schema = schema or self.spark.read.parquet(path).schema
        if self.spark.catalog.tableExists(self.name):
            if (
                self.spark.table(self.name).schema.simpleString()
                == schema.simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {sql_string_literal(path)}"
                )
                self._registered = version
                return
            # The table is external, so dropping it removes the metadata but not the data files.
            self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()})"
            f" USING parquet LOCATION {sql_string_literal(path)}"
        )
        self._registered = version


class PartitionedTable:
    """A table partitioned by one integer column and loaded by dynamic partition overwrite.

    Spark stages the new files and swaps the partitions only when all tasks have succeeded.

    Joins on ``bucket_columns`` do not shuffle the table. The bucket count is taken from
    ``spark.sql.shuffle.partitions`` at creation time and stored alongside the data files.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType,
        partition_column: str,
        bucket_columns: Sequence[str] = (),
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self._path = path
        self._column = partition_column
        self._bucket_key = bucket_columns
        self._data_columns = [
            field for field in schema.names if field != partition_column
        ]

    def create(self) -> "PartitionedTable":
        """Create the table if it does not exist, recovering any existing partitions."""
        if not self.spark.catalog.tableExists(self.name):
            folder = Folder(self.spark, self._path)
            path_exists = folder.has()
            if self._bucket_key and not path_exists:
                folder.write_note(
                    _BUCKETS, self.spark.conf.get("spark.sql.shuffle.partitions")
                )
            layout = f"PARTITIONED BY ({self._column})"
            if n_buckets := self._buckets():
                layout += f" CLUSTERED BY ({', '.join(self._bucket_key)}) INTO {n_buckets} BUCKETS"
            # Set the overwrite mode on the table: as a writer option, it would not preserve the
            # other partitions.
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toNullable().toDDL()})"
                " USING parquet OPTIONS (partitionOverwriteMode 'dynamic')"
                f" {layout} LOCATION {sql_string_literal(folder.location)}"
            )
            if path_exists:
                self.spark.catalog.recoverPartitions(self.name)
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.schema.names)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        if n_buckets := self._buckets():
            # Repartition by the bucket columns so each task does not write a file per bucket.
            df = df.repartition(n_buckets, *self._bucket_key)
        df.select(*self._data_columns, self._column).write.insertInto(
            self.name, overwrite=True
        )
        if df.sparkSession is not self.spark:
            # Streaming micro-batches run in a separate session with its own file listing cache.
            self.spark.catalog.refreshTable(self.name)

    def empty_partition(self, value: int) -> None:
        """Truncate one partition by overwriting it with an empty result."""
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({self._column} = {value:d})"
            f" SELECT {', '.join('NULL' for _ in self._data_columns)} WHERE false"
        )

    def _buckets(self) -> int:
        """Return the stored bucket count, or 0 if the table was created without bucketing."""
        if self._bucket_key and (folder := Folder(self.spark, self._path)).has(
            _BUCKETS
        ):
            return int(folder.read_note(_BUCKETS) or 0)
        return 0
