"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the session. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = self._hadoop("fs.Path")
        file_system = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # The checksummed local file system would leave a .crc file next to each published file.
        is_local = file_system.getUri().getScheme() == "file"
        self._file_system = file_system.getRawFileSystem() if is_local else file_system

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")

    def _at(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    @property
    def location(self) -> str:
        """The fully qualified path. The catalog would resolve a relative path differently."""
        return self._file_system.makeQualified(self._at()).toString()

    def has(self, name: str = "") -> bool:
        return self._file_system.exists(self._at(name))

    def names(self) -> list[str]:
        """List the names of the directory's entries, in no particular order."""
        entries = self._file_system.listStatus(self._at()) if self.has() else []
        return [entry.getPath().getName() for entry in entries]

    def read_note(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._file_system.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, name: str, text: str = "") -> None:
        """Write a small text file, creating parent directories as needed."""
        with closing(self._file_system.create(self._at(name))) as stream:
            stream.write(text.encode())

    def can_join_files(self) -> bool:
        """Return whether native concat is supported here, as on HDFS. The directory must exist."""
        has_concat = self._file_system.hasPathCapability(
            self._at(), "fs.capability.paths.concat"
        )
        return (
            has_concat and not self._file_system.getFileStatus(self._at()).isEncrypted()
        )

    def join_files(self, parts: Sequence[str], name: str) -> None:
        """Natively concatenate ``parts`` into the new file ``name``. This may delete the parts."""
        sources = [
            p
            for p in map(self._at, parts)
            if self._file_system.getFileStatus(p).getLen()
        ]
        self.write_note(name)
        self._file_system.concat(
            self._at(name), self._java_array(self._path_class, sources)
        )

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move a file to a directory on the same file system, overwriting any existing file."""
        if not self._file_system.rename(self._at(name), target._at(new_name)):
            self._rename_over(self._at(name), target._at(new_name))

    def _rename_over(self, source, target) -> None:
        """Rename with overwrite, as a plain rename fails on e.g. HDFS if the target exists."""
        rename_enum = self._hadoop("fs.Options$Rename")
        file_context = self._hadoop("fs.FileContext").getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        file_context.rename(
            source, target, self._java_array(rename_enum, [rename_enum.OVERWRITE])
        )

    def _java_array(self, java_class, items: Sequence):
        array = self.spark.sparkContext._gateway.new_array(java_class, len(items))
        array[:] = items
        return array

    def new_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._at(name))
        self._file_system.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self.new_subfolder(prefix)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(self._path_class(temp_dir), True)
