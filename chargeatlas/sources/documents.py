"""Read standalone files as rows in the format of the landing tables."""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, ltrim, pmod, raise_error

from chargeatlas.operators.ranking import position
from chargeatlas.operators.reshape import union_all
from chargeatlas.storage.files import Folder

_FILES_PER_TASK = 1_000


def _read_path(spark: SparkSession, path: str) -> DataFrame:
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        content = None
    else:
        if not files.select("path").isEmpty():
            return files.select("path", "modificationTime", "content")
        # Spark skips zero-byte files, but they still need to be reported.
        content = ""
    return spark.sql(
        "SELECT :path AS path, now() AS modificationTime, CAST(:content AS binary) AS content",
        {"path": path, "content": content},
    )


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read one row per file under the paths or globs, using modification time as ``received_at``.

    A missing path produces a row with null ``text``. Each file must be under 2 GB.
    """
    return union_all(
        _read_path(spark, path) for path in dict.fromkeys(paths)
    ).selectExpr(
        "xxhash64(path) AS file_id",
        "path AS file_name",
        "modificationTime AS received_at",
        "CAST(content AS string) AS text",
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files recursively as ``file_path`` and ``csv_text``, stripping any byte order mark.

    Spark skips zero-byte files.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    text = ltrim("value", lit("\N{BYTE ORDER MARK}"))
    return files.select("_metadata.file_path", text.alias("csv_text"))


def _write_batches(df: DataFrame, output_dir: str) -> None:
    """Write each ``text`` plus a newline to its own numbered file, partitioned by ``batch``.

    On a mounted file system, tasks write the files directly. Hadoop would add a checksum file
    for each one and, without its native library, spawn a ``chmod`` process for both.
    """
    location = Folder(df.sparkSession, output_dir).location
    if not location.startswith("file:"):
        df.write.option("maxRecordsPerFile", 1).partitionBy("batch").text(
            output_dir, "none"
        )
        return
    root = Path(location.removeprefix("file:"))
    root.mkdir(parents=True)

    def write_partition(rows: Iterator[Row]) -> None:
        for batch, batch_rows in groupby(rows, lambda row: row.batch):
            # Readers skip hidden temp files, so failed or retried tasks expose no partial output.
            temp_path = root / f"batch={batch}" / f".{uuid.uuid4().hex}"
            temp_path.parent.mkdir(exist_ok=True)
            for file_index, row in enumerate(batch_rows):
                temp_path.write_bytes(row.text + b"\n")
                temp_path.replace(temp_path.with_name(f"part.c{file_index:03d}.txt"))

    df.withColumn("text", col("text").cast("binary")).foreachPartition(write_partition)


def land_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write each ``csv_text`` to its own file in a new directory, then read the files back.

    To avoid creating, committing and listing a subdirectory per file, each task writes a batch
    of files to one subdirectory in ``file_id`` order. A file's index in its batch maps back to
    its ID. A trailing newline is added to any text that lacks one.
    """
    spark, count = files.sparkSession, files.count()
    n_batches = max(
        1 + count // _FILES_PER_TASK, min(count, spark.sparkContext.defaultParallelism)
    )
    batched = files.withColumn("batch", pmod(F.hash("file_id"), lit(n_batches)))
    ordered = batched.repartitionById(n_batches, "batch").sortWithinPartitions(
        "batch", "file_id"
    )
    strip_newline_sql = r"regexp_replace(ifnull(csv_text, ''), r'\n\z', '') AS text"
    _write_batches(ordered.selectExpr("batch", strip_newline_sql), output_dir)

    ids = batched.select(
        "file_id", "batch", (position(["file_id"], ["batch"]) - 1).alias("number")
    )
    # Coalesce to avoid many tiny tasks, since Spark estimates each file's cost at 4 MB or more.
    landed = (
        read_whole_files(spark, output_dir)
        .coalesce(n_batches)
        .selectExpr(
            "int(regexp_extract(file_path, '/batch=([0-9]+)/[^/]+$')) AS batch",
            "int(regexp_extract(file_path, '[.]c([0-9]+)[^/]*$')) AS number",
            "csv_text",
        )
    )
    text = coalesce(
        "csv_text", raise_error(f"A file landed in {output_dir} is missing")
    )
    joined = ids.join(landed.hint("merge"), ["batch", "number"], "left")
    return joined.select("file_id", text.alias("csv_text"))
