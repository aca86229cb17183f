"""Checkpoint and materialize intermediate results so they survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.session import session_settings
from chargeatlas.storage.files import Folder

Materializer = Callable[..., DataFrame]
Options = Mapping[str, str] | None

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        path = Folder(spark, tempfile.gettempdir()).new_subfolder("chargeatlas")
    if active_dir is None:
        sc.setCheckpointDir(path)
    return path


def get_scratch_root(spark: SparkSession) -> Folder:
    """Return the shared root under which jobs create their scratch directories."""
    return Folder(spark, _checkpoint_dir(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Use for smaller results and iterations."""
    _checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _write_and_read(rows: DataFrame, path: str, options: Options) -> DataFrame:
    rows.write.options(**options or {}).parquet(f"{path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")


def materialize(rows: DataFrame, options: Options = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, written with ``options`` and deleted on application exit.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics.
    Joins therefore broadcast the result only when it is small, without first shuffling the
    other side.
    """
    return _write_and_read(
        rows, get_scratch_root(rows.sparkSession).new_subfolder("rows"), options
    )


@contextmanager
def materialized(rows: DataFrame, options: Options = None) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits."""
    with get_scratch_root(rows.sparkSession).temporary_subfolder("rows") as temp_dir:
        yield _write_and_read(rows, temp_dir, options)


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose outputs are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows, options=None: stack.enter_context(
            materialized(rows, options)
        )


@contextmanager
def successive_tables() -> Iterator[Materializer]:
    """Yield a function that materializes loop state, then deletes the previous call's output."""
    with ExitStack() as stack:

        def materialize_next(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(materialized(rows))

        yield materialize_next


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it finishes.

    Shuffle files otherwise remain until garbage collection, so a job that materializes several
    large steps would need enough disk space for all of their shuffles at once.
    """
    return session_settings(spark, {_SHUFFLE_CLEANUP: "true"})
