"""The transform job: publish the staging views, rebuild the marts and test them."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from chargeatlas.models.checks import check_models, measure_models
from chargeatlas.models.graph import MARTS, VIEWS, Reader, resolve_dependencies
from chargeatlas.models.marts import STATION_COLUMNS
from chargeatlas.operators.reshape import union_all
from chargeatlas.session import run_together
from chargeatlas.storage.scratch import checkpoint, materialized
from chargeatlas.storage.warehouse import ANALYTICS, CURATED, RAW, Warehouse

logger = logging.getLogger(__name__)


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored mart, staging view or raw table by its unqualified name."""
    if name in MARTS:
        return warehouse.table(ANALYTICS, name).read()
    return warehouse.read(CURATED if name in VIEWS else RAW, name)


@contextmanager
def _model_reader(warehouse: Warehouse, marts: list[str]) -> Iterator[Reader]:
    """Yield a model reader that lets the marts in one build share a single station scan.

    The scan runs the station view's query pruned to the marts' columns, which halves its shuffle.
    """
    read = partial(read_model, warehouse)
    if not any("stg_stations" in MARTS[name].inputs for name in marts):
        yield read
        return
    view = VIEWS["stg_stations"]
    with materialized(
        view.stage(read(view.source), [*view.key, *STATION_COLUMNS])
    ) as stations:
        yield lambda name: stations if name == "stg_stations" else read(name)


def write_marts(
    warehouse: Warehouse, marts: list[str], read: Reader, prefix: str = ""
) -> None:
    """Write each mart to the table ``prefix + name``, in parallel where dependencies allow."""

    def write_mart(name: str) -> None:
        warehouse.table(ANALYTICS, prefix + name).replace(
            MARTS[name].build(read, warehouse.period)
        )
        logger.info("Rebuilt %s", prefix + name)

    sorter = TopologicalSorter(
        {name: {*marts} & {*MARTS[name].inputs} for name in marts}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        run_together(warehouse.spark, [partial(write_mart, name) for name in ready])
        sorter.done(*ready)


def build_models(
    warehouse: Warehouse,
    models: Iterable[str] = (*VIEWS, *MARTS),
    rebuild_inputs: bool = True,
) -> DataFrame:
    """Build models in dependency order and test the published results.

    If ``rebuild_inputs`` is false, marts not listed in ``models`` are read from storage, which
    avoids scanning the stations when only an annual source has changed. Returns one row of
    metrics per model, or raises ``ModelCheckError``.
    """
    models = list(models)
    required_models = resolve_dependencies(models)
    for name in VIEWS.keys() & required_models:
        view = VIEWS[name]
        warehouse.publish_view(
            CURATED, name, view.sql(warehouse.name(RAW, view.source))
        )

    selected_models = [
        name for name in required_models if rebuild_inputs or name in models
    ]
    marts = [name for name in selected_models if name in MARTS]

    def measure(model_names: list[str]) -> DataFrame:
        return checkpoint(measure_models(partial(read_model, warehouse), model_names))

    def rebuild() -> DataFrame:
        with _model_reader(warehouse, marts) as read:
            write_marts(warehouse, marts, read)
        return measure(marts)

    views = [name for name in selected_models if name in VIEWS]
    steps = [
        step
        for step, names in ((partial(measure, views), views), (rebuild, marts))
        if names
    ]
    metrics = union_all(run_together(warehouse.spark, steps))
    check_models(metrics)

    is_view = col("model").isin(*VIEWS)
    return metrics.select(
        "model",
        when(is_view, CURATED).otherwise(ANALYTICS).alias("layer"),
        when(is_view, "view").otherwise("table").alias("kind"),
        "row_count",
        "station_total",
    )
