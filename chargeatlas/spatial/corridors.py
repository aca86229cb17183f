"""Reachability analysis for routes that use only DC fast stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from chargeatlas.spatial.grid import CELL, is_open_dc_fast, spread, with_cell
from chargeatlas.storage.scratch import checkpoint

_LEGS_PER_CHECKPOINT = 4


def _expand_frontier(cells: DataFrame, hop_range: int) -> DataFrame:
    """Run one BFS step, propagating hop counts from the frontier to cells within ``hop_range``."""
    return (
        spread(cells, expr(f"if(is_frontier, {hop_range}, 0)"))
        .groupBy(*CELL)
        .agg(
            expr("max(if(is_own, dc_fast_stations, NULL)) AS dc_fast_stations"),
            expr("min(if(is_own, hops, hops + 1)) AS hops"),
            expr(
                "count(hops) > 0 AND count(if(is_own, hops, NULL)) = 0 AS is_frontier"
            ),
        )
        .filter("dc_fast_stations IS NOT NULL")
    )


def corridor_hops(
    stations: DataFrame, cells_per_degree: int = 2, hop_range: int = 4
) -> DataFrame:
    """Compute the minimum hop count to each cell with an open DC fast station.

    The origin is the cell with the most such stations. A hop spans up to ``hop_range`` grid rows
    and columns; unreachable cells have null ``hops``. Stations are read once, and breadth-first
    search runs on the aggregated cells until the frontier is empty.
    """
    cells = checkpoint(
        with_cell(stations.filter(is_open_dc_fast()), cells_per_degree)
        .groupBy(*CELL)
        .agg(count("*").alias("dc_fast_stations"))
    )
    sort_key = expr("(-dc_fast_stations, cell_y, cell_x)")
    cells = cells.withColumn(
        "is_frontier", sort_key == cells.agg(F.min(sort_key)).scalar()
    )
    cells = cells.withColumn("hops", expr("if(is_frontier, 0, NULL)"))
    while not cells.filter("is_frontier").isEmpty():
        for _ in range(_LEGS_PER_CHECKPOINT):
            cells = _expand_frontier(cells, hop_range)
        cells = checkpoint(cells)
    return cells.drop("is_frontier")
