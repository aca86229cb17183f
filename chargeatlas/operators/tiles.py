"""Spatial partitioning that bounds partition size regardless of point density.

A search matches *origins* (query points) to *candidates*. Both are held in one DataFrame of
points with an ``id``, Cartesian ``x``, ``y`` and ``z``, ``is_origin`` and a ``tile``. A tile
contains every candidate that could match one of its origins. Tiles are 3D boxes rather than map
regions, so the poles and the antimeridian need no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from chargeatlas.functions.sphere import AXES, cartesian_km
from chargeatlas.operators.joins import skew_safe_join
from chargeatlas.operators.reshape import union_all
from chargeatlas.operators.tile_search import TOLERANCE_KM
from chargeatlas.storage.scratch import Materializer, materialize, scratch_tables

# Maximum rows per side (origins or candidates) in a partition: about 20 MB in total.
PARTITION_CAPACITY = 150_000

_GRID_SIDE_KM = 400
_SLICES_PER_AXIS = 8


def _replicate_to_tiles(
    points: DataFrame, radius_km: float, is_origin: bool
) -> DataFrame:
    """Replicate each point to every grid tile within ``radius_km`` of it along each axis."""
    replicated = points.withColumns({**cartesian_km(), "is_origin": lit(is_origin)})
    columns = replicated.columns
    for axis in AXES:
        first = f"floor(({axis} - {radius_km}D) / {_GRID_SIDE_KM})"
        last = f"floor(({axis} + {radius_km}D) / {_GRID_SIDE_KM})"
        replicated = replicated.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS grid_{axis}"
        )
    return replicated.selectExpr(*columns, "xxhash64(grid_x, grid_y, grid_z) AS tile")


def assign_grid_tiles(
    origins: DataFrame, candidates: DataFrame, radius_km: float
) -> DataFrame:
    """Assign origins and candidates to coarse, fixed grid tiles for a search within ``radius_km``."""
    tiled_candidates = _replicate_to_tiles(
        candidates, radius_km + TOLERANCE_KM, is_origin=False
    )
    return _replicate_to_tiles(origins, 0, is_origin=True).unionByName(
        tiled_candidates, allowMissingColumns=True
    )


def _origin_bounds() -> list[Column]:
    return [
        expr(f"{bound}({axis}) FILTER (WHERE is_origin) AS {axis}_{bound}")
        for axis in AXES
        for bound in ("min", "max")
    ]


def _vector_norm(component: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its component along axis ``{0}``."""
    return sqrt(expr(" + ".join(f"pow({component.format(axis)}, 2)" for axis in AXES)))


def _subtile_id() -> Column:
    """Return an origin's subtile id. If all origins in the tile coincide, salt by id instead."""
    slices = [
        expr(
            f"floor({_SLICES_PER_AXIS} * ({a} - {a}_min) / ({a}_max - {a}_min + 1e-300))"
        )
        for a in AXES
    ]
    all_coincident = _vector_norm("{0}_max - {0}_min") == 0
    salt = when(all_coincident, pmod(xxhash64("tile", "id"), _SLICES_PER_AXIS**2))
    return xxhash64("tile", *slices, salt)


def _split_tiles(
    dense_points: DataFrame,
    columns: list[str],
    radius_km: float,
    nearest: bool,
    keep: Materializer,
) -> DataFrame:
    """Split the bounding box of each tile's origins into subtiles and replicate candidates to them."""
    origins = dense_points.filter("is_origin").withColumns(
        {"parent": col("tile"), "tile": _subtile_id()}
    )
    subtiles = keep(origins.groupBy("parent", "tile").agg(*_origin_bounds()))
    candidates = (
        dense_points.filter("NOT is_origin")
        .select(*columns)
        .withColumnRenamed("tile", "parent")
    )

    radius = lit(radius_km)
    if nearest:
        # Every origin has a candidate within this bound, so more distant ones can be pruned.
        upper_bound = F.min(
            _vector_norm("greatest({0} - {0}_min, {0}_max - {0})")
        ).alias("worst_case")
        subtile_candidates = skew_safe_join(candidates, subtiles, ["parent"], "inner")
        subtiles = keep(subtile_candidates.groupBy(*subtiles.columns).agg(upper_bound))
        radius = least(radius, "worst_case")
    min_dist = _vector_norm("greatest({0}_min - {0}, {0} - {0}_max, 0)")
    candidates = skew_safe_join(candidates, subtiles, ["parent"], "inner").filter(
        min_dist <= radius + TOLERANCE_KM
    )
    return origins.select(*columns).unionByName(candidates.select(*columns))


def _find_oversized_tiles(points: DataFrame, capacity: int) -> DataFrame:
    """Find tiles whose origins or candidates exceed ``capacity``; set ``is_crowded`` if both do."""
    return (
        points.groupBy("tile")
        .agg(
            expr("count_if(is_origin) AS origins"),
            expr("count_if(NOT is_origin) AS candidates"),
            *_origin_bounds(),
        )
        .filter(greatest("origins", "candidates") > capacity)
        .withColumn("is_crowded", least("origins", "candidates") > capacity)
    )


def _salt_oversized_tiles(
    points_with_stats: DataFrame, columns: list[str], capacity: int
) -> DataFrame:
    """Salt an oversized tile's larger side into half-full partitions and replicate the other side."""
    num_salts = f"coalesce(2 * greatest(origins, candidates) div {capacity}, 0) + 1"
    is_larger_side = "is_origin = (origins > candidates)"
    salts = f"if({is_larger_side}, array(pmod(xxhash64(id), {num_salts})), sequence(0, {num_salts} - 1))"
    repeats_origins = "coalesce(origins <= candidates, false) AS repeats_origins"
    salted = points_with_stats.selectExpr(
        *columns, repeats_origins, f"explode({salts}) AS hand"
    )
    return salted.selectExpr("* EXCEPT (tile, hand)", "xxhash64(tile, hand) AS piece")


def assign_partitions(
    points: DataFrame,
    radius_km: float,
    nearest: bool,
    capacity: int,
    keep: Materializer = materialize,
) -> DataFrame:
    """Replace each point's ``tile`` with ``piece``, the id of a partition of bounded size.

    An origin shares a partition with each of its tile's candidates within the radius or, if
    ``nearest`` is set, with at least the nearest ones. Dense tiles are split until none remain,
    which takes a number of passes logarithmic in the density. An origin is in only one partition
    unless ``repeats_origins`` is true. The result reads the tables that ``keep`` materializes
    in each pass.
    """
    columns = points.columns
    partitioned_dfs = []
    while not (oversized := keep(_find_oversized_tiles(points, capacity))).isEmpty():
        points_with_stats = skew_safe_join(points, oversized, ["tile"])
        partitioned_dfs.append(
            _salt_oversized_tiles(
                points_with_stats.filter("is_crowded IS NOT TRUE"), columns, capacity
            )
        )
        if oversized.filter("is_crowded").isEmpty():
            return union_all(partitioned_dfs)
        with scratch_tables() as persist_for_pass:
            dense_points = points_with_stats.filter("is_crowded")
            points = keep(
                _split_tiles(
                    dense_points, columns, radius_km, nearest, persist_for_pass
                )
            )
    unsalted = points.withColumnRenamed("tile", "piece").withColumn(
        "repeats_origins", lit(False)
    )
    return union_all([*partitioned_dfs, unsalted])
