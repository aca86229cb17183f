"""Exact nearest-neighbour search and single-linkage clustering on the sphere.

Joining the points of neighbouring grid cells would be quadratic in dense areas. Instead, points
are split into spatial partitions of bounded size, each is searched locally, and the results are
merged across partition boundaries. Inputs have a unique ``id``, a ``latitude`` and a
``longitude``. They are read more than once, so materialize them if they are expensive to compute.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, floor, struct

from chargeatlas.functions.sphere import AXES, cartesian_km
from chargeatlas.operators.components import connected_components
from chargeatlas.operators.joins import skew_safe_join
from chargeatlas.operators.ranking import first_per_key
from chargeatlas.operators.tile_search import (
    CUBES_PER_LINK,
    find_connected_components,
    find_nearest,
)
from chargeatlas.operators.tiles import (
    PARTITION_CAPACITY,
    assign_grid_tiles,
    assign_partitions,
)
from chargeatlas.storage.scratch import Materializer, materialize, scratch_tables

# A grid cell (``cube``) with more points than this is considered dense.
_DENSE_CELL_THRESHOLD = 32


def _deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate points on all columns except ``id``, keeping the lowest id."""
    key_columns = [name for name in points.columns if name != "id"]
    return points.groupBy(*key_columns).agg(F.min("id").alias("id"))


def _find_nearest_per_partition(
    partitioned: DataFrame, origin_columns: list[str], radius_km: float
) -> DataFrame:
    schema = (
        partitioned.select(*origin_columns)
        .schema.add("nearest_id", "long")
        .add("distance_km", "double")
    )
    columns = schema.names
    return partitioned.groupBy("piece").applyInArrow(
        lambda partition: find_nearest(partition, radius_km).select(columns), schema
    )


def find_nearest_within(
    origins: DataFrame,
    candidates: DataFrame,
    radius_km: float,
    capacity: int = PARTITION_CAPACITY,
) -> DataFrame:
    """Add the ``nearest_id`` and ``distance_km`` of the nearest candidate to each origin.

    Both are null if no candidate is within the radius. Ties are broken by the lowest id.
    """
    unique_candidates = _deduplicate_points(
        candidates.select("id", "latitude", "longitude")
    )
    tiled_points = assign_grid_tiles(origins, unique_candidates, radius_km)
    partitioned = assign_partitions(
        tiled_points, radius_km, nearest=True, capacity=capacity
    )
    final_matches, partial_matches = (
        _find_nearest_per_partition(
            partitioned.filter(condition), origins.columns, radius_km
        )
        for condition in ("NOT repeats_origins", "repeats_origins")
    )
    closest_first = [asc_nulls_last("distance_km"), "nearest_id"]
    return final_matches.union(first_per_key(partial_matches, ["id"], closest_first))


def _merge_groups(clustered: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters connected by ``edges``, keeping the lowest ``group_id`` per component."""
    if edges.isEmpty():
        return clustered
    components = connected_components(edges).toDF("group_id", "component")
    return (
        skew_safe_join(clustered, components, ["group_id"])
        .withColumn("group_id", coalesce("component", "group_id"))
        .drop("component")
    )


def _cluster_sparse_points(
    points: DataFrame, link_km: float, capacity: int, persist: Materializer
) -> DataFrame:
    """Assign each ``id`` a ``group_id``, merging per-partition clusters that share a boundary point."""
    tiled_points = assign_grid_tiles(points, points, link_km)
    memberships = persist(
        assign_partitions(
            tiled_points, link_km, nearest=False, capacity=capacity, keep=persist
        )
        .groupBy("piece")
        .applyInArrow(
            lambda partition: find_connected_components(partition, link_km),
            "id bigint, group_id bigint",
        )
        .withColumn("least", F.min("group_id").over(Window.partitionBy("id")))
        .distinct()
    )
    edges = memberships.filter("group_id != least").selectExpr(
        "group_id AS a", "least AS b"
    )
    return _merge_groups(memberships.filter("group_id = least").drop("least"), edges)


def _find_dense_cell_edges(
    clustered: DataFrame,
    dense_cells: DataFrame,
    link_km: float,
    capacity: int,
    persist: Materializer,
) -> DataFrame:
    """Find the edges between clusters that were missed by reducing each dense cell to one point.

    Only neighbouring cells assigned to a different cluster need checking. Each such pair of
    cells is resolved by a nearest-neighbour search from one into the other.
    """
    cells = clustered.select("cube", "group_id").distinct()
    neighbours = dense_cells.join(cells, "cube").selectExpr(
        "cube AS own", "group_id AS own_group"
    )
    for axis in AXES:
        neighbours = neighbours.selectExpr(
            "*", f"explode(sequence(own.{axis} - 2, own.{axis} + 2)) {axis}"
        )
    cell_tiles = persist(
        neighbours.withColumn("cube", struct(*AXES))
        .join(cells, "cube")
        .filter("group_id != own_group")
        .selectExpr("own", "cube", "explode(array(true, false)) AS is_origin")
        .selectExpr(
            "xxhash64(own, cube) AS tile",
            "if(is_origin, cube, own) AS cube",
            "is_origin",
        )
    )
    tiled_points = persist(
        _deduplicate_points(
            skew_safe_join(clustered, cell_tiles, ["cube"], "inner").drop("cube")
        )
    )
    cartesian_points = tiled_points.withColumns(cartesian_km())
    partitioned = assign_partitions(
        cartesian_points, link_km, nearest=True, capacity=capacity, keep=persist
    )
    matches = _find_nearest_per_partition(partitioned, ["group_id"], link_km)
    linked_points = matches.selectExpr("group_id AS a", "nearest_id AS id").distinct()
    return linked_points.join(clustered, "id").selectExpr("a", "group_id AS b")


def _cluster_points(
    points: DataFrame, link_km: float, capacity: int, persist: Materializer
) -> DataFrame:
    """Assign each ``id`` a ``group_id``, at any point density.

    Grid cells are small enough that all points in a cell are linked, so a dense cell can be
    reduced to one representative. That bounds the density, and therefore the overlap between
    partitions. Edges from the omitted points are added afterwards.
    """
    cell_coords = [
        floor(km * CUBES_PER_LINK / link_km).alias(a)
        for a, km in cartesian_km().items()
    ]
    binned = points.withColumn("cube", struct(*cell_coords))
    dense_cells = persist(
        binned.groupBy("cube")
        .agg(count("*").alias("crowd"), F.min("id").alias("stand_in"))
        .filter(col("crowd") > _DENSE_CELL_THRESHOLD)
    )
    if dense_cells.isEmpty():
        return _cluster_sparse_points(points, link_km, capacity, persist)

    binned = skew_safe_join(binned, dense_cells, ["cube"]).withColumn(
        "stand_in", coalesce("stand_in", "id")
    )
    representatives = binned.filter("id = stand_in").select(points.columns)
    clusters = _cluster_sparse_points(representatives, link_km, capacity, persist)
    clustered = skew_safe_join(
        binned, clusters.withColumnRenamed("id", "stand_in"), ["stand_in"]
    )
    clustered = persist(clustered.select(*points.columns, "cube", "group_id"))
    edges = _find_dense_cell_edges(clustered, dense_cells, link_km, capacity, persist)
    return _merge_groups(clustered.select("id", "group_id"), persist(edges.distinct()))


def cluster_by_distance(
    points: DataFrame, link_km: float, capacity: int = PARTITION_CAPACITY
) -> DataFrame:
    """Return each ``id`` with the lowest id in its connected component as ``group_id``.

    Two points are linked if they are at most ``link_km`` apart. The result is materialized and
    intermediate tables are dropped.
    """
    points = points.select("id", "latitude", "longitude")
    with scratch_tables() as persist:
        return materialize(_cluster_points(points, link_km, capacity, persist))
