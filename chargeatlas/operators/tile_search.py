"""In-memory searches on a single spatial partition of bounded size, passed as an Arrow table."""

import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from chargeatlas.functions.sphere import AXES, EARTH_RADIUS_KM
from chargeatlas.operators.union_find import merge_groups

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One micrometre: well above the rounding error of a coordinate, so pruning never drops a match.
TOLERANCE_KM = 1e-9

# Grid cells per link distance. Above sqrt(3), so all points in a cell are linked; below 2, so
# linked points are at most two cells apart along any axis.
CUBES_PER_LINK = 1.75

# Offsets to the neighbouring cells within range, one per symmetric pair, nearest first.
_NEIGHBOUR_OFFSETS = sorted(
    (s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)), key=np.linalg.norm
)

_MAX_DISTANCES_PER_BATCH = 50_000


def _stack_columns(points: pa.Table, *names: str) -> np.ndarray:
    return np.stack([points[name] for name in names])


def _great_circle_km(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Compute the haversine distances between two (latitude, longitude) arrays."""
    lat_term, lon_term = np.sin(np.radians(end - start) / 2) ** 2
    haversine = (
        lat_term + np.cos(np.radians(start[0])) * np.cos(np.radians(end[0])) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def _closest_pairs(
    origins: np.ndarray, candidates: np.ndarray, radius_km: float
) -> np.ndarray:
    """Return index pairs matching each origin to its nearest candidates by Euclidean distance.

    The origins are bisected recursively. Each half keeps only the candidates that could be nearest,
    and within the radius, for a point in its bounding box (Kanungo et al., TPAMI 2002).
    """
    pairs = [np.empty((2, 0), int)]
    stack = [(np.arange(origins.shape[1]), np.arange(candidates.shape[1]))]
    while stack:
        origin_idx, candidate_idx = stack.pop()
        if not len(origin_idx) or not len(candidate_idx):
            continue
        origin_xyz, candidate_xyz = origins.take(origin_idx, 1), candidates.take(
            candidate_idx, 1
        )
        if (
            len(origin_idx) == 1
            or len(origin_idx) * len(candidate_idx) <= _MAX_DISTANCES_PER_BATCH
        ):
            dist_sq = sum(
                np.subtract.outer(*coords) ** 2
                for coords in zip(origin_xyz, candidate_xyz, strict=True)
            )
            is_closest = (
                dist_sq <= (np.sqrt(dist_sq.min(1, keepdims=True)) + TOLERANCE_KM) ** 2
            )
            rows, cols = divmod(np.flatnonzero(is_closest), len(candidate_idx))
            pairs.append(np.stack([origin_idx[rows], candidate_idx[cols]]))
            continue
        split_coords = origin_xyz[np.ptp(origin_xyz, axis=1).argmax()]
        for half in np.array_split(split_coords.argsort(), 2):
            subset = origin_xyz.take(half, 1)
            below = subset.min(1, keepdims=True) - candidate_xyz
            above = candidate_xyz - subset.max(1, keepdims=True)
            min_dist = np.linalg.norm(np.maximum(below, above).clip(min=0), axis=0)
            upper_bound = np.linalg.norm(np.minimum(below, above), axis=0).min()
            stack.append(
                (
                    origin_idx[half],
                    candidate_idx[
                        min_dist <= min(upper_bound, radius_km) + TOLERANCE_KM
                    ],
                )
            )
    return np.concatenate(pairs, axis=1)


def find_nearest(partition: pa.Table, radius_km: float) -> pa.Table:
    """Return the partition's origins with ``nearest_id`` and ``distance_km``, null beyond the radius."""
    origins = partition.filter(partition["is_origin"])
    candidates = partition.filter(pc.invert(partition["is_origin"])).sort_by("id")
    origin_idx, candidate_idx = _closest_pairs(
        _stack_columns(origins, *AXES), _stack_columns(candidates, *AXES), radius_km
    )
    pair_km = _great_circle_km(
        _stack_columns(origins, "latitude", "longitude")[:, origin_idx],
        _stack_columns(candidates, "latitude", "longitude")[:, candidate_idx],
    )
    nearest_km = np.full(len(origins), np.inf)
    nearest_idx = np.full(len(origins), len(candidates))
    np.minimum.at(nearest_km, origin_idx, pair_km)
    is_nearest = pair_km == nearest_km[origin_idx]
    np.minimum.at(nearest_idx, origin_idx[is_nearest], candidate_idx[is_nearest])

    nearest_id = candidates["id"].take(
        pa.array(nearest_idx, mask=nearest_km > radius_km)
    )
    origins = origins.append_column("nearest_id", nearest_id)
    return origins.append_column(
        "distance_km", pa.array(nearest_km, mask=nearest_km > radius_km)
    )


def find_connected_components(partition: pa.Table, link_km: float) -> pa.Table:
    """Return each ``id`` with the lowest id of its component within the partition as ``group_id``.

    The points of a grid cell start as one component. Each point is then compared with the points
    of every neighbouring cell until it joins their component. This is fast only if no cell is dense.
    """
    ids, row_idx = np.unique(partition["id"], return_index=True)
    lat_lon = _stack_columns(partition, "latitude", "longitude")[:, row_idx]
    cell_coords = np.floor(
        _stack_columns(partition, *AXES)[:, row_idx] * CUBES_PER_LINK / link_km
    ).astype(np.int64)
    cell_coords -= cell_coords.min(1, keepdims=True) - 2
    shape = cell_coords.max(1) + 3
    cells, first_idx, cell_idx, sizes = np.unique_all(
        np.ravel_multi_index(cell_coords, shape)
    )
    points_by_cell = cell_idx.argsort()
    starts = sizes.cumsum() - sizes

    roots = first_idx[cell_idx]
    for dx, dy, dz in _NEIGHBOUR_OFFSETS:
        neighbours = cells + (dx * shape[1] + dy) * shape[2] + dz
        neighbour_idx = np.searchsorted(cells, neighbours).clip(max=len(cells) - 1)
        src = np.flatnonzero((cells[neighbour_idx] == neighbours)[cell_idx])
        point_offset = 0
        while len(src):
            dst_cells = neighbour_idx[cell_idx[src]]
            is_active = (point_offset < sizes[dst_cells]) & (
                roots[src] != roots[first_idx[dst_cells]]
            )
            src = src[is_active]
            dst = points_by_cell[starts[dst_cells[is_active]] + point_offset]
            is_linked = _great_circle_km(lat_lon[:, src], lat_lon[:, dst]) <= link_km
            merge_groups(roots, src[is_linked], dst[is_linked])
            point_offset += 1
    return pa.table({"id": ids, "group_id": ids[roots]})
