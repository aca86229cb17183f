"""Compare the spatial searches with brute-force, all-pairs reference implementations."""

from collections import Counter
from itertools import product
from math import floor

import numpy as np
import pytest

from chargeatlas.functions.sphere import EARTH_RADIUS_KM
from chargeatlas.operators.proximity import cluster_by_distance, find_nearest_within
from chargeatlas.operators.tiles import assign_grid_tiles, assign_partitions
from chargeatlas.spatial import queries
from chargeatlas.spatial.corridors import corridor_hops
from chargeatlas.spatial.grid import propose_sites
from chargeatlas.storage.scratch import get_scratch_root
from tests.support import assert_rows, make_df, collect_rows, run_statement

METRE = 0.001 / np.radians(EARTH_RADIUS_KM)


def generate_points(seed, *clusters):
    """Generate random points with shuffled IDs from (count, centre, spread in degrees) tuples."""
    rng = np.random.default_rng(seed)
    coordinates = np.concatenate(
        [
            centre + rng.uniform(-1, 1, (count, 2)) * spread
            for count, centre, spread in clusters
        ]
    )
    ids = rng.permutation(len(coordinates)) + seed * 100_000
    return [
        (int(id_), min(float(lat), 90.0), (float(lon) + 180) % 360 - 180)
        for id_, (lat, lon) in zip(ids, coordinates)
    ]


def make_points_df(spark, points):
    return make_df(spark, "id long, latitude double, longitude double", points)


def reference_distances(origins, candidates):
    """Compute pairwise great-circle distances from chords, a method the library does not use."""

    def to_unit_vectors(points):
        lat, lon = np.radians(np.array(points)[:, 1:].T)
        cos_lat = np.cos(lat)
        return np.stack([cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)], 1)

    chords = np.linalg.norm(
        to_unit_vectors(origins)[:, None] - to_unit_vectors(candidates), axis=2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chords / 2, 1))


ORIGINS = generate_points(
    1,
    (300, (40, -100), 2),
    (300, (40.2, -100), 30 * METRE),
    (200, (41, -101), 0),
    (80, (10, 180), 0.5),
    (80, (89.8, 0), (0.3, 180)),
    (5, (-30, 20), 1),
)
CANDIDATES = generate_points(
    2,
    (40, (40, -100), 2),
    (400, (40.21, -100), 60 * METRE),
    (50, (41, -101), 0),
    (6, (10, 180), 0.5),
    (6, (89.7, 0), (0.2, 180)),
)


@pytest.mark.parametrize("capacity", [100, 10_000])
def test_nearest_neighbour_is_exact_in_dense_areas_at_pole_and_across_antimeridian(
    spark, capacity
):
    by_id = sorted(CANDIDATES)
    expected = [
        (
            (origin[0], by_id[km.argmin()][0], km.min())
            if km.min() <= 50
            else (origin[0], None, None)
        )
        for origin, km in zip(ORIGINS, reference_distances(ORIGINS, by_id))
    ]
    result = find_nearest_within(
        make_points_df(spark, ORIGINS), make_points_df(spark, CANDIDATES), 50, capacity
    )
    assert_rows(result.select("id", "nearest_id", "distance_km"), expected)


def test_nearest_neighbour_breaks_ties_by_lowest_id(spark):
    candidates = [(9, 10.0, 20.25), (4, 10.0, 19.75), (3, 10.0, 20.25), (1, 10.0, 20.3)]
    result = find_nearest_within(
        make_points_df(spark, [(0, 10.0, 20.0)]), make_points_df(spark, candidates), 50
    )
    assert collect_rows(result, "nearest_id") == [(3,)]


def test_partition_sizes_stay_within_capacity_tolerance(spark):
    tiled_df = assign_grid_tiles(
        make_points_df(spark, ORIGINS), make_points_df(spark, CANDIDATES), 50
    )
    partitioned_df = assign_partitions(tiled_df, 50, nearest=True, capacity=100)
    sizes_df = partitioned_df.groupBy("piece", "is_origin").count()
    max_sizes = dict(collect_rows(sizes_df.groupBy("is_origin").max("count")))
    assert max_sizes[True] <= 100
    assert max_sizes[False] <= 130


def reference_components(points, max_distance_km):
    adjacency = reference_distances(points, points) <= max_distance_km
    ids = np.array([point[0] for point in points])
    labels = ids
    while (
        (next_labels := np.where(adjacency, labels, ids.max()).min(1)) < labels
    ).any():
        labels = next_labels
    return list(zip(ids.tolist(), labels.tolist()))


@pytest.mark.parametrize("capacity", [150, 10_000])
def test_clustering_is_exact_in_dense_areas_at_pole_and_across_antimeridian(
    spark, capacity
):
    point_chain = [(1, (20 + step * 49 * METRE, 30), 0) for step in range(120)]
    # At these spacings, dense clusters connect only through their outermost points, if at all.
    dense_clusters = [
        (90, (0, 5 + dx * METRE), 6 * METRE) for dx in (0, 59, 119, 180, 243, 303, 400)
    ]
    points = generate_points(
        3,
        *point_chain,
        *dense_clusters,
        (500, (40, -100), 600 * METRE),
        (100, (41, -101), 0),
        (40, (10, 180), 150 * METRE),
        (40, (90 - 100 * METRE, 0), (110 * METRE, 180)),
    )
    result = cluster_by_distance(make_points_df(spark, points), 0.05, capacity)
    assert_rows(result, reference_components(points, 0.05))


def test_clustering_cleans_up_intermediate_scratch_tables(spark):
    points_df = make_points_df(
        spark, generate_points(7, (300, (40, -100), 5 * METRE), (50, (40, -100), 1))
    )
    existing_entries = set(get_scratch_root(spark).names())
    clusters_df = cluster_by_distance(points_df, 0.1)
    assert len(set(get_scratch_root(spark).names()) - existing_entries) == 1
    assert clusters_df.count() == 350


def cells_within(cell, distance):
    offsets = range(-distance, distance + 1)
    return {(cell[0] + dy, cell[1] + dx) for dy, dx in product(offsets, offsets)}


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_corridor_hops_match_breadth_first_search(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    cell_counts = Counter(
        (floor(station["latitude"] * 2), floor(station["longitude"] * 2))
        for station in run_statement("located_stations", input_dir)
        if station["is_open_dc_fast"]
    )
    queue = sorted(cell_counts, key=lambda cell: (-cell_counts[cell], cell))[:1]
    hops = dict.fromkeys(queue, 0)
    for cell in queue:
        for neighbour in cells_within(cell, 4) & cell_counts.keys() - hops.keys():
            hops[neighbour] = hops[cell] + 1
            queue.append(neighbour)
    expected = [(*cell, count, hops.get(cell)) for cell, count in cell_counts.items()]
    assert_rows(queries.fast_charge_corridor_hops(spark, input_dir), expected)


def test_corridor_has_no_hop_limit_and_does_not_wrap_at_antimeridian(spark):
    stations = [(1.0, -180.0 + 2 * hop, True, "Open") for hop in range(41)]
    stations.append((1.0, 180.0, True, "Open"))
    schema = "latitude double, longitude double, has_dc_fast boolean, status string"
    hops = collect_rows(corridor_hops(make_df(spark, schema, stations)), "hops")
    assert hops == [*zip(range(41)), (None,)]


def reference_greedy_picks(grid, max_sites):
    cells = sorted((row["cell_y"], row["cell_x"]) for row in grid)
    uncovered = {
        (row["cell_y"], row["cell_x"]): row["stations"]
        for row in grid
        if not row["nearby_open_dc_fast"]
    }
    selected = []
    while uncovered and len(selected) < max_sites:
        best_cell = max(
            cells,
            key=lambda cell: sum(
                uncovered.get(neighbour, 0) for neighbour in cells_within(cell, 1)
            ),
        )
        gain = sum(
            uncovered.pop(neighbour, 0) for neighbour in cells_within(best_cell, 1)
        )
        selected.append((len(selected) + 1, *best_cell, gain, sum(uncovered.values())))
    return selected


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_proposed_sites_match_greedy_selection_over_all_cells(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = reference_greedy_picks(
        run_statement("station_density_grid", input_dir), 25
    )
    assert_rows(queries.propose_new_station_sites(spark, input_dir), expected)


def test_candidate_pruning_preserves_greedy_selection_around_single_peak(spark):
    grid = [
        dict(
            cell_y=y,
            cell_x=x,
            stations=2 ** (30 - abs(y) - abs(x)),
            nearby_open_dc_fast=0,
        )
        for y, x in cells_within((0, 0), 12)
    ]
    schema = "cell_y int, cell_x int, stations long, nearby_open_dc_fast long"
    assert_rows(
        propose_sites(make_df(spark, schema, grid), picks=6),
        reference_greedy_picks(grid, 6),
    )
