"""Station density per grid cell and greedy site selection for new DC fast stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from chargeatlas.functions.sphere import has_valid_coordinates

# Staged station columns used by the spatial analyses.
STATION_COLUMNS = (
    "station_id",
    "state",
    "status",
    "has_dc_fast",
    "level2_ports",
    "latitude",
    "longitude",
)

CELL = ("cell_y", "cell_x")


def is_open_dc_fast() -> Column:
    return expr("has_dc_fast AND status = 'Open'")


def with_cell(stations: DataFrame, cells_per_degree: int) -> DataFrame:
    """Assign stations to grid cells. Rows with invalid coordinates are dropped, not corrected."""
    return stations.filter(has_valid_coordinates()).selectExpr(
        "*",
        f"int(floor(latitude * {cells_per_degree})) AS cell_y",
        f"int(floor(longitude * {cells_per_degree})) AS cell_x",
    )


def spread(cells: DataFrame, distance: Column) -> DataFrame:
    """Replicate each row to every cell within ``distance`` grid rows and columns.

    ``is_own`` marks the copy in the original cell. Grouping the result by cell aggregates each
    neighbourhood without a join.
    """
    offsets = explode(sequence(-distance, distance))
    return (
        cells.withColumn("dy", offsets)
        .withColumn("dx", offsets)
        .withColumns(
            {
                "cell_y": expr("cell_y + dy"),
                "cell_x": expr("cell_x + dx"),
                "is_own": expr("dy = 0 AND dx = 0"),
            }
        )
        .drop("dy", "dx")
    )


def density_grid(stations: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Aggregate station counts for each occupied cell and its 3x3 neighbourhood."""
    cells = (
        with_cell(stations, cells_per_degree)
        .groupBy(*CELL)
        .agg(
            count("*").alias("all"),
            count_if(is_open_dc_fast()).alias("fast"),
            F.sum("level2_ports").alias("ports"),
        )
    )

    def sum_within_cell(name: str) -> Column:
        return F.sum(when(col("is_own"), col(name)))

    return (
        spread(cells, lit(1))
        .groupBy(*CELL)
        .agg(
            sum_within_cell("all").alias("stations"),
            sum_within_cell("fast").alias("open_dc_fast_stations"),
            sum_within_cell("ports").alias("level2_ports"),
            F.sum("all").alias("nearby_stations"),
            F.sum("fast").alias("nearby_open_dc_fast"),
        )
        .filter("stations IS NOT NULL")
    )


def _select_candidate_cells(grid: DataFrame, picks: int) -> DataFrame:
    """Prune the grid to candidate cells, each with its uncovered neighbourhood in ``block``.

    Selecting a site can only reduce the gain of the 25 cells within distance two. So at each
    iteration, at least one of the top ``25 * (picks - 1) + 1`` cells retains its initial gain
    and outranks every pruned cell, leaving the greedy result unchanged.
    """
    uncovered = expr("if(nearby_open_dc_fast = 0, (cell_y, cell_x, stations), NULL)")
    return (
        spread(grid.withColumn("uncovered", uncovered), lit(1))
        .groupBy(*CELL)
        .agg(
            bool_or("is_own").alias("is_occupied"),
            F.sum("uncovered.stations").alias("gain"),
            collect_list("uncovered").alias("block"),
        )
        .filter("is_occupied AND gain > 0")
        .orderBy(desc("gain"), *CELL)
        .limit(25 * (picks - 1) + 1)
    )


def _pick_next_site(selected_sites: Column, _: Column) -> Column:
    """Append the candidate cell with the highest marginal coverage to ``selected_sites``."""

    def count_uncovered(cell: Column) -> Column:
        def covers_cell(site: Column) -> Column:
            return greatest(*[F.abs(site[axis] - cell[axis]) for axis in CELL]) <= 1

        return when(exists(selected_sites, covers_cell), 0).otherwise(cell["stations"])

    def score_candidate(cell: Column) -> Column:
        change = aggregate(
            cell["block"], expr("0L"), lambda acc, c: acc - count_uncovered(c)
        )
        return struct(
            change.alias("change"), *[cell[axis].alias(axis) for axis in CELL]
        )

    best_candidate = array_min(transform("shortlist", score_candidate))
    return array_append(selected_sites, best_candidate)


def propose_sites(grid: DataFrame, picks: int = 25) -> DataFrame:
    """Greedily select cells whose neighbourhoods cover the most stations with no DC fast nearby.

    The full grid is scored in parallel, then selection runs on a bounded candidate set.
    A site's ``change`` is the resulting change in the number of uncovered stations.
    """
    uncovered_count = (
        grid.filter("nearby_open_dc_fast = 0").agg(F.sum("stations")).scalar()
    )
    initial_sites = array().cast(
        "array<struct<change: bigint, cell_y: int, cell_x: int>>"
    )
    selected_sites = aggregate(
        sequence(lit(1), lit(picks)), initial_sites, _pick_next_site
    )
    return (
        _select_candidate_cells(grid, picks)
        .agg(collect_list(struct(*CELL, "block")).alias("shortlist"))
        .select(
            uncovered_count.alias("uncovered"),
            posexplode(selected_sites).alias("turn", "pick"),
        )
        .filter("pick.change < 0")
        .selectExpr(
            "turn + 1 AS pick_no",
            "pick.cell_y",
            "pick.cell_x",
            "-pick.change AS stations_covered",
            "uncovered + sum(pick.change) OVER (ORDER BY turn) AS stations_left",
        )
    )
