"""Exact k-nearest-neighbour search on the globe, with a cost that scales with point count rather than density.

A fixed grid would compare every pair within a dense cluster, so this uses a multi-resolution grid of cubic cells:

1. Bound each location's search radius. If an enclosing cell has enough points, no neighbour is farther away than that
   cell's farthest corner, so the radius is metres in a dense cluster and kilometres for an isolated location.
2. Scan the cells of about that size within the radius, computing distances to a few points in each.
3. Subdivide and rescan cells with more points than that, but only while their unscanned points could still replace
   one of the neighbours found so far.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakrisk.functions.geo import (
    AXES,
    COORDINATE_COLUMNS,
    to_cartesian,
    distance_m,
    distance_lower_bound_m,
    length,
)
from peakrisk.operators.checks import compute_metrics
from peakrisk.operators.dedup import top_per_key
from peakrisk.storage import materialize

# Cells at level n have sides of 2**n metres. The finest level is below coordinate precision.
_CELL_KEY = ("level", "cell_x", "cell_y", "cell_z")
_FINEST_LEVEL = -30
# Number of points evaluated in each scan of a cell, lowest labels first.
_POINTS_PER_VISIT = 32
# Distances are ranked in whole metres, so a point up to a metre beyond a bound can still tie with one on it.
_TIE_MARGIN_M = 1.01


def nearest_neighbours(
    points: DataFrame, label_col: str, k: int, radius_m: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours within the radius as ``rank_no``, ``neighbour`` and ``distance_m``.

    ``points`` must have a unique ``label_col``, a latitude and a longitude, and is read several times. Ties go to the
    lower label.
    """
    # Co-located points share their neighbours, and only those with the lowest labels can be selected as neighbours.
    limit = k + 1
    candidates = top_per_key(
        points.select(F.col(label_col).alias("neighbour"), *COORDINATE_COLUMNS),
        COORDINATE_COLUMNS,
        ["neighbour"],
        limit,
    )
    nearest = _search_nearest(
        candidates.withColumns(to_cartesian(*map(F.col, COORDINATE_COLUMNS))),
        limit,
        radius_m,
    )

    neighbours = F.slice(
        F.filter("nearest", lambda entry: entry["neighbour"] != F.col(label_col)), 1, k
    )
    ranked = points.join(nearest, list(COORDINATE_COLUMNS)).select(
        label_col, F.posexplode(neighbours).alias("position", "entry")
    )
    return ranked.select(
        label_col,
        (F.col("position") + 1).alias("rank_no"),
        "entry.neighbour",
        "entry.distance_m",
    )


def _search_nearest(candidates: DataFrame, limit: int, radius_m: int) -> DataFrame:
    """Return ``nearest`` for each location: its ``limit`` closest (distance, label) pairs, including its own points."""
    points_per_cell = max(_POINTS_PER_VISIT, limit)
    gridded = _assign_cells(
        candidates, list(range(math.ceil(math.log2(radius_m + _TIE_MARGIN_M)) + 1))
    )
    cells = _summarize_cells(gridded, points_per_cell)
    probes = _find_candidate_cells(gridded, cells, limit, radius_m)

    results, previous_nearest = [], F.array()
    while True:
        locations = materialize(
            _scan_candidate_cells(
                probes.join(cells, list(_CELL_KEY)), previous_nearest, limit, radius_m
            )
        )
        results.append(
            locations.where(F.size("open_cells") == 0).select(
                *COORDINATE_COLUMNS, "nearest"
            )
        )
        probes = _parts(locations.select("*", F.inline("open_cells")))
        levels = compute_metrics(probes, levels=F.collect_set("level"))["levels"]
        if not levels:
            return reduce(DataFrame.union, results)
        cells = _summarize_cells(_assign_cells(candidates, levels), points_per_cell)
        previous_nearest = F.col("nearest")


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.pow(2.0, "level"))


def _assign_cells(points: DataFrame, levels: list[int]) -> DataFrame:
    exploded = points.withColumn("level", F.explode(F.lit(levels)))
    return exploded.withColumns(
        {f"cell_{axis}": _cell_index(F.col(axis)) for axis in AXES}
    )


def _summarize_cells(gridded: DataFrame, points_per_cell: int) -> DataFrame:
    """Return each cell's count of ``points``, bounding box (``low``, ``high``) and ``first`` few points by label."""
    bounding_boxes = gridded.groupBy(*_CELL_KEY).agg(
        F.count("*").alias("points"),
        F.struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
    )
    lowest_labels = top_per_key(
        gridded, _CELL_KEY, ["neighbour"], points_per_cell
    ).groupBy(*_CELL_KEY)
    return bounding_boxes.join(
        lowest_labels.agg(
            F.collect_list(F.struct("neighbour", *COORDINATE_COLUMNS)).alias("first")
        ),
        list(_CELL_KEY),
    )


def _explode_overlapping_cells(
    locations: DataFrame, low: dict[str, Column], high: dict[str, Column]
) -> DataFrame:
    """Explode each location into one row per cell at its ``level`` that overlaps the given bounding box."""
    for axis in AXES:
        indexes = F.sequence(_cell_index(low[axis]), _cell_index(high[axis]))
        locations = locations.withColumn(f"cell_{axis}", F.explode(indexes))
    return locations


def _find_candidate_cells(
    gridded: DataFrame, cells: DataFrame, limit: int, radius_m: int
) -> DataFrame:
    """Return cells that together contain all neighbours of each location, at most three along each axis."""
    far_corner_distance = length(
        F.greatest(F.col(axis) - F.col("low")[axis], F.col("high")[axis] - F.col(axis))
        for axis in AXES
    )
    upper_bound = F.least(
        F.min(F.when(F.col("points") >= limit, far_corner_distance)), F.lit(radius_m)
    )
    locations = (
        gridded.where(F.col("rank_no") == 1)
        .join(cells, list(_CELL_KEY))
        .groupBy(*COORDINATE_COLUMNS, *AXES)
    )
    search_radius = F.col("reach")
    search_bounds = locations.agg(
        (upper_bound + _TIE_MARGIN_M).alias("reach")
    ).withColumn("level", F.ceil(F.log2(search_radius)).cast("int"))
    return _explode_overlapping_cells(
        search_bounds,
        {axis: F.col(axis) - search_radius for axis in AXES},
        {axis: F.col(axis) + search_radius for axis in AXES},
    )


def _scan_candidate_cells(
    location_cells: DataFrame, previous_nearest: Column, limit: int, radius_m: int
) -> DataFrame:
    """Scan each location's cells and return its ``nearest`` points and the ``open_cells`` that could improve them."""

    def make_entry(distance: Column, neighbour: Column) -> Column:
        return F.struct(distance.alias("distance_m"), neighbour.alias("neighbour"))

    def take_nearest(entries: Column) -> Column:
        return F.slice(F.sort_array(entries), 1, limit)

    def could_improve(cell: Column) -> Column:
        return (cell["best_unseen"] < F.get("nearest", limit - 1)) | (
            F.size("nearest") < limit
        )

    scanned = F.transform(
        "first",
        lambda point: make_entry(
            distance_m(F.struct(*COORDINATE_COLUMNS), point), point["neighbour"]
        ),
    )
    candidates = F.concat(
        take_nearest(F.filter(scanned, lambda entry: entry["distance_m"] <= radius_m)),
        previous_nearest,
    )

    # An unscanned point cannot be closer than the cell's bounding box or have a lower label than the scanned points.
    gaps = (
        F.greatest(
            F.col("low")[axis] - F.col(axis),
            F.col(axis) - F.col("high")[axis],
            F.lit(0.0),
        )
        for axis in AXES
    )
    box_distance = distance_lower_bound_m(length(gaps))
    has_unscanned = (
        (F.col("points") > F.size("first"))
        & (F.col("level") > _FINEST_LEVEL)
        & (box_distance <= radius_m)
    )
    lower_bound = make_entry(box_distance, F.array_max("first.neighbour"))
    open_cell = F.when(
        has_unscanned, F.struct(lower_bound.alias("best_unseen"), "low", "high")
    )

    locations = location_cells.groupBy(*COORDINATE_COLUMNS, *AXES).agg(
        take_nearest(F.array_distinct(F.flatten(F.collect_list(candidates)))).alias(
            "nearest"
        ),
        F.collect_list(open_cell).alias("open_cells"),
    )
    return locations.withColumn("open_cells", F.filter("open_cells", could_improve))


def _parts(open_cells: DataFrame) -> DataFrame:
    """Subdivide each open cell's bounding box into smaller cells, about four along its longest axis."""
    low, high = (
        {axis: F.col(corner)[axis] for axis in AXES} for corner in ("low", "high")
    )
    extent = F.greatest(*(high[axis] - low[axis] for axis in AXES))
    level = F.greatest(F.ceil(F.log2(extent)) - 2, F.lit(_FINEST_LEVEL)).cast("int")
    return _explode_overlapping_cells(
        open_cells.withColumn("level", level), low, high
    ).select(*COORDINATE_COLUMNS, *AXES, *_CELL_KEY, "nearest")
