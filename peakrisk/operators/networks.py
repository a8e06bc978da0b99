"""Exact single-linkage clustering of points by distance, without enumerating all linked pairs.

Space is divided into cubes small enough that all points in a cube are within link distance of each other. The problem
then reduces to finding which nearby cubes are linked and computing the connected components of that graph, whose size
is bounded by the Earth's surface area regardless of the number of points.
"""

import itertools
import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakrisk.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    COORDINATE_COLUMNS,
    to_cartesian,
    arc_to_chord_m,
    distance_m,
    distance_lower_bound_m,
    length,
)
from peakrisk.operators.components import connected_components
from peakrisk.storage import materialize

# A cube ID packs the three axis indexes, using this many bits for each.
_INDEX_BITS = 21
# Components are merged in tiles of 2**6 cubes per side, then in tiles of 2**6 such tiles per side, and so on.
_TILE_BITS = 6
# After this many subdivisions, the cube size is below coordinate precision.
_MAX_DEPTH = 48


def with_network_id(points: DataFrame, max_link_m: int) -> DataFrame:
    """Add ``network``, the ID of each point's connected component under links of at most ``max_link_m`` metres.

    ``points`` must have a latitude and a longitude, and is read several times.
    """
    side_m = arc_to_chord_m(max_link_m) / math.sqrt(3)
    index_bits = (
        math.ceil(math.log2(2 * EARTH_RADIUS_M / side_m + 1))
        if max_link_m > 0
        else math.inf
    )
    if index_bits > _INDEX_BITS:
        raise ValueError(
            f"Links of {max_link_m} m are too short for a grid that spans the globe."
        )

    cartesian_points = points.withColumns(to_cartesian(*map(F.col, COORDINATE_COLUMNS)))
    edges = _find_linked_cubes(
        cartesian_points.select(*COORDINATE_COLUMNS, *AXES).distinct(),
        side_m,
        max_link_m,
    )
    tilings = [
        partial(_tile_id, bits=min(bits, _INDEX_BITS))
        for bits in range(_TILE_BITS, index_bits + _TILE_BITS, _TILE_BITS)
    ]
    components = connected_components(edges, tilings)
    labelled = cartesian_points.withColumn("node", _cube_id(_cube_index(side_m))).join(
        components, "node", "left"
    )
    return labelled.select(
        *points.columns, F.coalesce("component", "node").alias("network")
    )


def _cube_index(side_m: float) -> Column:
    return F.struct(
        *(F.floor((F.col(axis) + EARTH_RADIUS_M) / side_m).alias(axis) for axis in AXES)
    )


def _cube_id(cube: Column) -> Column:
    return sum(F.shiftleft(cube[axis], _INDEX_BITS * i) for i, axis in enumerate(AXES))


def _tile_id(number: Column, bits: int) -> Column:
    """Return the cube ID with the lowest ``bits`` bits of each axis index cleared."""
    index_mask = (1 << _INDEX_BITS) - (1 << bits)
    return number.bitwiseAND(
        sum(index_mask << (_INDEX_BITS * i) for i in range(len(AXES)))
    )


def _explode_offset_cubes(
    cube_col: str, scale: int, offsets: list[tuple[int, ...]]
) -> Column:
    """Explode each cube index into one row per offset, at ``index * scale + offset``."""

    def apply_offset(offset: Column) -> Column:
        return F.struct(
            *(
                (F.col(cube_col)[axis] * scale + offset[i]).alias(axis)
                for i, axis in enumerate(AXES)
            )
        )

    offsets_array = F.expr(
        f"array({', '.join(f'array{offset}' for offset in offsets)})"
    )
    return F.explode(F.transform(offsets_array, apply_offset))


def _find_extreme_points(locations: DataFrame, side_m: float) -> DataFrame:
    """Return each cube's extreme points (min and max on each axis) and whether they are its only locations."""
    extreme_points = [
        agg_fn(F.struct(*COORDINATE_COLUMNS, *AXES), axis)
        for axis in AXES
        for agg_fn in (F.min_by, F.max_by)
    ]
    cubes = locations.groupBy(_cube_index(side_m).alias("cube")).agg(
        F.array_distinct(F.array(*extreme_points)).alias("outline"),
        F.count("*").alias("places"),
    )
    return materialize(
        cubes.select(
            "cube", "outline", (F.size("outline") == F.col("places")).alias("is_whole")
        )
    )


def _bounding_box_distance() -> Column:
    """Return the distance between two cubes' bounding boxes, a lower bound on the distance between their points."""

    def axis_gap(axis: str) -> Column:
        a = F.col("outline_a")[axis]
        b = F.col("outline_b")[axis]
        return F.greatest(
            F.array_min(a) - F.array_max(b), F.array_min(b) - F.array_max(a), F.lit(0.0)
        )

    return distance_lower_bound_m(length(map(axis_gap, AXES)))


def _find_linked_cubes(
    locations: DataFrame, side_m: float, max_link_m: int
) -> DataFrame:
    """Return the pairs of cube IDs (``a``, ``b``) with at least one link between their locations.

    Extreme points resolve nearly every pair: two of them are linked, the bounding boxes are too far apart, or neither
    cube has any other points. Unresolved pairs are subdivided into octants and checked again.
    """
    extreme_points = _find_extreme_points(locations, side_m)
    forward_offsets = [
        offset
        for offset in itertools.product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    ]
    octant_offsets = list(itertools.product((0, 1), repeat=3))
    pairs = extreme_points.select(
        F.col("cube").alias("cube_a"),
        _explode_offset_cubes("cube", 1, forward_offsets).alias("cube_b"),
    )
    pairs = pairs.withColumns(
        {endpoint: _cube_id(F.col(f"cube_{endpoint}")) for endpoint in "ab"}
    )

    is_linked = F.exists(
        "outline_a",
        lambda a: F.exists("outline_b", lambda b: distance_m(a, b) <= max_link_m),
    )
    can_refine = ~(F.col("is_whole_a") & F.col("is_whole_b")) & (
        _bounding_box_distance() <= max_link_m
    )

    edges = []
    for depth in range(1, _MAX_DEPTH + 1):
        for endpoint in "ab":
            pairs = pairs.join(
                extreme_points.toDF(
                    *(f"{name}_{endpoint}" for name in extreme_points.columns)
                ),
                f"cube_{endpoint}",
            )
        checked_pairs = pairs.select(
            "a",
            "b",
            "cube_a",
            "cube_b",
            is_linked.alias("is_linked"),
            can_refine.alias("is_open"),
        )
        checked_pairs = materialize(checked_pairs)
        edges.append(checked_pairs.where("is_linked").select("a", "b"))
        unresolved_pairs = checked_pairs.where("is_open").join(
            edges[-1], ["a", "b"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            break
        extreme_points = _find_extreme_points(locations, side_m / 2**depth)
        pairs = unresolved_pairs.select(
            "a",
            "b",
            _explode_offset_cubes("cube_a", 2, octant_offsets).alias("cube_a"),
            "cube_b",
        )
        pairs = pairs.withColumn(
            "cube_b", _explode_offset_cubes("cube_b", 2, octant_offsets)
        )
    return reduce(DataFrame.union, edges)
