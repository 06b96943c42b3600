"""Single-linkage clustering of geographic points without an all-pairs comparison.

Points are bucketed into grid cells small enough that any two points in a cell are within the
radius. Two nearby cells are connected if at least one pair of points across them is within the
radius. Their bounding boxes and one representative point each usually decide this. Otherwise,
sparse cells are compared pairwise, and dense cells are subdivided into quadrants until each pair is
resolved or sparse. The result is exact, and the number of point comparisons for any two boxes is
bounded regardless of point density.
"""

from __future__ import annotations

import math
from itertools import count, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from kerbline.functions.geo import METRES_PER_DEGREE, distance_m, haversine_m
from kerbline.operators.components import connected_components
from kerbline.operators.keys import join_many_to_one
from kerbline.operators.summaries import union_all
from kerbline.sources.files import materialise

MAX_DIRECT_PAIRS = 256
# Ratio of cell side to radius. Just under 1 / sqrt(2), so the diagonal is shorter than the radius.
_CELL_SIZE_RATIO = 0.7
# Prevents floating-point error from pruning boxes that are exactly one radius apart.
_TOLERANCE_M = 1e-6

_BOX_KEY = ("line", "y", "x")


def cluster_by_proximity(
    points: DataFrame, radius_m: float, latitude_range: tuple[float, float]
) -> DataFrame:
    """Add ``cluster`` to points with a unique ``id``, a ``line``, ``latitude`` and ``longitude``.

    Points with the same ``line`` are linked if they are at most ``radius_m`` apart, and each
    connected component is a cluster. ``latitude_range`` must cover all points and lie within one
    hemisphere.
    """
    max_lon_scale, min_lon_scale = sorted(
        (math.cos(math.radians(lat)) for lat in latitude_range), reverse=True
    )
    cells_per_degree = METRES_PER_DEGREE / (radius_m * _CELL_SIZE_RATIO)
    grid_points = points.selectExpr(
        "*",
        f"latitude * {cells_per_degree}D AS grid_y",
        f"longitude * {cells_per_degree * max_lon_scale}D AS grid_x",
    )
    bucketed_points = _assign_boxes_at_level(materialise(grid_points, "points"), 0)
    max_offsets = (
        math.ceil(1 / _CELL_SIZE_RATIO),
        math.ceil(max_lon_scale / min_lon_scale / _CELL_SIZE_RATIO),
    )
    components = connected_components(
        _build_cell_edges(bucketed_points, radius_m, max_offsets)
    )
    clusters = (
        bucketed_points.groupBy(*_BOX_KEY)
        .agg(expr("min(id) AS vertex"))
        .join(components, "vertex", "left")
        .selectExpr(*_BOX_KEY, "coalesce(component, vertex) AS cluster")
    )
    return join_many_to_one(bucketed_points, clusters, _BOX_KEY).select(
        *points.columns, "cluster"
    )


def _build_cell_edges(
    bucketed_points: DataFrame, radius_m: float, max_offsets: tuple[int, int]
) -> DataFrame:
    """Return edges (``a``, ``b``) between cells that have a pair of points within the radius.

    Each cell is identified by its minimum point id.
    """
    unique_points = bucketed_points.groupBy(
        *_BOX_KEY, "latitude", "longitude", "grid_y", "grid_x"
    ).agg(expr("min(id) AS id"))
    pairs = _find_neighbouring_cells(_aggregate_boxes(unique_points), max_offsets)
    edge_dfs = []
    for level in count(1):
        classified = materialise(_classify_box_pairs(pairs, radius_m), "box-pairs")
        linked_pairs = classified.filter("verdict = 'linked'").select("a", "b")
        edge_dfs += [
            linked_pairs,
            _find_pairs_within_radius(
                classified.filter("verdict = 'sparse'"), unique_points, radius_m
            ),
        ]
        dense_pairs = classified.filter("verdict = 'crowded'")
        if dense_pairs.isEmpty():
            return union_all(edge_dfs).distinct()
        unique_points = _assign_boxes_at_level(
            materialise(
                _filter_points_in_boxes(dense_pairs, unique_points), "crowded-spots"
            ),
            level,
        )
        pairs = _subdivide_box_pairs(
            dense_pairs.join(linked_pairs, ["a", "b"], "left_anti"),
            _aggregate_boxes(unique_points),
        )


def _assign_boxes_at_level(points: DataFrame, level: int) -> DataFrame:
    """Set ``y`` and ``x`` to each point's box index after halving the cell size ``level`` times."""
    return points.withColumns(
        {axis: expr(f"floor(grid_{axis} * {2**level})") for axis in "yx"}
    )


def _aggregate_boxes(points: DataFrame) -> DataFrame:
    """Return each non-empty box's point count, bounds, and southernmost point's longitude."""
    box_expr = """struct(
        min(id) AS id, count(*) AS spots, min(latitude) AS south, max(latitude) AS north,
        min(longitude) AS west, max(longitude) AS east, min_by(longitude, latitude) AS foot)"""
    return points.groupBy(*_BOX_KEY).agg(expr(f"{box_expr} AS box"))


def _select_with_suffix(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.selectExpr(
        "line", *(f"{name} AS {name}_{suffix}" for name in ("y", "x", *columns))
    )


def _join_pair_sides(pairs: DataFrame, df: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` from ``df`` to both sides of each pair on the box key."""
    for side in "ab":
        pairs = pairs.join(
            _select_with_suffix(df, side, *columns), ["line", f"y_{side}", f"x_{side}"]
        )
    return pairs


def _find_neighbouring_cells(
    cells: DataFrame, max_offsets: tuple[int, int]
) -> DataFrame:
    """Return each unordered pair of non-empty cells at most ``max_offsets`` (y, x) apart."""
    offsets = product(
        range(max_offsets[0] + 1), range(-max_offsets[1], max_offsets[1] + 1)
    )
    neighbour_exprs = [
        f"y_a + {dy}, x_a + {dx}" for dy, dx in offsets if (dy, dx) > (0, 0)
    ]
    return (
        _select_with_suffix(cells, "a", "box")
        .selectExpr(
            "*",
            f"stack({len(neighbour_exprs)}, {', '.join(neighbour_exprs)}) AS (y_b, x_b)",
        )
        .join(_select_with_suffix(cells, "b", "box"), ["line", "y_b", "x_b"])
        .selectExpr("*", "box_a.id AS a", "box_b.id AS b")
    )


def _subdivide_box_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Expand each pair of boxes into all pairs of their non-empty quadrants."""
    for name in ("y_a", "x_a", "y_b", "x_b"):
        pairs = pairs.withColumn(
            name, expr(f"explode(array(2 * {name}, 2 * {name} + 1))")
        )
    return _join_pair_sides(pairs, child_boxes, "box")


def _classify_box_pairs(pairs: DataFrame, radius_m: float) -> DataFrame:
    """Prune box pairs more than ``radius_m`` apart and classify the rest in ``verdict``."""
    min_distance = haversine_m(
        "greatest(0, box_a.south - box_b.north, box_b.south - box_a.north)",
        "greatest(0, box_a.west - box_b.east, box_b.west - box_a.east)",
        *(f"greatest(abs(box_{side}.south), abs(box_{side}.north))" for side in "ab"),
    )
    representative_distance = distance_m(
        "box_a.south", "box_a.foot", "box_b.south", "box_b.foot"
    )
    classification = (
        when(representative_distance <= radius_m, "linked")
        .when(expr(f"box_a.spots <= {MAX_DIRECT_PAIRS} / box_b.spots"), "sparse")
        .otherwise("crowded")
    )
    candidates = pairs.filter(min_distance <= radius_m + _TOLERANCE_M)
    return candidates.select(
        "a", "b", "line", "y_a", "x_a", "y_b", "x_b", classification.alias("verdict")
    )


def _find_pairs_within_radius(
    sparse_pairs: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    distance = distance_m("latitude_a", "longitude_a", "latitude_b", "longitude_b")
    point_pairs = _join_pair_sides(sparse_pairs, points, "latitude", "longitude")
    return point_pairs.filter(distance <= radius_m).select("a", "b")


def _filter_points_in_boxes(pairs: DataFrame, points: DataFrame) -> DataFrame:
    boxes = pairs.selectExpr(
        "line", "stack(2, y_a, x_a, y_b, x_b) AS (y, x)"
    ).distinct()
    return join_many_to_one(points, boxes, _BOX_KEY, "left_semi")
