"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every vertex to a representative, the vertex with the lowest hash among itself
and its neighbours, and contracts the graph onto those representatives. The graph shrinks by a
constant fraction each time, so even a long path takes a logarithmic number of iterations, each
cheaper than the last.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbline.sources.files import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``vertex`` in the undirected edge list ``a``-``b``.

    Each component is identified by an arbitrary one of its vertices.
    """
    edges = materialise(edges.select("a", "b"), "edges")
    contraction_maps = []
    for seed in count():
        contraction_map = materialise(_build_contraction_map(edges, seed), "groups")
        contraction_maps.append(contraction_map)
        edges = materialise(_contract_edges(edges, contraction_map), "edges")
        if edges.isEmpty():
            break
    components = contraction_maps.pop()
    for contraction_map in reversed(contraction_maps):
        final_labels = components.selectExpr(
            "vertex AS component", "component AS final"
        )
        components = contraction_map.join(final_labels, "component", "left").selectExpr(
            "vertex", "coalesce(final, component) AS component"
        )
    return components


def _build_contraction_map(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (vertex, choice)"
    )
    representative = expr(f"min_by(choice, xxhash64({seed}, choice)) AS component")
    return candidates.groupBy("vertex").agg(representative)


def _contract_edges(edges: DataFrame, contraction_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(
            contraction_map.selectExpr(
                f"vertex AS {endpoint}", f"component AS group_{endpoint}"
            ),
            endpoint,
        )
    cross_group_edges = edges.filter("group_a <> group_b")
    endpoint_exprs = ("least(group_a, group_b) AS a", "greatest(group_a, group_b) AS b")
    return cross_group_edges.selectExpr(*endpoint_exprs).distinct()
