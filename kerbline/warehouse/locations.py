"""Merge three potentially conflicting source files into one clean record per crash location.

A location is a positive node id referenced by a valid crash. Each file contributes its first row
per node. The node file takes precedence, and the flat extract fills in missing values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, when

from kerbline.functions import parsing
from kerbline.functions.categories import current_lga, node_type_desc
from kerbline.operators.keys import join_many_to_one
from kerbline.operators.summaries import union_all
from kerbline.quality.flags import NODE_FLAGS, evaluate_flags
from kerbline.quality.screening import OrphansByTable, with_crash_id, drop_orphans
from kerbline.settings import UNKNOWN
from kerbline.sources.schemas import ROW_NUMBER
from kerbline.sources.staged import StagedTables

NODE_COLUMNS = (
    "node_id",
    "node_type",
    "latitude",
    "longitude",
    "amg_x",
    "amg_y",
    "lga_name",
    "dtp_region",
    "postcode",
    "road_route_1",
    "road_name",
    "road_type",
    "intersecting_road_name",
    "intersecting_road_type",
    "coordinate_source",
    "is_unincorporated",
    "dq_flags",
)
_ROAD_COLUMNS = (
    "road_route_1",
    "road_name",
    "road_type",
    "road_name_int",
    "road_type_int",
)
_AREA_EXPRS = (
    "coalesce(accident_node.lga_name, crash_lite.lga_name) AS lga_name",
    "crash_lite.dtp_region",
)


def get_node_areas(staged: StagedTables, crashes: DataFrame) -> DataFrame:
    """Return only the area and region for each node referenced by a valid source row."""
    cols_by_table = {
        "accident_node": ["lga_name"],
        "crash_lite": ["lga_name", "dtp_region"],
    }
    return _select_first_per_node(
        _union_node_candidates(staged, crashes, cols_by_table, {})
    ).selectExpr("node_id", *_AREA_EXPRS)


def build_node_table(
    staged: StagedTables, crashes: DataFrame, orphans: OrphansByTable | None = None
) -> DataFrame:
    """Build the core node table.

    Latitude and longitude always come from the same file. Invalid coordinates in the node file do
    not fall back to the extract.
    """
    common_cols = ("lga_name", "latitude", "longitude")
    cols_by_table = {
        "accident_node": (
            *common_cols,
            "node_type",
            "amg_x",
            "amg_y",
            "postcode_crash",
        ),
        "crash_lite": (*common_cols, "dtp_region"),
        "accident_location": _ROAD_COLUMNS,
    }
    crash_nodes = crashes.selectExpr("node_id", "true AS is_location")
    merged_df = (
        _select_first_per_node(
            union_all(
                [
                    _union_node_candidates(
                        staged, crashes, cols_by_table, orphans or {}
                    ),
                    crash_nodes,
                ]
            )
        )
        .filter("is_location")
        .selectExpr(
            "node_id",
            *_AREA_EXPRS,
            "accident_node.node_type",
            "accident_node.amg_x",
            "accident_node.amg_y",
            "accident_node.postcode_crash AS postcode",
            "accident_location.road_route_1",
            "accident_location.road_name",
            "accident_location.road_type",
            "accident_location.road_name_int AS intersecting_road_name",
            "accident_location.road_type_int AS intersecting_road_type",
            "IF(accident_node.latitude IS NULL, 'lite', 'node') AS offered_by",
            "IF(offered_by = 'node', accident_node.latitude, crash_lite.latitude) AS latitude_text",
            "IF(offered_by = 'node', accident_node.longitude, crash_lite.longitude) AS longitude",
        )
        .withColumn(
            "has_coordinates", parsing.is_inside_state("latitude_text", "longitude")
        )
    )
    cleaned_cols = {
        "latitude": expr(
            "IF(has_coordinates, try_cast(latitude_text AS DOUBLE), NULL)"
        ),
        "longitude": expr("IF(has_coordinates, try_cast(longitude AS DOUBLE), NULL)"),
        "amg_x": parsing.decimal("amg_x"),
        "amg_y": parsing.decimal("amg_y"),
        "road_route_1": parsing.number("road_route_1"),
        "coordinate_source": expr("IF(has_coordinates, offered_by, 'none')"),
        "is_unincorporated": expr("startswith(lga_name, '(')"),
        "dq_flags": evaluate_flags(NODE_FLAGS),
    }
    return merged_df.withColumns(cleaned_cols).selectExpr(*NODE_COLUMNS)


def _union_node_candidates(
    staged: StagedTables,
    crashes: DataFrame,
    cols_by_table: Mapping[str, Sequence[str]],
    orphans: OrphansByTable,
) -> DataFrame:
    """Union the valid rows from several source tables, keyed by ``node_id``.

    Each row's selected columns are packed into a struct named after its table, with the sort keys
    first. Extract rows have no node id, so they inherit it from the crash, and those with a
    latitude sort first. The other tables are joined to ``crashes`` only if their ``orphans`` have
    not been precomputed.
    """

    def select_candidates(table: str) -> DataFrame:
        is_extract = table == "crash_lite"
        sort_keys = ["latitude IS NULL", ROW_NUMBER] if is_extract else [ROW_NUMBER]
        candidate_struct = expr(
            f"struct({', '.join([*sort_keys, *cols_by_table[table]])}) AS {table}"
        )
        node_id_cols = (
            [] if is_extract else [parsing.node_id("node_id").alias("own_node")]
        )
        return with_crash_id(staged[table]).select(
            "crash_id", candidate_struct, *node_id_cols
        )

    filtered_dfs = {
        table: drop_orphans(select_candidates(table), crashes, orphans[table])
        for table in cols_by_table
        if table in orphans and table != "crash_lite"
    }
    unfiltered_df = union_all(
        select_candidates(table) for table in cols_by_table if table not in filtered_dfs
    )
    crash_nodes = crashes.selectExpr("crash_id", "node_id")
    valid_df = union_all(
        [
            join_many_to_one(unfiltered_df, crash_nodes, ["crash_id"]),
            *filtered_dfs.values(),
        ]
    )
    return valid_df.selectExpr(
        "IF(crash_lite IS NULL, own_node, node_id) AS node_id", *cols_by_table
    )


def _select_first_per_node(candidates: DataFrame) -> DataFrame:
    """Combine each source's first candidate into one row per node, in a single aggregation."""
    min_exprs = (
        expr(f"min({name}) AS {name}")
        for name in candidates.columns
        if name != "node_id"
    )
    return candidates.filter("node_id IS NOT NULL").groupBy("node_id").agg(*min_exprs)


def with_area_labels(df: DataFrame) -> DataFrame:
    """Fill null areas and regions with Unknown, and add ``current_lga_name``."""
    filled_df = df.fillna(UNKNOWN, ["lga_name", "dtp_region"])
    return filled_df.withColumn("current_lga_name", current_lga("lga_name"))


def label_locations(nodes: DataFrame) -> DataFrame:
    """Add display labels to the nodes to produce the known members of the location dimension.

    The node id is reused as the dimension key. This keeps keys stable across loads and lets the
    fact tables derive their foreign key without joining the largest dimension.
    """
    road = _format_road_name("road_name", "road_type")
    intersecting_road = _format_road_name(
        "intersecting_road_name", "intersecting_road_type"
    )
    location_label = (
        when(
            expr("road_name IS NULL"),
            expr("concat('Unnamed road (node ', node_id, ')')"),
        )
        .when(expr("intersecting_road_name IS NULL"), road)
        .otherwise(concat_ws(" / ", road, intersecting_road))
    )
    label_cols = {
        "node_type_desc": node_type_desc("node_type"),
        "road_name": road,
        "intersecting_road_name": intersecting_road,
        "location_label": location_label,
    }
    return (
        with_area_labels(nodes)
        .withColumns(label_cols)
        .selectExpr(
            "node_id AS location_key",
            "node_id",
            "node_type AS node_type_code",
            "node_type_desc",
            "latitude",
            "longitude",
            "lga_name",
            "dtp_region",
            "postcode",
            "road_name",
            "intersecting_road_name",
            "location_label",
            "is_unincorporated IS TRUE AS is_unincorporated",
            "latitude IS NOT NULL AS has_coordinates",
            "current_lga_name",
            "lower(road_name) AS road_name_lower",
        )
    )


def _format_road_name(name: str, road_type: str) -> Column:
    return expr(
        f"IF(coalesce({name}, {road_type}) IS NULL, NULL, concat_ws(' ', {name}, {road_type}))"
    )
