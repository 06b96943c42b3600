"""Proximity clustering of crash locations into road corridors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbline.analyses.hotspots import get_located_crashes
from kerbline.functions.tallies import metric_aggregates
from kerbline.operators.keys import join_many_to_one
from kerbline.operators.proximity import cluster_by_proximity
from kerbline.settings import LATITUDE_RANGE, RECENT_YEARS
from kerbline.sources.files import materialise
from kerbline.warehouse.access import Source, open_warehouse


def road_corridor_clusters(
    spark: SparkSession,
    source: Source,
    years: tuple[int, int] = RECENT_YEARS,
    link_m: float = 500,
) -> DataFrame:
    """Cluster nearby crash locations on the same road into corridors and compute their totals.

    Hotspot rankings miss dangerous stretches made up of many nodes with a few crashes each.
    The result has one row per location with a road name, coordinates and a crash in ``years``.
    """
    warehouse = open_warehouse(spark, source)
    crashes = get_located_crashes(warehouse, years)
    counts = crashes.groupBy("node_id").agg(
        *metric_aggregates("crashes", "ksi_crashes")
    )
    points = (
        warehouse.table("node")
        .filter("latitude IS NOT NULL AND road_name IS NOT NULL")
        .join(counts, "node_id")
        .selectExpr(
            "node_id AS id",
            "concat_ws(' ', road_name, road_type) AS line",
            "latitude",
            "longitude",
            "crashes",
            "ksi_crashes",
        )
    )
    clustered = materialise(
        cluster_by_proximity(points, link_m, LATITUDE_RANGE), "corridors"
    )
    totals = clustered.groupBy("cluster").agg(
        expr("min(id) AS corridor_id"),
        expr("count(*) AS corridor_locations"),
        expr("sum(crashes) AS corridor_crashes"),
        expr("sum(ksi_crashes) AS corridor_ksi_crashes"),
    )
    members = clustered.selectExpr("cluster", "id AS node_id", "line AS road")
    return join_many_to_one(members, totals, ["cluster"]).drop("cluster")
