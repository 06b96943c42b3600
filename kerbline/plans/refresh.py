"""Incrementally apply deliveries to a stored warehouse without a full reload.

A refresh inherits the tables of the last full load and writes a patch for each, covering the
crashes amended since that load and the affected locations. Patches are built by running the
full-load builders on that slice of the raw rows. They always start from the full load and the
latest record per key, so the result is independent of file order and batching.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbline.functions import parsing
from kerbline.functions.tallies import (
    IS_KSI_CRASH,
    rollup_aggregates,
    metric_aggregates,
)
from kerbline.operators.keys import allow_broadcast_if_small, join_many_to_one
from kerbline.operators.summaries import summarise, union_all
from kerbline.plans.amendments import APPLIED_FILES_TABLE
from kerbline.plans.full_load import check_star, load_warehouse
from kerbline.quality.constraints import SOURCE_RESULTS_TABLE, ConstraintViolationError
from kerbline.quality.screening import with_crash_id
from kerbline.session import map_concurrently, run_concurrently
from kerbline.settings import UNKNOWN
from kerbline.sources import deliveries as delivered
from kerbline.sources import landing
from kerbline.sources.files import (
    PARQUET_WRITE_OPTIONS,
    materialise,
    resolve_output_folder,
)
from kerbline.sources.landing import LandingSource, open_landing
from kerbline.sources.runs import WAREHOUSE, Run, RunStore, publish_run
from kerbline.sources.staged import StagedTables, StagedSource, open_staged
from kerbline.warehouse import dimensions, locations, lookups, star
from kerbline.warehouse.access import FULL_LOAD, Warehouse, open_warehouse
from kerbline.warehouse.conditions import CONDITIONS
from kerbline.warehouse.tables import FATAL_CRASH_TABLE, TIME_SUMMARY_TABLE, TABLES

logger = logging.getLogger(__name__)

_LOCATION_FILES = ("accident_node", "accident_location")
_SLICED_FILES = (*delivered.RECORD_KEYS, *_LOCATION_FILES, "crash_lite")
_PER_CRASH_TABLES = (
    *("crash", "person", "vehicle", "crash_flag", "stated_weekday"),
    *(condition.table for condition in CONDITIONS),
)
# Key tables that identify the rows to replace: amended crashes, affected nodes, and crashes
# that are either amended or located at a node whose area has changed.
_AMENDED = "amended_crash"
_NODES = "amended_node"
_RESTATED = "restated_crash"


def incremental_star_refresh(
    spark: SparkSession,
    source: StagedSource,
    output_dir: str | None = None,
    deliveries: LandingSource | None = None,
) -> DataFrame:
    """Apply pending deliveries and return a before/after comparison by year and area.

    If ``output_dir`` has no warehouse yet, a full load of ``source`` runs first. ``deliveries``
    defaults to the staged folder.
    """
    staged = open_staged(spark, source)
    root = resolve_output_folder(spark, output_dir, "warehouse")
    if RunStore(spark, root).holds_warehouse():
        current = open_warehouse(spark, root)
    else:
        current = load_warehouse(spark, staged, root)
    files = open_landing(spark, staged.folder if deliveries is None else deliveries)
    return _compare_before_after(current.as_loaded(), apply_deliveries(current, files))


def apply_deliveries(current: Warehouse, files: DataFrame) -> Warehouse:
    """Apply the pending ``files`` and atomically publish a new warehouse version.

    Rejected files and invalid records go to the audit trail. A version that violates a constraint
    is logged as failed and returned unpublished, and its files stay pending.
    """
    if current.holds(APPLIED_FILES_TABLE):
        files = files.join(current.table(APPLIED_FILES_TABLE), "file_id", "left_anti")
    records = materialise(landing.split_into_records(files), "records")
    if records.isEmpty():
        return current
    baseline = current.as_loaded()
    metadata = {FULL_LOAD: baseline.run.run_id, **current.staged.origin()}
    try:
        with publish_run(current.spark, current.run.root, WAREHOUSE, **metadata) as run:
            run.inherit(baseline.run, but=(SOURCE_RESULTS_TABLE,))
            refreshed = Warehouse(_merge_delivered_records(run, current, records), run)
            _patch_core(refreshed, baseline, _build_amended_slice(run, current.staged))
            _update_dimensions(refreshed, current)
            _patch_facts(refreshed, baseline)
            check_star(refreshed)
    except ConstraintViolationError as violation:
        logger.error("run %d was not published: %s", run.run_id, violation)
    return refreshed


class _WarehouseSlice(Warehouse):
    """A warehouse that derives its tables from overrides containing the rows to rebuild."""

    def __init__(self, staged: StagedTables, **overrides: DataFrame) -> None:
        super().__init__(staged)
        self._given = overrides

    def holds(self, name: str) -> bool:
        return name in self._given

    def table(self, name: str) -> DataFrame:
        return self._given[name] if name in self._given else super().table(name)


def _merge_delivered_records(
    run: Run, current: Warehouse, records: DataFrame
) -> StagedTables:
    """Write the latest record per key and the audit trail; return the upserted staged tables."""
    staged = current.staged

    def upsert_table(table: str) -> DataFrame:
        name = f"delivered_{table}"
        existing = current.table(name) if current.holds(name) else None
        latest = delivered.get_latest_records(records, table, staged.run_date, existing)
        return delivered.upsert_latest_records(
            staged[table], table, run.write("deliveries", name, latest)
        )

    applied = records.filter("source_row_number = 0").select(
        "file_id", "downloaded_at", "refusal"
    )
    if current.holds(APPLIED_FILES_TABLE):
        applied = applied.union(current.table(APPLIED_FILES_TABLE))
    tables, *_ = run_concurrently(
        run.spark,
        lambda: map_concurrently(run.spark, upsert_table, delivered.RECORD_KEYS),
        lambda: run.write("deliveries", APPLIED_FILES_TABLE, applied),
        lambda: run.write_audit("refused_file", landing.get_rejected_files(records)),
        lambda: run.write_audit(
            "unusable_record", delivered.get_invalid_records(records, staged.run_date)
        ),
    )
    return staged.with_tables(dict(zip(delivered.RECORD_KEYS, tables)))


def _build_amended_slice(run: Run, staged: StagedTables) -> StagedTables:
    """Write the amended crash IDs and return their raw rows with the deliveries upserted.

    Rows are filtered before the upsert so that each full staged table is joined only once.
    """
    records = union_all(
        run.read(f"delivered_{table}") for table in delivered.RECORD_KEYS
    )
    ids = with_crash_id(records).select("crash_id").distinct()
    amended_ids = allow_broadcast_if_small(run.write("patches", _AMENDED, ids))

    def slice_table(table: str) -> DataFrame:
        df = (
            with_crash_id(staged[table])
            .join(amended_ids, "crash_id", "left_semi")
            .drop("crash_id")
        )
        if table in delivered.RECORD_KEYS:
            df = delivered.upsert_latest_records(
                df, table, with_crash_id(run.read(f"delivered_{table}"))
            )
        return materialise(df, "slice", **PARQUET_WRITE_OPTIONS)

    slices = map_concurrently(run.spark, slice_table, _SLICED_FILES)
    return staged.with_tables(dict(zip(_SLICED_FILES, slices)))


def _patch_core(refreshed: Warehouse, baseline: Warehouse, raw: StagedTables) -> None:
    spark, run = refreshed.spark, refreshed.run
    crashes = run.patch("valid_crash", Warehouse(raw).table("valid_crash"), _AMENDED)
    validated = _WarehouseSlice(raw, valid_crash=crashes)
    codes = lookups.with_new_codes(baseline.table("code_description"), raw)
    run_concurrently(
        spark,
        lambda: _patch_all(
            run, {name: validated.table(name) for name in _PER_CRASH_TABLES}, _AMENDED
        ),
        lambda: _patch_locations(refreshed, baseline, validated),
        lambda: run.write("work", "code_description", codes),
    )


def _patch_locations(
    refreshed: Warehouse, baseline: Warehouse, amended: Warehouse
) -> None:
    """Rebuild the old and new nodes of amended crashes, and any nodes in their location rows."""
    run, staged = refreshed.run, refreshed.staged
    node_id = parsing.node_id("node_id")
    affected_ids = [
        baseline.valid_crashes.join(run.read(_AMENDED), "crash_id", "left_semi").select(
            "node_id"
        ),
        amended.valid_crashes.select("node_id"),
        *(
            amended.staged[table].select(node_id.alias("node_id"))
            for table in _LOCATION_FILES
        ),
    ]
    nodes = run.write("patches", _NODES, union_all(affected_ids).dropna().distinct())
    node_crashes = refreshed.valid_crashes.join(nodes, "node_id", "left_semi")
    sources = {
        table: staged[table].join(
            nodes.toDF("wanted"), node_id == col("wanted"), "left_semi"
        )
        for table in _LOCATION_FILES
    }
    sources["crash_lite"] = staged["crash_lite"].join(
        node_crashes, "accident_no", "left_semi"
    )
    rebuilt = locations.build_node_table(
        staged.with_tables(sources), refreshed.valid_crashes
    )
    patch = run.patch("node", rebuilt.join(nodes, "node_id", "left_semi"), _NODES)
    run.patch(star.LOCATION.table, locations.label_locations(patch), _NODES)


def _update_dimensions(refreshed: Warehouse, previous: Warehouse) -> None:
    """Rewrite the small tables, preserving all dimension members and their surrogate keys."""
    keyed_dims = {
        dimension.table: dimension
        for dimension in star.DIMENSIONS
        if dimension.natural_key
    }
    # The facts are not patched yet, so the builders must read only the core tables.
    patched = ("valid_crash", "person", "code_description")
    core = _WarehouseSlice(
        refreshed.staged, **{name: refreshed.table(name) for name in patched}
    )

    def rewrite_table(name: str) -> None:
        df = core.table(name)
        if name in keyed_dims:
            df = dimensions.preserve_surrogate_keys(
                df, previous.table(name), keyed_dims[name]
            )
        refreshed.run.write(TABLES[name].layer, name, df)

    lookup_tables = (lookup.table for lookup in lookups.LOOKUPS.values())
    map_concurrently(
        refreshed.spark,
        rewrite_table,
        [*lookup_tables, *keyed_dims, star.DATE.table, TIME_SUMMARY_TABLE],
    )


def _patch_facts(refreshed: Warehouse, baseline: Warehouse) -> None:
    run = refreshed.run
    new_areas, old_areas = (
        w.areas().join(run.read(_NODES), "node_id") for w in (refreshed, baseline)
    )
    reassigned = refreshed.valid_crashes.join(
        new_areas.subtract(old_areas), "node_id", "left_semi"
    )
    restated_ids = reassigned.select("crash_id").union(run.read(_AMENDED)).distinct()
    restated_ids = run.write("patches", _RESTATED, restated_ids)

    sources = {
        fact.source: refreshed.table(fact.source).join(
            restated_ids, "crash_id", "left_semi"
        )
        for fact in star.FACTS
    }
    full_tables = {
        name: refreshed.table(name)
        for name in ("node", *(d.table for d in star.DIMENSIONS))
    }
    restated_slice = _WarehouseSlice(refreshed.staged, **sources, **full_tables)
    names = (*(fact.table for fact in star.FACTS), FATAL_CRASH_TABLE)
    _patch_all(run, {name: restated_slice.table(name) for name in names}, _RESTATED)


def _patch_all(run: Run, patches: Mapping[str, DataFrame], keys_table: str) -> None:
    map_concurrently(
        run.spark, lambda name: run.patch(name, patches[name], keys_table), patches
    )


def _compare_before_after(before: Warehouse, after: Warehouse) -> DataFrame:
    def count_by_node_with_area(table: str, name: str) -> DataFrame:
        counts = map(
            expr, (f"count(*) AS {name}", f"count_if({IS_KSI_CRASH}) AS {name}_in_ksi")
        )
        per_node = after.table(table).groupBy("year", "node_id").agg(*counts)
        return join_many_to_one(per_node, after.areas(), ["node_id"], "left")

    keys = ["year", "lga_name"]
    crash_metrics = ("crashes", "ksi_crashes", "persons_killed")
    location_count = expr("count(DISTINCT node_id) AS locations")
    summaries = [
        before.table("fact_crash")
        .groupBy(keys)
        .agg(expr("count(*) AS crashes_before")),
        after.table("fact_crash")
        .groupBy(keys)
        .agg(*metric_aggregates(*crash_metrics), location_count),
        count_by_node_with_area("fact_vehicle", "vehicles"),
        count_by_node_with_area("fact_person", "people"),
    ]
    detail_metrics = ("vehicles", "people", "vehicles_in_ksi", "people_in_ksi")
    agg_exprs = rollup_aggregates(
        "crashes_before", *crash_metrics, "locations", *detail_metrics
    )
    return summarise(
        union_all(summaries).fillna(UNKNOWN, ["lga_name"]), keys, agg_exprs
    ).orderBy(keys)
