"""Unified access layer for loaded and staged crash data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbline.functions.tallies import rollup_aggregates, metric_aggregates
from kerbline.operators.keys import disable_broadcast
from kerbline.operators.summaries import summarise
from kerbline.quality import screening
from kerbline.session import map_concurrently
from kerbline.sources.files import materialise, create_temporary_folder
from kerbline.sources.runs import Run, RunStore, publish_run
from kerbline.sources.schemas import DETAIL_KEYS
from kerbline.sources.staged import StagedTables, StagedSource, open_staged
from kerbline.warehouse import core, locations, lookups
from kerbline.warehouse.conditions import Condition, with_combined_conditions
from kerbline.warehouse.facts import FACT_BUILDERS
from kerbline.warehouse.star import Dimension, Fact
from kerbline.warehouse.tables import POPULATION_TABLE, STEPS, TABLES

# Run metadata key for the id of the full load that a run is based on.
FULL_LOAD = "full_load"

_AREA_COLUMNS = ("lga_name", "dtp_region")


class Warehouse:
    """Access to the tables of one load, read from storage if persisted and derived otherwise.

    Without a run, every table is a lazy plan over the staged tables. Analyses request the narrowest
    DataFrame they need, so the plan scans only the required raw files. For a published load, the
    same code reads the persisted fact tables.
    """

    def __init__(self, staged: StagedTables, run: Run | None = None) -> None:
        self.spark = staged.spark
        self.staged = staged
        self.run = run
        self.orphans: screening.OrphansByTable = {}
        self._is_screened = False

    @classmethod
    def of_run(cls, run: Run) -> Warehouse:
        """Open the warehouse written by a logged run."""
        return cls(StagedTables.of_run(run), run)

    def as_loaded(self) -> Warehouse:
        """Return the warehouse as of its full load, the version that reconciles with its source."""
        if self.run is None or FULL_LOAD not in self.run.details:
            return self
        store = RunStore(self.spark, self.run.root)
        return Warehouse.of_run(store.open(self.run.details[FULL_LOAD]))

    def holds(self, name: str) -> bool:
        """Return whether the table is persisted in this run."""
        return self.run is not None and name in self.run

    def table(self, name: str) -> DataFrame:
        """Read the named table if it is persisted, otherwise derive it."""
        return self.run.read(name) if self.holds(name) else TABLES[name].derive(self)

    def store(self, *names: str) -> None:
        """Write tables to the run in dependency order, so later steps read persisted inputs."""
        for step in STEPS:
            pending = [
                name
                for name in names
                if TABLES[name].step == step and not self.holds(name)
            ]
            map_concurrently(self.spark, self._write, dict.fromkeys(pending))

    def _write(self, name: str) -> None:
        table = TABLES[name]
        self.run.write(
            table.layer, name, table.laid_out(table.derive(self)), table.partition_by
        )

    def fact(
        self, fact: Fact, dimensions: Sequence[Dimension] | None = None
    ) -> DataFrame:
        """Return a fact table with at least the foreign keys for ``dimensions`` (default: all)."""
        if self.holds(fact.table):
            return self.table(fact.table)
        required_dimensions = fact.dimensions if dimensions is None else dimensions
        members = {d: self.table(d.table) for d in required_dimensions if d.natural_key}
        return FACT_BUILDERS[fact](self.table(fact.source), members)

    @property
    def valid_crashes(self) -> DataFrame:
        """The typed, valid crashes that all other tables are validated against."""
        return (
            self.table("valid_crash")
            if self.holds("valid_crash")
            else self._screened_crashes
        )

    @cached_property
    def _screened_crashes(self) -> DataFrame:
        return screening.valid_crashes(self.staged)

    def screened_once(self, *columns: str) -> Warehouse:
        """Return a warehouse with the valid crashes materialised for reuse across jobs.

        Pass ``columns`` to materialise only the crash columns that those jobs read.
        """
        if self.holds("valid_crash") or self._is_screened:
            return self
        warehouse = copy(self)
        crashes = self._screened_crashes.select(*columns or ["*"])
        warehouse._screened_crashes = materialise(crashes, "valid-crashes")
        warehouse._is_screened = True
        return warehouse

    def find_unusable_keys(self, *tables: str) -> None:
        """Precompute the missing and duplicate keys in detail tables for reuse across jobs."""
        self.staged = screening.with_invalid_keys(self.staged, tables)

    def find_orphans(self, *tables: str) -> None:
        """Precompute references to missing or rejected crashes for reuse across jobs."""
        self.orphans = screening.find_orphans(self.staged, tables, self.valid_crashes)

    def crashes(self, *conditions: Condition) -> DataFrame:
        """Return one row per valid crash, with any requested weather or surface conditions."""
        for table_name in ("fact_crash", "valid_crash"):
            if self.holds(table_name):
                return self.table(table_name)
        df = self._screened_crashes
        for condition in conditions:
            df = with_combined_conditions(df, self.staged, condition)
        return df

    def vehicles(self) -> DataFrame:
        """Return one row per valid vehicle, with the crash date, location and severity."""
        return self.table("fact_vehicle" if self.holds("fact_vehicle") else "vehicle")

    def occupants(self) -> DataFrame:
        """Return one row per valid person, with crash context columns and vehicle type."""
        return self.table("fact_person" if self.holds("fact_person") else "person")

    def people(self) -> DataFrame:
        """Like ``occupants``, for callers that do not need vehicle columns."""
        if self.holds("person"):
            return self.occupants()
        return core.join_valid_crashes(self.person_details(), self.valid_crashes)

    def vehicle_details(self) -> DataFrame:
        """Return vehicle rows for the caller to join to crashes. May include orphans."""
        if self.holds("vehicle"):
            return self.table("vehicle").drop(*core.CRASH_CONTEXT_COLUMNS)
        return core.vehicle_details(self.staged)

    def person_details(self) -> DataFrame:
        """Return person rows for the caller to join to crashes. May include orphans."""
        if self.holds("person"):
            return self.table("person").drop(*core.CRASH_CONTEXT_COLUMNS)
        return core.person_details(self.staged)

    def occupant_details(self) -> DataFrame:
        """Return ``person_details`` with each person's vehicle type."""
        if self.holds("person"):
            return self.person_details()
        return core.join_vehicle_types(self.person_details(), self.vehicle_details())

    def locations(self) -> DataFrame:
        """Return one row per location with all its labels, excluding the Unknown member."""
        if self.holds("dim_location"):
            return self.table("dim_location").filter("node_id IS NOT NULL")
        return locations.label_locations(self.table("node"))

    def areas(self) -> DataFrame:
        """Return one row per location with its recorded area and region, which may be null."""
        if self.holds("node"):
            return self.table("node").selectExpr("node_id", *_AREA_COLUMNS)
        nodes = self.valid_crashes.selectExpr("node_id").dropna().distinct()
        return self.with_areas(nodes)

    def with_areas(self, df: DataFrame) -> DataFrame:
        """Join the recorded area and region if absent. Use on inputs with few rows per node."""
        if _has_area_columns(df):
            return df
        if self.holds("node"):
            return df.join(disable_broadcast(self.areas()), "node_id", "left")
        node_areas = locations.get_node_areas(self.staged, self.valid_crashes)
        return df.join(disable_broadcast(node_areas), "node_id", "left")

    def populations(self) -> DataFrame:
        """Return the resident population per council and year."""
        return self.table(POPULATION_TABLE)

    def code_descriptions(self, *names: str) -> DataFrame:
        """Return the distinct codes and descriptions for the named lookups."""
        if self.holds("code_description"):
            return self.table("code_description").filter(col("lookup").isin(*names))
        return lookups.code_descriptions(self.staged, names)

    def tally_by_place(
        self, crashes: DataFrame, group_keys: Sequence[str], metrics: Sequence[str]
    ) -> DataFrame:
        """Aggregate crashes by ``node_id`` and ``group_keys``, then add the area and region.

        Aggregating before the join reduces skew, as a location with many crashes contributes only
        a few rows. Crashes without a location have a null ``node_id`` and the area Unknown.
        """
        area_cols = _AREA_COLUMNS if _has_area_columns(crashes) else ()
        aggregated_df = crashes.groupBy("node_id", *area_cols, *group_keys).agg(
            *metric_aggregates(*metrics)
        )
        return locations.with_area_labels(self.with_areas(aggregated_df))

    def tally_by_area(
        self, crashes: DataFrame, group_keys: Sequence[str], metrics: Sequence[str]
    ) -> DataFrame:
        """Aggregate crashes by low-cardinality ``group_keys``.

        Keys may be crash columns, ``lga_name``, ``current_lga_name`` or ``dtp_region``. The join is
        skipped if the crash fact already has the area columns.
        """
        if _has_area_columns(crashes):
            return summarise(
                locations.with_area_labels(crashes),
                group_keys,
                metric_aggregates(*metrics),
            )
        crash_cols = [name for name in group_keys if name in crashes.columns]
        return summarise(
            self.tally_by_place(crashes, crash_cols, metrics),
            group_keys,
            rollup_aggregates(*metrics),
        )


def _has_area_columns(df: DataFrame) -> bool:
    return set(_AREA_COLUMNS) <= set(df.columns)


Source = str | StagedTables | Warehouse


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Open a warehouse's latest load, the latest staged snapshot, or a staged folder."""
    if isinstance(source, Warehouse):
        return source
    if isinstance(source, StagedTables):
        return Warehouse(source)
    store = RunStore(spark, source)
    if not store.exists():
        return Warehouse(StagedTables(spark, source))
    run = store.open()
    is_snapshot = all(
        run.relative_path(name).startswith("staging/") for name in run.record.tables
    )
    return Warehouse(StagedTables.of_run(run), None if is_snapshot else run)


@contextmanager
def building(
    spark: SparkSession, source: StagedSource, output_dir: str | None, purpose: str
) -> Iterator[Warehouse]:
    """Yield a warehouse and publish its persisted tables together when the context exits."""
    staged = open_staged(spark, source)
    with publish_run(spark, output_dir, purpose, **staged.origin()) as run:
        yield Warehouse(staged, run)


def open_with_tables(spark: SparkSession, source: Source, *names: str) -> Warehouse:
    """Open ``source`` for a job that reads the named tables repeatedly.

    If the source is only staged, the tables are first materialised in the shared folder.
    """
    warehouse = open_warehouse(spark, source)
    if warehouse.run is not None:
        return warehouse
    with building(
        spark, warehouse.staged, create_temporary_folder(spark, "tables"), "tables"
    ) as materialised:
        materialised.find_unusable_keys(
            *(table for table in DETAIL_KEYS if table in names)
        )
        materialised.store(*names)
    return materialised
