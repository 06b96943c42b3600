"""Aggregate the fact tables for multiple selections at once.

The three fact tables share some dimensions but are not directly joined. Two bridges propagate a
selection between them: a vehicle type filters crashes to those involving that type, and
crash-level dimensions, such as weather, filter people and vehicles. A dimension that is not
related to a fact, either directly or through a bridge, has no effect on that fact's metrics.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, grouping_id, lit

from kerbline.dashboard.selection import Selection, filter_dimension
from kerbline.functions.tallies import rollup_aggregates, metric_aggregates
from kerbline.operators.keys import join_many_to_one
from kerbline.session import map_concurrently
from kerbline.sources.files import materialise
from kerbline.warehouse import star
from kerbline.warehouse.access import Warehouse
from kerbline.warehouse.locations import with_area_labels
from kerbline.warehouse.star import Dimension, Fact

Request = tuple[Fact, Selection]

FACT_METRICS = {
    star.CRASH: (
        "crashes",
        "fatal_crashes",
        "serious_injury_crashes",
        "ksi_crashes",
        "persons_killed",
    ),
    star.PERSON: ("people", "people_killed", "people_ksi"),
    star.VEHICLE: ("vehicles_involved", "vehicles_in_ksi_crash"),
}

_AREA_ATTRIBUTES = frozenset({"lga_name", "current_lga_name", "dtp_region"})


class FactTotals:
    """Aggregates for the given requests, using one scan per fact and distinct bridge selection."""

    def __init__(self, warehouse: Warehouse, requests: Iterable[Request]) -> None:
        self.warehouse = warehouse
        selections_by_scan = defaultdict(list)
        for fact, selection in requests:
            selections_by_scan[_get_scan_key(fact, selection)].append(
                _restrict_to_reachable_dimensions(fact, selection)
            )
        cubes = map_concurrently(
            warehouse.spark,
            lambda scan_key: _Cube(
                warehouse, scan_key[0], selections_by_scan[scan_key]
            ),
            selections_by_scan,
        )
        self._cubes = dict(zip(selections_by_scan, cubes))

    def of(self, fact: Fact, selection: Selection) -> DataFrame:
        """Return the fact's metrics, filtered and grouped by the attributes that apply to it."""
        return self._cubes[_get_scan_key(fact, selection)].rolled_up(
            _restrict_to_reachable_dimensions(fact, selection)
        )


class _Cube:
    """A fact's metrics, pre-aggregated as grouping sets at the finest grains the selections need.

    Filters shared by all selections are pushed down to the scan; other filtered attributes are
    added to the grain. The location dimension is large and has skewed keys, so it is joined only
    after aggregation, and the join is skipped for area attributes available on the fact itself.
    """

    def __init__(
        self, warehouse: Warehouse, fact: Fact, selections: Sequence[Selection]
    ) -> None:
        self._warehouse = warehouse
        self._tallies = FACT_METRICS[fact]
        combined_selection = Selection(
            tuple(set().union(*(selection.attributes for selection in selections)))
        )
        direct_dimensions = combined_selection.touched(
            d for d in fact.dimensions if d != star.LOCATION
        )
        df = warehouse.fact(fact, direct_dimensions)
        self._joined_late = set(star.LOCATION.attributes)
        if "lga_name" in df.columns:
            df = with_area_labels(df)
            self._joined_late = self._joined_late - _AREA_ATTRIBUTES
        self._shared = {
            name: filter_value
            for name, filter_value in selections[0]
            .without(*self._joined_late)
            .filters.items()
            if all(
                (name, filter_value) in selection.filters.items()
                for selection in selections
            )
        }
        grains = {self._grain(selection) for selection in selections}
        self._grains = sorted(
            sorted(g) for g in grains if not any(g < other for other in grains)
        )
        self._columns = sorted(set().union(*grains))

        scan_selection = Selection(
            tuple(n for n in self._columns if n != star.LOCATION.key), self._shared
        )
        df = _join_filtered_dimensions(
            warehouse,
            scan_selection.keep(df, sorted(_AREA_ATTRIBUTES)),
            direct_dimensions,
            scan_selection,
        )
        aggregates, (bridged_fact, bridged_dimensions) = metric_aggregates(
            *self._tallies
        ), _get_bridge_target(fact)
        if bridged_fact == star.CRASH and scan_selection.touched(bridged_dimensions):
            # Pre-aggregate people or vehicles per crash to reduce the input to the bridge join.
            direct_keys = [
                name
                for name in self._columns
                if name not in scan_selection.grouped_in(*bridged_dimensions)
            ]
            df = df.groupBy("crash_id", *direct_keys).agg(*aggregates)
            aggregates = rollup_aggregates(*self._tallies)
        self._rows = self._tallied(
            _join_across_bridge(warehouse, fact, df, scan_selection), aggregates
        )
        if len(selections) > 1:
            self._rows = materialise(
                self._rows.sortWithinPartitions("grain"), "fact-totals"
            )

    def rolled_up(self, selection: Selection) -> DataFrame:
        grain = min(
            (g for g in self._grains if self._grain(selection) <= set(g)),
            key=_grain_cost,
        )
        grouping_id_bits = "".join(
            "0" if name in grain else "1" for name in self._columns
        )
        df = self._rows.filter(col("grain") == int(grouping_id_bits or "0", 2))
        df = selection.keep(df.select(*grain, *self._tallies), grain)
        if self._joined_late & selection.attributes:
            df = _join_filtered_dimensions(
                self._warehouse, df, [star.LOCATION], selection
            )
        return df.groupBy(*selection.by).agg(*rollup_aggregates(*self._tallies))

    def _grain(self, selection: Selection) -> frozenset[str]:
        required_attributes = {
            *selection.by,
            *(selection.filters.keys() - self._shared.keys()),
        }
        return frozenset(
            star.LOCATION.key if n in self._joined_late else n
            for n in required_attributes
        )

    def _tallied(self, df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
        if len(self._grains) == 1:
            return (
                df.groupBy(self._columns).agg(*aggregates).withColumn("grain", lit(0))
            )
        grouped = df.groupingSets(self._grains, *self._columns)
        return grouped.agg(*aggregates, grouping_id().alias("grain"))


def _grain_cost(grain: Sequence[str]) -> tuple[bool, int]:
    return star.LOCATION.key in grain, len(grain)


def _get_bridge_target(fact: Fact) -> tuple[Fact, list[Dimension]]:
    """Return the fact that ``fact`` bridges to and the dimensions reachable only through it."""
    bridged_fact = star.VEHICLE if fact == star.CRASH else star.CRASH
    return bridged_fact, [
        d for d in bridged_fact.dimensions if d not in fact.dimensions
    ]


def _restrict_to_reachable_dimensions(fact: Fact, selection: Selection) -> Selection:
    return selection.within(*fact.dimensions, *_get_bridge_target(fact)[1])


def _get_scan_key(fact: Fact, selection: Selection) -> tuple[Fact, str]:
    """Return a key identifying the requests that can share a scan.

    A crash is counted once per vehicle group, so metrics are not additive across a bridge.
    """
    return fact, repr(selection.within(*_get_bridge_target(fact)[1]))


def _join_across_bridge(
    warehouse: Warehouse, fact: Fact, df: DataFrame, selection: Selection
) -> DataFrame:
    bridged_fact, bridged_dimensions = _get_bridge_target(fact)
    if not (used_dimensions := selection.touched(bridged_dimensions)):
        return df
    bridged_df = _join_filtered_dimensions(
        warehouse,
        warehouse.fact(bridged_fact, used_dimensions),
        used_dimensions,
        selection,
    )
    crashes = bridged_df.select("crash_id", *selection.grouped_in(*used_dimensions))
    return join_many_to_one(
        df, crashes if bridged_fact == star.CRASH else crashes.distinct(), ["crash_id"]
    )


def _join_filtered_dimensions(
    warehouse: Warehouse,
    df: DataFrame,
    dimensions: Sequence[Dimension],
    selection: Selection,
) -> DataFrame:
    """Join each filtered dimension, keeping matching rows and adding its grouping attributes."""
    for dimension in dimensions:
        # Include year in the date join keys to enable partition pruning on the fact table.
        join_keys = (
            [dimension.key, "year"] if dimension == star.DATE else [dimension.key]
        )
        added_columns = [
            name for name in selection.grouped_in(dimension) if name not in join_keys
        ]
        dimension_df = filter_dimension(warehouse, dimension, selection).select(
            *join_keys, *added_columns
        )
        if dimension == star.LOCATION:
            df = join_many_to_one(df.drop(*added_columns), dimension_df, join_keys)
        else:
            df = df.drop(*added_columns).join(dimension_df, join_keys)
    return df
