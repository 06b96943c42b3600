"""Filters and groupings on dimension attributes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from kerbline.warehouse import star
from kerbline.warehouse.access import Warehouse
from kerbline.warehouse.star import Dimension

# Year axis for the strategy targets. It is not linked to any fact table and extends past the data.
TARGET_YEAR = "target_year"
ATTRIBUTES = frozenset(
    {TARGET_YEAR, *(name for d in star.DIMENSIONS for name in d.attributes)}
)


@dataclass(frozen=True)
class Between:
    """An inclusive range filter."""

    low: object
    high: object


@dataclass(frozen=True)
class Selection:
    """Grouping attributes and filters. Each filter is a value, list of values or ``Between``."""

    by: tuple[str, ...] = ()
    filters: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := self.attributes - ATTRIBUTES:
            raise ValueError(
                f"unknown attributes {sorted(unknown)}; choose from {sorted(ATTRIBUTES)}"
            )

    @property
    def attributes(self) -> set[str]:
        return {*self.by, *self.filters}

    def touched(self, dimensions: Iterable[Dimension]) -> list[Dimension]:
        """Return the ``dimensions`` referenced by a filter or grouping."""
        return [d for d in dimensions if self.attributes.intersection(d.attributes)]

    def grouped_in(self, *dimensions: Dimension) -> list[str]:
        """Return the grouping attributes that belong to ``dimensions``."""
        return [
            name for name in self.by if any(name in d.attributes for d in dimensions)
        ]

    def without(self, *attributes: str) -> Selection:
        """Return a copy without the filters and groupings on ``attributes``."""
        by = tuple(name for name in self.by if name not in attributes)
        return Selection(
            by, {k: v for k, v in self.filters.items() if k not in attributes}
        )

    def within(self, *dimensions: Dimension) -> Selection:
        """Return a copy with only the filters and groupings on ``dimensions``."""
        return self.without(*ATTRIBUTES.difference(*(d.attributes for d in dimensions)))

    def also_by(self, attribute: str) -> Selection:
        """Return a copy that also groups by ``attribute``."""
        return Selection(tuple(dict.fromkeys((*self.by, attribute))), self.filters)

    def keep(self, df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Apply the filters on ``attributes`` to ``df``."""
        for name in attributes:
            if name in self.filters:
                df = df.filter(_filter_condition(col(name), self.filters[name]))
        return df


def _filter_condition(column: Column, filter_value: object) -> Column:
    if isinstance(filter_value, Between):
        return column.between(filter_value.low, filter_value.high)
    values = (
        list(filter_value)
        if isinstance(filter_value, (list, tuple, set, frozenset))
        else [filter_value]
    )
    condition = column.isin(values)
    return (condition | column.isNull()) if None in values else condition


def filter_dimension(
    warehouse: Warehouse, dimension: Dimension, selection: Selection
) -> DataFrame:
    """Return the dimension rows that match the selection's filters."""
    return selection.keep(warehouse.table(dimension.table), dimension.attributes)
