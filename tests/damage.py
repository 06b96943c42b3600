"""Helpers that corrupt warehouse tables to verify that the checks detect bad data."""

from __future__ import annotations

from pyspark.sql.functions import expr, lit

from kerbline.warehouse.access import Warehouse


class CorruptedWarehouse(Warehouse):
    """A stored warehouse that applies corrupting transforms to selected tables on read."""

    def __init__(self, warehouse: Warehouse, **transforms) -> None:
        super().__init__(warehouse.staged, warehouse.run)
        self.damage = transforms

    def table(self, name):
        df = super().table(name)
        return self.damage[name](df) if name in self.damage else df


def with_extra_row(**overrides):
    def append_row(df):
        dtypes = dict(df.dtypes)
        literals = {
            name: lit(value).cast(dtypes[name]) for name, value in overrides.items()
        }
        return df.union(df.orderBy(df.columns[0]).limit(1).withColumns(literals))

    return append_row


def with_columns(**expressions: str):
    return lambda df: df.withColumns(
        {name: expr(sql) for name, sql in expressions.items()}
    )
