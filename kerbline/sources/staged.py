"""Read the staged tables, which hold the ten source files as string columns."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbline.session import map_concurrently
from kerbline.settings import DEFAULT_RUN_DATE
from kerbline.sources.files import Folder
from kerbline.sources.runs import Run, RunStore
from kerbline.sources.schemas import (
    STAGED_COLUMNS,
    require_columns,
    build_staged_schema,
)


class StagedTables:
    """A folder with one ``<table>.parquet`` per source file, as of a run date.

    Tables are loaded lazily. ``tables`` overrides individual tables with DataFrames, for input
    that comes from a catalog or needs preprocessing. ``unusable_keys`` holds the missing and
    duplicate keys of each detail table for which they have been computed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_date: date = DEFAULT_RUN_DATE,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.run_date = run_date
        self.unusable_keys: dict[str, DataFrame] = {}
        self._supplied = dict(tables or {})
        self._opened = dict(self._supplied)

    @classmethod
    def of_run(cls, run: Run) -> StagedTables:
        """Return the staged tables that a run wrote or was built from."""
        if "staged_folder" not in run.details:
            raise ValueError(
                f"{run.folder} is neither a staged snapshot nor a warehouse"
            )
        run_date = date.fromisoformat(run.details["run_date"])
        return cls(run.spark, run.details["staged_folder"], run_date)

    def origin(self) -> dict[str, str]:
        """Return the lineage a run stores in its details so ``of_run`` can locate these tables."""
        folder = Folder(self.spark, self.folder).absolute()
        return {"staged_folder": folder, "run_date": self.run_date.isoformat()}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            reader = self.spark.read.schema(build_staged_schema(table))
            self._opened[table] = reader.parquet(self._path(table))
        return self._opened[table]

    def __contains__(self, table: str) -> bool:
        return table in self._supplied or Folder(self.spark, self.folder).has(
            f"{table}.parquet"
        )

    def as_of(self, run_date: date) -> StagedTables:
        """Return a copy with a different run date."""
        return StagedTables(self.spark, self.folder, run_date, self._supplied)

    def with_tables(self, tables: Mapping[str, DataFrame]) -> StagedTables:
        """Return a copy with the given tables overridden."""
        return StagedTables(
            self.spark, self.folder, self.run_date, {**self._supplied, **tables}
        )

    def check_schemas(self) -> None:
        """Raise on schema drift; a missing column would otherwise be read as all nulls."""

        def check_schema(table: str) -> None:
            if table in self._supplied:
                df = self._supplied[table]
            else:
                df = self.spark.read.parquet(self._path(table))
            require_columns(table, df.columns, build_staged_schema(table).names)

        map_concurrently(self.spark, check_schema, STAGED_COLUMNS)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


StagedSource = str | StagedTables


def open_staged(
    spark: SparkSession, source: StagedSource, run_date: date | None = None
) -> StagedTables:
    """Open a staged folder, or the staged tables of a published snapshot or warehouse."""
    if isinstance(source, StagedTables):
        staged = source
    elif (store := RunStore(spark, source)).exists():
        staged = StagedTables.of_run(store.open())
    else:
        staged = StagedTables(spark, source)
    return staged if run_date is None else staged.as_of(run_date)
