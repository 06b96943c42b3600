"""Atomic publishing of tables.

Each job run writes to its own folder, and a single log entry commits all of its tables at once.
Nothing is overwritten, so failures need no cleanup and readers of the previous run keep a
consistent snapshot::

    <root>/log/000007.running.json
    <root>/log/000007.succeeded.json      (or .failed.json)
    <root>/runs/000007/<layer>/<table>.parquet
"""

from __future__ import annotations

import json
import logging
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from kerbline.operators.summaries import create_literal_df
from kerbline.sources.files import PARQUET_WRITE_OPTIONS, Folder, resolve_output_folder

RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"
# The ``purpose`` value for runs that publish a full warehouse.
WAREHOUSE = "warehouse"
_RESET = "reset"
_LOG_ENTRY_PATTERN = re.compile(
    rf"(\d+)\.({RUNNING}|{SUCCEEDED}|{FAILED}|{_RESET})\.json"
)
_LOG_SCHEMA = (
    "struct<run_id int, status string, started_at timestamp, finished_at timestamp,"
    " error_message string>"
)
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

logger = logging.getLogger(__name__)


class RunNotFoundError(LookupError):
    """Raised when no run in the log matches the request."""


@dataclass
class RunRecord:
    """Run metadata stored in the log. Timestamps are ISO 8601 strings."""

    run_id: int
    status: str
    started_at: str
    finished_at: str | None = None
    error_message: str | None = None
    details: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)


class Run:
    """Reads and writes the tables of a single run."""

    def __init__(self, spark: SparkSession, root: str, record: RunRecord) -> None:
        self.spark = spark
        self.record = record
        self.run_id = record.run_id
        self.details = record.details
        self.root = root
        self.folder = f"{root}/{_get_run_path(record.run_id)}"
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.record.tables

    def write(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        file_name: str | None = None,
    ) -> DataFrame:
        """Write a table and read it back. ``file_name`` defaults to the table name."""
        path = f"{layer}/{file_name or name}.{file_format}"
        writer = df.write.format(file_format).options(
            **_get_format_options(file_format)
        )
        writer.partitionBy(*partition_by).save(f"{self.folder}/{path}")
        metadata = {
            "path": path,
            "format": file_format,
            "schema": df.schema.jsonValue(),
        }
        self.record.tables[name] = metadata
        self._opened.pop(name, None)
        return self.read(name)

    def inherit(self, previous_run: Run, but: Sequence[str] = ()) -> None:
        """Shallow-clone tables from a previous run under the same root, except those in ``but``."""
        for name, metadata in previous_run.record.tables.items():
            if name not in but:
                self.record.tables[name] = {"run_id": previous_run.run_id, **metadata}

    def patch(self, name: str, df: DataFrame, keys_table: str) -> DataFrame:
        """Replace the rows of an inherited table whose keys are listed in ``keys_table``.

        Only the new rows are written and returned. They are merged with the inherited rows on read.
        """
        patch_df = self.write("patches", f"{name}_patch", df)
        self.record.tables[name]["replaced_keys"] = keys_table
        self._opened.pop(name, None)
        return patch_df

    def write_audit(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to an audit table with a ``run_id`` column, and return them without it."""
        audit_df = df.select(lit(self.run_id).alias("run_id"), "*")
        return self.write("audit", name, audit_df).drop("run_id")

    def path(self, name: str) -> str:
        """Return the storage path of one of this run's tables."""
        path = self.relative_path(name)
        source_run_id = self.record.tables[name].get("run_id", self.run_id)
        return f"{self.root}/{_get_run_path(source_run_id)}/{path}"

    def relative_path(self, name: str) -> str:
        """Return a table's path relative to the folder of the run that wrote it."""
        if name not in self:
            raise RunNotFoundError(
                f"run {self.run_id} did not write the table {name!r}"
            )
        return self.record.tables[name]["path"]

    def read(self, name: str) -> DataFrame:
        """Read a stored table. It is immutable, so its files are listed only once."""
        if name not in self._opened:
            path = self.path(name)
            df = self.reader(name).load(path)
            if keys_table := self.record.tables[name].get("replaced_keys"):
                keys_df = self.read(keys_table)
                unchanged_df = df.join(keys_df, keys_df.columns, "left_anti").select(
                    df.columns
                )
                df = unchanged_df.union(self.read(f"{name}_patch").select(df.columns))
            self._opened[name] = df
        return self._opened[name]

    def reader(self, name: str) -> DataFrameReader:
        """Return a reader configured with the table's stored format and schema."""
        metadata = self.record.tables[name]
        reader = self.spark.read.format(metadata["format"]).options(
            **_get_format_options(metadata["format"])
        )
        return reader.schema(StructType.fromJson(metadata["schema"]))


class RunStore:
    """Manages the runs and commit log under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path

    def exists(self) -> bool:
        """Return whether any run has been started in this store."""
        return self._folder.has("log") and self._folder.has("runs")

    def holds_warehouse(self) -> bool:
        """Return whether the latest successful run published a full warehouse."""
        latest_run = self.latest()
        return latest_run is not None and latest_run.details.get("purpose") == WAREHOUSE

    @contextmanager
    def new_run(self, **details: Any) -> Iterator[Run]:
        """Start a run that is committed if the block completes or marked failed if it raises."""
        record = RunRecord(self._claim_id(), RUNNING, _utc_now_iso(), details=details)
        self._append(record)
        try:
            yield Run(self.spark, self.root, record)
            record.status = SUCCEEDED
        except BaseException as error:
            record.status, record.error_message = (
                FAILED,
                f"{type(error).__name__}: {error}",
            )
            raise
        finally:
            record.finished_at = _utc_now_iso()
            self._append(record)

    def reset(self) -> None:
        """Write a reset marker that hides all existing runs without deleting their files."""
        if last_run := next(self.newest_first(), None):
            self._folder.write_text(
                _get_log_entry_path(last_run.run_id, _RESET),
                json.dumps({"at": _utc_now_iso()}),
            )

    def folder_of(self, run_id: int) -> str:
        return f"{self.root}/{_get_run_path(run_id)}"

    def newest_first(self) -> Iterator[Run]:
        """Lazily yield the runs since the latest reset, newest first, regardless of status."""
        for run_id in range(self._highest_id(), 0, -1):
            if self._folder.has(_get_log_entry_path(run_id, _RESET)):
                return
            if run := self._find(run_id):
                yield run

    def published_ids(self) -> list[int]:
        """Return the IDs of successful runs, oldest first."""
        return [
            run_id for run_id, status in self._statuses().items() if status == SUCCEEDED
        ]

    def latest(self) -> Run | None:
        """Return the latest successful run, or None if no run has succeeded."""
        return next(
            (run for run in self.newest_first() if run.record.status == SUCCEEDED), None
        )

    def open(self, run_id: int | None = None) -> Run:
        """Open the given run regardless of status, or the latest successful run by default."""
        if run_id is None:
            if (latest_run := self.latest()) is None:
                raise RunNotFoundError(f"{self.root} has no successful run")
            return latest_run
        if (run := self._find(run_id)) is None:
            raise RunNotFoundError(f"{self.root} has no run {run_id}")
        return run

    def history(self, name: str) -> DataFrame:
        """Read ``name`` as an append-only table, combining the rows from all successful runs."""
        published_ids = self.published_ids()
        runs = (self._open(run_id, SUCCEEDED) for run_id in reversed(published_ids))
        if (last_run := next((run for run in runs if name in run), None)) is None:
            raise RunNotFoundError(
                f"no successful run in {self.root} wrote the table {name!r}"
            )
        df = last_run.reader(name).load(
            f"{self.root}/runs/*/{last_run.relative_path(name)}"
        )
        source_run_id = expr("int(split_part(_metadata.file_path, '/', -4))")
        unpublished_ids = sorted(
            set(range(published_ids[0], last_run.run_id)) - set(published_ids)
        )
        in_range = source_run_id.between(published_ids[0], last_run.run_id)
        return df.filter(in_range & ~source_run_id.isin(unpublished_ids))

    def log(self) -> DataFrame:
        """Return the log with one row per run. A run whose process was killed stays ``running``."""
        runs = [
            self._open(run_id, status) for run_id, status in self._statuses().items()
        ]
        return describe_runs(self.spark, runs)

    def _statuses(self) -> dict[int, str]:
        """Return the last logged status of each run since the latest reset, oldest first."""
        matches = map(_LOG_ENTRY_PATTERN.fullmatch, self._folder.names_in("log"))
        entries = [(int(match[1]), match[2]) for match in matches if match]
        last_reset_id = max(
            (run_id for run_id, status in entries if status == _RESET), default=0
        )
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[0], entry[1] != RUNNING)
        )
        return {
            run_id: status
            for run_id, status in sorted_entries
            if run_id > last_reset_id
        }

    def _find(self, run_id: int) -> Run | None:
        for status in (SUCCEEDED, FAILED, RUNNING):
            if self._folder.has(_get_log_entry_path(run_id, status)):
                return self._open(run_id, status)
        return None

    def _highest_id(self) -> int:
        """Find the highest ID. IDs are contiguous, so exponential search avoids listing the log."""

        def is_unused(run_id: int) -> bool:
            paths = (_get_log_entry_path(run_id, RUNNING), _get_run_path(run_id))
            return not any(map(self._folder.has, paths))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )

    def _open(self, run_id: int, status: str) -> Run:
        log_entry = json.loads(
            self._folder.read_text(_get_log_entry_path(run_id, status))
        )
        return Run(self.spark, self.root, RunRecord(**log_entry))

    def _claim_id(self) -> int:
        run_id = self._highest_id() + 1
        while not self._folder.claim(_get_run_path(run_id)):
            run_id += 1
        return run_id

    def _append(self, record: RunRecord) -> None:
        entry_path = _get_log_entry_path(record.run_id, record.status)
        self._folder.write_text(entry_path, json.dumps(asdict(record)))
        logger.info("run %d in %s: %s", record.run_id, self.root, record.status)


def publish_run(
    spark: SparkSession, output_dir: str | None, purpose: str, **details: Any
) -> AbstractContextManager[Run]:
    """Start a run in ``output_dir``, or in a new subfolder of the shared folder if it is None.

    Readers see only the latest run, so a warehouse may only be superseded by another warehouse.
    """
    store = RunStore(spark, resolve_output_folder(spark, output_dir, purpose))
    if purpose != WAREHOUSE and store.holds_warehouse():
        raise ValueError(
            f"publishing {purpose} would hide the warehouse in {store.root}"
        )
    return store.new_run(purpose=purpose, **details)


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table from the latest successful run in ``output_dir``."""
    return RunStore(spark, output_dir).open().read(name)


def describe_runs(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Return the status, timestamps, duration and error message of each run."""
    records = [asdict(replace(run.record, details={}, tables={})) for run in runs]
    duration_sql = "(unix_millis(finished_at) - unix_millis(started_at)) / 1000 AS duration_seconds"
    return create_literal_df(spark, records, _LOG_SCHEMA).selectExpr("*", duration_sql)


def _get_run_path(run_id: int) -> str:
    return f"runs/{run_id:06d}"


def _get_log_entry_path(run_id: int, status: str) -> str:
    return f"log/{run_id:06d}.{status}.json"


def _get_format_options(file_format: str) -> dict[str, str]:
    return {"json": _JSON_OPTIONS, "parquet": PARQUET_WRITE_OPTIONS}.get(
        file_format, {}
    )


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()
