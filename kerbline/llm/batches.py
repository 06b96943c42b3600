"""Run vectorised Python over Arrow batches on the executors."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.llm.arrays import slice_by_weight
from kerbline.sources.files import Folder, create_temporary_folder

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]

# Process text in batches of this size so that the working arrays fit in the CPU cache.
MAX_BATCH_BYTES = 250_000

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "kerbline-modules.zip"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those added later."""
    with _ship_lock:
        if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                name = module.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(name, module.read_bytes())
        folder = Folder(spark, create_temporary_folder(spark, "modules"))
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.absolute()}/{_ARCHIVE_NAME}")


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to array or list."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def split_text_batches(
    batches: Batches, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each has at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        for chunk in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[chunk]


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so no group is split, yielding (batch, group offsets)."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        key_changed = np.any(
            [np.diff(combined[key].to_numpy()) != 0 for key in keys], axis=0
        )
        group_starts = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        if len(group_starts) > 1:
            yield combined[: group_starts[-1]], group_starts
        pending = [combined[group_starts[-1] :]]
    for combined in pending:
        yield combined, np.array([0, len(combined)])


def to_list_array(offsets: np.ndarray, values: object) -> pa.ListArray:
    """Build a list column from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row offsets and flat values of a list column."""
    offsets = column.offsets.to_numpy()
    return offsets - offsets[0], column.flatten().to_numpy()
