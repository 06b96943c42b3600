"""Read a staged table as a stream and commit each micro-batch exactly once.

A feed is a staged table to which Parquet files are appended. Each job processes the files that
have arrived since its last run and then stops, so it can be scheduled at any frequency. No job
uses a watermark: crashes are reported months late, and late-arriving rows must not be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.sources.runs import Run, RunStore
from kerbline.sources.schemas import build_staged_schema
from kerbline.sources.staged import open_staged

_STATE_STORE = "spark.sql.streaming.stateStore"
# State is never evicted, so keep it on disk in RocksDB instead of on the executor heap.
LARGE_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table from a staged folder, given directly or resolved from a run store root."""
    staged = open_staged(spark, source)
    if table not in staged:
        raise FileNotFoundError(f"{staged.folder} has no feed {table}.parquet")
    reader = spark.readStream.schema(build_staged_schema(table))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so the path can match either a single file or a folder.
    return reader.parquet(f"{staged.folder}/{{{table}.parquet}}")


def deduplicate_stream_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the first batch containing it. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a key to one task, whereas partial aggregation
    combines them before the shuffle. A key is new exactly when its first and latest batch match.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def write_stream_to_runs(
    df: DataFrame,
    store: RunStore,
    mode: str,
    write_batch: Callable[[Run, DataFrame], object],
) -> StreamingQuery:
    """Start a query that publishes each micro-batch as one run of ``store``.

    Spark replays the last batch after a failure. Writes are idempotent: an already published batch
    is evaluated against the noop sink to update the query's state, but is not written again.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_run = store.latest()
        if latest_run is not None and latest_run.details["batch_id"] >= batch_id:
            batch_df.write.format("noop").mode("append").save()
            return
        with store.new_run(batch_id=batch_id) as run:
            write_batch(run, batch_df)

    writer = df.writeStream.outputMode(mode).foreachBatch(commit_batch)
    with _use_default_settings(df.sparkSession, LARGE_STATE_SETTINGS):
        return start(writer, f"{store.root}/checkpoint")


def start(writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    """Start a query that processes all available data and then stops."""
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def finish(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate; if one fails, stop the others and raise."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a query copies them at startup."""
    unset_keys = settings.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
