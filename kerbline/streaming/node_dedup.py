"""Remove exact duplicates from the node stream as rows arrive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from kerbline.operators.summaries import create_empty_like
from kerbline.sources.files import resolve_output_folder
from kerbline.sources.runs import RunStore
from kerbline.sources.schemas import STAGED_COLUMNS
from kerbline.streaming import feeds

DISTINCT_TABLE = "accident_node"
PROGRESS_POLL_SECONDS = 5

logger = logging.getLogger(__name__)


def stream_node_dedup(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new node rows, dropping even late-arriving duplicates, and return the full table."""
    store = RunStore(spark, resolve_output_folder(spark, output_dir, "node-dedup"))
    stream_df = feeds.read_feed(spark, source, "accident_node", files_per_batch)
    deduped_df = feeds.deduplicate_stream_keys(
        stream_df, STAGED_COLUMNS["accident_node"]
    )
    observed_df = deduped_df.observe("appended", expr("count(*) AS row_count"))
    query = feeds.write_stream_to_runs(
        observed_df,
        store,
        "update",
        lambda run, df: run.write("tables", DISTINCT_TABLE, df),
    )
    try:
        _log_dropped_duplicates(query)
    finally:
        query.stop()
    return (
        store.history(DISTINCT_TABLE)
        if store.latest()
        else create_empty_like(deduped_df)
    )


def _log_dropped_duplicates(query: StreamingQuery) -> None:
    """Poll the query until it terminates, logging the number of duplicates dropped per batch."""
    last_logged_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(PROGRESS_POLL_SECONDS)
        for progress in query.recentProgress:
            if (
                progress.batchId > last_logged_batch_id
                and "appended" in progress.observedMetrics
            ):
                duplicates = (
                    progress.numInputRows
                    - progress.observedMetrics["appended"].row_count
                )
                logger.info(
                    "batch %d: dropped %d repeated node rows",
                    progress.batchId,
                    duplicates,
                )
                last_logged_batch_id = progress.batchId
