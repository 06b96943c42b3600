"""A stored table with one current row per key, optimized for small incremental upserts."""

from __future__ import annotations

import json
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, pmod, xxhash64

from kerbline.operators.keys import deduplicate_keep_first
from kerbline.sources.runs import Run, RunStore


class _BucketSegment(NamedTuple):
    """Metadata for the rows that one run wrote to one bucket."""

    run_id: int
    bucket: int
    rows: float


class KeyedTable:
    """A hash-bucketed merge-on-read table with a base and up to ``max_changes`` deltas per bucket.

    An upsert writes the changed rows as deltas and compacts only the affected buckets that would
    exceed the delta limit. The bucket count doubles when the average size exceeds ``bucket_rows``;
    both halves of a split bucket read its files until their next compaction. The cost of a lookup
    or upsert therefore depends on its keys, not on the table's size or age.

    Changes become visible when the run that wrote them succeeds. Supports one writer at a time.
    """

    def __init__(
        self,
        store: RunStore,
        name: str,
        key: str,
        max_changes: int = 8,
        bucket_rows: int = 2_000_000,
    ) -> None:
        self.store = store
        self.name = name
        self.key = key
        self.max_changes = max_changes
        self.bucket_rows = bucket_rows

    def current(self) -> DataFrame | None:
        """Return the latest committed snapshot, or None before the first upsert."""
        buckets = self._buckets()
        return self._read(buckets, range(len(buckets))) if buckets else None

    def matching(self, keys_df: DataFrame) -> DataFrame | None:
        """Return the current rows for the keys in ``keys_df``, scanning only their buckets."""
        if not (buckets := self._buckets()):
            return None
        distinct_keys_df = keys_df.select(self.key).distinct()
        df = self._read(buckets, self._rows_per_bucket(distinct_keys_df, len(buckets)))
        return df.join(distinct_keys_df, self.key, "left_semi")

    def upsert(self, run: Run, df: DataFrame) -> None:
        """Insert or replace rows as part of ``run``. Keys must be unique and non-null."""
        df, buckets = run.write("work", "changes", df), self._buckets() or [[]]
        upsert_counts = self._rows_per_bucket(df, len(buckets))
        total_rows = sum(upsert_counts.values()) + sum(
            s.rows for segs in buckets for s in segs
        )
        if total_rows > self.bucket_rows * len(buckets):
            while total_rows > self.bucket_rows * len(buckets):
                buckets = 2 * [
                    [s._replace(rows=s.rows / 2) for s in segs] for segs in buckets
                ]
            upsert_counts = self._rows_per_bucket(df, len(buckets))

        to_compact = {
            bucket
            for bucket in upsert_counts
            if len(buckets[bucket]) > self.max_changes
        }
        if to_compact:
            df = df.unionByName(
                self._read(buckets, to_compact).join(df, self.key, "left_anti")
            )
        metadata_columns = {
            "_version": lit(run.run_id),
            "_bucket": self._bucket(len(buckets)),
        }
        rebalanced_df = df.withColumns(metadata_columns).hint("rebalance", "_bucket")
        written_df = run.write("tables", self.name, rebalanced_df, ["_bucket"])
        counts = (
            self._rows_per_bucket(written_df, len(buckets))
            if to_compact
            else upsert_counts
        )
        for bucket, count in counts.items():
            retained_segments = [] if bucket in to_compact else buckets[bucket]
            buckets[bucket] = [
                *retained_segments,
                _BucketSegment(run.run_id, bucket, count),
            ]
        run.details[self.name] = buckets

    def _buckets(self) -> list[list[_BucketSegment]]:
        """Return each bucket's segments: the base followed by its deltas, oldest first."""
        latest_run = self.store.latest()
        bucket_metadata = latest_run.details[self.name] if latest_run else []
        return [
            [_BucketSegment(*segment) for segment in segments]
            for segments in bucket_metadata
        ]

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(num_buckets))

    def _rows_per_bucket(self, df: DataFrame, num_buckets: int) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(num_buckets)).count().collect())

    def _read(
        self, buckets: list[list[_BucketSegment]], bucket_ids: Collection[int]
    ) -> DataFrame:
        latest_run = self.store.open()
        base_ids = [
            segments[0].run_id if segments and bucket in bucket_ids else None
            for bucket, segments in enumerate(buckets)
        ]
        # A segment written before a split also contains other buckets' rows, which may be stale.
        base_id = from_json(lit(json.dumps(base_ids)), "array<int>")[
            self._bucket(len(buckets))
        ]

        def scan_segments(segment_slice: slice) -> DataFrame:
            paths = {
                f"{self.store.folder_of(segment.run_id)}/{latest_run.relative_path(self.name)}"
                f"/_bucket={segment.bucket}"
                for bucket in bucket_ids
                for segment in buckets[bucket][segment_slice]
            }
            return latest_run.reader(self.name).load(sorted(paths)).drop("_bucket")

        base = (
            scan_segments(slice(1)).filter(col("_version") == base_id).drop("_version")
        )
        if all(len(buckets[bucket]) < 2 for bucket in bucket_ids):
            return base
        deltas = scan_segments(slice(1, None)).filter(col("_version") > base_id)
        deltas_with_age = deltas.selectExpr("* EXCEPT (_version)", "-_version AS _age")
        latest = deduplicate_keep_first(deltas_with_age, self.key, "_age")
        return (
            base.join(deltas, self.key, "left_anti")
            .unionByName(latest)
            .select(base.columns)
        )
