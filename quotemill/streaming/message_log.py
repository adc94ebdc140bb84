"""Message deduplication across micro-batches, with no limit on how late a duplicate can arrive.

Spark's streaming deduplication would keep every ID in executor state indefinitely and shuffle all
duplicates of a message to one task. Here duplicates are dropped map-side and IDs are stored in
range-partitioned Parquet files. Each batch reads only the files whose range contains one of its IDs.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat_ws, lit

from quotemill.distributed.joins import join_lookup
from quotemill.session import create_small_dataframe
from quotemill.sources.tables import read_parquet
from quotemill.storage import exports, folders

_IDS_SCHEMA = "feed_id long"
_ID_RANGES_SCHEMA = "file string, lowest long, highest long"


@dataclass(frozen=True)
class MessageLog:
    """An append-only table with one row per `feed_id`, partitioned by batch.

    IDs are also indexed under `_ids` in sorted runs, each compacted to cover a power-of-two number of batches:
    after 13 batches, three runs cover 8, 4 and 1 batches. Runs superseded by compaction are never read again.
    """

    spark: SparkSession
    path: str
    schema: str
    ids_per_file: int = 4_000_000

    def read(self) -> DataFrame:
        """Return all rows in the log."""
        if not folders.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], self.schema)
        return read_parquet(self.spark, self.path, self.schema).drop("batch")

    def append_new(
        self,
        deliveries: DataFrame,
        batch_id: int,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append and return messages not yet in the log, applying the optional `transform` before writing.

        Assumes all deliveries of a message are identical. Replaying a batch returns the rows it originally wrote.
        """
        batch_dir = self._batch_folder(batch_id)
        if not folders.exists(self.spark, batch_dir):
            messages = deliveries.distinct()
            if files := self.files_to_search(deliveries, batch_id):
                incoming_ids = deliveries.select("feed_id").distinct()
                existing_ids = join_lookup(
                    self.spark.read.schema(_IDS_SCHEMA).parquet(*files),
                    incoming_ids,
                    ["feed_id"],
                    "left_semi",
                )
                messages = messages.join(existing_ids, "feed_id", "left_anti")
            exports.write_parquet(
                transform(messages) if transform else messages, batch_dir
            )
        return read_parquet(self.spark, batch_dir, self.schema)

    def files_to_search(self, deliveries: DataFrame, batch_id: int) -> list[str]:
        """Return the index files from earlier batches whose min/max range contains an incoming ID."""
        range_paths = [
            folders.join(run_dir, "ranges") for run_dir in self._runs(0, batch_id)
        ]
        ranges = (
            self.spark.read.schema(_ID_RANGES_SCHEMA).parquet(*range_paths).collect()
            if range_paths
            else []
        )
        if not ranges:
            return []
        files, min_ids, max_ids = map(np.array, zip(*ranges, strict=True))
        lower_bounds = np.sort(min_ids)
        upper_bounds = np.sort(max_ids)

        def bucketize(ids: np.ndarray) -> np.ndarray:
            # The bucket index is monotonic in the ID. Two IDs share a bucket only if they fall in the same ranges.
            return np.searchsorted(lower_bounds, ids, side="right") + np.searchsorted(
                upper_bounds, ids
            )

        @arrow_udf("long")
        def bucketize_udf(ids: pa.Array) -> pa.Array:
            return pa.array(bucketize(ids.to_numpy()))

        buckets = np.sort(
            deliveries.select(bucketize_udf("feed_id")).distinct().toArrow()[0]
        )
        is_candidate = np.searchsorted(buckets, bucketize(min_ids)) < np.searchsorted(
            buckets, bucketize(max_ids), side="right"
        )
        return [folders.join(self.path, file) for file in files[is_candidate].tolist()]

    def _batch_folder(self, batch_id: int) -> str:
        return folders.join(self.path, f"batch={batch_id}")

    def _runs(self, start: int, end: int) -> list[str]:
        """Return the directories of the sorted runs covering batches `[start, end)`, writing any missing runs."""
        if end <= start:
            return []
        run_start = end & (end - 1)
        relative_path = folders.join("_ids", f"run-{end}")
        run_dir = folders.join(self.path, relative_path)
        if not folders.exists(self.spark, run_dir):
            paths_to_compact = (
                folders.join(previous_run, "ids")
                for previous_run in self._runs(run_start, end - 1)
            )
            self._write_run(
                self.spark.read.schema(_IDS_SCHEMA).parquet(
                    self._batch_folder(end - 1), *paths_to_compact
                ),
                relative_path,
            )
        return [*self._runs(start, run_start), run_dir]

    def _write_run(self, ids: DataFrame, relative_path: str) -> None:
        partitioned_ids = ids.repartitionByRange(
            ids.count() // self.ids_per_file + 1, "feed_id"
        )
        with folders.publishing(
            self.spark, folders.join(self.path, relative_path)
        ) as staging_dir:
            written_ids = exports.write_parquet(
                partitioned_ids.sortWithinPartitions("feed_id"),
                folders.join(staging_dir, "ids"),
            )
            file_col = concat_ws(
                "/", lit(relative_path), lit("ids"), "_metadata.file_name"
            ).alias("file")
            ranges = written_ids.groupBy(file_col).agg(
                F.min("feed_id").alias("lowest"), F.max("feed_id").alias("highest")
            )
            ranges.coalesce(1).write.parquet(folders.join(staging_dir, "ranges"))
