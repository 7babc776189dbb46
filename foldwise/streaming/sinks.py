"""Exactly-once Parquet sinks for `foreachBatch`.

After a failure, Spark replays a micro-batch with the same ID and rows. Each batch is written once
to its own directory, so retries are idempotent and readers never see a partial batch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwise.operators.ordered import last_row_per_key
from foldwise.sources import folders
from foldwise.sources.tables import read_parquet_folders

_BATCH_PREFIX = "batch-"


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with a DDL `schema`, stored as one directory per batch."""

    folder: str
    schema: str

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it has already been committed."""
        name = f"{_BATCH_PREFIX}{batch_id:012}"
        if not folders.write_once(
            batch_df.sparkSession, self.folder, name, batch_df.write.parquet
        ):
            # Force evaluation: a stateful query commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    def batch_ids(self, spark: SparkSession) -> Iterator[int]:
        """Yield the IDs of committed batches, newest first."""
        for name in reversed(
            folders.list_names(spark, self.folder, f"{_BATCH_PREFIX}*")
        ):
            if folders.is_finished(spark, folders.join_path(self.folder, name)):
                yield int(name.removeprefix(_BATCH_PREFIX))

    def read(
        self, spark: SparkSession, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        ids = self.batch_ids(spark) if batch_ids is None else batch_ids
        paths = [
            folders.join_path(self.folder, f"{_BATCH_PREFIX}{batch_id:012}")
            for batch_id in ids
        ]
        return read_parquet_folders(spark, paths, self.schema)

    def read_latest(self, spark: SparkSession) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        return self.read(spark, list(islice(self.batch_ids(spark), 1)))


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the last row per key, ordered by `order` and then batch ID.

    Each batch writes only its changed rows, so its cost is independent of the table size. Reads
    merge the latest snapshot with later changes, which are compacted into a new snapshot every
    `compact_every` batches. Older directories are no longer read and are left to a retention policy.
    """

    folder: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str] = ()
    compact_every: int = 32

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changed rows."""
        spark = batch_df.sparkSession
        self._changes.append(
            batch_df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )
        if (batch_id + 1) % self.compact_every == 0:
            self._snapshots.append(self._merged(spark), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current row for each key."""
        return self._merged(spark).drop("batch_id")

    @property
    def _changes(self) -> BatchTable:
        return BatchTable(
            folders.join_path(self.folder, "changes"), f"{self.schema}, batch_id long"
        )

    @property
    def _snapshots(self) -> BatchTable:
        return BatchTable(
            folders.join_path(self.folder, "snapshots"), f"{self.schema}, batch_id long"
        )

    def _merged(self, spark: SparkSession) -> DataFrame:
        snapshot_id = next(self._snapshots.batch_ids(spark), -1)
        change_ids = list(
            takewhile(
                lambda batch_id: batch_id > snapshot_id, self._changes.batch_ids(spark)
            )
        )
        df = self._changes.read(spark, change_ids)
        if snapshot_id >= 0:
            df = df.union(self._snapshots.read(spark, [snapshot_id]))
        return last_row_per_key(df, self.keys, [*self.order, "batch_id"])
