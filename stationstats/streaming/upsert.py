"""A keyed table kept current by a stream: a log of upserts, latest row wins.

Each micro-batch writes the rows it changed, with their new full values, to its
own folder ``changes/batch=<id>``. Writing a batch replaces that folder, so a
batch replayed after a failure leaves the same content: the sink is idempotent
and the stream is exactly-once end to end.

The current table is, for every key, the row of the highest batch. So that
reading it does not grow with the age of the stream, every ``compact_every``
batches the current table is also written whole to ``snapshots/batch=<id>``;
a read takes the newest snapshot and only the change folders after it, by
name, so older folders are neither listed nor read. Both steps are one
aggregation with partial aggregation before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.sources.storage import is_finished, list_folder_names, path_exists

BATCH_COLUMN = "batch"


class UpsertLog:
    """Latest-wins keyed table stored as one folder per micro-batch, with snapshots."""

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 32):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = int(compact_every)

    @property
    def changes(self) -> str:
        return f"{self.path}/changes"

    @property
    def snapshots(self) -> str:
        return f"{self.path}/snapshots"

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Store the rows one micro-batch changed; a replay overwrites the same folders."""
        batch_id = int(batch_id)
        changed.write.mode("overwrite").parquet(f"{self.changes}/{BATCH_COLUMN}={batch_id}")
        if self.compact_every > 0 and batch_id > 0 and batch_id % self.compact_every == 0:
            snapshot = self._latest(changed.sparkSession, upto=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{self.snapshots}/{BATCH_COLUMN}={batch_id}")

    def _batch_ids(self, spark: SparkSession, folder: str) -> list[int]:
        ids = []
        for name in list_folder_names(spark, folder):
            prefix, _, number = name.partition("=")
            if prefix == BATCH_COLUMN and number.isdigit():
                ids.append(int(number))
        return sorted(ids)

    def _latest(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        snapshots = [i for i in self._batch_ids(spark, self.snapshots) if upto is None or i < upto]
        finished = (i for i in reversed(snapshots) if is_finished(spark, f"{self.snapshots}/{BATCH_COLUMN}={i}"))
        snapshot_id = next(finished, None)
        # Only the change folders after the snapshot are read (their names are
        # listed, not their files), so a read does not grow with the batches
        # behind the snapshot.
        wanted = [
            i
            for i in self._batch_ids(spark, self.changes)
            if (snapshot_id is None or i > snapshot_id)
            and (upto is None or i <= upto)
            and is_finished(spark, f"{self.changes}/{BATCH_COLUMN}={i}")
        ]
        parts = []
        if snapshot_id is not None:
            base = spark.read.parquet(f"{self.snapshots}/{BATCH_COLUMN}={snapshot_id}")
            parts.append(base.withColumn(BATCH_COLUMN, F.lit(snapshot_id).cast("long")))
        if wanted:
            paths = [f"{self.changes}/{BATCH_COLUMN}={i}" for i in wanted]
            changes = spark.read.option("basePath", self.changes).parquet(*paths)
            parts.append(changes.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long")))
        if not parts:
            raise FileNotFoundError(f"[PATH_NOT_FOUND] no batch has been written to {self.path}")
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [c for c in rows.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
        return latest.select(*self.keys, *(F.col("_row")[c].alias(c) for c in values))

    def current(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The latest row of every key."""
        if not path_exists(spark, self.changes):
            if schema is None:
                raise FileNotFoundError(f"[PATH_NOT_FOUND] no batch has been written to {self.path}")
            return spark.createDataFrame([], schema)
        return self._latest(spark)
