"""An append-only change log written by ``foreachBatch``, read back as a current table.

Each micro-batch writes its rows to a fresh attempt folder and then appends
(batch_id, path) to a commit log. A replayed batch writes another attempt of
identical rows; readers use one committed attempt per batch id, so a replay
never doubles rows. Folders that never reached the commit log are ignored.

Every so often the log is compacted: the current table up to some batch is
written once as a snapshot, sorted by key, and readers then take that
snapshot plus only the batches after it. A lookup of a few keys against the
snapshot skips most row groups by their min/max statistics, and the history a
batch reads stays bounded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "batch_id long, path string, committed_at timestamp, kind string"
DELTA, SNAPSHOT = "delta", "snapshot"


class ChangeLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = f"{self.root}/_commits"

    def _commit(self, batch_id: int, path: str, kind: str) -> None:
        # built by Spark itself: a row from Python would start a Python worker for every batch
        self.spark.range(0, 1, 1, 1).select(
            F.lit(batch_id).cast("long").alias("batch_id"), F.lit(path).alias("path"),
            F.current_timestamp().alias("committed_at"), F.lit(kind).alias("kind")) \
            .write.mode("append").parquet(self._commits)

    def append(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/batch={batch_id:010d}/attempt={uuid.uuid4().hex}"
        df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists") \
            .parquet(path)
        self._commit(batch_id, path, DELTA)

    def _commit_rows(self):
        try:
            return self.spark.read.schema(_COMMITS).parquet(self._commits)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def committed_paths(self, before_batch: int | None = None) -> list[str]:
        """The newest snapshot (if any) and one path per later committed batch.

        ``before_batch`` limits the log to earlier batches, so a replayed batch
        sees exactly what its first attempt saw. The list is bounded by the
        batches since the last compaction.
        """
        commits = self._commit_rows()
        if commits is None:
            return []
        if before_batch is not None:
            commits = commits.where(F.col("batch_id") < before_batch)
        snap = commits.where(F.col("kind") == SNAPSHOT).agg(
            F.max_by(F.struct("batch_id", "path"), "batch_id").alias("s")).first()["s"]
        deltas = commits.where(F.col("kind") == DELTA)
        paths = []
        if snap is not None:
            paths.append(snap["path"])
            deltas = deltas.where(F.col("batch_id") > snap["batch_id"])
        rows = deltas.groupBy("batch_id").agg(F.min_by("path", "committed_at").alias("p")) \
            .orderBy("batch_id").collect()
        return paths + [r["p"] for r in rows]

    def batches_since_snapshot(self) -> int:
        return max(0, len(self.committed_paths()) - 1)

    def rows(self, schema, before_batch: int | None = None) -> DataFrame:
        """Every committed row (snapshot rows included) with its ``_batch`` id."""
        paths = self.committed_paths(before_batch)
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn(
                "_batch", F.lit(None).cast("long"))
        return self.spark.read.parquet(*paths)

    def current(self, schema, keys: list[str], before_batch: int | None = None,
                columns: list[str] | None = None) -> DataFrame:
        """The latest row per key across all committed batches, with all or only some ``columns``."""
        rows = self.rows(schema, before_batch)
        cols = columns or [c for c in rows.columns if c not in keys and c != "_batch"]
        g = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_r"))
        return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])

    def _snapshot(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/snapshot={batch_id:010d}/attempt={uuid.uuid4().hex}"
        df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists") \
            .parquet(path)
        self._commit(batch_id, path, SNAPSHOT)

    def compact_latest(self, schema, keys: list[str], batch_id: int) -> None:
        """Snapshot the latest row per key through ``batch_id``, range-sorted by key."""
        current = self.current(schema, keys, batch_id + 1)
        self._snapshot(current.repartitionByRange(*keys).sortWithinPartitions(*keys), batch_id)
