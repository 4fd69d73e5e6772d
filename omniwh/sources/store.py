"""Versioned Parquet tables under one warehouse folder.

Parquet has no transactions, so a table is never overwritten in place: each
load writes a folder of its own under ``<root>/<table>/`` and then appends one row
to a small manifest table (``<root>/_manifest``). Readers take the newest version
listed in the manifest, so a load that fails halfway leaves every earlier version,
and every table it did not reach, readable as before.

A version of a partitioned table lists one folder per partition value. A load that
changes a few months writes those alone; the new version takes the other months'
folders from the one before.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST_SCHEMA = "table_name string, version int, path string, committed_at timestamp, parts array<string>"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


class WarehouseStore:
    """One writer's view of a warehouse folder.

    The manifest is read once per store object and kept up to date as this
    object commits, so a load of many tables does not re-read it before every
    table. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest_path = f"{self.root}/_manifest"
        self._versions: dict[str, tuple[int, str, list[str] | None]] | None = None

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest_path)
        except Exception as exc:  # a new warehouse has no manifest yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def versions(self) -> dict[str, tuple[int, str, list[str] | None]]:
        """Newest committed (version, path, parts) of every table; one row per table reaches the driver."""
        if self._versions is None:
            m = self._manifest()
            rows = [] if m is None else m.groupBy("table_name").agg(
                F.max_by(F.struct("version", "path", "parts"), F.col("version")).alias("v")).collect()
            self._versions = {r["table_name"]: (r["v"]["version"], r["v"]["path"], r["v"]["parts"]) for r in rows}
        return self._versions

    def read(self, table: str) -> DataFrame | None:
        v = self.versions().get(table)
        if not v:
            return None
        if not v[2]:
            return self.spark.read.parquet(v[1])
        base = f"{self.root}/{table}"
        return self.spark.read.option("basePath", base).parquet(*[f"{base}/{p}" for p in v[2]]).drop("version")

    def write(self, table: str, df: DataFrame, partition_by: str | None = None, open_files: int = 0) -> str:
        """Write a new version of ``table`` and commit it to the manifest.

        Every attempt has a folder of its own, so one that failed is never in the way.
        A task sorts its rows by partition before it writes them. With ``open_files`` it writes to
        up to that many partitions at once instead, and sorts only rows of any others.
        """
        path = self._new_folder(table, bool(partition_by))
        if partition_by:
            self._commit(table, path, self._save(df, path, partition_by, open_files))
        else:
            df.write.mode("errorifexists").parquet(path)
            self._commit(table, path, None)
        return path

    def replace_parts(self, table: str, df: DataFrame, partition_by: str, values: list, open_files: int = 0) -> None:
        """Commit a version in which ``df`` takes the place of the partitions with ``values``.

        All other partitions stay in the folders that they are in. Without values only the version changes.
        ``open_files`` is that of :meth:`write`.
        """
        path = self._new_folder(table, True)
        names = {f"{partition_by}={v}" for v in values}
        kept = [p for p in self.versions()[table][2] or () if p.split("/")[1] not in names]
        fresh = self._save(df, path, partition_by, open_files) if values else []
        self._commit(table, path if fresh else self.versions()[table][1], sorted(kept + fresh))

    def _new_folder(self, table: str, parts: bool) -> str:
        version = self.versions().get(table, (0,))[0] + 1
        return f"{self.root}/{table}/{'version=' * parts}v{version:05d}-{uuid.uuid4().hex[:12]}"

    def _save(self, df: DataFrame, path: str, partition_by: str, open_files: int) -> list[str]:
        """Write ``df`` and name the partition folders that this made, from the file listing alone."""
        before = self.spark.conf.get(_OPEN_FILES, "0")
        self.spark.conf.set(_OPEN_FILES, str(max(open_files, int(before))))
        try:
            df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
        finally:
            self.spark.conf.set(_OPEN_FILES, before)
        version = path.rpartition("/")[2]
        files = [unquote(f) for f in self.spark.read.schema(df.schema).parquet(path).inputFiles()]
        if not files:  # an empty table still has columns
            self.spark.createDataFrame([], df.schema).write.mode("append").parquet(path)
        return sorted({f"{version}/{f.rsplit('/', 2)[1]}" for f in files})

    def _commit(self, table: str, path: str, parts: list[str] | None) -> None:
        if not parts:
            parts = None
        version = self.versions().get(table, (0,))[0] + 1
        entry = self.spark.createDataFrame(
            [(table, version, path, dt.datetime.now(dt.timezone.utc), parts)], _MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._manifest_path)
        self.versions()[table] = (version, path, parts)
