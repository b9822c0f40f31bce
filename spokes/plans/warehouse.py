"""Layered table storage on Parquet: raw, validated, curated and audit.

Stock Spark Parquet tables have no MERGE or UPDATE, so every change writes a new
snapshot folder and later reads go to the newest completed snapshot. A snapshot is
complete once Spark's ``_SUCCESS`` marker exists, so a retried write never exposes a
half-written table and never overwrites an older snapshot that readers may use.
Writing at layer boundaries also cuts the query lineage, which keeps plans small.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from spokes.session import new_run_dir

RAW = "raw"
VALIDATED = "validated"
CURATED = "curated"
AUDIT = "audit"


def version_of(run: datetime) -> int:
    """A run's snapshot version: its time in microseconds (UTC unless zoned), the same whenever it is repeated."""
    instant = run if run.tzinfo else run.replace(tzinfo=timezone.utc)
    return (instant - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


class Warehouse:
    """Tables under one root folder: ``<root>/<layer>/<table>/...``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """A new, empty warehouse in the cluster's shared folder."""
        return cls(spark, new_run_dir(spark, purpose))

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _hadoop_fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._hadoop_fs(path)
        return fs.exists(p)

    def is_folder(self, path: str) -> bool:
        fs, p = self._hadoop_fs(path)
        return fs.exists(p) and fs.getFileStatus(p).isDirectory()

    def _snapshots(self, layer: str, table: str) -> list[str]:
        base = self.path(layer, table)
        fs, p = self._hadoop_fs(base)
        if not fs.exists(p):
            return []
        names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
        return [f"{base}/{n}" for n in names if n.startswith("v=") and self.exists(f"{base}/{n}/_SUCCESS")]

    def latest_snapshot(self, layer: str, table: str) -> str | None:
        snaps = self._snapshots(layer, table)
        return snaps[-1] if snaps else None

    def replace(self, df: DataFrame, layer: str, table: str, version: str | int | None = None) -> DataFrame:
        """Write ``df`` as a new snapshot of the table and return the snapshot as read back.

        ``version`` orders snapshots; a retry with the same version rewrites only its own
        folder. Without one, a sortable unique version is chosen.
        """
        if version is None:
            version = f"{self._next_number(layer, table):08d}-{uuid.uuid4().hex[:6]}"
        elif isinstance(version, int):
            version = f"{version:08d}"
        target = f"{self.path(layer, table)}/v={version}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    def _next_number(self, layer: str, table: str) -> int:
        snaps = self._snapshots(layer, table)
        if not snaps:
            return 1
        last = snaps[-1].rsplit("v=", 1)[1].split("-")[0]
        return int(last) + 1 if last.isdigit() else len(snaps) + 1

    def read(self, layer: str, table: str) -> DataFrame | None:
        """The newest complete snapshot, or None when the table has none."""
        snap = self.latest_snapshot(layer, table)
        return self.spark.read.parquet(snap) if snap else None

    def read_before(self, layer: str, table: str, version: int) -> DataFrame | None:
        """The newest complete snapshot older than ``version``: the state a rerun of that version starts from."""
        bound = f"v={version:08d}"
        older = [p for p in self._snapshots(layer, table) if p.rsplit("/", 1)[1] < bound]
        return self.spark.read.parquet(older[-1]) if older else None

    def append(self, df: DataFrame, layer: str, table: str, part: str | None = None) -> DataFrame:
        """Append rows as one named part folder and return them as read back; rewriting the same part replaces only it."""
        target = f"{self.path(layer, table)}/part={part or uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def read_appended(self, layer: str, table: str) -> DataFrame | None:
        base = self.path(layer, table)
        if not self.exists(base):
            return None
        return self.spark.read.option("basePath", base).parquet(base).drop("part")
