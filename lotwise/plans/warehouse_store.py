"""The warehouse as a folder of Parquet tables, written in batches.

Tables: ``dimensions`` (dimension, id, label), ``locations`` (location id,
city and hub distances), ``vehicles``, ``listings``, ``listing_status``,
``listing_facts``, ``rejected_rows``, ``audit_log``, ``weather`` and
``weather_labels``. All writes of a load belong to one batch. Readers see a
batch only when the whole load has finished, so a load that breaks off
leaves nothing behind that a second attempt would repeat.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.session import small_methods

STAMPS = ["created_at", "batch_id"]


class WarehouseStore:
    """Parquet tables below ``root``, made of the batches that have finished.

    A table lies in ``<table>/base=<batch>/batch_id=<batch>``: ``replace``
    starts a new base, ``append`` adds a batch to the latest one. Every row
    carries its creation time and batch. A file in ``_finished`` marks a
    complete batch. Only one process may write to a warehouse at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path_type = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_type(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._open: int | None = None
        self._finished_hooks: list = []
        self._tables = self._discover()

    def _children(self, path: str) -> list[str]:
        folder = self._path_type(path)
        return [f.getPath().getName() for f in self._fs.listStatus(folder)] if self._fs.exists(folder) else []

    def _discover(self) -> dict[str, dict[int, list[int]]]:
        """Finished batches by table and base."""
        self._finished = {int(name) for name in self._children(f"{self.root}/_finished")}
        found: dict[str, dict[int, list[int]]] = {}
        for table in self._children(self.root):
            for base in self._children(f"{self.root}/{table}") if not table.startswith("_") else []:
                number = int(base.removeprefix("base="))
                batches = [int(b.removeprefix("batch_id=")) for b in self._children(f"{self.root}/{table}/{base}")
                           if b.startswith("batch_id=")]
                kept = sorted(b for b in batches if b in self._finished)
                if number in self._finished and kept:
                    found.setdefault(table, {})[number] = kept
        return found

    @contextmanager
    def batch(self) -> Iterator[int]:
        """Group writes: readers see all of them once the block ends, or none if it fails."""
        if self._open is not None:
            yield self._open
            return
        batch = self._open = max(time.time_ns() // 1000, max(self._finished, default=0) + 1)
        try:
            yield batch
            self._fs.mkdirs(self._path_type(f"{self.root}/_finished"))
            self._fs.create(self._path_type(f"{self.root}/_finished/{batch}"), False).close()
            self._finished.add(batch)
        finally:
            self._open = None
            if batch not in self._finished:
                self._forget(batch)
        for hook in self._finished_hooks:
            hook()

    def _forget(self, batch: int) -> None:
        for name, bases in list(self._tables.items()):
            kept = {base: [b for b in batches if b != batch] for base, batches in bases.items() if base != batch}
            if kept:
                self._tables[name] = kept
            else:
                del self._tables[name]

    def on_finished(self, hook) -> None:
        """Call ``hook`` after every finished batch."""
        self._finished_hooks.append(hook)

    def exists(self, name: str) -> bool:
        return name in self._tables

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str, part: str = "") -> dict[int, str]:
        """The folder of every batch that the table now consists of, or of the ``part`` of it in each that has one."""
        if name not in self._tables:
            return {}
        base = max(self._tables[name])
        found = {b: f"{self.root}/{name}/base={base}/batch_id={b}" for b in self._tables[name][base]}
        return {b: f"{path}/{part}" for b, path in found.items() if self._fs.exists(self._path_type(f"{path}/{part}"))} if part else found

    def read(self, name: str, stamps: bool = False) -> DataFrame | None:
        """The table, or None if there is none; with ``stamps`` also creation time and batch of each row."""
        if name not in self._tables:
            return None
        base = f"{self.root}/{name}/base={max(self._tables[name])}"
        rows = self.spark.read.option("basePath", base).parquet(*self.folders(name).values())
        return rows if stamps else rows.drop(*STAMPS)

    def added(self, name: str) -> DataFrame:
        """The rows that the open batch has written to a table."""
        return self.read(name, stamps=True).where(F.col("batch_id") == self._open).drop(*STAMPS)

    def _write(self, name: str, base: int, df: DataFrame, by: list[str]) -> None:
        stamped = df if "created_at" in df.columns else df.withColumn("created_at", F.current_timestamp())
        with small_methods(self.spark):
            stamped.write.mode("overwrite").partitionBy(*by).parquet(f"{self.root}/{name}/base={base}/batch_id={self._open}")
        batches = self._tables.setdefault(name, {}).setdefault(base, [])
        if self._open not in batches:
            batches.append(self._open)

    def replace(self, name: str, df: DataFrame, key: list[str] | None = None) -> DataFrame:
        """Give a table new content. Rows whose ``key`` was there before keep their creation time."""
        with self.batch() as batch:
            if key and self.exists(name):
                before = self.read(name, stamps=True).select(*key, F.col("created_at").alias("_since"))
                df = (df.join(before, key, "left").withColumn("created_at", F.coalesce("_since", F.current_timestamp()))
                      .select(*df.columns, "created_at"))
            self._write(name, batch, df, [])
        return self.read(name)

    def append(self, name: str, df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
        """Add rows to a table, creating it when absent. A batch may append to a table once."""
        with self.batch() as batch:
            base = max(self._tables[name]) if self.exists(name) else batch
            if batch in self._tables.get(name, {}).get(base, []):
                raise ValueError(f"this batch has already written to {name}")
            self._write(name, base, df, list(by))
        return self.read(name)

    def register(self, prefix: str = "") -> list[str]:
        """Register every current table as a temporary SQL view; returns the view names."""
        names = []
        for name in self.tables():
            self.read(name).createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names


def read_view(spark: SparkSession, name: str, predicate: str | None = None) -> DataFrame:
    """Read a registered table or view, optionally filtered by a SQL predicate."""
    df = spark.table(name)
    return df.where(predicate) if predicate else df


__all__ = ["WarehouseStore", "read_view"]
