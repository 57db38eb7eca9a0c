"""Keyed current-state tables maintained by merging batches.

A table is a folder of versions.  A merge reads the newest finished version,
keeps the latest row per key of it and the batch, and writes the result as the
next version.  A version counts once Spark's success marker stands in it, so a
merge stopped at any moment leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.extracts import merge_latest

MARKER = "_SUCCESS"


class CurrentTable:
    """The current-posts table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._root = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: list[str] = []

    def _newest(self) -> str | None:
        """Name of the newest finished version; null for a table without any."""
        markers = self._files.globStatus(self._spark._jvm.org.apache.hadoop.fs.Path(self._root, f"version-*/{MARKER}"))
        return max((m.getPath().getParent().getName() for m in markers or []), default=None)

    def read(self) -> DataFrame | None:
        newest = self._newest()
        return self._spark.read.parquet(f"{self._path}/{newest}") if newest else None

    def merge(self, batch: DataFrame) -> None:
        """Merge ``batch`` into the table; merging it again changes nothing.

        Of the versions that this object wrote, the newest two stay: readers may
        still use the one before.
        """
        newest = self._newest()
        number = int(newest.split("-")[1]) + 1 if newest else 0
        name = f"version-{number:012d}-{uuid.uuid4().hex[:8]}"
        merge_latest(self.read(), batch).write.parquet(f"{self._path}/{name}")
        self._written.append(name)
        if len(self._written) > 2:
            self._files.delete(self._spark._jvm.org.apache.hadoop.fs.Path(self._root, self._written.pop(0)), True)
