"""Intermediate tables in the session's shared checkpoint folder.

A written table cuts the lineage and survives lost executors, and unlike an
RDD checkpoint it is computed once and stored compressed.  Tables stay until
``drop``: a returned DataFrame may still read them, so callers drop only what
they have replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from postpulse.session import checkpoint_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables that one run of an operator writes and may remove again."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = f"{checkpoint_dir(spark)}/tables-{uuid.uuid4().hex}"
        self._saved: list[tuple[DataFrame, str]] = []

    def save(self, frame: DataFrame) -> DataFrame:
        """``frame`` as a written table; the shuffle files of its plan go once it stands."""
        path = f"{self._root}/{len(self._saved)}"
        before = self._spark.conf.get(SHUFFLE_CLEANUP, "false")
        self._spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            frame.write.parquet(path)
        finally:
            self._spark.conf.set(SHUFFLE_CLEANUP, before)
        saved = self._spark.read.schema(frame.schema).parquet(path)
        self._saved.append((saved, path))
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Remove a table that this object wrote and nothing reads any more."""
        written = next(path for frame, path in self._saved if frame is saved)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
