"""Replacing whole partitions of a table in steps that survive a stop.

The new rows of the touched partitions are first written to a journal folder,
then put in place of the old ones.  A job stopped at any moment and started
again with the same journal goes on from the last finished step: it never
computes new rows from a table that is half replaced, and once the journal is
applied it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.warehouse import replace_partitions


class PartitionRewrite:
    """New contents for some partitions of ``table``, which is partitioned by ``column``."""

    def __init__(self, spark: SparkSession, table: str, column: str, journal: str):
        self._spark, self._table, self._column, self._journal = spark, table, column, journal

    def _path(self, name: str):
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._journal}/{name}")
        return path, path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def holds(self, name: str) -> bool:
        """Whether the journal has a file or folder of this name."""
        path, files = self._path(name)
        return files.exists(path)

    @property
    def prepared(self) -> bool:
        return self.holds("touched/_SUCCESS")

    @property
    def applied(self) -> bool:
        return self.holds("applied")

    def prepare(self, rows: DataFrame, touched: DataFrame) -> None:
        """Write all ``rows`` that the partitions named in ``touched`` shall hold; a prepared journal stays as it is."""
        if not self.prepared:
            self._spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(f"{self._journal}/shape")
            rows.write.mode("overwrite").partitionBy(self._column).parquet(f"{self._journal}/rows")
            # Written last: its success marker says that the journal is whole.
            touched.select(F.col(self._column).cast("string").alias("value")).distinct().write.mode("overwrite").parquet(f"{self._journal}/touched")

    def apply(self) -> list[str]:
        """Replace the touched partitions, emptying those without rows; their names."""
        if self.applied:
            return []
        touched = {r.value for r in self._spark.read.parquet(f"{self._journal}/touched").collect()}
        if touched:
            shape = self._spark.read.parquet(f"{self._journal}/shape")
            types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in shape.schema)
            rows = self._spark.read.schema(types).parquet(f"{self._journal}/rows")
            filled = {str(r[0]) for r in rows.select(self._column).distinct().collect()}
            if filled:
                replace_partitions(self._spark, rows, self._table, self._column)
            columns = ", ".join(f"`{c}`" for c in shape.columns if c != self._column)
            for value in sorted(touched - filled):
                self._spark.sql(
                    f"INSERT OVERWRITE TABLE {self._table} PARTITION (`{self._column}` = '{value}') SELECT {columns} FROM {{empty}}", empty=shape)
        path, files = self._path("applied")
        files.create(path, True).close()
        return sorted(touched)
