"""Writing the enriched dataset and warehouse tables.

Tables live in Spark's catalog as external Parquet tables.  The posts table
is partitioned by date and dealt out by date before it is written, with busy
dates split by size.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_name(dataset: str, table: str) -> str:
    return f"`{dataset}`.`{table}`"


def ensure_database(spark: SparkSession, dataset: str, location: str | None = None) -> None:
    """Create the dataset (a catalog database) if missing, optionally at ``location``."""
    where = f" LOCATION '{location}/{dataset}.db'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dataset}`{where}")


def write_lake(df: DataFrame, path: str, files: int) -> None:
    """Replace a Parquet dataset with ``files`` evenly sized files."""
    df.repartition(files).write.mode("overwrite").parquet(path)


def _spread_by_date(df: DataFrame) -> DataFrame:
    # Adaptive execution splits a busy date over several tasks and joins quiet ones, by size.
    return df.hint("rebalance", F.col("date"))


def replace_table_partitioned(spark: SparkSession, df: DataFrame, name: str, location: str) -> None:
    """Replace the whole table ``name`` with ``df``, partitioned by ``date``.

    Static overwrite: dates missing from ``df`` disappear from the table.
    """
    path = os.path.join(location, name.replace("`", "").replace(".", "/"))
    (
        _spread_by_date(df)
        .write.mode("overwrite")
        .partitionBy("date")
        .option("path", path)
        .saveAsTable(name)
    )


def replace_date_partitions(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Overwrite only the date partitions present in ``df``; other dates are not touched."""
    replace_partitions(spark, df, name, "date")


def replace_partitions(spark: SparkSession, df: DataFrame, name: str, column: str) -> None:
    """Overwrite only the partitions by ``column`` that are present in ``df``.

    Writing the same rows again leaves the table unchanged.
    """
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    (
        df.hint("rebalance", F.col(column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(location)
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def overwrite_table(spark: SparkSession, df: DataFrame, name: str, location: str | None = None) -> None:
    """Replace table ``name`` with ``df``."""
    writer = df.write.mode("overwrite")
    if location:
        writer = writer.option("path", os.path.join(location, name.replace("`", "").replace(".", "/")))
    writer.saveAsTable(name)
