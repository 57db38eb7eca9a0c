"""Late posts: captured more than a day behind the newest creation time already seen.

For a row captured at ``e``, the watermark is the greatest creation time
among rows captured strictly before ``e``, minus 24 hours; a row is late if
it was created before its watermark.  The result depends only on the data.

The running maximum over capture time is computed in two levels so that no
single task sees all rows: rows are first reduced to one maximum per capture
instant (a partial aggregation), instants are grouped into minute buckets,
the maximum before each bucket comes from a small per-bucket table (one row
per minute of the capture span), and the maximum before each instant within
its bucket comes from a window over that bucket's instants only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 24 * 3_600 * 1_000_000
BUCKET_MICROS = 60 * 1_000_000


def late_rows(raw: DataFrame, lateness_micros: int = DAY_MICROS, seen: DataFrame | None = None) -> DataFrame:
    """The late rows of ``raw`` with their watermark; rows of ``seen`` count for the watermark only."""
    rows = raw.where(F.col("tweetcreatedts").isNotNull() & F.col("extractedts").isNotNull())
    times = rows.select("tweetcreatedts", "extractedts")
    per_instant = (times if seen is None else times.union(seen.select(times.columns))).groupBy("extractedts").agg(F.max("tweetcreatedts").alias("_m")).withColumn(
        "_bucket", F.floor(F.unix_micros("extractedts") / F.lit(BUCKET_MICROS))
    )
    per_bucket = per_instant.groupBy("_bucket").agg(F.max("_m").alias("_bm"))
    before_bucket = per_bucket.select(
        "_bucket",
        F.max("_bm").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    within = per_instant.select(
        "extractedts",
        "_bucket",
        F.max("_m").over(
            Window.partitionBy("_bucket").orderBy("extractedts").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_inside"),
    )
    marks = within.join(before_bucket, "_bucket").select(
        "extractedts",
        F.timestamp_micros(
            F.greatest(F.unix_micros("_prior"), F.unix_micros("_inside")) - F.lit(lateness_micros)
        ).alias("watermark"),
    )
    return (
        rows.join(marks, "extractedts")
        .where(F.col("watermark").isNotNull() & (F.col("tweetcreatedts") < F.col("watermark")))
        .select("tweetid", "tweetcreatedts", "extractedts", "watermark")
    )
