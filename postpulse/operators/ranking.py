"""Top-k selection: global and per group, with deterministic tie-breaks.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as a
``TakeOrderedAndProject``: each task keeps only its k best rows, so nothing
but k rows per task reaches the final merge.  Per-group top-k filters a
``row_number`` window at ``<= k``; Spark pushes that limit below the shuffle
(``WindowGroupLimit``), so each task sends at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Up to ``k`` rows per group by ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
