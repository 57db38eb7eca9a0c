"""Date helpers for post timestamps.

Timestamps are instants; dates and hours are taken in UTC by arithmetic on
the epoch microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600 * 1_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def post_date(created: Column) -> Column:
    """UTC calendar date of a creation time; null stays null, 1970 dates are kept."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(created), MICROS_PER_DAY).cast("int"))


def utc_hour(created: Column) -> Column:
    """Creation time truncated to the whole UTC hour."""
    micros = F.unix_micros(created)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def _floor_div(value: Column, unit: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return ((value - F.pmod(value, F.lit(unit))) / F.lit(unit)).cast("long")
