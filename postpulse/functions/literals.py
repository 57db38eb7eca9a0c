"""Small lookup tables embedded in a query plan as literals.

A map of a few thousand entries is passed to Spark as one JSON string and
parsed with ``from_json``; Catalyst folds the call into a single literal at
planning time, so no per-row parsing happens and no driver-side loop builds
thousands of column objects.  Only tables with a checked, small size should
be embedded this way.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_json(value: object, ddl: str) -> Column:
    """A literal column of Spark type ``ddl`` holding ``value`` (JSON-encodable)."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), ddl)


def literal_string_map(mapping: dict[str, str]) -> Column:
    """A literal ``map<string,string>``."""
    return literal_json(mapping, "map<string,string>")

