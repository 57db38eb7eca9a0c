"""Spark queries against their DuckDB reference SQL over the same tables."""

import math
import os

import duckdb
import pytest

from postpulse.plans import queries as q
from postpulse.plans.oracles import ORACLE_SQL

QUERIES = {
    "daily_counts": q.daily_counts,
    "language_counts": q.language_counts,
    "top_users": q.top_users,
    "daily_distinct_users": q.daily_distinct_users,
    "new_account_share": q.new_account_share,
    "repost_share_daily": q.repost_share_daily,
    "extract_lag_profile": q.extract_lag_profile,
    "top_posters_daily": q.top_posters_daily,
    "consensus_labels": q.consensus_labels,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_query_matches_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("tweets", "sentiment_annotations"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(ORACLE_SQL[name]).fetchall()
    df = QUERIES[name](spark, folder)
    got = df.collect()
    assert _rows(got) == _rows(want)
