"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement reads the input tables as views of the same names and is
used by the tests to check the Spark query of the same name.
"""

from __future__ import annotations

_UTC_DATE = "CAST(tweetcreatedts AT TIME ZONE 'UTC' AS DATE)"

DAILY_COUNTS_SQL = f"""
SELECT {_UTC_DATE} AS date, COUNT(*) AS count
FROM tweets WHERE tweetcreatedts IS NOT NULL GROUP BY 1
"""

LANGUAGE_COUNTS_SQL = """
SELECT language, COUNT(*) AS posts,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () AS share
FROM tweets WHERE tweetcreatedts IS NOT NULL GROUP BY language
"""

TOP_USERS_SQL = """
WITH kept AS (SELECT userid FROM tweets WHERE tweetcreatedts IS NOT NULL),
per_user AS (SELECT userid, COUNT(*) AS posts FROM kept WHERE userid IS NOT NULL GROUP BY userid)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY posts DESC, userid) AS INTEGER) AS rank, userid, posts,
       posts::DOUBLE / (SELECT COUNT(*) FROM kept) AS share
FROM per_user ORDER BY posts DESC, userid LIMIT 10
"""

DAILY_DISTINCT_USERS_SQL = f"""
SELECT {_UTC_DATE} AS date, COUNT(DISTINCT userid) AS users, COUNT(*) AS posts
FROM tweets WHERE tweetcreatedts IS NOT NULL GROUP BY 1
"""

NEW_ACCOUNT_SHARE_SQL = f"""
SELECT {_UTC_DATE} AS date, COUNT(*) AS posts,
       COUNT(*) FILTER (WHERE usercreatedts IS NOT NULL
           AND epoch_us(tweetcreatedts) - epoch_us(usercreatedts) >= 0
           AND epoch_us(tweetcreatedts) - epoch_us(usercreatedts) < 2592000000000) AS new_posts,
       new_posts::DOUBLE / posts AS share
FROM tweets WHERE tweetcreatedts IS NOT NULL GROUP BY 1
"""

REPOST_SHARE_DAILY_SQL = f"""
SELECT {_UTC_DATE} AS date, COUNT(*) AS posts,
       COUNT(*) FILTER (WHERE starts_with(text, 'RT @')) AS reposts,
       reposts::DOUBLE / posts AS share
FROM tweets WHERE tweetcreatedts IS NOT NULL GROUP BY 1
"""

EXTRACT_LAG_PROFILE_SQL = f"""
WITH d AS (
  SELECT {_UTC_DATE} AS date, extractedts,
         epoch_us(extractedts) - epoch_us(tweetcreatedts) AS lag
  FROM tweets WHERE tweetcreatedts IS NOT NULL)
SELECT date,
  COUNT(*) FILTER (WHERE extractedts IS NOT NULL AND lag <= 3600000000) AS within_hour,
  COUNT(*) FILTER (WHERE extractedts IS NOT NULL AND lag > 3600000000 AND lag <= 86400000000) AS within_day,
  COUNT(*) FILTER (WHERE extractedts IS NOT NULL AND lag > 86400000000 AND lag <= 604800000000) AS within_week,
  COUNT(*) FILTER (WHERE extractedts IS NOT NULL AND lag > 604800000000) AS later,
  COUNT(*) FILTER (WHERE extractedts IS NULL) AS unknown
FROM d GROUP BY date
"""

TOP_POSTERS_DAILY_SQL = f"""
WITH c AS (
  SELECT {_UTC_DATE} AS date, userid, COUNT(*) AS posts FROM tweets
  WHERE tweetcreatedts IS NOT NULL AND userid IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY date ORDER BY posts DESC, userid) AS rn FROM c)
SELECT date, CAST(rn AS INTEGER) AS rank, userid, posts FROM r WHERE rn <= 3
"""

CONSENSUS_LABELS_SQL = """
WITH valid AS (
  SELECT DISTINCT tweetid, annotator_id, annotated_at, upper(trim(label)) AS label
  FROM sentiment_annotations WHERE upper(trim(label)) IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL')),
latest AS (
  SELECT tweetid, annotator_id, max(annotated_at) AS at FROM valid GROUP BY 1, 2),
votes AS (
  SELECT v.tweetid, v.annotator_id, min(v.label) AS label
  FROM valid v JOIN latest l ON v.tweetid = l.tweetid AND v.annotator_id = l.annotator_id AND v.annotated_at = l.at
  GROUP BY 1, 2 HAVING count(DISTINCT v.label) = 1),
counts AS (
  SELECT tweetid, COUNT(*) AS votes,
         COUNT(*) FILTER (WHERE label = 'NEGATIVE') AS n,
         COUNT(*) FILTER (WHERE label = 'NEUTRAL') AS u,
         COUNT(*) FILTER (WHERE label = 'POSITIVE') AS p
  FROM votes GROUP BY tweetid)
SELECT tweetid, votes,
  CASE WHEN n > u AND n > p THEN 'NEGATIVE'
       WHEN u > n AND u > p THEN 'NEUTRAL'
       WHEN p > n AND p > u THEN 'POSITIVE' END AS consensus
FROM counts
"""

ORACLE_SQL: dict[str, str] = {
    "daily_counts": DAILY_COUNTS_SQL,
    "language_counts": LANGUAGE_COUNTS_SQL,
    "top_users": TOP_USERS_SQL,
    "daily_distinct_users": DAILY_DISTINCT_USERS_SQL,
    "new_account_share": NEW_ACCOUNT_SHARE_SQL,
    "repost_share_daily": REPOST_SHARE_DAILY_SQL,
    "extract_lag_profile": EXTRACT_LAG_PROFILE_SQL,
    "top_posters_daily": TOP_POSTERS_DAILY_SQL,
    "consensus_labels": CONSENSUS_LABELS_SQL,
}
