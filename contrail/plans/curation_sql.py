"""Reference SQL (DuckDB dialect) for the curated post views."""

from contrail.sources.tables import TWEET_COLUMNS

_OTHERS = sorted(c for c in TWEET_COLUMNS if c != "tweet_id")
_COLS = ", ".join(TWEET_COLUMNS)

_CHANGED = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END" for c in _OTHERS
)

DUPLICATE_POST_REPORT_SQL = f"""
WITH v AS (SELECT tweet_id, count(*) AS versions FROM (SELECT DISTINCT {_COLS} FROM tweets) GROUP BY tweet_id)
SELECT t.tweet_id, count(*) AS copies, any_value(v.versions) AS versions,
       list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed,
       max(retweet_count) - min(retweet_count) AS retweet_gain
FROM tweets t JOIN v ON t.tweet_id = v.tweet_id
GROUP BY t.tweet_id HAVING count(*) >= 2
"""

_ORDER = ", ".join(
    [f"{c} DESC NULLS LAST" for c in ("retweet_count", "airline_sentiment_confidence")]
    + [f"{c} DESC NULLS LAST" for c in TWEET_COLUMNS if c not in ("retweet_count", "airline_sentiment_confidence")]
)

TWEETS_LATEST_UPSERT_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY {_ORDER}) AS r FROM tweets)
WHERE r = 1
"""
