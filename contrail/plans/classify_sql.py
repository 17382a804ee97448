"""Reference SQL (DuckDB dialect) for the deterministic steps around the classifiers."""

LABEL_INDEX_SQL = """
SELECT airline_sentiment, n, CAST(row_number() OVER (ORDER BY n DESC, airline_sentiment) - 1 AS INTEGER) AS label
FROM (SELECT airline_sentiment, count(*) AS n FROM tweets
      WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL GROUP BY 1)
"""

# Post ids on the training side: the first 32 bits of md5('split:' || id) as a fraction below 0.8.
TRAIN_TEST_SPLIT_SQL = """
SELECT tweet_id, CASE WHEN CAST(('0x' || substr(md5('split:' || CAST(tweet_id AS VARCHAR)), 1, 8)) AS BIGINT)
                           / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT tweet_id FROM tweets WHERE text IS NOT NULL)
"""
