"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs."""

from contrail.plans.feedback_sql import AIRLINE_RATINGS_SQL, CREATED_UTC
from contrail.plans.text_sql import TOPIC_TERMS

STREAM_TWEET_INGEST_SQL = f"""
SELECT tweet_id, airline, airline_sentiment, text, {CREATED_UTC} AS created_utc
FROM tweets WHERE text IS NOT NULL AND {CREATED_UTC} IS NOT NULL
"""

STREAM_HOURLY_SENTIMENT_SQL = f"""
SELECT airline, time_bucket(INTERVAL 1 HOUR, {CREATED_UTC}) AS window_start, count(*) AS n,
       count(*) FILTER (WHERE trim(airline_sentiment) = 'negative') AS negatives,
       count(*) FILTER (WHERE trim(airline_sentiment) = 'positive') AS positives,
       count(*) FILTER (WHERE trim(airline_sentiment) = 'negative') / count(*) AS negative_share
FROM tweets WHERE text IS NOT NULL AND {CREATED_UTC} IS NOT NULL GROUP BY 1, 2
"""

STREAM_ORDER_VOLUME_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, placed_at) AS window_start, count(DISTINCT order_id) AS orders,
       count(DISTINCT shopper_id) AS shoppers FROM purchases GROUP BY 1
"""

STREAM_ORDER_LINES_DEDUP_SQL = "SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM order_lines"

STREAM_AIRLINE_RATINGS_SQL = AIRLINE_RATINGS_SQL

STREAM_TERM_COUNTS_SQL = f"""
SELECT airline, term, count(*) AS term_count FROM (
  SELECT airline, unnest({TOPIC_TERMS}) AS term FROM tweets WHERE text IS NOT NULL AND airline IS NOT NULL)
GROUP BY airline, term
"""


STREAM_DROPPED_LATE_POSTS_SQL = f"""
WITH p AS (SELECT tweet_id, airline, collected_at, {CREATED_UTC} AS created_utc FROM tweet_arrivals
           WHERE {CREATED_UTC} IS NOT NULL),
r AS (SELECT collected_at, max(max(created_utc)) OVER (ORDER BY collected_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM p GROUP BY collected_at)
SELECT tweet_id, airline, created_utc FROM p JOIN r USING (collected_at) WHERE created_utc < newest - INTERVAL 2 HOUR
"""


STREAM_ORDER_FACTS_SQL = """
SELECT DISTINCT l.order_id, l.add_to_cart_order, h.shopper_id, h.placed_at, l.product_id, l.reordered, p.product_name, p.aisle, p.department
FROM order_lines l JOIN (SELECT DISTINCT order_id, shopper_id, placed_at FROM purchases) h USING (order_id)
LEFT JOIN products p ON l.product_id = p.product_id
"""

STREAM_COMPLAINT_EPISODES_SQL = f"""
WITH c AS (SELECT name, airline, tweet_id, negativereason AS reason, {CREATED_UTC} AS made FROM tweets
           WHERE airline IS NOT NULL AND trim(airline_sentiment, ' ') = 'negative' AND {CREATED_UTC} IS NOT NULL),
g AS (SELECT *, coalesce(made - lag(made) OVER (PARTITION BY name, airline ORDER BY made) >= INTERVAL 24 HOUR, true) AS opens FROM c),
e AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY name, airline ORDER BY made) AS episode FROM g)
SELECT name, airline, min(made) AS started_at, max(made) AS ended_at, count(DISTINCT tweet_id) AS posts,
       coalesce(list_sort(list(DISTINCT reason) FILTER (WHERE reason IS NOT NULL)), []) AS reasons
FROM e GROUP BY name, airline, episode
"""
