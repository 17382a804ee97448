"""Reference SQL (DuckDB dialect) stating what the post analyses return.

Each constant runs over views named like the tables and returns the same
rows as the Spark analysis of the same name; the tests compare the two.
"""

# Score of a sentiment label: the three classes, else the label read as a number.
SCORE = (
    "CASE trim(airline_sentiment) WHEN 'positive' THEN 5.0 WHEN 'neutral' THEN 2.5 "
    "WHEN 'negative' THEN 1.0 ELSE TRY_CAST(trim(airline_sentiment) AS DOUBLE) END"
)

# UTC instant of tweet_created ('yyyy-MM-dd HH:mm:ss +hhmm').
CREATED_UTC = "TRY_CAST(try_strptime(tweet_created, '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMPTZ)"
CREATED_DAY = f"CAST(timezone('UTC', {CREATED_UTC}) AS DATE)"

TWEETS_WITH_TEXT_SQL = "SELECT tweet_id, airline, airline_sentiment, text FROM tweets WHERE text IS NOT NULL"

SENTIMENT_SCORES_SQL = f"SELECT tweet_id, airline, {SCORE} AS score FROM tweets WHERE text IS NOT NULL"

AIRLINE_RATINGS_SQL = f"""
SELECT airline, avg(score) AS rating, count(score) AS n_scored, count(*) AS n_rows
FROM (SELECT airline, {SCORE} AS score FROM tweets WHERE text IS NOT NULL)
GROUP BY airline
"""

_RANKABLE = f"""
SELECT airline, avg(score) AS rating, count(score) AS n
FROM (SELECT airline, {SCORE} AS score FROM tweets WHERE text IS NOT NULL)
WHERE airline IS NOT NULL GROUP BY airline HAVING count(score) > 0
"""

BEST_AIRLINE_SQL = f"SELECT airline, rating FROM ({_RANKABLE}) ORDER BY rating DESC, airline LIMIT 1"

WORST_AIRLINE_SQL = f"SELECT airline, rating FROM ({_RANKABLE}) ORDER BY rating ASC, airline LIMIT 1"

BEST_WORST_AIRLINE_SQL = f"""
(SELECT 'best' AS role, airline, rating, n FROM ({_RANKABLE}) ORDER BY rating DESC, airline LIMIT 1)
UNION ALL
(SELECT 'worst' AS role, airline, rating, n FROM ({_RANKABLE}) ORDER BY rating ASC, airline LIMIT 1)
"""

EXTREME_AIRLINE_POSTS_SQL = f"""
WITH picks AS ({BEST_WORST_AIRLINE_SQL})
SELECT p.role, p.airline AS chosen, t.tweet_id, t.airline, t.text
FROM tweets t JOIN picks p ON contains(t.airline, p.airline)
WHERE t.text IS NOT NULL
"""

AIRLINE_SENTIMENT_COUNTS_SQL = """
SELECT airline, airline_sentiment, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY airline) AS share
FROM tweets WHERE text IS NOT NULL GROUP BY airline, airline_sentiment
"""

NEGATIVE_REASON_BREAKDOWN_SQL = """
SELECT airline, negativereason AS reason, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY airline) AS share,
       avg(negativereason_confidence) AS mean_confidence
FROM tweets WHERE trim(airline_sentiment) = 'negative' AND airline IS NOT NULL
GROUP BY airline, negativereason
"""

DAILY_AIRLINE_SENTIMENT_SQL = f"""
SELECT airline, day, count(*) AS n, count(score) AS n_scored, avg(score) AS rating
FROM (SELECT airline, {CREATED_DAY} AS day, {SCORE} AS score FROM tweets WHERE text IS NOT NULL)
WHERE day IS NOT NULL GROUP BY airline, day
"""

DAILY_BEST_WORST_AIRLINE_SQL = f"""
WITH g AS (
  SELECT day, airline, avg(score) AS rating
  FROM (SELECT airline, {CREATED_DAY} AS day, {SCORE} AS score FROM tweets
        WHERE text IS NOT NULL AND airline IS NOT NULL)
  WHERE day IS NOT NULL GROUP BY day, airline HAVING count(score) > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY rating DESC, airline) AS b,
            row_number() OVER (PARTITION BY day ORDER BY rating ASC, airline) AS w FROM g
)
SELECT day, 'best' AS role, airline, rating FROM r WHERE b = 1
UNION ALL
SELECT day, 'worst' AS role, airline, rating FROM r WHERE w = 1
"""

TIMEZONE_SENTIMENT_SQL = f"""
SELECT user_timezone, count(*) AS n, avg({SCORE}) AS rating,
       avg(CASE WHEN trim(airline_sentiment) = 'negative' THEN 1.0 ELSE 0.0 END) AS negative_share
FROM tweets WHERE text IS NOT NULL GROUP BY user_timezone
"""

TOP_POSTERS_SQL = f"""
SELECT row_number() OVER (ORDER BY posts DESC, name) AS rank, name, posts, airlines, rating FROM (
  SELECT name, count(DISTINCT tweet_id) AS posts, count(DISTINCT airline) AS airlines,
         avg(CASE WHEN text IS NOT NULL THEN {SCORE} END) AS rating
  FROM tweets GROUP BY name ORDER BY posts DESC, name LIMIT 50)
"""

POST_LENGTH_STATS_SQL = """
SELECT airline, airline_sentiment, count(*) AS n, min(length(text)) AS min_chars,
       max(length(text)) AS max_chars, avg(length(text)) AS mean_chars,
       avg(len(regexp_extract_all(text, '[^ \\t\\n\\x0B\\f\\r]+'))) AS mean_words
FROM tweets WHERE text IS NOT NULL GROUP BY airline, airline_sentiment
"""

MENTION_COUNTS_SQL = f"""
SELECT mention, count(*) AS posts, avg(score) AS rating FROM (
  SELECT DISTINCT rid, lower(m) AS mention, score FROM (
    SELECT row_number() OVER () AS rid, {SCORE} AS score,
           unnest(regexp_extract_all(text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1)) AS m
    FROM tweets WHERE text IS NOT NULL))
GROUP BY mention
"""

# A hashtag starts the text or follows a character that is not a letter, digit or underscore.
HASHTAG_COUNTS_SQL = """
SELECT airline, hashtag, count(*) AS uses, count(DISTINCT rid) AS posts FROM (
  SELECT rid, airline, lower(h) AS hashtag FROM (
    SELECT row_number() OVER () AS rid, airline,
           unnest(regexp_extract_all(text, '(?:^|[^\\p{L}\\p{Nd}_])#([\\p{L}\\p{Nd}_]+)', 1)) AS h
    FROM tweets WHERE text IS NOT NULL))
GROUP BY airline, hashtag
"""

AIRLINE_RATING_AT_POST_SQL = f"""
WITH p AS (SELECT tweet_id, airline, {CREATED_UTC} AS created_utc, {SCORE} AS score FROM tweets
           WHERE text IS NOT NULL AND airline IS NOT NULL AND {CREATED_UTC} IS NOT NULL)
SELECT tweet_id, airline, created_utc, score, count(score) OVER earlier AS n_before, avg(score) OVER earlier AS rating_before
FROM p WINDOW earlier AS (PARTITION BY airline ORDER BY created_utc RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
