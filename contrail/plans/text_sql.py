"""Reference SQL (DuckDB dialect) for the token and term analyses."""

from contrail.functions.text import TOPIC_STOP_WORDS

_STOPS = ", ".join(f"'{w}'" for w in TOPIC_STOP_WORDS)

# Topic terms of `text`: lower-cased, split at ASCII whitespace, >3 chars, letters only, stop-listed.
TOPIC_TERMS = (
    "list_filter(string_split_regex(lower(text), '[ \\t\\n\\x0B\\f\\r]'), "
    f"lambda x: length(x) > 3 AND regexp_full_match(x, '\\p{{L}}+') AND NOT list_contains([{_STOPS}], x))"
)

# Classifier tokens: lower-cased, split outside [A-Za-z0-9_], empty pieces dropped.
WORD_TOKENS = "list_filter(string_split_regex(lower(text), '[^A-Za-z0-9_]'), lambda x: x <> '')"

TWEET_TOPIC_TOKENS_SQL = f"SELECT tweet_id, {TOPIC_TERMS} AS terms FROM tweets WHERE text IS NOT NULL"

TWEET_WORD_TOKENS_SQL = f"SELECT tweet_id, {WORD_TOKENS} AS tokens FROM tweets WHERE text IS NOT NULL"

CORPUS_TERM_COUNTS_SQL = f"""
SELECT term, count(*) AS term_count, count(DISTINCT rid) AS doc_count FROM (
  SELECT rid, unnest(terms) AS term FROM (
    SELECT row_number() OVER () AS rid, {TOPIC_TERMS} AS terms FROM tweets WHERE text IS NOT NULL))
GROUP BY term
"""

_AIRLINE_COUNTS = f"""
SELECT airline, term, count(*) AS term_count FROM (
  SELECT airline, unnest({TOPIC_TERMS}) AS term FROM tweets WHERE text IS NOT NULL AND airline IS NOT NULL)
GROUP BY airline, term
"""

AIRLINE_VOCABULARY_SQL = f"""
SELECT airline, term, term_count,
       CAST(row_number() OVER (PARTITION BY airline ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_id
FROM ({_AIRLINE_COUNTS})
"""

DOC_TERM_COUNTS_SQL = f"""
WITH v AS ({AIRLINE_VOCABULARY_SQL}),
occ AS (SELECT airline, tweet_id, unnest({TOPIC_TERMS}) AS term FROM tweets
        WHERE text IS NOT NULL AND airline IS NOT NULL)
SELECT o.airline, o.tweet_id, v.term_id, count(*) AS n
FROM occ o JOIN v ON o.airline = v.airline AND o.term = v.term
GROUP BY o.airline, o.tweet_id, v.term_id
"""

TOP_TERMS_PER_SENTIMENT_SQL = f"""
SELECT airline_sentiment, rank, term, term_count FROM (
  SELECT airline_sentiment, term, term_count,
         CAST(row_number() OVER (PARTITION BY airline_sentiment ORDER BY term_count DESC, term) AS INTEGER) AS rank
  FROM (SELECT airline_sentiment, term, count(*) AS term_count FROM (
          SELECT airline_sentiment, unnest({TOPIC_TERMS}) AS term FROM tweets
          WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL)
        GROUP BY airline_sentiment, term))
WHERE rank <= 20
"""


def best_worst_topic_terms_sql(best_worst_sql: str) -> str:
    """Per role, the vocabulary of the documents whose airline contains the chosen name."""
    return f"""
WITH picks AS ({best_worst_sql}),
docs AS (SELECT p.role, row_number() OVER () AS rid, {TOPIC_TERMS} AS terms
         FROM tweets t JOIN picks p ON contains(t.airline, p.airline) WHERE t.text IS NOT NULL),
occ AS (SELECT role, rid, unnest(terms) AS term FROM docs),
c AS (SELECT role, term, count(*) AS term_count, count(DISTINCT rid) AS doc_count FROM occ GROUP BY role, term)
SELECT role, term, term_count, doc_count,
       CAST(row_number() OVER (PARTITION BY role ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_id
FROM c
"""


def word_tokens_stopped_sql(stop_words) -> str:
    """Classifier tokens with the given stop words removed, order and repeats kept."""
    words = ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words)
    return (f"SELECT tweet_id, list_filter({WORD_TOKENS}, lambda x: NOT list_contains([{words}], x)) AS tokens "
            "FROM tweets WHERE text IS NOT NULL")


AIRLINE_DISTINCTIVE_TERMS_SQL = f"""
WITH c AS ({_AIRLINE_COUNTS}),
x AS (SELECT airline, term, CAST(term_count AS DOUBLE) AS a, sum(term_count) OVER (PARTITION BY term) - term_count AS b,
             sum(term_count) OVER (PARTITION BY airline) AS n, sum(term_count) OVER () - n AS m FROM c),
s AS (SELECT *, 2 * (a * ln(a * (n + m) / (n * (a + b))) + CASE WHEN b > 0 THEN b * ln(b * (n + m) / (m * (a + b))) ELSE 0 END) AS score
      FROM x WHERE a * m > b * n)
SELECT airline, CAST(row_number() OVER (PARTITION BY airline ORDER BY score DESC, term) AS INTEGER) AS rank, term,
       CAST(a AS BIGINT) AS term_count, CAST(b AS BIGINT) AS other_count, score
FROM s QUALIFY rank <= 20
"""

SENTIMENT_TERM_RULES_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, airline_sentiment AS s, list_sort(list_distinct({TOPIC_TERMS})) AS terms
           FROM tweets WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL),
n AS (SELECT count(*) AS n, CAST(ceil(count(*) * 0.005::DECIMAL(9, 3)) AS BIGINT) AS least FROM p),
k AS (SELECT s, count(*) AS in_class FROM p GROUP BY s),
o AS (SELECT rid, s, unnest(terms) AS term FROM p),
f AS (SELECT DISTINCT term FROM (SELECT term, s FROM o GROUP BY 1, 2 HAVING count(*) >= (SELECT least FROM n))),
o2 AS (SELECT * FROM o WHERE term IN (FROM f)),
a AS (SELECT [term] AS terms, s FROM o2 UNION ALL
      SELECT [x.term, y.term], x.s FROM o2 x JOIN o2 y ON x.rid = y.rid AND x.term < y.term),
g AS (SELECT terms, s, count(*) AS n_class, sum(count(*)) OVER (PARTITION BY terms) AS n_posts FROM a GROUP BY terms, s)
SELECT terms, s AS airline_sentiment, CAST(n_posts AS BIGINT) AS n_posts, n_class, n_class / n_posts AS confidence,
       (n_class / n_posts) / (in_class / n) AS lift
FROM g JOIN k USING (s), n WHERE n_class >= least AND n_class / n_posts >= 0.3
"""
