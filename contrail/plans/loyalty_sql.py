"""Reference SQL (DuckDB dialect) for the analyses of who comes back."""

from contrail.plans.feedback_sql import CREATED_UTC

SHOPPER_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT shopper_id, CAST(date_trunc('week', placed_at) AS DATE) AS week FROM purchases
           WHERE shopper_id IS NOT NULL AND placed_at IS NOT NULL),
f AS (SELECT shopper_id, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS week_no, count(*) AS shoppers,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM w JOIN f USING (shopper_id) JOIN s USING (cohort_week) GROUP BY 1, 2
"""

COMPLAINERS_WON_BACK_SQL = f"""
WITH t AS (SELECT airline, name, trim(airline_sentiment, ' ') AS label, {CREATED_UTC} AS made FROM tweets
           WHERE text IS NOT NULL AND airline IS NOT NULL AND {CREATED_UTC} IS NOT NULL),
c AS (SELECT airline, name, max(made) AS last FROM t WHERE label = 'negative' GROUP BY 1, 2),
w AS (SELECT DISTINCT c.airline, c.name FROM c JOIN t USING (airline, name) WHERE label = 'positive' AND made > last)
SELECT airline, count(c.name) AS complainers, count(w.name) AS won_back, count(w.name) / count(c.name) AS won_back_share
FROM c LEFT JOIN w USING (airline, name) GROUP BY airline
"""
