"""Reference SQL (DuckDB dialect) for crowd-versus-gold agreement."""

_AUDITED = "(SELECT * FROM tweets WHERE airline_sentiment_gold IS NOT NULL AND airline_sentiment IS NOT NULL)"

_CM = f"(SELECT airline_sentiment_gold AS true_label, airline_sentiment AS predicted_label, count(*) AS n FROM {_AUDITED} GROUP BY 1, 2)"

GOLD_CONFUSION_MATRIX_SQL = f"SELECT * FROM {_CM}"

GOLD_ACCURACY_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE airline_sentiment_gold = airline_sentiment) AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE airline_sentiment_gold = airline_sentiment) / count(*) END AS accuracy
FROM {_AUDITED}
"""

GOLD_CLASS_METRICS_SQL = f"""
WITH cm AS {_CM}, tot AS (SELECT sum(n) AS total FROM cm),
s AS (SELECT true_label AS label, sum(n) AS support FROM cm GROUP BY 1),
p AS (SELECT predicted_label AS label, sum(n) AS predicted FROM cm GROUP BY 1),
t AS (SELECT true_label AS label, n AS tp FROM cm WHERE true_label = predicted_label),
m AS (SELECT s.label, CAST(coalesce(t.tp, 0) AS BIGINT) AS tp, CAST(s.support AS BIGINT) AS support,
             CAST(coalesce(p.predicted, 0) AS BIGINT) AS predicted
      FROM s LEFT JOIN t USING (label) LEFT JOIN p USING (label))
SELECT label, tp, support, predicted,
       CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
       tp / support AS recall,
       CASE WHEN (SELECT total FROM tot) - support > 0 THEN (predicted - tp) / ((SELECT total FROM tot) - support) END AS fpr,
       CASE WHEN tp > 0 THEN 2 * tp / (predicted + support) ELSE 0.0 END AS f1
FROM m
"""

GOLD_WEIGHTED_METRICS_SQL = f"""
SELECT sum(precision * support) / sum(support) AS weighted_precision,
       sum(recall * support) / sum(support) AS weighted_recall,
       sum(f1 * support) / sum(support) AS weighted_f1,
       CASE WHEN count(fpr) = count(*) THEN sum(fpr * support) / sum(support) END AS weighted_fpr
FROM ({GOLD_CLASS_METRICS_SQL})
"""

CONFIDENCE_ROC_AUC_SQL = """
WITH r AS (
  SELECT CASE WHEN trim(airline_sentiment) = 'negative' THEN airline_sentiment_confidence
              ELSE 1 - airline_sentiment_confidence END AS score,
         airline_sentiment_gold = 'negative' AS pos
  FROM tweets WHERE airline_sentiment_gold IS NOT NULL AND airline_sentiment IS NOT NULL
    AND airline_sentiment_confidence IS NOT NULL),
p AS (SELECT score FROM r WHERE pos), q AS (SELECT score FROM r WHERE NOT pos)
SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM q) AS negatives,
       CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM q) > 0 THEN
         (SELECT sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) FROM p, q)
         / ((SELECT count(*) FROM p) * (SELECT count(*) FROM q)) END AS auc
"""

AIRLINE_GOLD_AGREEMENT_SQL = f"""
WITH pairs AS (SELECT airline, airline_sentiment_gold AS t, airline_sentiment AS p, count(*) AS n FROM {_AUDITED} GROUP BY 1, 2, 3),
a AS (SELECT airline, sum(n) AS n, sum(CASE WHEN t = p THEN n ELSE 0 END) AS ok FROM pairs GROUP BY 1),
c AS (SELECT airline, t || '->' || p AS top_confusion, n AS confusion_n,
             row_number() OVER (PARTITION BY airline ORDER BY n DESC, t, p) AS r FROM pairs WHERE t <> p)
SELECT a.airline, CAST(a.n AS BIGINT) AS n, a.ok / a.n AS accuracy, c.top_confusion,
       CAST(coalesce(c.confusion_n, 0) AS BIGINT) AS confusion_n
FROM a LEFT JOIN (SELECT * FROM c WHERE r = 1) c ON a.airline IS NOT DISTINCT FROM c.airline
"""

NEGATIVE_REASON_GOLD_METRICS_SQL = GOLD_CLASS_METRICS_SQL.replace(
    _CM,
    "(SELECT negativereason_gold AS true_label, negativereason AS predicted_label, count(*) AS n FROM tweets "
    "WHERE negativereason_gold IS NOT NULL AND negativereason IS NOT NULL GROUP BY 1, 2)",
)
