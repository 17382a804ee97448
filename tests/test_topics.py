"""Topic models: the laws their output must satisfy (fits are not reproducible by SQL)."""

from pyspark.sql import functions as F
from contrail.operators import topics as TP
from contrail.plans import text as TX
from contrail.plans import topics as P


def _check_laws(rows, key):
    by_topic = {}
    for r in rows:
        by_topic.setdefault((r[key], r.topic), []).append(r)
    for ts in by_topic.values():
        ts.sort(key=lambda r: r.rank)
        assert [r.rank for r in ts] == list(range(len(ts)))
        ws = [r.weight for r in ts]
        assert all(0.0 < w <= 1.0 for w in ws)
        assert all(a >= b for a, b in zip(ws, ws[1:]))
    return by_topic


def test_airline_topics_laws(spark, sf001):
    rows = P.airline_topics(spark, sf001).collect()
    by_topic = _check_laws(rows, "airline")
    vocab = {(r.airline, r.term) for r in TX.airline_vocabulary(spark, sf001).collect()}
    assert all((r.airline, r.term) in vocab for r in rows)
    airlines = {r.airline for r in rows}
    assert {t for _, t in by_topic} == set(range(10))
    assert airlines == {a for a, _ in vocab}


def test_extreme_job_laws(spark, sf001):
    rows = P.extreme_airline_topics_job(spark, sf001).collect()
    assert len(rows) == 2 * 10 * 10
    _check_laws(rows, "role")
    vocab = {(r.role, r.term) for r in TX.best_worst_topic_terms_exact(spark, sf001).collect()}
    assert all((r.role, r.term) in vocab for r in rows)
    assert {r.role for r in rows} == {"best", "worst"}


def test_full_topics_sum_to_one_and_empty_groups_are_skipped(spark):
    # Made-up posts for the test; group "c" has no usable terms.
    docs = spark.createDataFrame(
        [("a", ["delay", "gate", "gate", "crew"]), ("a", ["crew", "seat"]), ("a", ["gate", "lounge"]),
         ("b", ["bags", "lost", "bags"]), ("b", ["lost", "desk"]), ("c", [])],
        "g string, terms array<string>",
    )
    results = TP.fit_groups(docs, "g", k=3, max_iter=5, top_n=100)
    assert [r.key for r in results] == ["a", "b"]
    assert [(r.stats["documents"], r.stats["tokens"], r.stats["vocabulary"]) for r in results] == [(3, 8, 5), (2, 5, 3)]
    for r in results:
        sums = r.topics.groupBy("topic").agg(F.sum("weight").alias("s")).collect()
        assert all(abs(x.s - 1.0) < 1e-9 for x in sums)
        assert r.stats["log_perplexity"] > 0


def test_post_topics_follow_from_the_terms(spark):
    # Made-up posts: two themes per airline, and one post without a term.
    bags, crew = "lost bags again luggage missing", "friendly crew great service smiling"
    rows = [(i, a, t.upper() if i % 2 else t) for a in ("Sky", "Blue") for i, t in enumerate([bags, crew] * 15)]
    rows += [(90, "Sky", " ".join(reversed(bags.split()))), (91, "Sky", "no"), (92, None, bags), (93, "Sky", None)]
    posts = spark.createDataFrame(rows, "tweet_id long, airline string, text string")
    found, terms = P.post_topics(posts, k=3)
    rows = found.collect()
    assert len(rows) == 61 and {r.tweet_id for r in rows} == {*range(30), 90}
    shares = {}
    for r in rows:
        assert len(r.shares) == 3 and min(r.shares) > 0 and abs(sum(r.shares) - 1) < 1e-9
        assert r.topic == r.shares.index(max(r.shares))
        shares.setdefault((r.airline, r.tweet_id % 2), []).append(r.shares)
    for same in shares.values():
        assert all(abs(a - b) < 1e-6 for s in same for a, b in zip(s, same[0]))
    assert {r.airline for r in terms.collect()} == {"Sky", "Blue"}
    assert P.post_topics(posts.filter("tweet_id > 90"), k=3)[0].count() == 0


def test_inferred_shares_find_the_topic_of_a_clear_post(spark):
    weights = spark.createDataFrame([("g", "bags", [0.9, 0.1]), ("g", "crew", [0.1, 0.9])], "g string, term string, weights array<double>")
    docs = spark.createDataFrame([(1, "g", ["bags"] * 200), (2, "g", ["crew"] * 200 + ["new"]), (3, "g", ["new"])], "doc long, g string, terms array<string>")
    got = {r.doc: r.shares for r in TP.infer_shares(docs, weights, "g", 2).collect()}
    assert got.keys() == {1, 2} and got[1][0] > 0.8 and got[2][1] > 0.8
