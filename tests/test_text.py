"""Tokenizers and term statistics: reference SQL, hand-made rows and Spark ML cross-checks."""

import time

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck
from contrail.functions.text import topic_terms, word_tokens
from contrail.plans import feedback_sql, text as P
from contrail.plans import text_sql as S

CASES = [
    ("tweet_topic_tokens", S.TWEET_TOPIC_TOKENS_SQL),
    ("tweet_word_tokens", S.TWEET_WORD_TOKENS_SQL),
    ("corpus_term_counts", S.CORPUS_TERM_COUNTS_SQL),
    ("airline_vocabulary", S.AIRLINE_VOCABULARY_SQL),
    ("doc_term_counts", S.DOC_TERM_COUNTS_SQL),
    ("top_terms_per_sentiment", S.TOP_TERMS_PER_SENTIMENT_SQL),
    ("airline_distinctive_terms", S.AIRLINE_DISTINCTIVE_TERMS_SQL),
    ("sentiment_term_rules", S.SENTIMENT_TERM_RULES_SQL),
    ("best_worst_topic_terms_exact", S.best_worst_topic_terms_sql(feedback_sql.BEST_WORST_AIRLINE_SQL)),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, d), duck(d), sql)


def test_tokenizers_on_hand_made_rows(spark):
    rows = [
        ("@SkyOne I can't board, flight_12 is NOT late! Café #fail again",),
        ("Great crew. Great seats and very smooth landing",),
        ("!!!",),
        ("",),
    ]
    df = spark.createDataFrame(rows, "text string")
    got = df.select(word_tokens("text").alias("w"), topic_terms("text").alias("t")).collect()
    assert got[0].w == ["skyone", "i", "can", "t", "board", "flight_12", "is", "not", "late", "caf", "fail", "again"]
    assert got[0].t == ["café", "again"]
    assert got[1].t == ["great", "great", "seats", "very", "smooth", "landing"]
    assert got[2].w == [] and got[2].t == []
    assert got[3].w == [] and got[3].t == []


def test_stopped_tokens_match_stop_words_remover(spark, sf001):
    from pyspark.ml.feature import StopWordsRemover

    ours = P.tweet_word_tokens_stopped(spark, sf001)
    base = P.tweet_word_tokens(spark, sf001)
    theirs = StopWordsRemover(inputCol="tokens", outputCol="stopped").transform(base)
    a = sorted((r.tweet_id, tuple(r.tokens)) for r in ours.collect())
    b = sorted((r.tweet_id, tuple(r.stopped)) for r in theirs.collect())
    assert a == b


def test_hashed_counts_match_hashing_tf(spark, sf001):
    from pyspark.ml.feature import HashingTF

    ours = P.hashed_term_counts(spark, sf001)
    docs = P.tweet_word_tokens(spark, sf001).groupBy("tweet_id").agg(F.flatten(F.collect_list("tokens")).alias("tokens"))
    tf = HashingTF(inputCol="tokens", outputCol="v", numFeatures=1000).transform(docs)
    want = set()
    for r in tf.collect():
        for i, v in zip(r.v.indices, r.v.values):
            want.add((r.tweet_id, int(i), int(v)))
    got = {(r.tweet_id, r.bucket, r["count"]) for r in ours.collect()}
    assert got == want


def test_frequent_terms_bounds(spark, sf001):
    counts = {r.term: r.term_count for r in P.corpus_term_counts(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r.term: r.est_count for r in P.approx_frequent_terms(spark, sf001).collect()}
    for term, c in counts.items():
        if c >= 0.001 * total:
            assert term in got
        if c < 0.0009 * total:
            assert term not in got
    for term, est in got.items():
        assert abs(est - counts[term]) <= 0.0001 * total


def test_hashtags_and_mentions(spark):
    from contrail.functions.text import hashtags, mentions

    # Made-up post text for the test.
    df = spark.createDataFrame([("#Fail a#b #ok_1 (#Straße) @Sky_1 x@no @ab@cd #",)], "text string")
    r = df.select(hashtags("text").alias("h"), mentions("text").alias("m")).first()
    assert r.h == ["fail", "ok_1", "straße"]
    assert r.m == ["sky_1", "ab"]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_stopped_tokens_match_reference_sql(spark, request, which):
    from contrail.functions.text import english_stop_words

    d = request.getfixturevalue(which)
    sql = S.word_tokens_stopped_sql(english_stop_words())
    assert_same(P.tweet_word_tokens_stopped(spark, d), duck(d), sql)
