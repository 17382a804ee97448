"""Post analyses against their reference SQL, on the sf0.01 and odd tables."""

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck
from contrail.operators import running
from contrail.plans import feedback as P
from contrail.plans import feedback_sql as S

CASES = [
    ("tweets_with_text", S.TWEETS_WITH_TEXT_SQL),
    ("sentiment_scores", S.SENTIMENT_SCORES_SQL),
    ("airline_ratings", S.AIRLINE_RATINGS_SQL),
    ("best_airline", S.BEST_AIRLINE_SQL),
    ("worst_airline", S.WORST_AIRLINE_SQL),
    ("best_worst_airline", S.BEST_WORST_AIRLINE_SQL),
    ("extreme_airline_posts", S.EXTREME_AIRLINE_POSTS_SQL),
    ("airline_sentiment_counts", S.AIRLINE_SENTIMENT_COUNTS_SQL),
    ("negative_reason_breakdown", S.NEGATIVE_REASON_BREAKDOWN_SQL),
    ("daily_airline_sentiment", S.DAILY_AIRLINE_SENTIMENT_SQL),
    ("daily_best_worst_airline", S.DAILY_BEST_WORST_AIRLINE_SQL),
    ("timezone_sentiment", S.TIMEZONE_SENTIMENT_SQL),
    ("top_posters", S.TOP_POSTERS_SQL),
    ("post_length_stats", S.POST_LENGTH_STATS_SQL),
    ("mention_counts", S.MENTION_COUNTS_SQL),
    ("hashtag_counts", S.HASHTAG_COUNTS_SQL),
    ("airline_rating_at_post", S.AIRLINE_RATING_AT_POST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, d), duck(d), sql)


def test_score_edge_cases(spark):
    from contrail.functions.sentiment import sentiment_score

    rows = [("positive",), ("neutral",), ("negative",), (" negative",), ("3",), ("Positive",),
            ("very positive",), ("NEUTRAL",), (None,)]
    df = spark.createDataFrame(rows, "airline_sentiment string")
    got = [r[0] for r in df.select(sentiment_score("airline_sentiment")).collect()]
    assert got == [5.0, 2.5, 1.0, 1.0, 3.0, None, None, None, None]


def test_substring_pick_selects_longer_names(spark):
    from contrail.operators.ratings import rows_of_groups

    df = spark.createDataFrame(
        [(1, "Skyline Air"), (2, "Skyline Airlink"), (3, "skyline air"), (4, None), (5, "Skyline Air ")],
        "tweet_id long, airline string",
    )
    got = sorted(r.tweet_id for r in rows_of_groups(df, [("best", "Skyline Air")], "airline").collect())
    assert got == [1, 2, 5]
    exact = sorted(r.tweet_id for r in rows_of_groups(df, [("best", "Skyline Air")], "airline", exact=True).collect())
    assert exact == [1]


def test_totals_before_in_one_busy_group(spark):
    rows = [("busy", i // 3, i) for i in range(6000)] + [(None, 5, 1), (None, 7, 2), ("new", 1, None)]
    df = spark.createDataFrame(rows, "g string, at int, v long")
    got = {(r.g, r.at): (r.total, r.most) for r in running.totals_before(df, ["g"], "at", {"total": (F.sum, "v"), "most": (F.max, "v")}).collect()}
    assert got[("busy", 0)] == (None, None) and got[(None, 7)] == (1, 1) and got[("new", 1)] == (None, None)
    assert all(got[("busy", t)] == (sum(range(3 * t)), 3 * t - 1) for t in range(1, 2000))
