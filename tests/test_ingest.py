"""CSV export parsing against Python's csv module, hand-made files and the idempotent ingest."""

import csv
import io

import pytest

from table_checks import duck
from contrail.plans import ingest as P
from contrail.sources.csv_exports import parse_exports, records


def _python_reference(body):
    body = body[1:] if body.startswith("﻿") else body
    recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    out = []
    for i, r in enumerate(recs[1:], start=1):
        vals = [v if v != "" else None for v in r]
        if len(vals) != 15:
            reason = "field_count"
        else:
            tid = vals[0]
            ok_id = tid is not None and tid.lstrip("+-").isdigit()
            reason = None if ok_id else "tweet_id"
            if reason is None:
                for j in (2, 4):
                    if vals[j] is not None:
                        try:
                            float(vals[j])
                        except ValueError:
                            reason = "number"
                if vals[9] is not None and not vals[9].lstrip("+-").isdigit():
                    reason = "number"
        good = reason is None
        out.append((i, "ok" if good else "bad", reason, int(vals[0]) if good else None,
                    vals[5] if good else None, vals[1] if good else None, vals[10] if good else None))
    return out


def test_matches_python_csv(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        con = duck(d)
        want = []
        for eid, body in con.execute("SELECT export_id, body FROM tweet_exports").fetchall():
            want += [(eid, *r) for r in _python_reference(body)]
        got = [tuple(r) for r in P.tweet_csv_ingest(spark, d).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_hand_made_file(spark):
    header = ",".join(["tweet_id", "airline_sentiment", "airline_sentiment_confidence", "negativereason",
                       "negativereason_confidence", "airline", "airline_sentiment_gold", "name",
                       "negativereason_gold", "retweet_count", "text", "tweet_coord", "tweet_created",
                       "tweet_location", "user_timezone"])
    # Made-up export for the test: a quoted line break, doubled quotes, a blank line, bad rows.
    body = ("﻿" + header + "\r\n"
            '1,positive,1.0,,,Sky,,u1,,0,"line one\r\nline two",,2026-02-01 10:00:00 +0000,,\r\n'
            "\r\n"
            '2,negative,high,,,Sky,,u2,,0,"say ""hi"", ok",,,,\r\n'
            'n/a,neutral,0.5,,,Sky,,u3,,0,text,,,,\r\n'
            '4,neutral,0.5,,,Sky,,u4\n'
            '5,neutral,0.5,,,Sky,,u5,,1,"a,b",,,,')
    ex = spark.createDataFrame([(9, "f.csv", body)], "export_id long, file_name string, body string")
    rows = {r.record_no: r for r in P.checked_exports(ex).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1].status == "ok" and rows[1].text == "line one\r\nline two" and rows[1].negativereason is None
    assert rows[2].reason == "number"
    assert rows[3].reason == "tweet_id"
    assert rows[4].reason == "field_count"
    assert rows[5].status == "ok" and rows[5].text == "a,b" and rows[5].retweet_count == 1
    parsed = parse_exports(ex).filter("record_no = 2").first()
    assert parsed.fields[10] == 'say "hi", ok'


def test_ingest_is_idempotent(spark, sf001, tmp_path):
    ex = spark.read.parquet(f"{sf001}/tweet_exports.parquet")
    posts, quarantine = str(tmp_path / "posts"), str(tmp_path / "quarantine")
    manifest = P.manifest_path_for(posts)
    first = P.ingest_exports(spark, ex.filter("export_id <= 4"), posts, quarantine)
    n1 = P.read_ingested(spark, posts, manifest).count()
    again = P.ingest_exports(spark, ex.filter("export_id <= 4"), posts, quarantine)
    assert first == 4 and again == 0 and P.read_ingested(spark, posts, manifest).count() == n1
    rest = P.ingest_exports(spark, ex, posts, quarantine)
    total = P.tweet_csv_ingest(spark, sf001)
    assert rest == ex.count() - 4
    assert P.read_ingested(spark, posts, manifest).count() == total.filter("status = 'ok'").count()
    assert P.read_ingested(spark, quarantine, manifest).count() == total.filter("status = 'bad'").count()
    got = sorted(P.read_ingested(spark, posts, manifest).select("export_id", "record_no").collect())
    assert len(got) == len(set(got))


def test_ingest_stopped_before_commit_is_redone(spark, sf001, tmp_path):
    ex = spark.read.parquet(f"{sf001}/tweet_exports.parquet")
    posts, quarantine = str(tmp_path / "posts"), str(tmp_path / "quarantine")
    manifest = P.manifest_path_for(posts)
    # A run that wrote its posts and stopped before writing quarantine rows and its manifest entry.
    partial = P.checked_exports(ex).filter("status = 'ok'").select("export_id", "record_no", *P.TWEET_COLUMNS)
    partial.write.parquet(f"{posts}/ingest=stopped")
    assert P.ingest_exports(spark, ex, posts, quarantine) == ex.count()
    total = P.tweet_csv_ingest(spark, sf001)
    assert P.read_ingested(spark, posts, manifest).count() == total.filter("status = 'ok'").count()
    assert P.read_ingested(spark, quarantine, manifest).count() == total.filter("status = 'bad'").count()


def test_records_end_at_line_feeds_only(spark):
    """A carriage return by itself is part of its field."""
    rows = spark.createDataFrame([('h,t\n1,x\ry\r\n2,"a\r\nb"\n\r\n3,\rz',)], "body string").select(records("body").alias("r")).first()
    assert rows.r == ["h,t", "1,x\ry", '2,"a\r\nb"', "3,\rz"]


def test_unreadable_manifest_is_an_error(spark, sf001, tmp_path):
    exports = spark.read.parquet(f"{sf001}/tweet_exports.parquet")
    (tmp_path / "posts_files").mkdir()
    (tmp_path / "posts_files" / "part-0.parquet").write_bytes(b"damaged for the test")
    with pytest.raises(Exception):
        P.ingest_exports(spark, exports, str(tmp_path / "posts"), str(tmp_path / "bad"))
    assert not (tmp_path / "posts").exists()
