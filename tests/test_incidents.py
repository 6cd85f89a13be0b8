"""Sessions of events, and incidents on made-up statuses."""

import json
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from crisisflow.operators.sessions import session_starts, time_slot
from crisisflow.plans import incident_reports as R

HOUR = timedelta(hours=1)
START = datetime(2026, 5, 1, 22, 30, tzinfo=timezone.utc)


@pytest.mark.parametrize("gap", [HOUR, timedelta(minutes=7), timedelta(0)])
def test_sessions_equal_a_walk_in_time_order(spark, gap):
    minutes = [0, 0, 3, 10, 17, 18, 77, 138, 1000, 1007, 1060, 5000]
    rows = [(key, START + timedelta(minutes=m * (2 if key == "b" else 1))) for key in "ab" for m in minutes] + [("a", None)]
    events = spark.createDataFrame(rows, "key string, at timestamp").withColumn("slot", time_slot("at", gap))
    found = events.join(session_starts(events, ["key"], "at", gap), ["key", "slot"]).collect()
    expected = []
    for key in "ab":
        last = start = None
        for _, at in sorted(r for r in rows if r[0] == key and r[1]):
            start = at if last is None or at - last > gap else start
            expected.append((key, at.timestamp(), start.timestamp()))
            last = at
    assert sorted((r.key, r.at.timestamp(), r.session_start.timestamp()) for r in found) == expected


def feed(spark, folder, statuses, alerts):
    """Write (minute, id, user, place) as status payloads, and (minute, id) as alerts."""
    rows = []
    for event, (minute, status_id, user, place) in enumerate(statuses):
        at = START + timedelta(minutes=minute)
        payload = {"created_at": at.strftime("%a %b %d %H:%M:%S +0000 %Y"), "id": status_id, "text": "Flood and fire here", "lang": "en",
                   "user": {"id": user, "location": place}}
        rows.append((event, at + timedelta(minutes=1), json.dumps(payload)))
    spark.createDataFrame(rows, "event_id long, received_at timestamp, payload string").write.parquet(f"{folder}/status_raw.parquet")
    spark.createDataFrame([("flood",), ("fire%20here",), ("quake",)], "keyword string").write.parquet(f"{folder}/tracked_keywords.parquet")
    spark.createDataFrame([(k, START + timedelta(minutes=m), s) for k, (m, s) in enumerate(alerts)],
                          "alert_id long, alerted_at timestamp, status_id long").write.parquet(f"{folder}/alert_log.parquet")


def test_incidents_cross_midnight_and_continue_after_exactly_an_hour(spark, scratch):
    statuses = [(0, 1, 7, "Old Town"), (60, 2, 7, " old town\t"), (120, 3, None, "OLD TOWN"), (120, 3, None, "OLD TOWN"),
                (181, 4, 8, "old town"), (0, 5, 9, "  "), (5, 6, 9, None)]
    feed(spark, scratch, statuses, [(125, 3), (62, 2), (90, 2), (70, 99)])
    rows = R.incident_sessions(spark, scratch).select("*", *(F.date_format(c, "yyyy-MM-dd HH:mm").alias(f"{c}_text") for c in ("first_seen", "last_seen"))).collect()
    assert sorted((r.keyword, r.place, r.first_seen_text, r.last_seen_text, r.posts, r.users, r.first_status) for r in rows) == [
        (k, "old town", *rest) for k in ("fire here", "flood")
        for rest in (("2026-05-01 22:30", "2026-05-02 00:30", 3, 1, 1), ("2026-05-02 01:31", "2026-05-02 01:31", 1, 1, 4))]
    delays = R.incident_alert_delay(spark, scratch).where("keyword = 'flood'").orderBy("first_seen").collect()
    assert [(r.posts, r.alerted, r.delay, r.posts_before) for r in delays] == [(3, 2, 62 * 60.0, 2), (1, 0, None, None)]


def test_vocabulary_drift_knows_common_and_rare_words(spark, scratch, monkeypatch):
    monkeypatch.setattr(R, "COMMON_WORDS", 1)
    feed(spark, scratch, [(0, 1, 7, "Old Town"), (5, 2, 7, None)], [(1, 1)])
    posts = [(1, None, None, "flood flood", 1), (2, None, None, "fire", 0)]
    spark.createDataFrame(posts, "id long, keyword string, location string, text string, target int").write.parquet(f"{scratch}/labelled_posts.parquet")
    drift = R.live_vocabulary_drift(spark, scratch)
    row = drift.first()
    assert (row.statuses, row.tokens, row.unknown, row.blind) == (2, 8, 4, 0)
    # A group for each word of each status would not fit in memory.
    assert not re.search(r"Aggregate \[[^\]]*\bword#", drift._jdf.queryExecution().optimizedPlan().toString())


def test_vocabulary_drift_of_redelivered_and_blind_statuses(spark, scratch):
    feed(spark, scratch, [(0, 1, 7, "Old Town"), (3, 1, 7, "Old Town"), (5, 2, 7, None)], [(1, 1)])
    posts = [(1, None, None, "unrelated", 1), (1, None, None, "unrelated", 1)]
    spark.createDataFrame(posts, "id long, keyword string, location string, text string, target int").write.parquet(f"{scratch}/labelled_posts.parquet")
    row = R.live_vocabulary_drift(spark, scratch).first()
    assert (row.statuses, row.tokens, row.unknown, row.unknown_share, row.blind) == (2, 8, 8, 1.0, 2)
