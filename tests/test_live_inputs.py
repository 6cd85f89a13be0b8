"""Odd payloads, long keyword lists and batches without statuses on the live jobs."""

import json

import pytest
from pyspark.sql import functions as F

from crisisflow.functions.text import percent_decode
from crisisflow.operators.matching import match_keywords, matched_keywords
from crisisflow.sources.statuses import parse_status_payloads
from crisisflow.streaming import jobs as J

# Made-up payloads: the reason each is rejected for, or None, and its coordinates.
PAYLOADS = [
    ('{"id": 1, "text": "a"}', None, None),
    (' {"id": 1, "text": "a"}\r', None, None),
    ('{"id": 1, "text": "a"} junk', "malformed", None),
    ('{"id": 1, "text": "a"}, {"id": 2, "text": "b"}', "malformed", None),
    ('{"id": 1, "text": "a"}{"id": 2}', "malformed", None),
    ('[1]', "malformed", None),
    ('{"id": "3", "text": "a"}', "no_text", None),
    ('{"id": 3.0, "text": "a"}', None, None),
    ('{"id": 3e2, "text": "a"}', None, None),
    ('{"id": 3.5, "text": "a"}', "no_text", None),
    ('{"id": 3, "text": "a", "text": "b"}', None, None),
    ('{"id": 3, "text": 5}', "no_text", None),
    ('{"id": 3, "text": {"a": 1}}', "no_text", None),
    ('{"limit": {"track": 5}}', "notice", None),
    ('{"id": 3, "text": "a", "geo": {"coordinates": ["1", "2"]}}', None, None),
    ('{"id": 3, "text": "a", "geo": {"coordinates": [1, -2.25]}}', None, [1.0, -2.25]),
    ('{"id": 3, "text": "a", "geo": {"coordinates": {"coordinates": [10, 20]}}}', None, [10.0, 20.0]),
]


def test_payload_types_are_checked(spark):
    raw = spark.createDataFrame([(k, p[0]) for k, p in enumerate(PAYLOADS)], "event_id long, payload string").withColumn("received_at", F.lit("2026-05-01 00:00:00").cast("timestamp"))
    found = {r.event_id: (r.reason, r.coords) for r in parse_status_payloads(raw).collect()}
    assert found == {k: (reason, coords) for k, (_, reason, coords) in enumerate(PAYLOADS)}


def test_streams_take_as_many_keywords_as_batches(spark):
    keywords = spark.range(6000).select(F.concat(F.lit("k"), "id").alias("keyword"), F.array(F.concat(F.lit("t"), "id"), F.lit("common")).alias("terms"))
    posts = spark.createDataFrame([(1, ["t5", "common", "t5999"]), (2, ["t5"]), (3, []), (4, None)], "id int, tokens array<string>")
    joined = matched_keywords(posts, "tokens", keywords)
    want = {(r.id, r.keyword) for r in match_keywords(posts, ["id"], "tokens", keywords).collect()}
    assert {(r.id, r.keyword) for r in joined.collect()} == want == {(1, "k5"), (1, "k5999")}


def test_keywords_with_invalid_escapes_stay_undecoded(spark):
    values = {"oil%20spill": "oil spill", "a%FFb": "a%FFb", "50%": "50%", "a+b": "a+b", "caf%C3%A9": "café", "%EF%BF%BD": "\ufffd", None: None}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", percent_decode("v").alias("decoded")).collect()
    assert {r.v: r.decoded for r in rows} == values


@pytest.mark.parametrize("first", ['{"limit": {"track": 5}}', "not json"])
def test_status_stream_goes_on_after_a_batch_without_statuses(spark, scratch, first):
    source, out = f"{scratch}/in", f"{scratch}/out"
    # Made-up statuses: one arrives again after the restart.
    status = lambda k: json.dumps({"id": k, "text": "a", "created_at": "Fri May 01 00:02:18 +0000 2026"})
    batches = [[(1, first)], [(2, status(7)), (3, status(8))], [(4, status(7)), (5, status(9))]]
    for rows in batches:
        (spark.createDataFrame(rows, "event_id long, payload string").withColumn("received_at", F.expr("timestamp'2026-05-01 00:00:00' + make_dt_interval(0, 0, 0, event_id)"))
         .coalesce(1).write.mode("append").parquet(source))
        J.status_stream_dedup(spark, source, out)
    assert sorted(r.event_id for r in spark.read.option("basePath", f"{out}/statuses").schema("event_id long").parquet(f"{out}/statuses").collect()) == [2, 3, 5]


def test_many_statuses_share_a_state_row(spark, scratch):
    # Made-up statuses.
    payload = F.format_string('{"id": %d, "text": "a"}', "id")
    (spark.range(20_000).select(F.col("id").alias("event_id"), F.lit("2026-05-01 00:00:00").cast("timestamp").alias("received_at"), payload.alias("payload"))
     .write.parquet(f"{scratch}/in"))
    query = J.status_stream_dedup(spark, f"{scratch}/in", f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/statuses").count() == 20_000
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= 5000
