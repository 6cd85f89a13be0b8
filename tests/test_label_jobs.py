"""Retraining, label audit, keyword ranking and named places on made-up tables."""

import json
import random

import pytest
from pyspark.sql import functions as F

from crisisflow.functions.hashing import seeded_bucket
from crisisflow.plans import incident_reports, label_jobs, tracking_jobs

WORDS = "flood fire rescue levee quake party sun tea song game".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Posts and statuses of made-up words; the first five words mean an incident."""
    path, draw = str(tmp_path_factory.mktemp("labels")), random.Random(5)
    posts = []
    for k in range(240):
        target = k % 2
        words = draw.choices(WORDS[:5] if target else WORDS[5:], k=4)
        posts.append((k, None, None, " ".join(words), target))
    posts += [(900, None, None, "Flood  fire levee http://t.co/x", 0), (901, "", None, "flood fire levee", 1), (902, None, "", "", 0)]
    spark.createDataFrame(posts + posts[:7], "id long, keyword string, location string, text string, target int").write.parquet(f"{path}/labelled_posts.parquet")
    statuses = [(k, f"{' '.join(draw.choices(WORDS[:5] if k % 2 else WORDS[5:], k=3))} now", k % 2) for k in range(1, 101)]
    raw = [(event, json.dumps({"id": k, "text": text, "lang": "en", "user": {"id": 1}})) for event, (k, text, _) in enumerate(statuses + statuses[:9])]
    spark.createDataFrame(raw, "event_id long, payload string").withColumn("received_at", F.timestamp_seconds("event_id")).write.parquet(f"{path}/status_raw.parquet")
    labels = [(k, target) for k, _, target in statuses]
    spark.createDataFrame(labels + labels[:20] + [(5000, 1)], "status_id long, target int").write.parquet(f"{path}/status_labels.parquet")
    keywords = ["flood", "fire%20levee", "levee", "party", "nothing", "absent"]
    spark.createDataFrame([(k,) for k in keywords], "keyword string").write.parquet(f"{path}/tracked_keywords.parquet")
    return path


def test_retraining_counts_each_labelled_status_once(spark, folder):
    rows = {r.model: r for r in label_jobs.retrain_on_statuses(spark, folder, trees=2).collect()}
    share = lambda ids: ids.withColumn("test", seeded_bucket(0, F.col("id"), 100) < 30).groupBy().agg(F.count_if("test"), F.count_if(~F.col("test"))).first()
    test, train = share(spark.range(1, 101))
    posts = share(spark.range(240).union(spark.createDataFrame([(900,), (901,)], "id long")))[1]
    assert {name: (r.train_rows, r.test_rows) for name, r in rows.items()} == {"posts": (posts, test), "posts_and_statuses": (posts + train, test)}
    assert all(r.accuracy > 0.9 and 0 <= r.f1 <= 1 for r in rows.values())


def test_label_audit_doubts_the_wrong_label(spark, folder):
    rows = {r.id: r for r in label_jobs.label_error_audit(spark, folder, trees=2).collect()}
    assert sorted(rows) == [*range(240), 900, 901, 902]
    # The same wording shares a fold and a score; one of the two labels must be wrong.
    assert rows[900].fold == rows[901].fold and rows[900].probability == pytest.approx(rows[901].probability)
    assert rows[900].doubt > 0.5 > rows[901].doubt
    assert all(r.doubt == pytest.approx(abs(r.target - r.probability)) for r in rows.values())


def test_keyword_ranking_equals_greedy_choice(spark, folder):
    posts = [(set(r.text.lower().split()), r.target) for r in spark.read.parquet(f"{folder}/labelled_posts.parquet").distinct().collect()]
    left, rest, expected = posts, {"flood", "fire levee", "levee", "party", "nothing", "absent"}, []
    while rest:
        hits = {k: [p for p in left if set(k.split()) <= p[0]] for k in rest}
        best = min(rest, key=lambda k: (-sum(t for _, t in hits[k]), k))
        left = [p for p in left if not set(best.split()) <= p[0]]
        added = sum(t for _, t in hits[best])
        expected.append((len(expected) + 1, best, added, len(hits[best]) - added, sum(t for _, t in left)))
        rest.remove(best)
    assert sorted(map(tuple, tracking_jobs.tracking_list_ranking(spark, folder).collect())) == expected


def test_named_places_equal_a_search_of_every_span(spark):
    names = ["bay", "halvard bay", "old halvard", "old", "bay bay", "port of the bay"]
    draw = random.Random(3)
    texts = [(k, draw.choices("old halvard bay port of the fire".split(), k=draw.randrange(12))) for k in range(300)]
    texts += [(1000, "fire in halvard bay".split()), (1001, "port of the bay and bay".split())]
    expected = []
    for key, tokens in texts:
        spans = [(a, b) for a in range(len(tokens)) for b in range(a + 1, len(tokens) + 1) if " ".join(tokens[a:b]) in names]
        first = {}
        for a, b in spans:
            if not any(c <= a and b <= d and (c, d) != (a, b) for c, d in spans):
                first.setdefault(" ".join(tokens[a:b]), a)
        expected += [(key, place, a) for place, a in first.items()]
    found = incident_reports.named_places(spark.createDataFrame(texts, "status_id long, tokens array<string>"),
                                          spark.createDataFrame([(n, len(n.split())) for n in names], "place string, size int"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert {(1000, "halvard bay", 2), (1001, "port of the bay", 0), (1001, "bay", 5)} <= set(expected)
