"""Jobs over the sample tables: expected-result SQL where the result is exactly
stated, and the stated laws elsewhere."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from crisisflow.plans import (feature_jobs, incident_reports, post_reports, status_reports, stream_runs,
                              wire_jobs)
from crisisflow.plans.expected_sql import EXPECTED_SQL

TABLES = ["labelled_posts", "unlabelled_posts", "status_raw", "wire_chunks", "tracked_keywords",
          "word_vector_lines", "status_labels", "alert_log"]
JOBS = {n: getattr(m, n)
        for m in (post_reports, wire_jobs, feature_jobs, status_reports, stream_runs,
                                              incident_reports) for n in dir(m)}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_matches_expected_sql(spark, folder, duck, name):
    got = JOBS[name](spark, folder).collect()
    exp = duck.execute(EXPECTED_SQL[name]).fetchall()
    assert _rows(got) == _rows(exp)


def test_class_balance_order(spark, folder):
    rows = post_reports.class_balance(spark, folder).collect()
    assert [r.n for r in rows] == sorted(r.n for r in rows)
    assert sum(r.share for r in rows) == pytest.approx(1.0)


def test_histogram_covers_all_posts(spark, folder):
    hist = post_reports.length_histogram(spark, folder).collect()
    n = post_reports.word_count(spark, folder).count()
    assert sum(r.n for r in hist) == n
    assert [r.bin for r in hist] == list(range(1, len(hist) + 1))


def test_density_integrates_to_one(spark, folder):
    rows = sorted(post_reports.length_density(spark, folder).collect(), key=lambda r: r.k)
    step = rows[1].x - rows[0].x
    assert sum(r.density for r in rows) * step == pytest.approx(1.0, abs=0.02)


def test_keyword_match_brute_force(spark, folder):
    got = {(r.id, r.keyword) for r in post_reports.keyword_match(spark, folder).collect()}
    kws = [(r.keyword, set(r.terms)) for r in post_reports.keyword_list_load(spark, folder).collect()]
    posts = post_reports.both_files_distinct(spark, folder).select(
        "id", F.expr("filter(split(lower(text), '[^a-z0-9_]+'), t -> t != '')").alias("t")).collect()
    exp = {(p.id, k) for p in posts for k, terms in kws if terms and terms <= set(p.t or [])}
    assert got == exp


def test_status_ingest_and_rejects_cover_raw(spark, folder):
    st = status_reports.status_ingest(spark, folder)
    rej = status_reports.status_rejects(spark, folder)
    raw = spark.read.parquet(f"{folder}/status_raw.parquet")
    assert st.select("status_id").distinct().count() == st.count()
    parsed_ok = raw.count() - rej.count()
    redel = status_reports.redelivery_report(spark, folder)
    extra = redel.agg(F.sum(F.col("deliveries") - 1)).first()[0] or 0
    assert st.count() + extra == parsed_ok


def test_mentions_slice_law(spark, folder):
    for r in status_reports.keyword_mentions_slice(spark, folder).collect():
        assert 0 <= r.with_location <= r.posts


def test_distinct_authors_within_bounds(spark, folder):
    rows = status_reports.approx_distinct_authors(spark, folder).collect()
    assert rows and all(1 <= r.authors <= r.posts for r in rows if r.authors)


def test_top_keywords_share(spark, folder):
    rows = status_reports.approx_top_keywords(spark, folder, share=0.05).collect()
    assert all(r.estimate >= 1 for r in rows)


def test_word_index_ids_dense(spark, folder):
    ids = sorted(r.word_id for r in feature_jobs.word_index(spark, folder).collect())
    assert ids == list(range(1, len(ids) + 1))


def test_pad_lengths(spark, folder):
    assert feature_jobs.pad_pre(spark, folder).where(F.size("padded") != 100).count() == 0
    post = feature_jobs.pad_post(spark, folder)
    assert post.select(F.size("padded")).distinct().count() == 1


def test_embedding_vocabulary_coverage(spark, folder):
    cov = feature_jobs.vocabulary_coverage(spark, folder).first()
    assert 0 < cov.covered <= cov.words and cov.covered_mass <= cov.token_mass


def test_reassembly_keeps_every_marker(spark, folder):
    recs = wire_jobs.wire_record_reassembly(spark, folder)
    assert recs.select("seq").distinct().count() == recs.count()


def test_top_words_count_posts_with_the_same_text(spark, scratch):
    rows = [(1, "fire now", 1), (2, "fire now", 1), (2, "fire now", 1), (3, "fire", 0), (4, "none", None)]
    spark.createDataFrame(rows, "id bigint, text string, target int").write.parquet(f"{scratch}/labelled_posts.parquet")
    found = {(r.target, r.token): r.n for r in post_reports.top_words_per_class(spark, scratch).collect()}
    assert found == {(1, "fire"): 2, (1, "now"): 2, (0, "fire"): 1}
