"""Streaming jobs: the final tables equal the batch results whatever the
batch boundaries, and a restart from the checkpoint repeats nothing."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.operators.matching import match_keywords
from crisisflow.plans import model_jobs
from crisisflow.sources import statuses as S
from crisisflow.sources import wire as W
from crisisflow.sources.keywords import load_keyword_list
from crisisflow.streaming import jobs as J
from crisisflow.streaming.common import read_batches


def _split_into_files(src, order_col, dest, parts):
    """Copy a table into ``parts`` files in ``order_col`` order, with rising
    modification times, so a file stream reads them in that order."""
    table = pq.read_table(src).sort_by(order_col)
    os.makedirs(dest, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.01")


def _keywords(spark, folder):
    return load_keyword_list(spark.read.parquet(f"{folder}/tracked_keywords.parquet"))


def test_clean_records_stream_equals_batch_with_restart(spark, data, scratch):
    src = os.path.join(scratch, "in")
    staged = os.path.join(scratch, "staged")
    paths = _split_into_files(f"{data}/wire_chunks.parquet", "chunk_id", staged, 4)
    os.makedirs(src)
    out = os.path.join(scratch, "out")
    for p in paths[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    J.stream_clean_records(spark, src, out, max_files_per_trigger=1)
    for p in paths[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    J.stream_clean_records(spark, src, out, max_files_per_trigger=1)
    J.stream_clean_records(spark, src, out, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/records")
    lines = spark.read.parquet(f"{data}/wire_chunks.parquet")
    exp = W.decode_wire_lines(lines).select(
        "chunk_id", "pos", T.clean_social("text").alias("clean"), "location", "coords")
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_status_dedup_stream_equals_ingest(spark, data, scratch):
    src = os.path.join(scratch, "raw")
    _split_into_files(f"{data}/status_raw.parquet", "event_id", src, 5)
    out = os.path.join(scratch, "out")
    J.status_stream_dedup(spark, src, out, max_files_per_trigger=2)
    J.status_stream_dedup(spark, src, out, max_files_per_trigger=2)
    got = read_batches(spark, f"{out}/statuses").drop("batch_id")
    exp = S.ingest_statuses(spark.read.parquet(f"{data}/status_raw.parquet"))
    assert got.count() == exp.count()
    assert got.exceptAll(exp.select(*got.columns)).count() == 0
    rejects = read_batches(spark, f"{out}/rejects")
    assert rejects.count() == rejects.select("event_id").distinct().count()


def test_window_counts_stream_equals_batch(spark, data, scratch):
    src = os.path.join(scratch, "raw")
    _split_into_files(f"{data}/status_raw.parquet", "event_id", src, 4)
    out = os.path.join(scratch, "out")
    rows = _keywords(spark, data)
    J.keyword_window_counts(spark, src, out, rows, max_files_per_trigger=1)
    got = J.final_window_counts(spark, out)
    st = S.ingest_statuses(spark.read.parquet(f"{data}/status_raw.parquet")).where(
        (F.col("lang") == "en") & F.col("created_at").isNotNull())
    kws = load_keyword_list(spark.read.parquet(f"{data}/tracked_keywords.parquet"))
    m = match_keywords(st.select("status_id", T.regex_tokens("text").alias("tokens")),
                       ["status_id"], "tokens", kws)
    exp = (m.join(st, "status_id")
           .groupBy(F.window("created_at", "1 hour").start.alias("window_start"), "keyword")
           .agg(F.count(F.lit(1)).alias("posts")))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_live_alerts_equal_batch_scoring(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    model = model_jobs.fit_tree_model(spark, folder, trees=3)
    src = os.path.join(scratch, "raw")
    _split_into_files(f"{folder}/status_raw.parquet", "event_id", src, 3)
    out = os.path.join(scratch, "out")
    J.live_alert_stream(spark, src, out, model, _keywords(spark, folder), threshold=0.3,
                        max_files_per_trigger=1)
    alerts = read_batches(spark, f"{out}/alerts").drop("batch_id")
    assert alerts.count() == alerts.select("status_id").distinct().count()
    assert alerts.where(F.col("probability") < 0.3).count() == 0
    st = S.ingest_statuses(spark.read.parquet(f"{folder}/status_raw.parquet")).where(
        F.col("lang") == "en")
    kws = load_keyword_list(spark.read.parquet(f"{folder}/tracked_keywords.parquet"))
    first = match_keywords(st.select("status_id", T.regex_tokens("text").alias("tokens")),
                           ["status_id"], "tokens", kws).groupBy("status_id").agg(
        F.min("keyword").alias("keyword"))
    batch = model_jobs.M.score(model, st.join(first, "status_id"), ["status_id"]).where(
        F.col("probability") >= 0.3)
    assert sorted(r.status_id for r in alerts.collect()) == sorted(r.status_id for r in batch.collect())


def test_location_bursts_stream_equals_batch(spark, data, scratch):
    from crisisflow.plans import status_reports
    src = os.path.join(scratch, "raw")
    _split_into_files(f"{data}/status_raw.parquet", "event_id", src, 3)
    out = os.path.join(scratch, "out")
    J.location_burst_stream(spark, src, out, _keywords(spark, data), max_files_per_trigger=1)
    got = J.final_location_bursts(spark, out, min_posts=3)
    exp = status_reports.location_burst_alerts(spark, data, min_posts=3)
    assert exp.count() > 0
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_wire_scores_do_not_depend_on_batches(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    model = model_jobs.fit_tree_model(spark, folder, trees=3)
    rows = _keywords(spark, folder)
    src = os.path.join(scratch, "lines")
    _split_into_files(f"{folder}/wire_chunks.parquet", "chunk_id", src, 3)
    J.wire_stream_score(spark, src, os.path.join(scratch, "many"), model, rows, max_files_per_trigger=1)
    J.wire_stream_score(spark, src, os.path.join(scratch, "one"), model, rows)
    many = read_batches(spark, os.path.join(scratch, "many", "records")).drop("batch_id")
    one = read_batches(spark, os.path.join(scratch, "one", "records")).drop("batch_id")
    assert many.count() == one.count() > 0
    assert many.exceptAll(one).count() == 0
    scored = many.where(F.col("error").isNull())
    assert scored.where((F.col("model_probability") < 0) | (F.col("model_probability") > 1)).count() == 0
    assert many.where(F.col("error").isNotNull() & (F.col("error") != "no_text")
                      & (F.col("error") != "empty")).count() == 0


def test_wire_alerts_with_a_stop_halfway(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    model, keywords = model_jobs.fit_tree_model(spark, folder, trees=3), _keywords(spark, folder)
    lines = spark.read.parquet(f"{folder}/wire_chunks.parquet")
    whole = "".join(r.value + "\n" for r in lines.orderBy("chunk_id").collect())
    pieces = whole.split(" _row_end")
    pieces = [p + " _row_end" for p in pieces[:-1]] + pieces[-1:]
    src = os.path.join(scratch, "in")
    os.mkdir(src)

    def arrive(number, part):
        with open(os.path.join(src, f"{number}.txt"), "w", newline="") as file:
            file.write("".join(part))

    cuts = [0, len(pieces) // 3, len(pieces) // 2, len(pieces)]
    for k in range(3):  # the stream stops and starts again after every file
        arrive(k, pieces[cuts[k] : cuts[k + 1]])
        J.wire_alert_stream(spark, src, os.path.join(scratch, "out"), model, keywords, threshold=0.0)
    alerts = read_batches(spark, os.path.join(scratch, "out", "alerts"))
    records = [r.record for r in W.reassemble_wire_stream(lines).collect()]
    with_text = [r for r in records if r.split("_split_")[0].strip(" ") not in ("", "None")]
    assert sorted(r.record for r in alerts.collect()) == sorted(with_text)
    assert all(r.line == f"POSSIBLE DISASTER: {r.record} probability: {r.line[-6:]}" and abs(float(r.line[-6:]) - r.probability) < 6e-5 for r in alerts.collect())
    written = spark.read.option("wholetext", True).text(os.path.join(scratch, "out", "lines")).collect()
    assert sum(r.value.count("POSSIBLE DISASTER: ") for r in written) >= len(with_text)


def test_alert_quality_equals_counting(spark, data_root):
    from crisisflow.plans import stream_runs
    folder = os.path.join(data_root, "sf0.001")
    scores = {r.status_id: r.probability for r in stream_runs.live_alert_stream(spark, folder, 0.0, trees=3).collect()}
    accepted = {r.status_id for r in S.ingest_statuses(spark.read.parquet(f"{folder}/status_raw.parquet")).select("status_id").collect()}
    labels = {r.status_id: r.target for r in spark.read.parquet(f"{folder}/status_labels.parquet").collect() if r.status_id in accepted}
    for r in stream_runs.live_alert_quality(spark, folder, trees=3).collect():
        flagged = [t for k, t in labels.items() if scores.get(k, -1) >= r.threshold]
        positives = sum(labels.values())
        assert (r.n, r.positives, r.tp, r.fp, r.missed) == (len(labels), positives, sum(flagged), len(flagged) - sum(flagged), positives - sum(flagged))
        assert r.recall == pytest.approx(r.tp / positives) and r.f1 == pytest.approx(2 * r.tp / (r.tp + r.fp + positives))


@pytest.mark.parametrize("parts", [1, 3, 9])
def test_records_cut_between_batches_equal_one_reading(spark, scratch, parts):
    # Made-up lines: records over several lines and files, several in a line, and an open end.
    values = ["a _row_end b", "b2", "", "b3 _row_end  _row_end c _row_end", "d _split_ None _row_end e", "\n", "e2 _row_end", " _row_end f", "g "]
    lines = spark.createDataFrame(list(enumerate(values)), "chunk_id long, value string")
    lines.coalesce(1).write.parquet(os.path.join(scratch, "whole"))
    whole = next(os.path.join(scratch, "whole", f) for f in os.listdir(os.path.join(scratch, "whole")) if f.endswith(".parquet"))
    paths = _split_into_files(whole, "chunk_id", os.path.join(scratch, "staged"), parts)
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    for arrived in (paths[:2], paths[2:]):  # a stop and a restart between them
        for p in arrived:
            os.link(p, os.path.join(src, os.path.basename(p)))
        J.wire_record_stream(spark, src, out, max_files_per_trigger=1)
    got = sorted(map(tuple, J.finished_wire_records(spark, out).collect()))
    assert got == sorted(map(tuple, W.reassemble_wire_stream(lines).collect()))
    assert got == [(0, "a"), (1, "b b2  b3"), (3, "c"), (4, "d _split_ None"), (5, "e   e2"), (7, "f g")]
