"""Streaming jobs run over a data folder's tables.

Each function starts its stream on the table, processes everything available
(``availableNow``), and returns the final output table.  Outputs and
checkpoints go to a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.operators import models as M
from crisisflow.plans.model_jobs import fit_tree_model
from crisisflow.plans.status_reports import feed_statuses
from crisisflow.session import fresh_path, written
from crisisflow.sources.keywords import load_keyword_list
from crisisflow.sources.tables import (STATUS_LABELS, STATUS_RAW, TRACKED_KEYWORDS, WIRE_CHUNKS, read_table,
                                       table_path)
from crisisflow.streaming import jobs as J
from crisisflow.streaming.common import read_batches


def _keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_keyword_list(read_table(spark, data_dir, TRACKED_KEYWORDS, spread=False))


def stream_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wire lines decoded and cleaned on the stream, appended to a table."""
    out = fresh_path(spark, "stream_clean_records")
    J.stream_clean_records(spark, table_path(data_dir, WIRE_CHUNKS), out)
    return spark.read.parquet(f"{out}/records")


def status_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status payloads ingested on the stream, exactly once per status."""
    out = fresh_path(spark, "status_stream_dedup")
    J.status_stream_dedup(spark, table_path(data_dir, STATUS_RAW), out)
    return read_batches(spark, f"{out}/statuses").drop("batch_id")


def live_alert_stream(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                      trees: int = M.DEFAULT_TREES) -> DataFrame:
    """Alerts raised on the status stream by the saved tree model."""
    model = fit_tree_model(spark, data_dir, trees)
    out = fresh_path(spark, "live_alert_stream")
    J.live_alert_stream(spark, table_path(data_dir, STATUS_RAW), out, model,
                        _keywords(spark, data_dir), threshold)
    alerts = read_batches(spark, f"{out}/alerts")
    if alerts is None:
        return spark.createDataFrame(
            [], "status_id BIGINT, keyword STRING, probability DOUBLE, location STRING, "
                "coords ARRAY<DOUBLE>, received_at TIMESTAMP")
    return alerts.drop("batch_id")


def wire_alert_stream(spark: SparkSession, data_dir: str, text_path: str, threshold: float = 0.5,
                      trees: int = M.DEFAULT_TREES) -> DataFrame:
    """Alert lines for the likely disasters in the producer's text files."""
    out = fresh_path(spark, "wire_alert_stream")
    J.wire_alert_stream(spark, text_path, out, fit_tree_model(spark, data_dir, trees), _keywords(spark, data_dir), threshold)
    alerts = read_batches(spark, f"{out}/alerts")
    if alerts is None:
        return spark.createDataFrame([], "record STRING, probability DOUBLE, line STRING")
    return alerts.select("record", "probability", "line")


def wire_record_stream(spark: SparkSession, lines_path: str) -> DataFrame:
    """Records rebuilt from a folder of wire line files, one file a batch."""
    out = fresh_path(spark, "wire_record_stream")
    J.wire_record_stream(spark, lines_path, out, max_files_per_trigger=1)
    return J.finished_wire_records(spark, out)


def live_alert_quality(spark: SparkSession, data_dir: str, trees: int = M.DEFAULT_TREES,
                       thresholds: tuple[float, ...] = tuple(k / 10 for k in range(1, 10))) -> DataFrame:
    """How many labelled incidents the live alert job finds and misses at each
    threshold.  Statuses that it never scores count as missed."""
    labels = read_table(spark, data_dir, STATUS_LABELS).distinct()
    accepted = feed_statuses(spark, data_dir, ["received_at"]).select("status_id")
    scored = live_alert_stream(spark, data_dir, 0.0, trees).select("status_id", "probability")
    # The scores decide only through the number of thresholds that they reach.
    reached = F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: F.col("probability") >= t))
    counts = written(labels.join(accepted, "status_id").join(scored, "status_id", "left")
                     .groupBy(F.greatest(reached, F.lit(0)).alias("reached"), "target").agg(F.count(F.lit(1)).alias("n")), "alert_quality")
    total = counts.agg(*(F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).alias(name) for name, c in (("n", F.lit(True)), ("positives", F.col("target") == 1)))).first()
    rows = [(float(t), k) for k, t in enumerate(sorted(thresholds), 1)]
    grid = spark.createDataFrame(rows, "threshold DOUBLE, least INT")
    flagged = counts.select("target", F.col("n").alias("hits"), F.explode(F.sequence(F.lit(0), "reached")).alias("least"))
    sums = grid.join(flagged, "least", "left").groupBy("threshold").agg(
        *(F.coalesce(F.sum(F.when(F.col("target") == k, F.col("hits"))), F.lit(0)).alias(name) for name, k in (("tp", 1), ("fp", 0))))
    tp, fp, missed = F.col("tp"), F.col("fp"), F.lit(total.positives) - F.col("tp")
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return sums.select("threshold", F.lit(total.n).cast("long").alias("n"), F.lit(total.positives).cast("long").alias("positives"), "tp", "fp",
                       missed.cast("long").alias("missed"), ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + missed).alias("recall"),
                       ratio(2 * tp, 2 * tp + fp + missed).alias("f1"))


def _scored_records(spark: SparkSession, data_dir: str, trees: int) -> DataFrame:
    model = fit_tree_model(spark, data_dir, trees)
    out = fresh_path(spark, "wire_stream_score")
    J.wire_stream_score(spark, table_path(data_dir, WIRE_CHUNKS), out, model,
                        _keywords(spark, data_dir))
    return read_batches(spark, f"{out}/records").drop("batch_id")


def wire_stream_score(spark: SparkSession, data_dir: str, trees: int = M.DEFAULT_TREES) -> DataFrame:
    """Every wire record with text, scored on the stream by the saved model."""
    rows = _scored_records(spark, data_dir, trees)
    return rows.where(F.col("error").isNull() | (F.col("error") != "no_text")).select(
        "chunk_id", "pos", "record", "keyword", F.col("model_probability").alias("probability"))


def score_error_isolation(spark: SparkSession, data_dir: str, trees: int = M.DEFAULT_TREES) -> DataFrame:
    """Every wire record with its error (if any) and, without one, its score."""
    rows = _scored_records(spark, data_dir, trees)
    p = F.when(F.col("error").isNull(), F.col("model_probability"))
    return rows.select("chunk_id", "pos", "error", p.alias("probability"))


def keyword_window_counts(spark: SparkSession, data_dir: str, lateness: str = J.DEFAULT_LATENESS) -> DataFrame:
    """Hourly English statuses per tracked keyword, counted on the stream."""
    out = fresh_path(spark, "keyword_window_counts")
    J.keyword_window_counts(spark, table_path(data_dir, STATUS_RAW), out,
                            _keywords(spark, data_dir), lateness)
    return J.final_window_counts(spark, out)


def location_burst_stream(spark: SparkSession, data_dir: str, min_posts: int = 20,
                          lateness: str = J.DEFAULT_LATENESS) -> DataFrame:
    """Places with a burst of incident statuses within an hour, on the stream."""
    out = fresh_path(spark, "location_burst_stream")
    J.location_burst_stream(spark, table_path(data_dir, STATUS_RAW), out,
                            _keywords(spark, data_dir), lateness)
    return J.final_location_bursts(spark, out, min_posts)
