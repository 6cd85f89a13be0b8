"""Structured Streaming jobs.

Stateless record work (decoding, cleaning, parsing) is plain streaming
DataFrame code.  Steps that need a lookup table, a fitted model or a merge
into an existing table run in ``foreachBatch``, where each micro-batch is an
ordinary DataFrame, and every batch writes to its own ``batch_id=N`` folder
so a replayed batch replaces its rows rather than adding them.  All jobs keep
a checkpoint, so a restart resumes after the last committed batch.

Each job takes its input folder and an output folder; ``run_*`` helpers wire
them to the data folder layout and return the final table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.operators import models as M
from crisisflow.operators.alerts import alert_lines, alert_threshold
from crisisflow.operators.matching import matched_keywords, with_first_keyword
from crisisflow.sources import statuses as S
from crisisflow.sources import wire as W
from crisisflow.streaming.common import (DEFAULT_LOOKBACK, first_arrivals, read_batches, run_to_end,
                                         table_stream, write_batch)

DEFAULT_LATENESS = "24 hours"


# -------------------------------------------------------------- wire lines

def _wire_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None, source_format: str) -> DataFrame:
    """Wire lines from a Parquet table, or with 'text' from raw producer output."""
    if source_format == "text":
        return W.read_wire_text(spark, path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    if source_format != "parquet":
        raise ValueError(f"unknown source format {source_format!r}")
    return table_stream(spark, path, max_files_per_trigger)


def stream_clean_records(spark: SparkSession, lines_path: str, out_path: str,
                         trigger: str = "availableNow", max_files_per_trigger: int | None = None,
                         sink_format: str = "parquet", source_format: str = "parquet"):
    """Decode wire lines as they arrive, clean each record's text with the
    stream cleaner, and append (chunk_id, pos, clean, location, coords) to a
    table (``sink_format`` 'parquet', or 'console' to watch it).  Stateless;
    the file sink and checkpoint make the appends exactly-once across
    restarts."""
    lines = _wire_lines(spark, lines_path, max_files_per_trigger, source_format)
    records = W.decode_wire_lines(lines).select(
        "chunk_id", "pos", T.clean_social("text", whole_word_rt=False).alias("clean"),
        "location", "coords")
    writer = (records.writeStream.format(sink_format).outputMode("append")
              .option("checkpointLocation", f"{out_path}/_checkpoint"))
    if sink_format != "console":
        writer = writer.option("path", f"{out_path}/records")
    return run_to_end(writer, trigger)


def score_records(batch: DataFrame, model: PipelineModel, keywords: DataFrame) -> DataFrame:
    """Every decoded record -> (chunk_id, pos, record, keyword, error,
    model_probability).

    keyword is the first tracked keyword the text matches (NULL when none;
    the model text then starts with 'none').  error is 'no_text' for a record
    without text and 'empty' when its model text has no vocabulary word;
    model_probability is the model's score whenever there is text.
    """
    rec = with_first_keyword(W.decode_wire_lines(batch, keep_piece=True), "text", keywords, "matched")
    feats = rec.select(
        "chunk_id", "pos", "piece", "matched",
        F.coalesce("matched", F.lit("none")).alias("keyword"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.col("text").isNull().alias("_no_text"))
    scored = model.transform(feats)
    has_terms = F.size(F.unwrap_udt("features")["indices"]) > 0
    error = F.when(F.col("_no_text"), F.lit("no_text")).when(~has_terms, F.lit("empty"))
    p = F.when(~F.col("_no_text"), M.positive_probability())
    return scored.select("chunk_id", "pos", F.col("piece").alias("record"),
                         F.col("matched").alias("keyword"), error.alias("error"),
                         p.alias("model_probability"))


def wire_stream_score(spark: SparkSession, lines_path: str, out_path: str, model: PipelineModel,
                      keywords: DataFrame, trigger: str = "availableNow",
                      max_files_per_trigger: int | None = None,
                      source_format: str = "parquet", threshold: float = 0.5):
    """Score every decoded record of every wire line as it arrives.

    All records go to ``out_path/records`` (see ``score_records``); records
    the model cannot take also go to the side table ``out_path/errors``, and
    alert lines of those scored at or above ``threshold`` to the text files
    of ``out_path/alerts``.  A failing record never stops the stream.  The
    fitted model is shipped to the executors with each batch's plan (tree
    ensembles are broadcast).
    """
    lines = _wire_lines(spark, lines_path, max_files_per_trigger, source_format)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = score_records(batch, model, keywords).cache()
        write_batch(rows, f"{out_path}/records", batch_id)
        write_batch(rows.where(F.col("error").isNotNull()), f"{out_path}/errors", batch_id)
        alerts = alert_threshold(rows.where(F.col("error").isNull()), threshold, "model_probability")
        (alert_lines(alerts, "record", "model_probability").select("line")
         .write.mode("overwrite").text(f"{out_path}/alerts/batch_id={batch_id}"))
        rows.unpersist()

    writer = (lines.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{out_path}/_checkpoint"))
    return run_to_end(writer, trigger)


def wire_alert_stream(spark: SparkSession, text_path: str, out_path: str, model: PipelineModel,
                      keywords: DataFrame, threshold: float = 0.5, trigger: str = "availableNow",
                      max_files_per_trigger: int | None = None):
    """Read raw producer output as it arrives, and write an alert line for each
    record that is likely to report a disaster.

    The text is cut at record markers, not at line breaks, so a record stays
    whole wherever its post has one.  Alerts (record, probability, line) go to
    ``out_path/alerts``, and the lines alone to the text files of
    ``out_path/lines``.  Equal records are scored apart and get equal lines.
    """
    chunks = W.read_wire_text(spark, text_path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    records = chunks.select(F.trim(F.regexp_replace("value", "\n", " ")).alias("record"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        texts = batch.select("record", W.record_fields(F.col("record"))[0]).where(F.col("text").isNotNull())
        scored = model.transform(with_first_keyword(texts, "text", keywords).withColumn("keyword", F.coalesce("keyword", F.lit("none"))))
        alerts = alert_threshold(scored.select("record", M.positive_probability().alias("probability")), threshold)
        write_batch(alert_lines(alerts, "record"), f"{out_path}/alerts", batch_id)
        lines = spark.read.schema("line STRING").parquet(f"{out_path}/alerts/batch_id={batch_id}")
        lines.write.mode("overwrite").text(f"{out_path}/lines/batch_id={batch_id}")

    writer = (records.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{out_path}/_checkpoint"))
    return run_to_end(writer, trigger)


PIECES = "seq BIGINT, raw STRING, ended BOOLEAN"


def wire_record_stream(spark: SparkSession, lines_path: str, out_path: str, trigger: str = "availableNow",
                       max_files_per_trigger: int | None = None):
    """Rebuild records from wire lines as they arrive, also those that begin in
    one batch and end in a later one.

    Files must arrive in chunk_id order.  Each batch writes its pieces to
    ``out_path/pieces``; the one without an end marker is put in front of the
    next batch's lines, so a restart finds it there too.  Use
    ``finished_wire_records`` for the records.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines, first = batch.select("chunk_id", "value"), 0
        if batch_id:
            pieces = spark.read.schema(PIECES).parquet(f"{out_path}/pieces/batch_id={batch_id - 1}").where("not ended")
            # Lines are glued with a line feed, which the open piece has already.
            pending = pieces.select(F.lit(-2 ** 63).cast("long").alias("chunk_id"), F.regexp_replace("raw", r"\n\z", "").alias("value"))
            lines, first = lines.unionByName(pending), pieces.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
        write_batch(W.wire_pieces(lines).withColumn("seq", F.col("seq") + F.lit(first)), f"{out_path}/pieces", batch_id, ["ended"])

    writer = (_wire_lines(spark, lines_path, max_files_per_trigger, "parquet").writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{out_path}/_checkpoint"))
    return run_to_end(writer, trigger)


def finished_wire_records(spark: SparkSession, out_path: str) -> DataFrame:
    """(seq, record) of all that ``wire_record_stream`` has read so far; what
    follows the last marker counts as a record, as no more may come."""
    pieces = read_batches(spark, f"{out_path}/pieces", f"{PIECES}, batch_id BIGINT")
    if pieces is None:
        return spark.createDataFrame([], "seq BIGINT, record STRING")
    latest = pieces.agg(F.max("batch_id")).first()[0]
    return W.piece_records(pieces.where(F.col("ended") | (F.col("batch_id") == F.lit(latest))))


# ---------------------------------------------------------- status payloads

def status_stream_dedup(spark: SparkSession, raw_path: str, out_path: str,
                        trigger: str = "availableNow", max_files_per_trigger: int | None = None,
                        lookback: timedelta = DEFAULT_LOOKBACK):
    """Ingest status payloads into a typed table exactly once per status.

    Payloads are parsed, and a keyed state that expires ``lookback`` after a
    status last arrived lets its first delivery through.  Statuses are written
    to ``out_path/statuses`` and rejects to ``out_path/rejects``.
    """
    parsed = first_arrivals(S.parse_status_payloads(table_stream(spark, raw_path, max_files_per_trigger)), S.STATUS_COLUMNS, lookback)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(S.status_rejects(batch), f"{out_path}/rejects", batch_id)
        write_batch(S.accepted_deliveries(batch).select(*S.STATUS_COLUMNS), f"{out_path}/statuses", batch_id)
        batch.unpersist()

    writer = (parsed.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{out_path}/_checkpoint"))
    return run_to_end(writer, trigger)


def live_alert_stream(spark: SparkSession, raw_path: str, out_path: str, model: PipelineModel,
                      keywords: DataFrame, threshold: float = 0.5, trigger: str = "availableNow",
                      max_files_per_trigger: int | None = None,
                      lookback: timedelta = DEFAULT_LOOKBACK):
    """Parse payloads, keep new English statuses matching a tracked keyword,
    score them and write those at or above ``threshold`` as alerts.

    Alerts: (status_id, keyword, probability, location, coords, received_at)
    under ``out_path/alerts``; rejects under ``out_path/rejects``.
    """
    parsed = first_arrivals(S.parse_status_payloads(table_stream(spark, raw_path, max_files_per_trigger)), S.STATUS_COLUMNS, lookback)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(S.status_rejects(batch), f"{out_path}/rejects", batch_id)
        english = S.accepted_deliveries(batch).where(F.col("lang") == "en")
        matched = with_first_keyword(english, "text", keywords).where(F.col("keyword").isNotNull())
        scored = model.transform(matched.withColumn("_kw", F.col("keyword")))
        p = M.positive_probability()
        alerts = scored.select("status_id", F.col("_kw").alias("keyword"), p.alias("probability"),
                               "location", "coords", "received_at").where(
            F.col("probability") >= F.lit(threshold))
        write_batch(alerts, f"{out_path}/alerts", batch_id)
        batch.unpersist()

    writer = (parsed.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{out_path}/_checkpoint"))
    return run_to_end(writer, trigger)


def keyword_window_counts(spark: SparkSession, raw_path: str, out_path: str, keywords: DataFrame,
                          lateness: str = DEFAULT_LATENESS, trigger: str = "availableNow",
                          max_files_per_trigger: int | None = None):
    """Hourly counts of English statuses per tracked keyword, on the stream.

    The one stateful operator is keyed by (hour window, keyword, status_id)
    with a watermark of ``lateness`` on created_at: a redelivered status
    updates its existing key instead of counting again, and keys are evicted
    once the watermark passes their window.  Update mode appends the changed
    keys of each batch to ``out_path/updates``; ``final_window_counts``
    counts distinct statuses per window and keyword from that log.
    """
    raw = table_stream(spark, raw_path, max_files_per_trigger)
    parsed = S.parse_status_payloads(raw)
    en = parsed.where(F.col("reason").isNull() & (F.col("lang") == "en")
                      & F.col("created_at").isNotNull())
    tokens = en.select("status_id", "event_id", "created_at", T.regex_tokens("text").alias("tokens"))
    matched = matched_keywords(tokens, "tokens", keywords)
    keyed = (matched.withWatermark("created_at", lateness)
             .groupBy(F.window("created_at", "1 hour"), "keyword", "status_id")
             .agg(F.min("event_id").alias("event_id")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("window.start").alias("window_start"), "keyword",
                                 "status_id"), f"{out_path}/updates", batch_id)

    writer = (keyed.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", f"{out_path}/_checkpoint"))
    return run_to_end(writer, trigger)


def final_window_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """(window_start, keyword, posts) from the update log of
    ``keyword_window_counts``."""
    log = read_batches(spark, f"{out_path}/updates")
    if log is None:
        return spark.createDataFrame([], "window_start TIMESTAMP, keyword STRING, posts BIGINT")
    keys = log.select("window_start", "keyword", "status_id").distinct()
    return keys.groupBy("window_start", "keyword").agg(F.count(F.lit(1)).alias("posts"))


def location_burst_stream(spark: SparkSession, raw_path: str, out_path: str, keywords: DataFrame,
                          lateness: str = DEFAULT_LATENESS, trigger: str = "availableNow",
                          max_files_per_trigger: int | None = None):
    """Statuses per place and hour of creation, on the stream.

    English statuses matching a tracked keyword are keyed by (hour window,
    place, status_id) in one watermarked stateful operator, so redeliveries
    update a key instead of counting twice; the changed keys of each batch,
    with the author, are appended to ``out_path/updates``.  Use
    ``final_location_bursts`` for the places with a burst.
    """
    raw = table_stream(spark, raw_path, max_files_per_trigger)
    parsed = S.parse_status_payloads(raw)
    place = T.place_name("location")
    en = parsed.where(F.col("reason").isNull() & (F.col("lang") == "en")
                      & F.col("created_at").isNotNull())
    # A status that matches several keywords comes several times, under one key.
    hits = matched_keywords(en.withColumn("tokens", T.regex_tokens("text")), "tokens", keywords)
    placed = hits.select("status_id", "event_id", "created_at", "user_id", place.alias("place")).where(
        F.col("place").isNotNull() & (F.col("place") != ""))
    keyed = (placed.withWatermark("created_at", lateness)
             .groupBy(F.window("created_at", "1 hour"), "place", "status_id")
             .agg(F.min("event_id").alias("event_id"), F.first("user_id").alias("user_id")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("window.start").alias("window_start"), "place",
                                 "status_id", "user_id"), f"{out_path}/updates", batch_id)

    writer = (keyed.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", f"{out_path}/_checkpoint"))
    return run_to_end(writer, trigger)


def final_location_bursts(spark: SparkSession, out_path: str, min_posts: int = 20) -> DataFrame:
    """(window_start, place, posts, users) with posts >= ``min_posts`` from the
    update log of ``location_burst_stream``."""
    log = read_batches(spark, f"{out_path}/updates")
    if log is None:
        return spark.createDataFrame([], "window_start TIMESTAMP, place STRING, posts BIGINT, users BIGINT")
    keys = log.select("window_start", "place", "status_id", "user_id").dropDuplicates(
        ["window_start", "place", "status_id"])
    agg = keys.groupBy("window_start", "place").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("users"))
    return agg.where(F.col("posts") >= min_posts)
